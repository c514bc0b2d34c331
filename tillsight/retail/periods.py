"""Time-based retail metrics: time series, growth, cohorts, and weekday and hourly breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    lag,
    lit,
    map_from_entries,
    max_by,
    min_by,
    months_between,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.functions.dates import (
    GRAINS,
    WEEKDAYS,
    period_label,
    period_start,
    weekday_name,
    weekday_number,
)
from tillsight.functions.numbers import mean, percent_change, safe_divide
from tillsight.operators.frames import create_literal_frame, unpivot_series
from tillsight.operators.ranking import leader, rank_in_summary

DAYS_PER_COHORT_PERIOD = 30

# Each HyperLogLog (HLL) sketch has 2 ** SKETCH_BITS registers, giving a standard error of 0.8%.
SKETCH_BITS = 14

_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "orders": "invoice_no",
    "products": "stock_code",
}


def monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute revenue, distinct counts and averages for each month with invoice lines."""
    monthly = lines.groupBy(period_start(col("invoice_date"), "M").alias("month")).agg(
        F.sum("total_price").alias("revenue"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("invoice_no").alias("orders"),
        count_distinct("stock_code").alias("unique_products"),
    )
    return monthly.withColumns(
        {
            "month": period_label(col("month"), "M"),
            "avg_order_value": safe_divide("revenue", "orders"),
            "revenue_per_customer": safe_divide("revenue", "unique_customers"),
        }
    )


def with_growth(monthly: DataFrame, metric: str = "revenue") -> DataFrame:
    """Add MoM and YoY percent growth using lags of 1 and 12 rows. Missing months are skipped, not zero-filled."""

    def compute_growth(offset: int) -> Column:
        return percent_change(
            col(metric), lag(metric, offset).over(Window.orderBy("month"))
        )

    return monthly.withColumns(
        {"mom_growth": compute_growth(1), "yoy_growth": compute_growth(12)}
    )


def monthly_highlights(monthly: DataFrame) -> DataFrame:
    """Return one row with the peak month, average monthly revenue, and growth from the first month to the last."""
    return monthly.agg(
        leader("month", "revenue").alias("peak_month"),
        F.max("revenue").alias("peak_month_revenue"),
        mean("revenue").alias("avg_monthly_revenue"),
        percent_change(max_by("revenue", "month"), min_by("revenue", "month")).alias(
            "revenue_growth_pct"
        ),
    )


def time_series(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute revenue and exact distinct customer and order counts per day (D), week (W) or month (M)."""
    # Pre-aggregate to invoice level, since rows are replicated for each grain and each distinct count.
    invoices = lines.groupBy(
        col("invoice_date").cast("date").alias("day"), "customer_id", "invoice_no"
    ).agg(F.sum("total_price").alias("revenue"))
    period_starts = {grain: period_start(col("day"), grain) for grain in grains}
    period_metrics = (
        unpivot_series(
            invoices,
            period_starts,
            keep=["customer_id", "invoice_no", "revenue"],
            names=("grain", "period"),
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("invoice_no").alias("orders"),
        )
    )
    labels = (
        when(col("grain") == grain, period_label(col("period"), grain))
        for grain in grains
    )
    return period_metrics.withColumn("period", coalesce(*labels))


def estimated_time_series(lines: DataFrame) -> DataFrame:
    """Compute exact line counts and revenue with approximate distinct counts, per week, per month and overall.

    HLL sketches are built once, over date buckets that never cross a week or month boundary. Only the sketches
    are shuffled, and each period is computed as a union of its buckets.
    """
    invoice_date = col("invoice_date")
    bucket = greatest(
        period_start(invoice_date, "W"), period_start(invoice_date, "M")
    ).alias("piece")
    bucket_metrics = lines.groupBy(bucket).agg(
        count("*").alias("line_count"),
        F.sum("total_price").alias("revenue"),
        *(
            hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    labels = {grain: period_label(col("piece"), grain) for grain in ("W", "M")} | {
        "all": lit("all")
    }
    merged = (
        unpivot_series(
            bucket_metrics,
            labels,
            keep=bucket_metrics.columns,
            names=("grain", "period"),
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        )
    )
    # An unmerged sketch uses an estimator that depends on update order. A self-union forces the register-based
    # estimator, so the result does not depend on row order or partitioning.
    return merged.withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in _DISTINCT_COUNT_COLUMNS
        }
    )


def cohort_counts(lines: DataFrame, calendar_months: bool = False) -> DataFrame:
    """Count active customers by first purchase month and ``cohort_index``, the periods elapsed since then.

    The index counts whole 30-day periods between the two month starts, so February to March is 0. With
    `calendar_months`, it counts calendar months instead.
    """
    # Collecting distinct months keeps the set small regardless of a customer's purchase volume.
    active_months = collect_set(period_start(col("invoice_date"), "M")).alias("months")
    customers = (
        lines.groupBy("customer_id")
        .agg(active_months)
        .withColumn("cohort", array_min("months"))
    )

    def to_cohort_index(month: Column) -> Column:
        if calendar_months:
            return months_between(month, "cohort").cast("int")
        return (datediff(month, "cohort") / DAYS_PER_COHORT_PERIOD).cast("int")

    activity = customers.withColumn(
        "cohort_index", explode(array_distinct(transform("months", to_cohort_index)))
    )
    counts = activity.groupBy("cohort", "cohort_index").agg(
        count("*").alias("customers")
    )
    return counts.select(
        period_label(col("cohort"), "M").alias("cohort_month"),
        "cohort_index",
        "customers",
    )


def cohort_matrix(counts: DataFrame) -> DataFrame:
    """Pivot `cohort_counts` to one column per observed cohort index. Missing counts are null."""
    return (
        counts.groupBy("cohort_month")
        .pivot("cohort_index")
        .sum("customers")
        .orderBy("cohort_month")
    )


def cohort_arrays(counts: DataFrame) -> DataFrame:
    """Collect `cohort_counts` into one array per cohort, from index 0 to the global maximum, with nulls for gaps."""
    counts_by_index = map_from_entries(
        collect_list(struct("cohort_index", "customers"))
    ).alias("cells")
    cohorts = counts.groupBy("cohort_month").agg(
        counts_by_index, F.max("cohort_index").alias("last")
    )
    indexes = sequence(lit(0), F.max("last").over(Window.partitionBy()))
    return cohorts.withColumn("indexes", indexes).select(
        "cohort_month",
        col("cells")[0].alias("cohort_size"),
        transform("indexes", lambda index: col("cells")[index]).alias("customers"),
    )


def weekday_hour_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by weekday and by hour, flagging the highest and lowest revenue in each.

    All seven weekdays are returned, with null metrics for those without sales. Hours without sales are omitted.
    """
    invoice_date = col("invoice_date")
    invoices = lines.groupBy(
        weekday_number(invoice_date).alias("weekday"),
        hour(invoice_date).alias("hour"),
        "invoice_no",
    )
    slot_metrics = (
        invoices.agg(F.sum("total_price").alias("revenue"))
        .unpivot(["invoice_no", "revenue"], ["weekday", "hour"], "dimension", "slot")
        .groupBy("dimension", "slot")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
        )
    )
    weekday_rows = (("weekday", number) for number in range(1, len(WEEKDAYS) + 1))
    all_weekdays = create_literal_frame(
        lines.sparkSession, weekday_rows, "dimension string, slot int"
    )

    def is_top_ranked(revenue_order: Column) -> Column:
        return (
            rank_in_summary(revenue_order, "slot", within=["dimension"]) == 1
        ) & col("revenue").isNotNull()

    label = when(col("dimension") == "weekday", weekday_name(col("slot")))
    return slot_metrics.join(all_weekdays, ["dimension", "slot"], "full").select(
        "dimension",
        "slot",
        label.otherwise(format_string("%02d:00", "slot")).alias("label"),
        "revenue",
        "orders",
        is_top_ranked(desc_nulls_last("revenue")).alias("is_busiest"),
        is_top_ranked(asc_nulls_last("revenue")).alias("is_slowest"),
    )
