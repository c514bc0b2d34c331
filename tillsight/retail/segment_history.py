"""Month-end snapshots of each customer's RFM segment, and transitions between segments.

Lines are aggregated once, to one row per customer and month. Snapshots are derived from running totals, and their
quantile boundaries are computed together, so the number of Spark jobs does not grow with the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    struct,
    when,
)

from tillsight.functions.dates import period_label, period_start
from tillsight.operators.frames import create_literal_frame
from tillsight.operators.ordering import up_to_current_row
from tillsight.retail import rfm
from tillsight.schemas import REVENUE_TYPE
from tillsight.sources.scratch import materialize


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer and month. An invoice spanning months counts as an order only in the first."""
    month = period_start(col("invoice_date"), "M").alias("month")
    invoices = (
        lines.dropna(subset=["customer_id", "invoice_date"])
        .groupBy("customer_id", "invoice_no", month)
        .agg(
            F.sum("total_price").alias("revenue"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )
    is_new = col("month") == F.min("month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    return (
        invoices.withColumn("new_order", when(is_new, col("invoice_no")))
        .groupBy("customer_id", "month")
        .agg(
            count("new_order").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def _build_monthly_snapshots(customer_months: DataFrame) -> DataFrame:
    """Build the purchase history as of each month with lines, forward-filling totals until the next purchase."""
    window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = {
        name: F.sum(name).over(up_to_current_row(window))
        for name in ("orders", "revenue")
    }
    intervals = customer_months.withColumns(
        running_totals | {"until": lead("month").over(window)}
    )

    cutoffs = customer_months.groupBy("month").agg(
        F.max("last_purchase").alias("observed_until")
    )
    calendar = cutoffs.agg(collect_list(struct("month", "observed_until"))).scalar()
    cutoffs_in_interval = F.filter(
        "calendar",
        lambda cutoff: (cutoff.month >= col("month"))
        & ~(cutoff.month >= col("until")).eqNullSafe(True),
    )
    return (
        intervals.withColumn("calendar", calendar)
        .withColumn("end", explode(cutoffs_in_interval))
        .select(
            period_label(col("end.month"), "M").alias("snapshot_month"),
            *(
                "customer_id",
                "orders",
                "revenue",
                "last_purchase",
                "end.observed_until",
            ),
        )
    )


def segment_history(lines: DataFrame) -> DataFrame:
    """Return segments per ``snapshot_month`` and customer, matching `rfm.segment_customers` as of that month's end.

    ``previous_segment`` is the customer's segment in the preceding snapshot, or null in their first snapshot.
    """
    metrics = materialize(
        rfm.with_metrics(
            _build_monthly_snapshots(materialize(_aggregate_customer_months(lines)))
        )
    )
    boundaries_by_series = rfm.exact_borders(metrics, by=["snapshot_month"])
    rows = (
        (
            month,
            *(
                [
                    (boundary.value, boundary.tie)
                    for boundary in boundaries_by_series[f"{month}:{name}"]
                ]
                for name in rfm.MEASURES
            ),
        )
        for month in {series.rpartition(":")[0] for series in boundaries_by_series}
    )
    ddl_fields = (
        f"{name}_borders array<struct<value:{REVENUE_TYPE.simpleString()},tie:bigint>>"
        for name in rfm.MEASURES
    )
    boundary_lookup = create_literal_frame(
        lines.sparkSession, rows, f"snapshot_month string, {', '.join(ddl_fields)}"
    )
    boundaries = {
        name: [col(f"{name}_borders")[index] for index in range(rfm.QUINTILES - 1)]
        for name in rfm.MEASURES
    }
    segmented = rfm.with_segment(
        rfm.with_scores_from_boundaries(
            metrics.join(broadcast(boundary_lookup), "snapshot_month"), boundaries
        )
    )
    previous_segment = lag("segment").over(
        Window.partitionBy("customer_id").orderBy("snapshot_month")
    )
    return segmented.select(
        "snapshot_month",
        "customer_id",
        *rfm.MEASURES,
        "rfm_score",
        "segment",
        previous_segment.alias("previous_segment"),
    )


def segment_moves(history: DataFrame) -> DataFrame:
    """Count customers per segment transition and month. New customers have a null ``previous_segment``."""
    return history.groupBy("snapshot_month", "previous_segment", "segment").agg(
        count("*").alias("customers")
    )
