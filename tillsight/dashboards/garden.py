"""Year-to-date (YTD) versus prior-year-to-date (PYTD) metrics for a wholesaler.

Prior-year values only include sales up to the cutoff date, twelve months before the latest sale, so that a partial
year is compared with the same period of the previous year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    grouping,
    lit,
    make_date,
    month,
    sequence,
    trunc,
    when,
)

from tillsight.functions.conditions import first_match
from tillsight.functions.numbers import percent, safe_divide, total
from tillsight.operators.frames import alias_columns, scalar_aggregate
from tillsight.operators.ordering import up_to_current_row
from tillsight.operators.ranking import top_rows

METRICS = ("sales", "quantity", "gross_profit")
UNKNOWN, EVERYTHING = "Unknown", "All"


def _sale_date() -> Column:
    return col("date_time").cast("date")


def _cutoff_date() -> Column:
    """Return an aggregate expression for the PYTD cutoff, twelve months before the latest sale."""
    return add_months(F.max(_sale_date()), -12)


def _metric_value(metric: str) -> Column:
    """Return the row-level expression for a metric, treating null inputs as 0."""
    sales, cost, quantity = (
        coalesce(name, lit(0)) for name in ("sales_usd", "cogs_usd", "quantity")
    )
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    return {"sales": sales, "quantity": quantity, "gross_profit": sales - cost}[metric]


def _month_sequence() -> Column:
    """Return an aggregate expression listing month start dates from January of the first year to the latest sale."""
    return sequence(
        trunc(F.min(_sale_date()), "year"),
        F.max(_sale_date()),
        expr("interval 1 month"),
    )


def _compare_to_prior_year(
    sales: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    year: int | None = None,
) -> DataFrame:
    """Return partial sums of ``current_value`` and ``prior_value`` to aggregate by group, metric, year and month.

    Each monthly total is emitted as the current value for its own year and, up to the cutoff, as the prior value for
    the next. Unlike a join or lag, this preserves groups with sales in only one year. `year` filters the output if set.
    """
    sale_ts = col("date_time")
    dated_sales = sales.dropna(subset="date_time").withColumn(
        "in_past", _sale_date() <= scalar_aggregate(sales, _cutoff_date())
    )
    if year is not None:
        dated_sales = dated_sales.filter(
            (sale_ts >= f"{year - 1}-01-01") & (sale_ts < f"{year + 1}-01-01")
        )
    keys = [*group_cols, "in_past", "year", "month"]
    monthly_totals = (
        dated_sales.withColumns({"year": F.year(sale_ts), "month": month(sale_ts)})
        .groupBy(*keys)
        .agg(*(F.sum(_metric_value(metric)).alias(metric) for metric in metrics))
        .unpivot(keys, list(metrics), "metric", "value")
        .withColumn("years_on", explode(sequence(lit(0), col("in_past").cast("int"))))
    )
    is_prior = col("years_on") == 1
    yoy_df = monthly_totals.select(
        *group_cols,
        "metric",
        (col("year") + col("years_on")).alias("year"),
        "month",
        when(~is_prior, col("value")).alias("current_value"),
        when(is_prior, col("value")).alias("prior_value"),
    )
    return yoy_df if year is None else yoy_df.filter(col("year") == year)


def _fill_missing_months(
    yoy_df: DataFrame, sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add a placeholder row for every group, metric and month so that periods without sales appear in the output."""
    groups = (
        sales.dropna(subset="date_time")
        .groupBy(*group_cols)
        .agg(lit(list(METRICS)).alias("metrics"))
    )
    month_spine = groups.withColumn(
        "months", scalar_aggregate(sales, _month_sequence())
    ).withColumn("start", explode("months"))
    placeholders = month_spine.select(
        *group_cols,
        explode("metrics").alias("metric"),
        F.year("start").alias("year"),
        month("start").alias("month"),
    )
    return yoy_df.unionByName(placeholders, allowMissingColumns=True)


def _year_totals() -> list[Column]:
    ytd = total("current_value")
    pytd = total("prior_value")
    return alias_columns(
        {
            "ytd": ytd,
            "pytd": pytd,
            "change": ytd - pytd,
            "change_pct": percent(ytd - pytd, pytd),
        }
    )


def date_dimension(sales: DataFrame) -> DataFrame:
    """Build a date dimension spanning the first to last year of sales, with ``in_past`` true up to the cutoff."""
    first_day = trunc(F.min(_sale_date()), "year")
    last_day = make_date(F.year(F.max("date_time")), lit(12), lit(31))
    calendar = sales.agg(
        sequence(first_day, last_day).alias("days"), _cutoff_date().alias("cutoff")
    )
    day = col("calendar_date")
    return calendar.withColumn("calendar_date", explode("days")).select(
        day,
        F.year(day).alias("year"),
        month(day).alias("month"),
        (day <= col("cutoff")).alias("in_past"),
    )


def headline_figures(sales: DataFrame) -> DataFrame:
    """Return YTD, PYTD and their change by year and metric, with each year's gross margin ratio."""
    yoy_df = _fill_missing_months(_compare_to_prior_year(sales, [], METRICS), sales, [])

    def get_ytd_total(metric: str) -> Column:
        return F.sum(when(col("metric") == metric, col("ytd"))).over(
            Window.partitionBy("year")
        )

    yearly_totals = yoy_df.groupBy("year", "metric").agg(*_year_totals())
    return yearly_totals.withColumn(
        "gp_ratio", safe_divide(get_ytd_total("gross_profit"), get_ytd_total("sales"))
    )


def running_by_product_type(sales: DataFrame) -> DataFrame:
    """Return monthly and running totals by product type and metric. Months without sales carry the total forward."""
    sales = sales.fillna({"product_type": UNKNOWN})
    group_cols = ["product_type"]
    monthly_totals = (
        _fill_missing_months(
            _compare_to_prior_year(sales, group_cols, METRICS), sales, group_cols
        )
        .groupBy(*group_cols, "metric", "year", "month")
        .agg(
            total("current_value").alias("month_value"),
            total("prior_value").alias("prior_value"),
        )
    )
    window = up_to_current_row(
        Window.partitionBy(*group_cols, "metric", "year").orderBy("month")
    )
    return monthly_totals.withColumns(
        {
            "ytd": F.sum("month_value").over(window),
            "pytd": F.sum("prior_value").over(window),
        }
    )


def _compare_by_country(
    sales: DataFrame,
    accounts: DataFrame,
    year: int,
    metric: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    # Pre-aggregate by account to avoid join skew: even the largest account is reduced to a few rows.
    yoy_df = _compare_to_prior_year(sales, ["account_id", *group_cols], [metric], year)
    return yoy_df.join(accounts.select("account_id", "country"), "account_id", "left")


def country_ranking(
    sales: DataFrame,
    accounts: DataFrame,
    year: int,
    metric: str = "sales",
    limit: int = 10,
    best: bool = True,
) -> DataFrame:
    """Return the top countries by year-over-year change in a metric, or the bottom countries if `best` is False."""
    yoy_df = _compare_by_country(sales, accounts, year, metric).dropna(subset="country")
    change = col("change")
    direction = first_match(
        {"Increase": change > 0, "Decrease": change < 0}, "No change"
    )
    country_totals = (
        yoy_df.groupBy("country")
        .agg(*_year_totals())
        .withColumn("direction", direction)
    )
    return top_rows(
        country_totals, [change.desc() if best else change.asc(), "country"], limit
    )


def variance_waterfall(
    sales: DataFrame, accounts: DataFrame, year: int, metric: str = "sales"
) -> DataFrame:
    """Return the year-over-year change at the month, country and product drill-down levels."""
    drill_cols = ["country", "product_name"]
    yoy_df = _compare_by_country(
        sales, accounts, year, metric, ["product_name"]
    ).fillna(UNKNOWN, drill_cols)
    level = first_match(
        {"month": grouping("country") == 1, "country": grouping("product_name") == 1},
        "product",
    )
    rollup_df = (
        yoy_df.groupingSets(
            [["month"], ["month", "country"], ["month", *drill_cols]],
            "month",
            *drill_cols,
        )
        .agg(
            level.alias("drill_level"),
            total("current_value").alias("current_value"),
            total("prior_value").alias("prior_value"),
        )
        .fillna(EVERYTHING, drill_cols)
    )
    change = col("current_value") - col("prior_value")
    window = up_to_current_row(
        Window.partitionBy("drill_level", *drill_cols).orderBy("month")
    )
    return rollup_df.select(
        "drill_level",
        "month",
        *drill_cols,
        "current_value",
        "prior_value",
        change.alias("change"),
        F.sum(change).over(window).alias("running_change"),
    )


def account_profitability(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return yearly metrics and the gross margin ratio for each account."""
    yearly_totals = (
        sales.dropna(subset=["date_time", "account_id"])
        .groupBy(F.year("date_time").alias("year"), "account_id")
        .agg(*(F.sum(_metric_value(metric)).alias(metric) for metric in METRICS))
    )
    return yearly_totals.join(accounts, "account_id", "left").select(
        "year",
        "account_id",
        "account_name",
        "country",
        *METRICS,
        safe_divide("gross_profit", "sales").alias("gp_ratio"),
    )
