"""Carbon emissions by country and by source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first

from tillsight.functions.numbers import nan_to_null, percent_change, total
from tillsight.operators.ranking import percent_of_summary, rank_in_summary, top_rows

PER_CAPITA = "co2_per_capita"
INDICATORS = (PER_CAPITA, "co2_total", "population", "gdp")
SOURCES = ("coal", "oil", "gas", "cement")


def top_emitters(
    indicators: DataFrame,
    year: int = 2020,
    population_threshold: float = 5_000_000,
    limit: int = 20,
) -> DataFrame:
    """Return the year's top per-capita emitters above the population threshold, with all four indicators."""
    countries = (
        indicators.filter(col("report_year") == year)
        .groupBy("country")
        .pivot("indicator_name", list(INDICATORS))
        .agg(F.max(nan_to_null(col("amount"))))
    )
    eligible_countries = countries.filter(
        col("population") > population_threshold
    ).dropna(subset=PER_CAPITA)
    return top_rows(eligible_countries, [desc(PER_CAPITA), "country"], limit)


def per_capita_trends(
    indicators: DataFrame,
    countries: DataFrame,
    start_year: int = 2000,
    end_year: int = 2020,
) -> DataFrame:
    """Return yearly per-capita emissions for the given countries and the change from each one's first year in range."""
    series_filter = (col("indicator_name") == PER_CAPITA) & col("report_year").between(
        start_year, end_year
    )
    series = (
        indicators.filter(series_filter)
        .dropna(subset="amount")
        .join(countries, "country", "left_semi")
    )
    country_window = Window.partitionBy("country").orderBy("report_year")
    amount = col("amount")
    baseline = first("amount").over(country_window)
    return series.select(
        "country",
        "report_year",
        amount.alias(PER_CAPITA),
        first("report_year").over(country_window).alias("base_year"),
        (amount - baseline).alias("change"),
        percent_change(amount, baseline).alias("change_pct"),
    )


def world_totals(emissions: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Aggregate global emissions by year and source, with each source's share and rank within the year."""
    totals = emissions.groupBy("report_year").agg(
        *(total(nan_to_null(col(name))).alias(name) for name in sources)
    )
    return totals.unpivot("report_year", list(sources), "source", "total").withColumns(
        {
            "share_pct": percent_of_summary("total", within=["report_year"]),
            "rank_no": rank_in_summary(desc("total"), "source", within=["report_year"]),
        }
    )
