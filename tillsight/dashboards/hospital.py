"""Hospital metrics for wait times, surgery workload and patient satisfaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, lit, when

from tillsight.functions.conditions import first_match
from tillsight.functions.numbers import correlation, percent, safe_divide, total
from tillsight.operators.frames import unpivot_series, with_placeholder_row

WAIT_TARGET_MINUTES = 30
AGE_BAND_STARTS = (0, 18, 35, 50, 65)


def age_band(age: Column, lower_bounds: Sequence[int] = AGE_BAND_STARTS) -> Column:
    """Bucket an age into a band such as ``18-34`` or ``65+``. Ages below the first band return null."""
    bands = {
        f"{start}-{end - 1}": age.between(start, end - 1)
        for start, end in pairwise(lower_bounds)
    }
    return first_match(bands | {f"{lower_bounds[-1]}+": age >= lower_bounds[-1]})


def _unpivot_labels(
    visits: DataFrame, dimensions: Mapping[str, Column], dimension_col: str
) -> DataFrame:
    passthrough_cols = ["patient_id", "wait_minutes", "surgery_minutes", "satisfaction"]
    return unpivot_series(
        visits, dimensions, keep=passthrough_cols, names=(dimension_col, "label")
    )


def wait_report(
    visits: DataFrame, target_minutes: int = WAIT_TARGET_MINUTES
) -> DataFrame:
    """Summarize wait times against the target and surgery durations, hospital-wide and by department."""
    wait_time = col("wait_minutes")
    surgery_time = col("surgery_minutes")
    unpivoted_df = _unpivot_labels(
        visits, {"hospital": lit("all"), "department": col("department")}, "scope"
    )
    grouped_visits = with_placeholder_row(
        unpivoted_df, scope="hospital", label="all"
    ).groupBy("scope", "label")
    return grouped_visits.agg(
        count("patient_id").alias("visits"),
        avg(wait_time).alias("avg_wait"),
        avg(surgery_time).alias("avg_surgery"),
        safe_divide(avg(wait_time), avg(surgery_time)).alias("wait_surgery_ratio"),
        (total(surgery_time) / 60).alias("surgery_hours"),
        count_if(wait_time <= target_minutes).alias("within_target"),
        count_if(wait_time > target_minutes).alias("over_target"),
        percent(count_if(wait_time <= target_minutes), count(wait_time)).alias(
            "within_target_pct"
        ),
    )


def satisfaction_report(
    visits: DataFrame, age_band_starts: Sequence[int] = AGE_BAND_STARTS
) -> DataFrame:
    """Summarize ratings and their correlation with wait time by department, gender and age band. Ties share a rank."""
    dimensions = {
        "all": lit("all"),
        "department": col("department"),
        "gender": col("gender"),
        "age_band": age_band(col("age"), age_band_starts),
    }
    wait_time = col("wait_minutes")
    rating = col("satisfaction")
    unpivoted_df = _unpivot_labels(visits, dimensions, "dimension")
    summary_df = unpivoted_df.groupBy("dimension", "label").agg(
        count("*").alias("visits"),
        count(rating).alias("rated"),
        avg(rating).alias("avg_satisfaction"),
        avg(wait_time).alias("avg_wait"),
        correlation(wait_time, rating).alias("wait_correlation"),
    )
    rank = F.rank().over(
        Window.partitionBy("dimension").orderBy(desc_nulls_last("avg_satisfaction"))
    )
    return summary_df.withColumn("rank_no", when(col("rated") > 0, rank))
