"""Churn labels, features, models and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillsight.jobs.customers import export_value_reports
from tillsight.models.splits import SPLIT, get_test_rows
from tillsight.retail import churn
from tillsight.retail.churn import LABEL_COLUMN, PROBABILITY_COLUMN
from tillsight.sources.inputs import (
    RAW_EXPORT,
    TRANSACTIONS,
    read_transactions,
    get_table_path,
)
from tillsight.sources.scratch import materialize, new_scratch_dir

HISTOGRAM_BINS = 30


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, TRANSACTIONS), new_scratch_dir(spark, "churn")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eighteen churn features and the churn label for each customer."""
    return churn.features(read_transactions(spark, data_dir))


def churned_vs_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of six features between churned and active customers."""
    return churn.compare_class_means(
        churn.build_behaviour_features(read_transactions(spark, data_dir))
    )
