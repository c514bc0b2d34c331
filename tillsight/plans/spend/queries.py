"""Regression of yearly spend on usage, with model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import spend as jobs
from tillsight.models import diagnostics, member_spend, regression
from tillsight.models.splits import SPLIT
from tillsight.sources.inputs import read_table, get_table_path
from tillsight.sources.scratch import new_scratch_dir

TABLE = "member_spend"
PAIR_BINS = 20


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted yearly spend for each member, using a model fitted on the training set."""
    outputs = jobs.fit_spend_model(
        spark, get_table_path(data_dir, TABLE), new_scratch_dir(spark, "spend")
    )
    return outputs.read(jobs.PREDICTIONS)


def spend_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error metrics; a gap between them indicates overfitting."""
    _, predictions = member_spend.fit_with_holdout(read_table(spark, data_dir, TABLE))
    return regression.compute_error_metrics(predictions, by=[SPLIT])


def spend_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model coefficients: the change in yearly spend per minute of each usage type or membership year."""
    model, _ = member_spend.fit_with_holdout(read_table(spark, data_dir, TABLE))
    return model.coefficient_table(spark)


def spend_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line of yearly spend against length of membership, with a 95% confidence band."""
    return regression.fit_trend_line(
        read_table(spark, data_dir, TABLE),
        "length_of_membership",
        member_spend.SPEND_COLUMN,
    )


def spend_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed residual density for a model fitted on all members."""
    members_path = get_table_path(data_dir, TABLE)
    return jobs.export_residual_distribution(
        spark, members_path, new_scratch_dir(spark, "residuals")
    ).read(jobs.DENSITY)


def spend_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for the residuals of a model fitted on all members."""
    _, residuals = member_spend.fit_on_all(read_table(spark, data_dir, TABLE))
    return diagnostics.normal_probability_plot(residuals, "row_seq")
