"""Jobs that fit and evaluate the regression model of members' yearly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.models import diagnostics, member_spend
from tillsight.models.regression import LinearModel, compute_error_metrics
from tillsight.models.splits import get_test_rows
from tillsight.operators.histograms import histograms
from tillsight.operators.profiling import describe_numeric_columns
from tillsight.sources.inputs import read_member_spend
from tillsight.sources.versions import Version, create_draft, publish_reports

PREDICTIONS = "predictions"
DENSITY = "density"
PROBABILITY_PLOT = "probability_plot"
RESIDUAL_BINS = 20


def fit_spend_model(
    spark: SparkSession, members: str, output: str, infer_types: bool = False
) -> Version:
    """Regress yearly spend on usage and publish predictions, summary statistics, coefficients and test errors."""
    members_df = read_member_spend(spark, members, infer_types)
    model, predictions_df = member_spend.fit_with_holdout(members_df)
    draft = create_draft(spark, output)
    draft.write_table(PREDICTIONS, predictions_df)
    draft.write_reports(
        {
            "statistics": describe_numeric_columns(members_df, member_spend.MEASURES),
            "coefficients": model.coefficient_table(spark),
            "test_errors": compute_error_metrics(get_test_rows(predictions_df)),
        }
    )
    return draft.publish()


def _compute_residuals(
    spark: SparkSession, members: str, held_out: bool
) -> tuple[LinearModel, DataFrame]:
    members_df = read_member_spend(spark, members)
    if not held_out:
        return member_spend.fit_on_all(members_df)
    model, predictions_df = member_spend.fit_with_holdout(members_df)
    return model, get_test_rows(predictions_df)


def export_residual_distribution(
    spark: SparkSession, members: str, output: str, held_out: bool = False
) -> Version:
    """Publish the density and a histogram of the spend model's residuals, for all members or the holdout set."""
    model, residuals_df = _compute_residuals(spark, members, held_out)
    reports = {
        DENSITY: diagnostics.residual_density(
            residuals_df, noise_floor=member_spend.noise_floor(model)
        ),
        "histogram": histograms(
            residuals_df, {"residual": col("residual")}, RESIDUAL_BINS
        ),
    }
    return publish_reports(spark, output, reports)


def export_probability_plot(
    spark: SparkSession, members: str, output: str, held_out: bool = False
) -> Version:
    """Publish normal Q-Q plot data for the spend model's residuals, for all members or the holdout set."""
    _, residuals_df = _compute_residuals(spark, members, held_out)
    return publish_reports(
        spark,
        output,
        {
            PROBABILITY_PLOT: diagnostics.normal_probability_plot(
                residuals_df, "row_seq"
            )
        },
    )
