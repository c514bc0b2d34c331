"""Linear regression of members' yearly spend on their usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.models.regression import LinearModel, filter_finite_rows
from tillsight.models.splits import SPLIT, get_training_rows, with_random_split

USAGE_MEASURES = (
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
)
SPEND_COLUMN = "yearly_amount_spent"
MEASURES = (*USAGE_MEASURES, SPEND_COLUMN)

# Residuals below this fraction of the spend's standard deviation are rounding errors from a perfect fit.
PERFECT_FIT_RATIO = 1e-9


def fit_with_holdout(members: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Fit on the training split and return the model with its predictions for all members with finite measures."""
    split_df = with_random_split(filter_finite_rows(members, MEASURES), "row_seq")
    model = LinearModel.fit(get_training_rows(split_df), USAGE_MEASURES, SPEND_COLUMN)
    return model, model.with_predictions(split_df).select(
        "row_seq", SPLIT, "actual", "predicted", "residual"
    )


def fit_on_all(members: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Fit on all members with finite measures and return the model with its in-sample predictions."""
    valid_df = filter_finite_rows(members, MEASURES)
    model = LinearModel.fit(valid_df, USAGE_MEASURES, SPEND_COLUMN)
    return model, model.with_predictions(valid_df)


def noise_floor(model: LinearModel) -> float:
    """Return the largest residual standard deviation at which the fit is considered perfect."""
    return PERFECT_FIT_RATIO * model.target_deviation
