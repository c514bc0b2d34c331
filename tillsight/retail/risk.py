"""Customer risk profiles and revenue at risk, derived from any model's churn probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillsight.functions.conditions import first_match
from tillsight.functions.numbers import percent, safe_divide, total
from tillsight.models.evaluation import DECISION_THRESHOLD
from tillsight.operators.ranking import with_top_rank
from tillsight.retail.churn import LABEL_COLUMN, PROBABILITY_COLUMN, PROFILE_FEATURES
from tillsight.retail.lifetime_value import TOP_TIER
from tillsight.sources.scratch import materialize

# Inclusive upper probability bound of each band; the previous band's bound is its exclusive lower bound.
RISK_BANDS = {
    "Low Risk": 0.3,
    "Medium Risk": 0.6,
    "High Risk": 0.8,
    "Critical Risk": 1.0,
}
HIGH_RISK_BANDS = ("High Risk", "Critical Risk")

BUDGET_SHARE = 0.1
RECOVERY_SHARE = 0.5


def risk_band(probability: Column, include_zero: bool = False) -> Column:
    """Map a probability to its risk band. Exactly 0 maps to null, or to the lowest band with `include_zero`."""
    meets_lower_bound = probability >= 0 if include_zero else probability > 0
    return when(
        meets_lower_bound,
        first_match({band: probability <= upper for band, upper in RISK_BANDS.items()}),
    )


def is_high_risk() -> Column:
    """Return a predicate matching `build_risk_profiles` rows in the high or critical risk band."""
    return col("risk_category").isin(*HIGH_RISK_BANDS)


def build_risk_profiles(
    customers: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Return each customer's churn probability, risk band, label and main features.

    `customers` holds the churn features. It must already contain ``churn_probability`` unless `scores` is given,
    in which case the column is joined on ``customer_id``. Use `scores` for predictions from an external model.
    """
    if scores is not None:
        customers = customers.join(
            scores.select("customer_id", PROBABILITY_COLUMN), "customer_id"
        )
    return customers.select(
        "customer_id",
        PROBABILITY_COLUMN,
        risk_band(col(PROBABILITY_COLUMN)).alias("risk_category"),
        col(LABEL_COLUMN).alias("actual_churn"),
        *PROFILE_FEATURES,
    )


def with_customer_value(profiles: DataFrame, clv_report: DataFrame) -> DataFrame:
    """Add segment, value tier and predicted lifetime value. These are null for one-time buyers, who have none."""
    customer_values = clv_report.select(
        "customer_id", "segment", "value_segment", "predicted_clv"
    )
    return profiles.join(customer_values, "customer_id", "left")


def get_high_risk_customers(profiles: DataFrame, marked: int = 20) -> DataFrame:
    """Return customers at high or critical risk, ranking the top `marked` by spend."""
    return with_top_rank(
        materialize(profiles.filter(is_high_risk())), "monetary", "customer_id", marked
    )


def summarise_risk(
    profiles: DataFrame,
    budget_share: float = BUDGET_SHARE,
    recovery_share: float = RECOVERY_SHARE,
) -> DataFrame:
    """Return one row with customer counts per band, revenue at risk, and estimated retention cost and savings."""
    customer_count = count("*")
    churner_count = count_if(col(PROBABILITY_COLUMN) > DECISION_THRESHOLD)
    revenue_at_risk = total("monetary", where=is_high_risk()).cast("double")
    return profiles.agg(
        customer_count.alias("total_customers"),
        churner_count.alias("predicted_churners"),
        safe_divide(churner_count, customer_count).alias("churn_rate"),
        *(
            count_if(col("risk_category") == band).alias(band.lower().replace(" ", "_"))
            for band in RISK_BANDS
        ),
        count_if(is_high_risk()).alias("high_risk_count"),
        percent(count_if(is_high_risk()), customer_count).alias("high_risk_pct"),
        revenue_at_risk.alias("revenue_at_risk"),
        (revenue_at_risk * budget_share).alias("retention_budget"),
        (revenue_at_risk * recovery_share).alias("expected_saving"),
        safe_divide(
            revenue_at_risk * recovery_share, revenue_at_risk * budget_share
        ).alias("return_ratio"),
    )


def by_segment(enriched_profiles: DataFrame) -> DataFrame:
    """Aggregate `with_customer_value` output by marketing segment, with totals for high-risk, top-tier customers."""
    is_high_value_at_risk = is_high_risk() & (col("value_segment") == TOP_TIER)
    return (
        enriched_profiles.dropna(subset="segment")
        .groupBy("segment")
        .agg(
            count("*").alias("num_customers"),
            avg(PROBABILITY_COLUMN).alias("avg_churn_prob"),
            F.sum("monetary").alias("total_revenue"),
            count_if(is_high_value_at_risk).alias("high_value_at_risk"),
            total("monetary", where=is_high_value_at_risk).alias(
                "high_value_revenue_at_risk"
            ),
        )
    )
