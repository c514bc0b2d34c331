"""Combine RFM segments and customer lifetime value (CLV) to identify retention and win-back targets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, min_by

from tillsight.functions.dates import timestamp_literal
from tillsight.functions.numbers import mean, percent, total
from tillsight.operators.frames import combine_summaries, union_by_name
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.ranking import in_top_fraction, rank_in_summary, with_top_rank
from tillsight.retail import churn, lifetime_value, rfm
from tillsight.retail.customers import TOP_CUSTOMER_FRACTION
from tillsight.retail.rollups import purchase_history
from tillsight.session import run_concurrently

BEST_SEGMENT = "Champions"
QUIET_SEGMENTS = ("At Risk", "Cannot Lose Them", "About to Sleep")
RETENTION_SEGMENTS = ("Need Attention", "About to Sleep", "At Risk")
BIG_SPENDER_QUANTILE = 0.75
RETENTION_UPLIFT = 0.15
MARKED_CUSTOMERS = 10


@dataclass(frozen=True)
class Scenario:
    """Analysis settings. `reference_date` is the as-of date for recency, CLV and churn; it does not filter lines."""

    reference_date: date | None = None
    quantiles: int = rfm.QUINTILES
    months: int = lifetime_value.HORIZON_MONTHS
    discount_rate: float = lifetime_value.MONTHLY_DISCOUNT_RATE
    threshold_days: int = churn.CHURN_THRESHOLD_DAYS

    def projected(self, customers: DataFrame) -> DataFrame:
        """Return the repeat buyers in a purchase history, with predicted CLV over this scenario's horizon."""
        buyers = lifetime_value.repeat_buyers(customers, self.reference_date)
        return lifetime_value.with_projection(buyers, self.months, self.discount_rate)


DEFAULT_SCENARIO = Scenario()


@dataclass(frozen=True)
class CustomerValue:
    """RFM segments for all `customers`, and predicted CLV for the repeat `buyers` among them."""

    customers: DataFrame
    buyers: DataFrame
    scenario: Scenario = DEFAULT_SCENARIO

    @classmethod
    def of(
        cls, lines: DataFrame, scenario: Scenario = DEFAULT_SCENARIO
    ) -> CustomerValue:
        """Build the analysis in a single scan of `lines`. CLV is added to the segmented rows to avoid a join."""
        history = purchase_history(lines)
        customers, tier = run_concurrently(
            lines.sparkSession,
            lambda: rfm.segment_customers(
                history, scenario.reference_date, scenario.quantiles
            ),
            lambda: lifetime_value.value_tier(scenario.projected(history)),
        )
        return cls(
            customers,
            scenario.projected(customers).withColumn("value_segment", tier),
            scenario,
        )

    @property
    def is_high_value(self) -> Column:
        """True for buyers in the best RFM segment or the top CLV tier."""
        return (col("segment") == BEST_SEGMENT) | (
            col("value_segment") == lifetime_value.TOP_TIER
        )

    @cached_property
    def is_at_risk(self) -> Column:
        """True for buyers in an inactive segment whose spend exceeds the 75th percentile of repeat buyers."""
        quartile = exact_quantiles(self.buyers, col("monetary"), [BIG_SPENDER_QUANTILE])
        if not quartile:
            return lit(False)
        return col("segment").isin(*QUIET_SEGMENTS) & (
            col("monetary") > quartile[0].lower
        )

    def everyone(self) -> DataFrame:
        """Return all customers with a churn label. CLV columns are null for one-time customers."""
        as_of = coalesce(
            timestamp_literal(self.scenario.reference_date), "observed_until"
        )
        has_churned = churn.has_churned(
            col("last_purchase"), as_of, self.scenario.threshold_days
        )
        return union_by_name(
            [self.buyers, self.customers.filter(col("orders") <= 1)]
        ).withColumn(churn.LABEL_COLUMN, has_churned)

    def combined_report(self) -> DataFrame:
        """Return the RFM measures, scores, segment, predicted CLV and tier for each repeat buyer."""
        return self.buyers.select(
            "customer_id",
            *rfm.MEASURES,
            *rfm.SCORES,
            "rfm_score",
            "total_score",
            "segment",
            "predicted_clv",
            "value_segment",
        )

    def by_segment(self) -> DataFrame:
        """Aggregate repeat buyers' historical revenue and predicted CLV by segment."""
        segments = self.buyers.groupBy("segment").agg(
            count("*").alias("num_customers"),
            F.sum("monetary").alias("historic_revenue"),
            F.sum("predicted_clv").alias("total_predicted_clv"),
            avg("predicted_clv").alias("avg_predicted_clv"),
        )
        return segments.withColumn(
            "rank_no", rank_in_summary(desc("total_predicted_clv"), "segment")
        )

    def high_value_list(self) -> DataFrame:
        """Return high-value buyers, ranking the top ten by predicted CLV."""
        high_value_buyers = self.buyers.filter(self.is_high_value).select(
            "customer_id", "segment", "value_segment", *rfm.MEASURES, "predicted_clv"
        )
        return with_top_rank(
            high_value_buyers, "predicted_clv", "customer_id", MARKED_CUSTOMERS
        )

    def win_back_list(self) -> DataFrame:
        """Return inactive high spenders, ranking the top ten by spend."""
        at_risk_buyers = self.buyers.filter(self.is_at_risk).select(
            "customer_id",
            "segment",
            "value_segment",
            "rfm_score",
            *rfm.MEASURES,
            "predicted_clv",
        )
        return with_top_rank(
            at_risk_buyers, "monetary", "customer_id", MARKED_CUSTOMERS
        )

    def list_totals(self, condition: Column) -> DataFrame:
        """Summarise matching buyers in one row: count, revenue, predicted CLV, and shares of buyers and revenue."""
        return self.buyers.agg(
            count_if(condition).alias("customers"),
            percent(count_if(condition), count("*")).alias("customer_pct"),
            total("monetary", where=condition).alias("revenue"),
            percent(total("monetary", where=condition), F.sum("monetary")).alias(
                "revenue_pct"
            ),
            total("predicted_clv", where=condition).alias("predicted_clv"),
        )

    def key_findings(self) -> DataFrame:
        """Return the executive summary as a single row."""
        segment = col("segment")
        row_count = count("*")
        segment_metrics = rfm.segment_summary(self.customers).agg(
            row_count.cast("int").alias("segment_count"),
            percent(
                total("num_customers", where=segment == BEST_SEGMENT),
                F.sum("num_customers"),
            ).alias("champions_pct"),
            min_by("segment", "rank_no").alias("top_segment"),
            min_by("revenue_pct", "rank_no").alias("top_segment_revenue_pct"),
        )
        customer_metrics = self.customers.agg(
            mean("monetary").alias("avg_historic_clv"),
            count_if(segment.isin(*RETENTION_SEGMENTS)).alias("retention_customers"),
        )
        is_top_spender = in_top_fraction(
            self.buyers, "monetary", "customer_id", TOP_CUSTOMER_FRACTION
        )
        in_top_tier = col("value_segment") == lifetime_value.TOP_TIER
        buyer_metrics = self.buyers.agg(
            avg("predicted_clv").alias("avg_predicted_clv"),
            total("predicted_clv").alias("total_predicted_clv"),
            percent(count_if(in_top_tier), row_count).alias("high_value_pct"),
            percent(total("monetary", where=is_top_spender), F.sum("monetary")).alias(
                "top_fifth_revenue_pct"
            ),
            count_if(self.is_at_risk).alias("at_risk_customers"),
            (total("predicted_clv") * RETENTION_UPLIFT).alias("retention_uplift"),
        )
        return combine_summaries(segment_metrics, customer_metrics, buyer_metrics)
