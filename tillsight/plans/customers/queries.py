"""Customer-level metrics, marketing segments and customer lifetime value (CLV)."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.jobs import customers as jobs
from tillsight.models import lifetimes
from tillsight.operators.frames import (
    cast_decimals_to_double,
    prepend_labels,
    union_by_name,
)
from tillsight.operators.profiling import value_counts
from tillsight.operators.ranking import with_top_rank
from tillsight.retail import customers, lifetime_value, rfm
from tillsight.retail.cards import flatten_cards
from tillsight.retail.customer_value import MARKED_CUSTOMERS, CustomerValue, Scenario
from tillsight.retail.rollups import purchase_history
from tillsight.session import run_concurrently
from tillsight.sources.inputs import TRANSACTIONS, read_transactions, get_table_path
from tillsight.sources.scratch import new_scratch_dir


def _load_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_history(read_transactions(spark, data_dir))


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, TRANSACTIONS), new_scratch_dir(spark, "reports")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction lines into the warehouse's customer dimension."""
    return cast_decimals_to_double(
        customers.dimension(read_transactions(spark, data_dir))
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's drill-down profile: orders, items, revenue, lifespan and purchase frequency."""
    return cast_decimals_to_double(
        customers.profiles(read_transactions(spark, data_dir))
    )


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five most purchased products."""
    return customers.top_products_per_customer(read_transactions(spark, data_dir))


def customer_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's metrics and simple segment, and read the report back."""
    reports = jobs.export_customer_summary(spark, *_job_paths(spark, data_dir))
    return cast_decimals_to_double(reports.read(jobs.CUSTOMER_SUMMARY))


def buyer_mix_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of one-time, repeat and loyal buyers, and the revenue of the top 20% of customers."""
    return cast_decimals_to_double(
        customers.buyer_mix(_load_purchase_history(spark, data_dir))
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5 using exact quintiles."""
    scored_df = rfm.with_scores(
        rfm.with_metrics(_load_purchase_history(spark, data_dir))
    )
    return cast_decimals_to_double(
        scored_df.select(
            "customer_id", *rfm.MEASURES, *rfm.SCORES, "rfm_score", "total_score"
        )
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintiles, which avoids shuffling a very large customer table."""
    scored_df = rfm.with_scores(
        rfm.with_metrics(_load_purchase_history(spark, data_dir)), exact=False
    )
    return cast_decimals_to_double(
        scored_df.select("customer_id", *rfm.MEASURES, *rfm.SCORES)
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and marketing segment."""
    return rfm.segment_customers(_load_purchase_history(spark, data_dir)).select(
        "customer_id", *rfm.SCORES, "segment"
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by customer segment."""
    return cast_decimals_to_double(
        rfm.segment_summary(
            rfm.segment_customers(_load_purchase_history(spark, data_dir))
        )
    )


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean spend for each pair of recency and frequency scores."""
    return rfm.score_grid(
        rfm.segment_customers(_load_purchase_history(spark, data_dir))
    )


def rfm_heat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both `rfm_grid` measures to wide format, with one column per frequency score."""
    grid_df = rfm_grid(spark, data_dir)
    return union_by_name(
        prepend_labels(rfm.pivot_score_grid(grid_df, measure), measure=measure)
        for measure in ("avg_monetary", "num_customers")
    )


def rfm_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per value of each score, and per segment."""
    return value_counts(
        rfm.segment_customers(_load_purchase_history(spark, data_dir)),
        [*rfm.SCORES, "total_score", "segment"],
    )


def historic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value to date, with a rank for the top ten."""
    clv_df = lifetime_value.historic_value(_load_purchase_history(spark, data_dir))
    return cast_decimals_to_double(
        with_top_rank(clv_df, "historic_clv", "customer_id", MARKED_CUSTOMERS)
    )


def predictive_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's predicted, discounted twelve-month CLV and value tier."""
    return lifetime_value.build_value_tiers(
        _load_purchase_history(spark, data_dir)
    ).select(
        "customer_id",
        col("repeat_orders").alias("frequency"),
        "monetary_value",
        col("lifespan_days").alias("recency_days"),
        "t_days",
        "purchase_rate",
        "predicted_purchases",
        "predicted_revenue",
        "predicted_clv",
        "value_segment",
    )


def value_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and predicted value of each CLV tier."""
    return lifetime_value.tier_summary(
        lifetime_value.build_value_tiers(_load_purchase_history(spark, data_dir))
    )


def rfm_clv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the value reports and read back each repeat buyer's scores, segment and predicted CLV."""
    return cast_decimals_to_double(
        jobs.export_value_reports(spark, *_job_paths(spark, data_dir)).read(
            jobs.CUSTOMER_VALUE
        )
    )


def segment_clv_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical revenue with predicted CLV for each marketing segment."""
    return cast_decimals_to_double(
        CustomerValue.of(read_transactions(spark, data_dir)).by_segment()
    )


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat buyers in the best segment or the top value tier."""
    return cast_decimals_to_double(
        jobs.export_high_value_list(spark, *_job_paths(spark, data_dir)).read(
            jobs.HIGH_VALUE
        )
    )


def at_risk_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactive high-spending customers, for win-back campaigns."""
    return cast_decimals_to_double(
        jobs.export_win_back_list(spark, *_job_paths(spark, data_dir)).read(
            jobs.WIN_BACK
        )
    )


def clv_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row executive summary of segments and lifetime value."""
    return CustomerValue.of(read_transactions(spark, data_dir)).key_findings()


def clv_probabilistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's twelve-month CLV from fitted purchase rate, dropout and spend distributions."""
    return jobs.forecast_lifetime_value(spark, *_job_paths(spark, data_dir)).read(
        jobs.FORECAST
    )


def clv_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the probabilistic model's purchase and revenue forecasts, holding out the last six months."""
    return lifetimes.backtest(read_transactions(spark, data_dir))


def customer_scenario_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer reports for the standard scenario and a custom one as of 30 days after the latest invoice."""
    latest_date = (
        read_transactions(spark, data_dir).agg(F.max("invoice_date")).first()[0]
    )
    custom_scenario = Scenario(
        latest_date and latest_date + timedelta(days=30),
        4,
        months=6,
        discount_rate=0.02,
        threshold_days=180,
    )

    def build_report(name: str, scenario: Scenario) -> DataFrame:
        reports = jobs.export_customer_report(
            spark, *_job_paths(spark, data_dir), **asdict(scenario)
        )
        return prepend_labels(
            reports.read(jobs.CUSTOMER_REPORT).drop("frequency", "monetary"),
            scenario=name,
        )

    return union_by_name(
        run_concurrently(
            spark,
            lambda: build_report("standard", Scenario()),
            lambda: build_report("custom", custom_scenario),
        )
    )


def segment_migration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment at every month end, along with the previous month's segment."""
    return cast_decimals_to_double(
        jobs.rebuild_segment_history(spark, *_job_paths(spark, data_dir)).read(
            jobs.SEGMENT_HISTORY
        )
    )


def drilldown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer and product cards, and return them flattened to one row per top-five entry."""
    published = jobs.publish_cards(spark, *_job_paths(spark, data_dir))
    return cast_decimals_to_double(
        flatten_cards(
            published.read(jobs.CUSTOMER_CARDS), published.read(jobs.PRODUCT_CARDS)
        )
    )
