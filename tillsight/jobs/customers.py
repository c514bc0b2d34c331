"""Jobs that build business and customer reports from stored invoice lines."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.models.lifetimes import LifetimeModel, summarise_purchases
from tillsight.models.likelihood import ConvergenceError
from tillsight.operators.profiling import first_rows, missing_values
from tillsight.retail import cards, customers, overview, rfm
from tillsight.retail.churn import CHURN_THRESHOLD_DAYS, LABEL_COLUMN
from tillsight.retail.customer_value import CustomerValue, Scenario
from tillsight.retail.lifetime_value import HORIZON_MONTHS, MONTHLY_DISCOUNT_RATE
from tillsight.retail.segment_history import segment_history, segment_moves
from tillsight.sources.inputs import read_stored_lines
from tillsight.sources.versions import (
    Version,
    require_current_version,
    create_draft,
    publish_reports,
)

KEY_FINDINGS = "key_findings"
CUSTOMER_SUMMARY = "customer_summary"
CUSTOMER_VALUE = "customer_value"
SEGMENT_SUMMARY = "segment_summary"
HIGH_VALUE = "high_value_customers"
WIN_BACK = "at_risk_high_value"
FORECAST = "forecast"
CUSTOMER_REPORT = "customer_report"
SEGMENT_HISTORY = "segment_history"
SEGMENT_MOVES = "segment_moves"
CUSTOMER_CARDS = "customer_cards"
PRODUCT_CARDS = "product_cards"


def explore_lines(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish the key findings and a profile of the table: its columns, missing values and first rows."""
    lines_df = read_stored_lines(spark, lines)
    reports = {
        "columns": missing_values(lines_df),
        "first_rows": first_rows(lines_df, "transaction_id"),
        KEY_FINDINGS: overview.key_findings(lines_df),
    }
    return publish_reports(spark, output, reports)


def export_customer_summary(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish each customer's summary metrics and simple segment."""
    summary_df = customers.with_simple_segment(
        customers.summary(read_stored_lines(spark, lines))
    )
    return publish_reports(spark, output, {CUSTOMER_SUMMARY: summary_df})


def _high_value_reports(value: CustomerValue) -> dict[str, DataFrame]:
    return {
        HIGH_VALUE: value.high_value_list(),
        f"{HIGH_VALUE}_totals": value.list_totals(value.is_high_value),
    }


def _win_back_reports(value: CustomerValue) -> dict[str, DataFrame]:
    return {
        WIN_BACK: value.win_back_list(),
        f"{WIN_BACK}_totals": value.list_totals(value.is_at_risk),
    }


def export_high_value_list(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish the list of high-value customers and its totals."""
    return publish_reports(
        spark,
        output,
        _high_value_reports(CustomerValue.of(read_stored_lines(spark, lines))),
    )


def export_win_back_list(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish the win-back list of inactive high-spending customers and its totals."""
    return publish_reports(
        spark,
        output,
        _win_back_reports(CustomerValue.of(read_stored_lines(spark, lines))),
    )


def export_value_reports(
    spark: SparkSession,
    lines: str,
    output: str,
    reference_date: datetime | None = None,
    quantiles: int = rfm.QUINTILES,
    months: int = HORIZON_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
) -> Version:
    """Publish segment and lifetime value reports with both campaign lists, omitting the win-back list if empty."""
    scenario = Scenario(reference_date, quantiles, months, discount_rate)
    value = CustomerValue.of(read_stored_lines(spark, lines), scenario)
    reports = {
        CUSTOMER_VALUE: value.combined_report(),
        SEGMENT_SUMMARY: rfm.segment_summary(value.customers),
        HIGH_VALUE: value.high_value_list(),
    }
    if not value.buyers.filter(value.is_at_risk).isEmpty():
        reports[WIN_BACK] = value.win_back_list()
    return publish_reports(spark, output, reports)


def export_customer_report(
    spark: SparkSession,
    lines: str,
    output: str,
    reference_date: datetime | None = None,
    quantiles: int = rfm.QUINTILES,
    months: int = HORIZON_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    threshold_days: int = CHURN_THRESHOLD_DAYS,
) -> Version:
    """Publish each customer's RFM scores, segment, lifetime value and churn status for one scenario."""
    scenario = Scenario(
        reference_date, quantiles, months, discount_rate, threshold_days
    )
    report_df = (
        CustomerValue.of(read_stored_lines(spark, lines), scenario)
        .everyone()
        .select(
            "customer_id",
            *rfm.MEASURES,
            *rfm.SCORES,
            "segment",
            "predicted_clv",
            "value_segment",
            LABEL_COLUMN,
        )
    )
    return publish_reports(spark, output, {CUSTOMER_REPORT: report_df})


def rebuild_segment_history(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish month-end snapshots of each customer's segment and a report of segment transition counts."""
    draft = create_draft(spark, output)
    draft.write_table(SEGMENT_HISTORY, segment_history(read_stored_lines(spark, lines)))
    draft.write_report(
        SEGMENT_MOVES, segment_moves(draft.preview().read(SEGMENT_HISTORY))
    )
    return draft.publish()


def publish_cards(spark: SparkSession, lines: str, output: str) -> Version:
    """Publish the customer and product card tables, sorted by key for fast point lookups."""
    lines_df = read_stored_lines(spark, lines)
    draft = create_draft(spark, output)
    customer_df = cards.customer_cards(lines_df).orderBy("customer_id")
    draft.write_tables(
        {
            CUSTOMER_CARDS: customer_df,
            PRODUCT_CARDS: cards.product_cards(lines_df).orderBy("stock_code"),
        }
    )
    return draft.publish()


def customer_card(spark: SparkSession, published: str, customer_id: int) -> DataFrame:
    """Look up a customer's card, with their top five products, in the `publish_cards` output; empty if not found."""
    return (
        require_current_version(spark, published)
        .read(CUSTOMER_CARDS)
        .filter(col("customer_id") == customer_id)
    )


def product_card(spark: SparkSession, published: str, stock_code: str) -> DataFrame:
    """Look up a product's card, with its top five countries, in the `publish_cards` output; empty if not found."""
    return (
        require_current_version(spark, published)
        .read(PRODUCT_CARDS)
        .filter(col("stock_code") == stock_code)
    )


def forecast_lifetime_value(
    spark: SparkSession,
    lines: str,
    output: str,
    months: int = HORIZON_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
) -> Version:
    """Fit the probabilistic lifetime value model and publish a forecast for each customer.

    The version metadata records the fitted parameters and lists those that are not identifiable from the data.
    Raises `ConvergenceError` if the fit does not converge.
    """
    purchase_summary_df = summarise_purchases(read_stored_lines(spark, lines))
    model = LifetimeModel.fit(purchase_summary_df)
    if not model.settled:
        raise ConvergenceError(
            f"Nothing was published in {output}, because the fit did not settle: {model}"
        )
    draft = create_draft(spark, output)
    draft.write_table(
        FORECAST, model.forecast(purchase_summary_df, months, discount_rate)
    )
    return draft.publish(parameters=asdict(model))
