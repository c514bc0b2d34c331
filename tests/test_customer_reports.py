"""Tests for scenario reports, segment history, customer and product cards, and the cohort matrix."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    save_dataframe,
    make_stored_lines,
)
from tillsight import cli
from tillsight.jobs import customers as jobs
from tillsight.plans.customers import queries
from tillsight.plans.sales.queries import cohort_calendar_matrix
from tillsight.plans.statements import build_sql
from tillsight.retail import periods
from tillsight.sources.inputs import read_transactions
from tillsight.sources.versions import require_current_version

LINES = [
    {
        "customer_id": 1,
        "invoice_no": "1",
        "unit_price": 10,
        "invoice_date": "2011-01-31 23:59",
    },
    {
        "customer_id": 1,
        "invoice_no": "1",
        "unit_price": 10,
        "invoice_date": "2011-02-01 00:00",
    },
    {
        "customer_id": 2,
        "invoice_no": "2",
        "description": None,
        "invoice_date": "2011-02-10 00:00",
    },
    {
        "customer_id": 1,
        "invoice_no": "3",
        "unit_price": 40,
        "invoice_date": "2011-04-11 23:59",
        "country": "Borea",
    },
]


@pytest.fixture
def lines(spark, tmp_path) -> str:
    return save_dataframe(
        make_stored_lines(spark, LINES), tmp_path / "retail_transactions.parquet"
    )


def test_custom_scenario_matches_hand_computed_values(spark, lines, tmp_path):
    scenario_df = (
        queries.customer_scenario_reports(spark, str(tmp_path))
        .filter("scenario = 'custom'")
        .drop("scenario")
    )
    expected_clv = 1 / 100 * 180 * 30 * sum(1.02**-month for month in range(1, 7)) / 6
    expected = [
        (1, 30, 4, 4, 4, "Champions", expected_clv, "High Value", 0),
        (2, 90, 1, 1, 1, "Hibernating", None, None, 0),
    ]
    assert_same_rows(scenario_df.collect(), expected)


def test_monthly_snapshots_match_point_in_time_segmentation(spark, any_data):
    conn, expected, previous_segments = connect_duckdb(any_data), [], {}
    conn.sql(
        "CREATE TABLE whole AS SELECT *, strftime(invoice_date, '%Y-%m') AS label FROM retail_transactions"
    )
    for (month,) in conn.sql("SELECT DISTINCT label FROM whole ORDER BY 1").fetchall():
        conn.sql(
            f"CREATE OR REPLACE VIEW retail_transactions AS FROM whole WHERE label <= '{month}'"
        )
        rows = conn.sql(f"""
            SELECT customer_id, recency, frequency, monetary, rfm_score, segment
            FROM ({build_sql("rfm_scores")}) JOIN ({build_sql("rfm_segments")}) USING (customer_id)
        """).fetchall()
        expected += [(month, *row, previous_segments.get(row[0])) for row in rows]
        previous_segments = {row[0]: row[-1] for row in rows}
    assert_same_rows(
        queries.segment_migration_history(spark, any_data).collect(), expected
    )


def test_invoice_spanning_months_counts_once_and_migrations_are_reported(
    spark, lines, tmp_path
):
    version = jobs.rebuild_segment_history(spark, lines, str(tmp_path / "history"))
    frequencies = collect_by_key(
        version.read(jobs.SEGMENT_HISTORY).filter("customer_id = 1"),
        "snapshot_month",
        "frequency",
    )
    assert frequencies == {"2011-01": 1, "2011-02": 1, "2011-04": 2}
    new_customers = version.read(jobs.SEGMENT_MOVES).filter("previous_segment IS NULL")
    assert collect_by_key(new_customers, "snapshot_month", "customers") == {
        "2011-01": 1,
        "2011-02": 1,
    }


def test_card_lookup_by_key(spark, lines, tmp_path, capsys):
    cards_dir = str(tmp_path / "cards")
    cli.main(["publish-cards", lines, cards_dir])
    assert jobs.customer_card(spark, cards_dir, 1).first().top_products == [
        (1, "A", "MUG", 3)
    ]
    assert jobs.customer_card(spark, cards_dir, 2).first().top_products == []
    assert (
        jobs.customer_card(spark, cards_dir, 3).isEmpty()
        and jobs.product_card(spark, cards_dir, "a").isEmpty()
    )
    cli.main(["product-card", cards_dir, "A"])
    assert "{1, Borea, 40" in capsys.readouterr().out


def test_pivoted_cohort_matrix_matches_cohort_counts(spark, small_data):
    pivoted_df = cohort_calendar_matrix(spark, small_data)
    unpivoted_df = pivoted_df.unpivot(
        "cohort_month", pivoted_df.columns[1:], "age", "customers"
    ).dropna()
    expected = periods.cohort_counts(
        read_transactions(spark, small_data), calendar_months=True
    )
    assert len(pivoted_df.columns) > 20
    assert_same_rows(
        unpivoted_df.withColumn("age", col("age").cast("int")).collect(),
        expected.collect(),
    )
