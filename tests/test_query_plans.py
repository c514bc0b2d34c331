"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from tests.helpers import physical_plan, rows_scanned
from tillsight.plans.catalogue import discover_queries
from tillsight.retail import churn, customers
from tillsight.sources.inputs import TRANSACTIONS, read_table, read_transactions

pytestmark = pytest.mark.usefixtures("many_partitions")


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture
def lines(spark, small_data):
    return read_transactions(spark, small_data)


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: physical_plan(discover_queries()[name](spark, small_data))


def test_unused_rollup_columns_and_joins_are_pruned(lines):
    plan = physical_plan(churn.labels(lines))
    assert "Join" not in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "invoice_date:timestamp_ntz,customer_id:bigint",
        "invoice_date:timestamp_ntz",
    }


def test_rollup_aggregates_are_joined_without_extra_shuffles(plan_of):
    plan = plan_of("customer_profiles")
    assert (
        count_operators(plan, "SortMergeJoin"),
        count_operators(plan, "Exchange"),
    ) == (2, 6)


@pytest.mark.parametrize(
    ("view", "key", "value"), [(customers.profiles, "customer_id", 7)]
)
def test_drill_down_filter_is_pushed_down_to_every_scan(lines, view, key, value):
    plan = physical_plan(view(lines).filter(col(key) == value))
    assert plan.count(f"EqualTo({key},{value})") == count_operators(
        plan, "Scan parquet"
    )


@pytest.mark.parametrize(
    "name", ["rfm_segments", "predictive_clv", "approx_rfm_scores"]
)
def test_customers_are_scored_without_a_shuffle(plan_of, name):
    assert count_operators(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize("name", ["customer_top_products", "product_basket_partners"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "column"),
    [("house_cross_filter", "sale_date"), ("garden_country_ranking", "date_time")],
)
def test_dashboard_date_filter_is_pushed_down_to_scan(plan_of, name, column):
    assert f"GreaterThanOrEqual({column}," in plan_of(name)


def test_shop_price_column_is_parsed_once(plan_of):
    assert plan_of("shop_sales_report").count("RLIKE(trim(price_each") == 1


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("churn_features", TRANSACTIONS, 3),
        ("segment_migration_history", TRANSACTIONS, 1),
    ],
)
def test_query_table_scan_count(spark, small_data, tmp_path, name, table, scans):
    scanned = rows_scanned(
        spark,
        lambda: discover_queries()[name](spark, small_data).collect(),
        table,
        tmp_path / "log",
    )
    assert scanned == scans * read_table(spark, small_data, table).count()
