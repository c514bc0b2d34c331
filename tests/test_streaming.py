"""Tests for streaming job behaviour across restarts, failures and late-arriving files."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    collect_by_key,
    make_raw_lines,
    rows_scanned,
    make_stored_lines,
)
from tillsight.operators.frames import union_by_name
from tillsight.schemas import SHOP_HEADERS
from tillsight.sources.inputs import TRANSACTIONS, read_table, get_table_path
from tillsight.streaming import backfill
from tillsight.streaming.backfill import (
    create_source_from_shop_rows,
    create_source_from_table,
)
from tillsight.streaming.files import Landing, await_all
from tillsight.streaming.retail import LineIntake, LiveCustomers, LiveDailyMetrics
from tillsight.streaming.shop import LiveShopSales
from tillsight.streaming.upserts import UpsertTable


@pytest.fixture
def landing(tmp_path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


def process_new_file(job, source: Landing, df) -> None:
    """Write one file to the landing directory and run the job from its checkpoint until it catches up."""
    df.coalesce(1).write.mode("append").parquet(source.folder)
    await_all(job.start(source))


def test_ingestion_cleans_valid_lines_and_quarantines_invalid_lines_exactly_once(
    spark, landing, tmp_path
):
    job = LineIntake(spark, str(tmp_path / "job"))
    process_new_file(
        job,
        landing,
        make_raw_lines(spark, [{"description": " MUG\t"}, {"invoice_no": "C1"}]),
    )
    process_new_file(
        job, landing, make_raw_lines(spark, [{"row_seq": 3, "invoice_date": None}])
    )
    await_all(job.start(landing))
    assert job.accepted().select("description", "year_month").collect() == [
        ("MUG", "2011-06")
    ]
    assert collect_by_key(job.quarantined(), "row_seq", "reason") == {
        2: "cancelled",
        3: "missing_required",
    }


def test_customers_are_up_to_date_after_each_batch_and_across_snapshots(
    spark, landing, tmp_path
):
    job = LiveCustomers(spark, str(tmp_path / "job"))
    job.table = replace(job.table, snapshot_every=2)

    def collect_state() -> list:
        return sorted(
            job.read()
            .select("customer_id", "country", "total_transactions", "is_churned")
            .collect()
        )

    process_new_file(job, landing, make_stored_lines(spark, [{"transaction_id": 5}]))
    assert collect_state() == [(1, "Avalon", 1, 0)]
    process_new_file(
        job,
        landing,
        make_stored_lines(
            spark, [{"customer_id": 2, "invoice_date": "2012-01-01 00:00"}]
        ),
    )
    assert collect_state() == [(1, "Avalon", 1, 1), (2, "Avalon", 1, 0)]
    late_rows = [
        {"transaction_id": 2, "country": "Earlier"},
        {"transaction_id": 7, "invoice_no": "2"},
    ]
    process_new_file(job, landing, make_stored_lines(spark, late_rows))
    assert collect_state() == [(1, "Earlier", 2, 1), (2, "Avalon", 1, 0)]
    assert collect_by_key(job.read(), "customer_id", "total_revenue") == {1: 3, 2: 1}


def test_batch_retry_after_write_is_idempotent(spark, landing, tmp_path, monkeypatch):
    job = LiveDailyMetrics(spark, str(tmp_path / "job"))
    original_upsert = UpsertTable.upsert
    process_new_file(job, landing, make_stored_lines(spark, [{}]))

    def upsert_and_fail(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patches, pytest.raises(StreamingQueryException):
        patches.setattr(UpsertTable, "upsert", upsert_and_fail)
        process_new_file(
            job, landing, make_stored_lines(spark, [{}, {"invoice_no": "2"}])
        )
    await_all(job.start(landing))
    assert job.read().collect() == [(date(2011, 6, 1), "Avalon", 3, 3, 2, 1)]


def test_shop_files_are_processed_once_and_late_file_updates_its_month(
    spark, landing, tmp_path
):
    job = LiveShopSales(spark, str(tmp_path / "job"))
    # Synthetic orders.
    order_line = '1,Hose,2,0.1,01/05/21 10:00,"1 Elm St, Port Ash, OZ 1"'
    files = {
        "02.csv": [order_line, "2,Hose,1,5,02/05/21 10:00,nowhere"],
        "01.csv": [order_line, ",,,,,"],
    }
    for age_in_years, (name, lines) in enumerate(files.items()):
        path = tmp_path / "landing" / name
        path.write_text("\n".join([",".join(SHOP_HEADERS), *lines]))
        os.utime(path, (0, path.stat().st_mtime - age_in_years * 365 * 86400))
        await_all(job.start(landing))

    assert sorted(
        job.read()
        .selectExpr("year_month", "city", "line_count", "double(sales)")
        .collect()
    ) == [
        ("2021-01", "Port Ash (OZ)", 2, 0.4),
        ("2021-02", "Unknown", 1, 5.0),
    ]
    (dropped_row,) = job.dropped().collect()
    assert dropped_row.reason == "incomplete" and dropped_row.source_file.endswith(
        "01.csv"
    )


def test_backfill_runs_in_multiple_batches_and_preserves_session_config(
    spark, small_data, tmp_path
):
    source = create_source_from_table(spark, get_table_path(small_data, TRANSACTIONS))
    assert create_source_from_table(spark, source.folder) == source

    original_conf = spark.conf.getAll
    await_all(LiveDailyMetrics(spark, str(tmp_path)).start(source))
    assert len(list(tmp_path.glob("*/changes/batch_id=*"))) == 3
    assert spark.conf.getAll == original_conf


def test_partitioned_table_is_scanned_once_in_place_in_byte_limited_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "BATCH_BYTES_PER_CORE", 1)
    table_path = str(tmp_path / "table")
    job = LineIntake(spark, str(tmp_path / "job"))
    make_raw_lines(
        spark, ({"country": country} for country in "ABC")
    ).write.partitionBy("country").parquet(table_path)
    source = create_source_from_table(spark, table_path, batches=1)
    assert (
        rows_scanned(
            spark, lambda: await_all(job.start(source)), table_path, tmp_path / "log"
        )
        == 3
    )
    assert job.log.latest.notes["batch_id"] == 2
    assert collect_by_key(job.accepted(), "row_seq", "country") == {
        1: "A",
        2: "B",
        3: "C",
    }


def test_shop_stream_parses_each_line_once(spark, small_data, tmp_path):
    df = read_table(spark, small_data, "shop_order_rows")
    job = LiveShopSales(spark, str(tmp_path / "job"))
    source = create_source_from_shop_rows(df, batches=1)
    assert (
        rows_scanned(
            spark, lambda: await_all(job.start(source)), source.folder, tmp_path / "log"
        )
        == df.count()
    )
