"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.operators.frames import create_literal_frame
from tillsight.schemas import RAW_LINES, STORED_LINES
from tillsight.session import session_settings

DEFAULT_LINE = {
    "invoice_no": "1",
    "stock_code": "A",
    "description": "MUG",
    "quantity": 1,
    "invoice_date": "2011-06-01 12:00",
    "unit_price": 1,
    "customer_id": 1,
    "country": "Avalon",
}


def _make_lines(
    spark: SparkSession, schema: StructType, overrides: Iterable[dict]
) -> DataFrame:
    rows = []
    for row_number, row_overrides in enumerate(overrides, start=1):
        line = {
            "row_seq": row_number,
            "transaction_id": row_number,
            **DEFAULT_LINE,
            **row_overrides,
        }
        line["invoice_date"] = line["invoice_date"] and datetime.fromisoformat(
            line["invoice_date"]
        )
        line["unit_price"] = (
            None if line["unit_price"] is None else Decimal(str(line["unit_price"]))
        )
        line["total_price"] = (line["quantity"] or 0) * (
            line["unit_price"] or Decimal(0)
        )
        rows.append([line[name] for name in schema.names])
    return create_literal_frame(spark, rows, schema.toDDL())


def make_stored_lines(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build sequentially numbered invoice lines by applying per-row overrides to ``DEFAULT_LINE``."""
    return _make_lines(spark, STORED_LINES, overrides)


def make_raw_lines(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build invoice lines like ``make_stored_lines``, but with the raw export schema."""
    return _make_lines(spark, RAW_LINES, overrides)


def save_dataframe(df: DataFrame, path: Path) -> str:
    df.write.parquet(str(path))
    return str(path)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate the expression on each row. Single-column rows may be passed as scalars."""
    df = create_literal_frame(
        spark, (row if isinstance(row, tuple) else (row,) for row in rows), schema
    )
    return [value for (value,) in df.select(expression).collect()]


def collect_by_key(df: DataFrame, key: str | Sequence[str], column: str) -> dict:
    """Collect a column into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    values = {
        row[key] if isinstance(key, str) else tuple(row[name] for name in key): row[
            column
        ]
        for row in rows
    }
    assert len(values) == len(rows)
    return values


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_values_match, row, exp_row)
        ), f"{row} is not {exp_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns, f"{df.columns} are not {expected.columns}"
    assert_same_rows(df.collect(), expected.fetchall())


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive examples."""
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = (jvm.java.net.URI(log_dir.as_uri()), conf, sc.hadoopConfiguration())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), *log_args
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))


def bytes_shuffled(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Return the shuffle bytes written by an action, measured from a dedicated event log."""
    tasks = (
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action, log_dir)
        if "Task Metrics" in event
    )
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def rows_scanned(
    spark: SparkSession, action: Callable[[], object], source: str, log_dir: Path
) -> int:
    """Count the rows an action scans from files whose path contains `source`, using a dedicated event log."""

    def find_metric_ids(node: dict) -> set[int]:
        is_source_scan = (
            source in node["metadata"].get("Location", "")
            and "binaryFile" not in node["nodeName"]
        )
        metrics = node["metrics"] if is_source_scan else []
        ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        return ids.union(*map(find_metric_ids, node["children"]))

    events = _capture_spark_events(spark, action, log_dir)
    metric_ids = set().union(
        *(
            find_metric_ids(event["sparkPlanInfo"])
            for event in events
            if "sparkPlanInfo" in event
        )
    )
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    return sum(
        int(update["Update"])
        for task in tasks
        for update in task["Accumulables"]
        if update["ID"] in metric_ids
    )
