"""Tests for CSV round trips, versioned outputs and the checkpoint directory."""

from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.helpers import collect_by_key
from tillsight.operators.frames import create_literal_frame
from tillsight.session import session_settings
from tillsight.sources import csv_files, scratch, versions


def test_report_round_trip_is_lossless(spark, tmp_path):
    fragments = ["", " ", "\t", '"', ",", "\\", "\n", "\r", "#", "é😀", "\0"]
    texts = [None, "null", "x" * 100_000, *map("".join, product(fragments, repeat=3))]
    non_string_values = (
        0.1 + 0.2,
        Decimal("-0.10"),
        datetime(2011, 3, 13, 2, 30, 0, 1),
    )
    rows = [
        (text, row_id, *non_string_values, text) for row_id, text in enumerate(texts)
    ]
    df = create_literal_frame(
        spark,
        rows,
        "a string, id int, x double, m decimal(12,2), t timestamp_ntz, z string",
    )
    version = versions.publish_reports(spark, str(tmp_path), {"report": df})
    assert version.read("report").orderBy("id").collect() == rows


def test_latin_1_files_are_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name,amount\nCafé,1.5\n".encode("latin-1"))
    df = csv_files.read_csv(
        spark, str(tmp_path), encoding=csv_files.LATIN_1, inferSchema=True
    )
    assert df.collect() == [("Café", 1.5)]


@pytest.mark.parametrize("whole_files", [True, False])
def test_row_seq_follows_file_order_regardless_of_input_splits(
    spark, tmp_path, whole_files
):
    for name, numbers in {
        "b.csv": range(4, 900),
        "a.csv": range(1, 4),
        "c.csv": range(900, 1000),
    }.items():
        (tmp_path / name).write_text("\n".join(["n", *map(str, numbers)]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = csv_files.with_file_order(
            csv_files.read_csv(spark, str(tmp_path), "n int", multiLine=whole_files)
        )
    assert collect_by_key(df, "row_seq", "n") == {
        number: number for number in range(1, 1000)
    }


def test_republish_replaces_all_reports_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    previous = versions.publish_reports(
        spark, str(tmp_path), {"a": spark.range(3), "b": spark.range(3)}
    )
    versions.publish_reports(
        spark, str(tmp_path), {"a": spark.range(1)}, reason="correction"
    )

    current = versions.require_current_version(spark, str(tmp_path))
    assert current.read("a").count() == 1 and "b" not in current
    assert current.notes == {"reason": "correction"}
    assert previous.read("b").count() == 3 and (tmp_path / "notes.txt").exists()


def test_unpublished_draft_does_not_affect_current_version(spark, tmp_path):
    versions.publish_reports(spark, str(tmp_path), {"a": spark.range(3)})
    versions.create_draft(spark, str(tmp_path)).write_report("a", spark.range(9))
    assert versions.require_current_version(spark, str(tmp_path)).read("a").count() == 3

    versions.publish_reports(spark, str(tmp_path), {"a": spark.range(5)})
    assert versions.require_current_version(spark, str(tmp_path)).read("a").count() == 5


def test_unpublished_dir_has_no_current_version(spark, tmp_path):
    assert versions.find_current_version(spark, str(tmp_path / "absent")) is None
    with pytest.raises(FileNotFoundError):
        versions.require_current_version(spark, str(tmp_path))


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_configured_checkpoint_dir_is_used():
    session = session_without_checkpoints("yarn", "/shared/checkpoints")
    scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_without_checkpoints("yarn", None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = session_without_checkpoints("local[2]", None)
    scratch.get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
