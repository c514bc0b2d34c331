"""Publish the output of each corpus stage so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.inputs import read_table, get_table_path
from tillsight.sources.storage import StoragePath
from tillsight.sources.versions import Version, find_current_version, create_draft

ROWS = "rows"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def publish_rows(df: DataFrame, output_dir: str, **metadata: Any) -> Version:
    """Publish `df` as the `ROWS` table of a new version in `output_dir`, recording ``row_count`` in its metadata."""
    draft = create_draft(df.sparkSession, output_dir)
    draft.write_table(ROWS, df)
    return draft.publish(row_count=draft.preview().read(ROWS).count(), **metadata)


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    also_read: Sequence[str] = (),
) -> dict[str, Version]:
    """Run stages in order on the documents in `data_dir`, publishing each to a subdirectory named after the stage.

    A stage is skipped if its lineage (input files and upstream results) is unchanged. The input files are the
    documents table and the tables listed in `also_read`. Changes to a stage's code or configuration are not
    detected and require a new output directory.
    """
    lineage = [
        StoragePath(spark, get_table_path(data_dir, table)).fingerprint()
        for table in ("documents", *also_read)
    ]
    documents = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in stages:
        stage_dir = str(StoragePath(spark, output_dir) / name)
        result = find_current_version(spark, stage_dir)
        if result is None or result.notes.get("lineage") != lineage:
            result = publish_rows(
                stage(spark, documents, data_dir), stage_dir, lineage=lineage
            )
        results[name] = result
        documents = result.read(ROWS)
        lineage = [*lineage, str(result.path)]
    return results


def summary(result: Version) -> str:
    """Return a one-line summary of the published row count and output path."""
    return f"{result.notes['row_count']} rows in {result.path / ROWS}"
