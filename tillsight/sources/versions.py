"""Versioned output directories with atomic publishing.

Each run writes a new numbered subdirectory and publishes it by creating a commit marker::

    reports/v000001/segment_summary/part-*.csv
    reports/v000001/_PUBLISHED.json
    reports/v000002/...                          <- still being written, so not visible to readers

Readers use the latest published version, so a rerun replaces all tables atomically and a failed run has no
visible effect. Nothing is ever deleted: retention of old versions is left to the storage owner. Concurrent
writers to the same directory are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.session import run_concurrently
from tillsight.sources.csv_files import read_written_csv, write_csv
from tillsight.sources.storage import StoragePath

log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED.json"
_VERSION_NAME = re.compile(r"v\d{6}")


@dataclass(frozen=True)
class Version:
    """A published set of tables, with writer-supplied metadata in `notes`."""

    folder: StoragePath
    name: str
    tables: Mapping[str, Mapping[str, Any]]
    notes: Mapping[str, Any]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    @property
    def path(self) -> StoragePath:
        return self.folder / self.name

    def read(self, table: str) -> DataFrame:
        """Read a table or report using the schema it was written with."""
        spark = self.folder.spark
        location = str(self.path / table)
        schema = StructType.fromJson(self.tables[table]["schema"])
        if self.tables[table]["format"] == "csv":
            return read_written_csv(spark, location, schema)
        return spark.read.schema(schema).parquet(location)


@dataclass(frozen=True)
class Draft:
    """An unpublished version that is still being written."""

    folder: StoragePath
    name: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def path(self) -> StoragePath:
        return self.folder / self.name

    def _add(self, table: str, file_format: str, schema: StructType) -> StoragePath:
        self.tables[table] = {"format": file_format, "schema": schema.jsonValue()}
        return self.path / table

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an empty Parquet table."""
        self._add(table, "parquet", schema).make_folder()

    def write_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write a Parquet table for downstream jobs."""
        location = str(self._add(table, "parquet", df.schema))
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(location)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple Parquet tables concurrently."""
        run_concurrently(
            self.folder.spark,
            *(partial(self.write_table, *table) for table in tables.items()),
        )

    def write_report(self, report: str, df: DataFrame) -> None:
        """Write a spreadsheet-compatible CSV report."""
        write_csv(df, str(self._add(report, "csv", df.schema)))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write multiple CSV reports concurrently."""
        run_concurrently(
            self.folder.spark,
            *(partial(self.write_report, *report) for report in reports.items()),
        )

    def preview(self, **notes: Any) -> Version:
        """Return a snapshot of the tables written so far, so that the writer can read them before publishing."""
        return Version(self.folder, self.name, dict(self.tables), notes)

    def publish(self, **notes: Any) -> Version:
        """Write the commit marker, making this draft the current version."""
        (self.path / _MARKER).create_text(
            json.dumps({"tables": self.tables, "notes": notes})
        )
        log.info("Published %s with %s", self.path, ", ".join(sorted(self.tables)))
        return self.preview(**notes)


def _list_version_names(root: StoragePath) -> list[str]:
    return [name for name in root.children("v*") if _VERSION_NAME.fullmatch(name)]


def create_draft(spark: SparkSession, output_dir: str) -> Draft:
    """Create a draft with the next version number, skipping any versions left unpublished by failed runs."""
    root = StoragePath(spark, output_dir)
    next_version = (
        max((int(name[1:]) for name in _list_version_names(root)), default=0) + 1
    )
    draft = Draft(root, f"v{next_version:06d}")
    draft.path.make_folder()
    return draft


def list_published_paths(root: StoragePath) -> list[StoragePath]:
    """Return the paths of all published versions, oldest first."""
    return [
        root / name
        for name in _list_version_names(root)
        if (root / name / _MARKER).exists()
    ]


def find_current_version(spark: SparkSession, output_dir: str) -> Version | None:
    """Return the latest published version, or None if there is none."""
    root = StoragePath(spark, output_dir)
    for name in reversed(_list_version_names(root)):
        marker = root / name / _MARKER
        if marker.exists():
            return Version(root, name, **json.loads(marker.read_text()))
    return None


def require_current_version(spark: SparkSession, output_dir: str) -> Version:
    """Return the latest published version, raising FileNotFoundError if there is none."""
    version = find_current_version(spark, output_dir)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return version


def publish_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, DataFrame], **notes: Any
) -> Version:
    """Publish a set of CSV reports as a new version that supersedes the current one."""
    draft = create_draft(spark, output_dir)
    draft.write_reports(reports)
    return draft.publish(**notes)
