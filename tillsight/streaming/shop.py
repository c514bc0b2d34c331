"""Streaming job that updates the shop's sales summary as its monthly CSV files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import period_label
from tillsight.operators.frames import conform_to_schema, union_by_name
from tillsight.schemas import SHOP_HEADERS
from tillsight.shop.preparation import get_rejected_rows, prepare_sales
from tillsight.shop.reports import sum_as_decimal
from tillsight.sources.csv_files import READ_OPTIONS, alias_header_columns
from tillsight.sources.inputs import SHOP_FILE_SCHEMA
from tillsight.sources.versions import Draft
from tillsight.streaming.files import MultiTableSink, Landing, StreamingJob

UNKNOWN_CITY = "Unknown"

_GROUP_KEYS = ("year_month", "city")


class LiveShopSales(StreamingJob):
    """Maintains sales totals by month and city, and quarantines rows that are not valid sales.

    Rows are assigned to a month by order date, regardless of their source file.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = MultiTableSink(self.folder)

    def start(self, source: Landing) -> list[StreamingQuery]:
        reader = source.reader(self.spark, SHOP_FILE_SCHEMA).options(
            **READ_OPTIONS, enforceSchema=False
        )
        stream_df = reader.csv(source.folder).select(
            col("_metadata.file_path").alias("source_file"),
            *alias_header_columns(SHOP_HEADERS),
        )
        return [self.log.start(stream_df, source, self._write)]

    def _write(self, raw_df: DataFrame, draft: Draft) -> None:
        """Merge a micro-batch into the summary, which is small and additive, so no streaming state is needed."""
        monthly_df = (
            prepare_sales(raw_df)
            .fillna({"city": UNKNOWN_CITY})
            .groupBy(period_label(col("order_date"), "M").alias("year_month"), "city")
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity_ordered").alias("quantity"),
                sum_as_decimal("sales").alias("sales"),
            )
        )
        combined_df = (
            union_by_name([monthly_df, previous.read("summary")])
            if (previous := self.log.latest)
            else monthly_df
        )
        summary_df = combined_df.groupBy(*_GROUP_KEYS).agg(
            *(F.sum(name).alias(name) for name in monthly_df.drop(*_GROUP_KEYS).columns)
        )
        draft.write_tables(
            {
                "summary": conform_to_schema(summary_df, monthly_df.schema),
                "dropped": get_rejected_rows(raw_df),
            }
        )

    def dropped(self) -> DataFrame:
        return self.log.appended("dropped")

    def read(self) -> DataFrame:
        return self.log.latest.read("summary")
