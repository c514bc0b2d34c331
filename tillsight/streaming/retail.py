"""Streaming jobs that update retail tables as invoice lines arrive in Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.conditions import first_failed_rule
from tillsight.functions.dates import period_label, period_start
from tillsight.functions.numbers import mean, total
from tillsight.operators.frames import (
    conform_to_schema,
    scalar_aggregate,
    union_by_name,
)
from tillsight.retail import cleaning
from tillsight.retail.churn import CHURN_THRESHOLD_DAYS, LABEL_COLUMN, has_churned
from tillsight.schemas import CUSTOMER_DIMENSION, RAW_LINES, STORED_LINES
from tillsight.sources.versions import Draft
from tillsight.streaming.files import MultiTableSink, Landing, StreamingJob
from tillsight.streaming.upserts import UpsertTable, aggregate_with_distinct


class LineIntake(StreamingJob):
    """Validates raw invoice lines, cleaning and storing valid ones and quarantining the rest with a reason.

    The outlier rule from batch cleaning requires the full export, so it is not applied.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = MultiTableSink(self.folder)

    def start(self, source: Landing) -> list[StreamingQuery]:
        return [
            self.log.start(
                source.reader(self.spark, RAW_LINES).parquet(source.folder),
                source,
                self._write,
            )
        ]

    def _write(self, raw_df: DataFrame, draft: Draft) -> None:
        rules = cleaning.intake_rules()
        rejected_df = raw_df.withColumn("reason", first_failed_rule(rules)).dropna(
            subset="reason"
        )
        draft.write_tables(
            {"accepted": cleaning.clean_lines(raw_df, rules), "quarantine": rejected_df}
        )

    def accepted(self) -> DataFrame:
        return self.log.appended("accepted")

    def quarantined(self) -> DataFrame:
        return self.log.appended("quarantine")

    def read(self) -> DataFrame:
        """Return the row count and total amount ingested so far, by month and validation outcome."""
        lines_df = union_by_name([self.accepted(), self.quarantined()])
        monthly_df = lines_df.groupBy(
            period_start(col("invoice_date"), "M").alias("month"), "reason"
        ).agg(
            count("*").alias("row_count"), total(cleaning.line_value()).alias("amount")
        )
        return monthly_df.select(
            coalesce(period_label(col("month"), "M"), lit("unknown")).alias(
                "year_month"
            ),
            coalesce("reason", lit("accepted")).alias("outcome"),
            "row_count",
            "amount",
        )


class LiveCustomers(StreamingJob):
    """Maintains the customer dimension. An invoice that spans multiple micro-batches is counted once."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(self.folder, keys=["customer_id"])

    def start(self, source: Landing) -> list[StreamingQuery]:
        customers_df = aggregate_with_distinct(
            source.reader(self.spark, STORED_LINES).parquet(source.folder),
            self.table.keys,
            {"total_transactions": "invoice_no"},
            min_by("country", "transaction_id").alias("country"),
            F.min("invoice_date").alias("first_purchase_date"),
            F.max("invoice_date").alias("last_purchase_date"),
            F.sum("total_price").alias("total_revenue"),
            mean("total_price").alias("avg_order_value"),
        )
        return [
            self.table.start(
                conform_to_schema(customers_df, CUSTOMER_DIMENSION), source
            )
        ]

    def read(self, threshold_days: int = CHURN_THRESHOLD_DAYS) -> DataFrame:
        """Return the customer dimension with ``is_churned`` as of the latest purchase date in the data.

        Churn status is computed on read because inactive customers do not appear in a batch to trigger an update.
        """
        customers_df = self.table.read()
        as_of = scalar_aggregate(customers_df, F.max("last_purchase_date"))
        return customers_df.withColumn(
            LABEL_COLUMN, has_churned(col("last_purchase_date"), as_of, threshold_days)
        )


class LiveDailyMetrics(StreamingJob):
    """Maintains revenue, order and customer counts by day and country. Late data updates the day of the sale."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(self.folder, keys=["sale_date", "country"])

    def start(self, source: Landing) -> list[StreamingQuery]:
        lines_df = source.reader(self.spark, STORED_LINES).parquet(source.folder)
        daily_df = aggregate_with_distinct(
            lines_df.withColumn("sale_date", col("invoice_date").cast("date")),
            self.table.keys,
            {"orders": "invoice_no", "customers": "customer_id"},
            count("transaction_id").alias("line_count"),
            F.sum("total_price").alias("revenue"),
        )
        return [self.table.start(daily_df, source)]

    def read(self) -> DataFrame:
        return self.table.read()
