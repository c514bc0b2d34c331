"""Streaming job that updates every customer's churn risk as raw invoice lines arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.conditions import first_failed_rule
from tillsight.models.churn_models import ChurnModel
from tillsight.operators.joins import Lookup
from tillsight.retail import cleaning, running_totals
from tillsight.retail.churn import LABEL_COLUMN, PROBABILITY_COLUMN
from tillsight.retail.risk import risk_band
from tillsight.schemas import RAW_LINES
from tillsight.sources.inputs import read_stored_lines
from tillsight.sources.versions import Draft, require_current_version
from tillsight.streaming.files import MultiTableSink, Landing, StreamingJob

_INVOICES = "invoices"
_PRODUCTS = "products"
_TOTALS = "totals"
_RISK = "risk"
_SET_ASIDE = "set_aside"


def _build_sort_key(is_new: bool, sequence_column: str) -> Column:
    return struct(lit(is_new).alias("is_new"), col(sequence_column).alias("number"))


class LiveChurnRisk(StreamingJob):
    """Maintains a churn risk table from historical and incoming lines, using a model saved by `train_churn_model`.

    The history is read once, on the first start. Each micro-batch then updates the running totals per customer.
    Recency also changes for customers with no new purchases, so every batch rescores all customers.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, history_path: str, model_dir: str
    ):
        super().__init__(spark, output_dir)
        self.log = MultiTableSink(self.folder)
        self.history = history_path
        self.model = ChurnModel.load(require_current_version(spark, model_dir))

    def start(self, source: Landing) -> list[StreamingQuery]:
        return [
            self.log.start(
                source.reader(self.spark, RAW_LINES).parquet(source.folder),
                source,
                self._write,
            )
        ]

    def _write(self, raw_df: DataFrame, draft: Draft) -> None:
        totals_df = (
            self._add_batch(raw_df, draft)
            if self.log.latest
            else self._add_history(raw_df, draft)
        )
        draft.write_table(_TOTALS, totals_df)
        scored_df = self.model.score(
            running_totals.churn_features(draft.preview().read(_TOTALS))
        )
        risk_df = scored_df.select(
            *(
                "customer_id",
                "recency_days",
                "frequency",
                "monetary",
                "unique_products",
            ),
            col(LABEL_COLUMN).alias("actual_churn"),
            PROBABILITY_COLUMN,
            risk_band(col(PROBABILITY_COLUMN)).alias("risk_category"),
        )
        draft.write_table(_RISK, risk_df)

    def _add_history(self, empty_df: DataFrame, draft: Draft) -> DataFrame:
        lines_df = read_stored_lines(self.spark, self.history)
        first_seen = {
            _INVOICES: lines_df.select("customer_id", "invoice_no")
            .distinct()
            .withColumn("is_new", lit(False)),
            _PRODUCTS: lines_df.select("customer_id", "stock_code").distinct(),
        }
        draft.write_tables(
            first_seen | {_SET_ASIDE: empty_df.withColumn("reason", lit(""))}
        )
        pair_dfs = map(draft.preview().read, first_seen)
        return running_totals.merge_totals(
            running_totals.entries(
                lines_df, _build_sort_key(False, "transaction_id"), *pair_dfs
            )
        )

    def _add_batch(self, raw_df: DataFrame, draft: Draft) -> DataFrame:
        invoices_df = self.log.appended(_INVOICES)
        historical_invoices_df = _filter_by_batch_keys(
            invoices_df.filter("NOT is_new"), raw_df, "invoice_no"
        )
        rules = cleaning.intake_rules() | {"already_stored": ~col("is_stored")}
        flagged_df = Lookup.of_values(historical_invoices_df, "invoice_no").mark(
            raw_df, "is_stored"
        )
        valid_df = cleaning.clean_lines(flagged_df, rules)
        rejected_df = flagged_df.select(
            *raw_df.columns, first_failed_rule(rules).alias("reason")
        ).dropna(subset="reason")
        first_seen = {
            _INVOICES: _find_new_customer_values(
                valid_df, invoices_df.filter("is_new"), "invoice_no"
            ).withColumn("is_new", lit(True)),
            _PRODUCTS: _find_new_customer_values(
                valid_df, self.log.appended(_PRODUCTS), "stock_code"
            ),
        }
        draft.write_tables(first_seen | {_SET_ASIDE: rejected_df})
        updates_df = running_totals.entries(
            valid_df,
            _build_sort_key(True, "row_seq"),
            *map(draft.preview().read, first_seen),
        )
        return running_totals.merge_totals(updates_df, self.log.latest.read(_TOTALS))

    def set_aside(self) -> DataFrame:
        """Return the lines rejected as invalid or already stored, with their ``reason``."""
        return self.log.appended(_SET_ASIDE)

    def read(self) -> DataFrame:
        return self.log.latest.read(_RISK)


def _filter_by_batch_keys(
    seen_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return previously seen rows whose key is in the batch. For small batches, unmatched rows are not shuffled."""
    return (
        Lookup.of_values(batch_df, join_key)
        .mark(seen_df, "in_batch")
        .filter("in_batch")
    )


def _find_new_customer_values(
    lines_df: DataFrame, seen_df: DataFrame, column: str
) -> DataFrame:
    """Return the distinct (customer, value) pairs in `lines_df` that are not already in `seen_df`."""
    keys = ["customer_id", column]
    return (
        lines_df.select(*keys)
        .distinct()
        .join(
            _filter_by_batch_keys(seen_df, lines_df, "customer_id"), keys, "left_anti"
        )
    )
