"""Plan the upsert of a batch of new and re-sent invoices into the warehouse.

Only the affected monthly partitions are scanned. Everything else is derived from the warehouse's monthly subtotals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillsight.operators.frames import conform_to_schema, prepend_labels, union_by_name
from tillsight.operators.joins import Lookup
from tillsight.retail.subtotals import customer_measures, product_measures
from tillsight.schemas import FACT_TABLE
from tillsight.sources.scratch import materialize_to_storage
from tillsight.sources.warehouse import BY_CUSTOMER, BY_INVOICE, BY_PRODUCT, Warehouse


@dataclass(frozen=True)
class InvoiceMerge:
    """An upsert plan in which a batch replaces all existing lines with matching invoice numbers.

    `months` identifies the affected fact table partitions, and `lines` holds their full contents after the merge.
    `changes` holds the inserted lines (``sign`` = 1) and deleted lines (``sign`` = -1).
    """

    before: Warehouse
    months: frozenset[str | None]
    lines: DataFrame
    changes: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, batch: DataFrame) -> InvoiceMerge:
        """Plan the merge of cleaned, complete lines.

        New transaction IDs continue from the highest retained ID, so replaying the batch assigns the same IDs.
        """
        invoice_lookup = Lookup.of_values(batch, "invoice_no")
        is_resent = col("is_resent")
        partition_stats = (
            invoice_lookup.mark(warehouse.subtotals(BY_INVOICE), "is_resent")
            .groupBy("year_month")
            .agg(bool_or(is_resent), F.max(when(~is_resent, col("last_id"))))
            .collect()
        )
        min_seq_by_month = dict(
            batch.groupBy("year_month").agg(F.min("row_seq")).collect()
        )

        affected_months = frozenset(min_seq_by_month) | {
            month for month, has_deletes, _ in partition_stats if has_deletes
        }
        max_retained_id = max(
            (last_id for *_, last_id in partition_stats if last_id is not None),
            default=0,
        )
        new_id = (
            col("row_seq")
            - min(min_seq_by_month.values(), default=0)
            + max_retained_id
            + 1
        )
        inserted_lines = conform_to_schema(
            batch.withColumn("transaction_id", new_id), FACT_TABLE
        )
        flagged_lines = invoice_lookup.mark(
            warehouse.lines_of_months(affected_months), "is_resent"
        )
        existing_lines = flagged_lines.withColumn("sign", -is_resent.cast("int")).drop(
            "is_resent"
        )
        signed_lines = materialize_to_storage(
            union_by_name([prepend_labels(inserted_lines, sign=1), existing_lines])
        )
        return cls(
            warehouse,
            affected_months,
            lines=signed_lines.filter("sign >= 0").drop("sign"),
            changes=signed_lines.filter("sign != 0"),
        )

    def _refreshed(
        self,
        dimension: DataFrame,
        join_key: str,
        order_count_col: str,
        measures: DataFrame,
    ) -> DataFrame:
        """Refresh affected dimension rows from the merged subtotals, leaving other rows unchanged.

        Invoices are inserted and deleted in full, so order counts can be updated incrementally from `changes`.
        """
        invoice_changes = self.changes.select(join_key, "invoice_no", "sign").distinct()
        order_deltas = materialize_to_storage(
            invoice_changes.groupBy(join_key).agg(F.sum("sign").alias("gain"))
        )
        order_counts = order_deltas.join(dimension, join_key, "left").select(
            join_key,
            (coalesce(order_count_col, lit(0)) + col("gain")).alias(order_count_col),
        )
        return union_by_name(
            [
                dimension.join(order_deltas, join_key, "left_anti"),
                measures.join(order_counts, join_key),
            ]
        )

    def customer_dimension(self, after: Warehouse) -> DataFrame:
        """Return the customer dimension after the merge, dropping customers with no remaining lines."""
        measures = customer_measures(after.subtotals(BY_CUSTOMER))
        return self._refreshed(
            self.before.customers, "customer_id", "total_transactions", measures
        )

    def product_dimension(self, after: Warehouse) -> DataFrame:
        """Return the product dimension after the merge."""
        measures = product_measures(after.subtotals(BY_PRODUCT))
        return self._refreshed(
            self.before.products, "stock_code", "num_transactions", measures
        )

    def customer_statuses(self) -> DataFrame:
        """Return customers with changed lines; ``status`` is "touched" for existing customers, otherwise "new"."""
        existing_customers = self.before.customers.select(
            "customer_id", lit("touched").alias("status")
        )
        affected_customers = self.changes.select("customer_id").distinct()
        return affected_customers.join(
            existing_customers, "customer_id", "left"
        ).fillna({"status": "new"})
