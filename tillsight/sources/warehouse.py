"""The warehouse star schema: a fact table of invoice lines, with customer and product dimensions.

The three tables are updated atomically as one version of the warehouse directory. Each version writes only the
changed monthly fact partitions and their subtotals, and records which earlier version holds each unchanged month.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillsight import schemas
from tillsight.functions.dates import calendar_columns, timestamp_literal
from tillsight.operators.frames import conform_to_schema, union_by_name
from tillsight.schemas import FACT_TABLE
from tillsight.sources.storage import StoragePath
from tillsight.sources.versions import (
    Draft,
    Version,
    require_current_version,
    find_current_version,
    create_draft,
)

FACTS = "transactions"
CUSTOMERS = "customers"
PRODUCTS = "products"
TABLES = {
    FACTS: FACT_TABLE,
    CUSTOMERS: schemas.CUSTOMER_DIMENSION,
    PRODUCTS: schemas.PRODUCT_DIMENSION,
}

BY_INVOICE = "invoice_months"
BY_CUSTOMER = "customer_months"
BY_PRODUCT = "product_months"
SUBTOTALS = {
    BY_INVOICE: schemas.INVOICE_MONTHS,
    BY_CUSTOMER: schemas.CUSTOMER_MONTHS,
    BY_PRODUCT: schemas.PRODUCT_MONTHS,
}

LOOKUP_COLUMNS = {
    "customer": "customer_id",
    "product": "stock_code",
    "invoice": "invoice_no",
    "date": "invoice_date",
}

PRODUCT_BUCKETS = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.enabled#stock_code": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Maps each version to the months it holds for the current fact table. None is the partition for null dates.
MonthsByVersion = Mapping[str, list[str | None]]


def _in_months(months: Collection[str | None]) -> Column:
    condition = col("year_month").isin([month for month in months if month is not None])
    return condition | col("year_month").isNull() if None in months else condition


@dataclass(frozen=True)
class Warehouse:
    """A consistent snapshot of the fact and dimension tables."""

    version: Version

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        return cls(require_current_version(spark, warehouse_dir))

    @classmethod
    def create_if_absent(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        """Open the warehouse, initializing it with empty tables if no version has been published."""
        version = find_current_version(spark, warehouse_dir)
        if version is None:
            draft = create_draft(spark, warehouse_dir)
            for table, schema in TABLES.items():
                draft.create_table(table, schema)
            version = draft.publish(months={draft.name: []})
        return cls(version)

    def _by_month(self, table: str, schema: StructType) -> DataFrame:
        """Read each month of a table from the version that holds it and union the results."""
        root = self.version.folder
        version_dfs = (
            root.spark.read.schema(schema)
            .parquet(str(root / name / table))
            .filter(_in_months(months))
            for name, months in self.version.notes["months"].items()
        )
        return union_by_name(version_dfs).select(*schema.names)

    def subtotals(self, table: str) -> DataFrame:
        """Read one of the `SUBTOTALS` tables across all months."""
        return self._by_month(table, SUBTOTALS[table])

    @property
    def transactions(self) -> DataFrame:
        return self._by_month(FACTS, FACT_TABLE)

    @property
    def customers(self) -> DataFrame:
        return self.version.read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.version.read(PRODUCTS)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {
            FACTS: self.transactions,
            CUSTOMERS: self.customers,
            PRODUCTS: self.products,
        }

    def _fact_folders(self) -> list[StoragePath]:
        return [
            self.version.folder / name / FACTS for name in self.version.notes["months"]
        ]

    def is_stored(self, table: str) -> bool:
        """Return whether the table is registered in this version and all of its directories exist."""
        paths = self._fact_folders() if table == FACTS else [self.version.path / table]
        return table in self.version and all(path.exists() for path in paths)

    def stored_fact_schema(self) -> StructType:
        """Return the schema of the fact table's files, or the declared schema if it has no files yet."""
        for path, months in zip(
            self._fact_folders(), self.version.notes["months"].values()
        ):
            if months:
                return path.spark.read.parquet(str(path)).schema
        return FACT_TABLE

    def lines_of_months(self, months: Collection[str | None]) -> DataFrame:
        return self.transactions.filter(_in_months(months))

    def months_except(
        self, rewritten_months: Collection[str | None]
    ) -> MonthsByVersion:
        """Return the version-to-months mapping, excluding the months being rewritten."""
        unchanged_months = {
            name: [month for month in months if month not in rewritten_months]
            for name, months in self.version.notes["months"].items()
        }
        return {name: months for name, months in unchanged_months.items() if months}


def write_facts(draft: Draft, lines_df: DataFrame) -> MonthsByVersion:
    """Write invoice lines to the fact table, partitioned and clustered for data skipping on every lookup type.

    Date lookups prune to one monthly partition. Within a month, rows are clustered by product hash bucket and
    then by customer. A product is therefore confined to one bucket's row groups, a customer to about one row
    group per bucket, and an invoice is co-located with its customer. Parquet skips the remaining row groups using
    statistics, dictionaries and bloom filters. The transaction ID is the last clustering key, so that even the
    largest customer can be split across tasks.
    """
    facts_df = conform_to_schema(
        lines_df.withColumns(calendar_columns(col("invoice_date"))), FACT_TABLE
    )
    bucketed_df = facts_df.withColumn(
        "product_group", pmod(xxhash64("stock_code"), lit(PRODUCT_BUCKETS))
    )
    sort_keys = ["year_month", "product_group", "customer_id", "transaction_id"]
    clustered_df = (
        bucketed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("product_group")
    )
    draft.write_table(
        FACTS, clustered_df, partition_by=["year_month"], options=_BLOOM_FILTERS
    )
    months = [
        name.partition("=")[2] for name in (draft.path / FACTS).children("year_month=*")
    ]
    return {
        draft.name: [None if month == _NULL_PARTITION else month for month in months]
    }


def look_up_facts(
    facts_df: DataFrame, lookup_type: str, value: int | str | date
) -> DataFrame:
    """Return the fact rows for one customer, product, invoice or date. An unknown value gives an empty result."""
    column = col(LOOKUP_COLUMNS[lookup_type])
    if lookup_type != "date":
        return facts_df.filter(column == value)
    date_filter = (column >= timestamp_literal(value)) & (
        column < timestamp_literal(value + timedelta(days=1))
    )
    return facts_df.filter((col("year_month") == value.isoformat()[:7]) & date_filter)


def run_sql(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register each table as a temporary view under its name and run a Spark SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables[FACTS].sparkSession.sql(statement)
