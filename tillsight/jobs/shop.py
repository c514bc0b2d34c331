"""Job that builds a sales table from a shop's monthly order files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillsight.operators.profiling import missing_values
from tillsight.shop.preparation import TEXT_COLUMNS, get_rejected_rows, prepare_sales
from tillsight.sources.inputs import read_shop_rows
from tillsight.sources.versions import Version, create_draft

MERGED = "merged"
SALES = "sales"


def prepare_shop_files(
    spark: SparkSession, files: str, output: str, split_files: bool = False
) -> Version:
    """Merge the monthly files into one CSV table, then publish the cleaned sales and the rejected rows.

    Enable `split_files` for very large files, provided they contain no multiline fields.
    """
    draft = create_draft(spark, output)
    draft.write_report(MERGED, read_shop_rows(spark, files, split_files))
    merged_df = draft.preview().read(MERGED)
    draft.write_table(SALES, prepare_sales(merged_df))
    missing_values_df = missing_values(merged_df.select(*TEXT_COLUMNS))
    draft.write_reports(
        {"missing_values": missing_values_df, "dropped": get_rejected_rows(merged_df)}
    )
    return draft.publish()
