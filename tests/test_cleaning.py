"""Tests for individual cleaning rules and the cleaning job."""

import math
from datetime import datetime

import pytest
from tillsight.operators.frames import create_literal_frame
from tillsight.sources.inputs import cast_to_raw_schema
from tillsight.sources.versions import require_current_version


def test_normalises_export_headers_and_types(spark):
    export = create_literal_frame(
        spark,
        [(1, 42, "A", "MUG", "6.0", "2010-12-01 08:26:00", math.nan, 7.0, "Avalon")],
        "row_seq int, InvoiceNo int, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "UnitPrice double, CustomerID double, Country string",
    )
    assert cast_to_raw_schema(export).first() == (
        1,
        "42",
        "A",
        "MUG",
        6,
        datetime(2010, 12, 1, 8, 26),
        None,
        7,
        "Avalon",
    )
