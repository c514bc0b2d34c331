"""Tests for the shop pipeline, from monthly CSV ingestion to sales and basket reports. All orders are synthetic."""

import pytest

from tests.helpers import collect_by_key
from tillsight.jobs.shop import MERGED, SALES, prepare_shop_files
from tillsight.schemas import SHOP_HEADERS
from tillsight.shop import reports

HEADER = ",".join(SHOP_HEADERS)


def make_order_line(order_id: int, product: str, quantity: str = "1") -> str:
    return f'{order_id},"{product}",{quantity},2.5,01/31/21 23:59,"1 Elm St, Port Ash, OZ 1"'


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    files = {
        "01.csv": [
            make_order_line(1, "B"),
            ",,,,,",
            HEADER,
            make_order_line(2, "A, long"),
            make_order_line(2, "B"),
        ],
        "02.csv": [
            make_order_line(3, "C", "two"),
            make_order_line(4, "C"),
            make_order_line(1, "A, long", "3"),
        ],
    }
    input_dir = tmp_path_factory.mktemp("monthly")
    for name, lines in files.items():
        (input_dir / name).write_text("\r\n".join([HEADER, *lines]))
    return prepare_shop_files(
        spark, str(input_dir), str(tmp_path_factory.mktemp("shop"))
    )


def test_every_row_is_loaded_as_sale_or_rejected_with_reason(prepared):
    assert prepared.read(MERGED).count() == 8
    assert collect_by_key(prepared.read(SALES), "row_seq", "sales") == {
        1: 2.5,
        4: 2.5,
        5: 2.5,
        7: 2.5,
        8: 7.5,
    }
    reasons = collect_by_key(prepared.read("dropped"), "row_seq", "reason")
    assert reasons == {
        2: "incomplete",
        3: "repeated_header",
        6: "unparsable_quantity_ordered",
    }
    assert set(
        collect_by_key(
            prepared.read("missing_values"), "column_name", "null_pct"
        ).values()
    ) == {12.5}


def test_baskets_group_order_lines_across_files(prepared):
    sales = prepared.read(SALES)
    assert collect_by_key(reports.baskets(sales), "order_id", "products") == {
        "1": ["B", "A, long"],
        "2": ["A, long", "B"],
    }
    assert {
        row.row_seq for row in reports.filter_multi_line_orders(sales).collect()
    } == {1, 4, 5, 8}


def test_frequent_pairs_are_order_sensitive_by_default(prepared):
    sales = prepared.read(SALES)
    assert reports.find_frequent_pairs(sales).collect() == [
        (1, "A, long", "B", 1),
        (2, "B", "A, long", 1),
    ]
    assert reports.find_frequent_pairs(sales, ignore_order=True).collect() == [
        (1, "A, long", "B", 2)
    ]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "01.csv").write_text(
        "\n".join([",".join(reversed(SHOP_HEADERS)), make_order_line(1, "A")])
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        prepare_shop_files(spark, str(tmp_path / "01.csv"), str(tmp_path / "out"))
