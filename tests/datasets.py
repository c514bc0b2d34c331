"""Edge-case and empty datasets that supplement the standard generated test data.

All data is synthetic. Values are sampled from short lists so that ties, duplicates and boundary values are common.
Keys are skewed: one customer, invoice, product and order each account for about a third of the rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

COUNTRIES = [
    "Avalon",
    "avalon",
    "Avalon ",
    "Other",
    "Île d'Yeu",
    "St. `Kilda`",
    "日本",
    "😀",
    "\ufb01",
    "",
]
COUNTRIES += list("BCDEFGH")
DESCRIPTIONS = [
    None,
    "",
    " ",
    "MUG",
    "mug",
    "\u00a0MUG\t",
    '7" TRAY, RED',
    "A\r\nB\rC\nD",
    "C:\\",
    "#1",
    "x" * 300,
]
LAST_PURCHASE = datetime(2011, 12, 20, 1, 0)

# These local times do not exist in America/New_York because they fall in a DST gap.
DST_GAP_TIMES = (datetime(2011, 3, 13, 2, 30), "03/14/21 02:30")


def _to_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts]


def _make_transaction(draw: random.Random, number: int) -> dict:
    customer_id = draw.choice(
        [7, draw.randrange(-3, 12), draw.randrange(2**62, 2**62 + 90)]
    )
    recency = timedelta(
        days=(customer_id % 7) * 45, hours=draw.choice([0, 23, 24, 700, 9000])
    )
    quantity = draw.choice([1, 1, 2, 0, -1])
    price = draw.choice(_to_decimals("0.10", "0.10", "2.50", "0", "10"))
    return {
        "transaction_id": (number * 7919) % 1009 - 100,
        "invoice_no": draw.choice(
            ["9", str(draw.randrange(40)), f"{customer_id}-{draw.randrange(2)}"]
        ),
        "stock_code": draw.choice(
            ["A", draw.choice(["a", "A ", "", "é"]), str(draw.randrange(25))]
        ),
        "description": draw.choice(DESCRIPTIONS),
        "quantity": quantity,
        "invoice_date": (
            DST_GAP_TIMES[0] if number % 50 == 0 else LAST_PURCHASE - recency
        ),
        "unit_price": price,
        "customer_id": customer_id,
        "country": draw.choice(COUNTRIES),
        "total_price": quantity * price,
    }


def _inject_nulls(draw: random.Random, row: dict) -> dict:
    return {
        name: None if draw.random() < 0.06 else value for name, value in row.items()
    }


def _make_raw_line(draw: random.Random, number: int) -> dict:
    line = _make_transaction(draw, number)
    line["invoice_no"] = draw.choice(["", "N", "N", "C", "c"]) + line["invoice_no"]
    line["customer_id"] += draw.choice([0, 0, 0, 500])
    line["quantity"] = draw.choice([1, 1, 1, 2, 2, 3, 4, 0, -2, 10**15])
    return _inject_nulls(draw, line) | {"row_seq": line["transaction_id"]}


def _make_shop_row(draw: random.Random, number: int) -> dict:
    def sample_value(typical_values: list[str], *edge_cases: str) -> str:
        return draw.choice(edge_cases if draw.random() < 0.15 else typical_values)

    timestamps = [
        "01/05/21 00:00",
        "01/05/2022 23:59",
        "12/31/70 07:07",
        " 02/29/24 10:10 ",
        DST_GAP_TIMES[1],
    ]
    addresses = [
        "1 Elm St, Port Ash, OZ 1",
        "1 Elm St,Port Ash,  ZC 2, rear",
        "2 Oak\nSt, Löwick, OZ",
    ]
    row = {
        "order_id": draw.choice(
            ["1", str(draw.randrange(30)), str(draw.randrange(300))]
        ),
        "product": draw.choice(["Lead, 2m", '25" Screen', "Hose", "hose", " Hose", ""]),
        "quantity_ordered": sample_value(
            ["1", " 2 ", "0", "-1"], "two", "1.5", "", "1e2", "9" * 30
        ),
        "price_each": sample_value(
            ["3.35", "435", " .5", "-0.125"], "1e3", "NaN", "12d", "1,5", "1.2.3"
        ),
        "order_date": sample_value(
            timestamps, "Order Date", "02/30/21 10:00", "1/5/21 0:00", "01/05/21 24:00"
        ),
        "purchase_address": sample_value(
            addresses, "nowhere", "a, b", "a, , OZ 1", "a, b, "
        ),
    }
    return _inject_nulls(draw, row) | {
        "row_seq": (number - 90) ** 5,
        "source_file": f"month {number % 5}.csv",
    }


def _make_member(draw: random.Random, number: int) -> dict:
    feature_names = (
        "avg_session_length",
        "time_on_app",
        "time_on_website",
        "length_of_membership",
    )
    row = {name: float(draw.randrange(21)) for name in feature_names}
    row["yearly_amount_spent"] = (
        1e6 + 3 * row["time_on_app"] - row["length_of_membership"] + draw.randrange(5)
    )
    invalid = (
        {draw.choice(list(row)): draw.choice([None, math.nan, math.inf, -math.inf])}
        if number % 6 == 0
        else {}
    )
    return row | invalid | {"row_seq": number}


def _make_house(draw: random.Random, number: int) -> dict:
    other_dates = [
        date(2014, 6, 30),
        date(2014, 8, 1),
        date(2015, 7, 7),
        date(2017, 1, 1),
        date(2000, 12, 31),
    ]
    row = {
        "sale_date": (
            draw.choice(other_dates)
            if number % 5 == 0
            else date(2014, 7, draw.choice([1, 7, 12, 26, 31]))
        ),
        "price": draw.choice([-1, 0, 31257, 31258, 500000]),
        "bedrooms": draw.choice([0, 1, 2, 33]),
        "bathrooms": draw.choice([0.0, 0.699, 2.25, math.nan]),
        "sqft_living": draw.choice([369, 370, 370, 2000, 7480, 7481]),
        "sqft_lot": draw.choice([745, 746, 746, 5000, 1651359, 1651360]),
        "view_rating": draw.choice(["Excellent", "No View", "no view"]),
        "condition_rating": draw.choice(["Poor- Worn out", "Good", "New"]),
        "yr_built": date(draw.choice([1899, 1900, 1950, 1950, 2015, 2016]), 1, 1),
        "zipcode": draw.choice([501, 9801, 98101, 981010]),
    }
    return _inject_nulls(draw, row) | {"house_id": number % 100}


def _make_garden_sale(draw: random.Random, number: int) -> dict:
    dates = [
        "2020-02-29",
        "2022-02-28",
        "2022-06-15",
        "2022-06-16",
        "2022-11-01",
        "2023-01-01",
        "2023-06-15",
    ]
    amounts = _to_decimals("0", "0.10", "-0.10", "25")
    row = {
        "date_time": datetime.fromisoformat(
            f"{draw.choice(dates)} {draw.choice(['00:00', '23:59'])}"
        ),
        "account_id": draw.randrange(40),
        "product_name": draw.choice(["Fern", "All", "Unknown"]),
        "product_type": draw.choice(["Indoor", "indoor", "Unknown"]),
        **{
            name: draw.choice(amounts) for name in ("quantity", "sales_usd", "cogs_usd")
        },
    }
    return _inject_nulls(draw, row) | {"sale_id": number % 100}


def _make_garden_account(draw: random.Random, number: int) -> dict:
    country = draw.choice([None, "Unknown", "All", *COUNTRIES])
    return {
        "account_id": number + 5,
        "account_name": draw.choice(["Acme", None]),
        "country": country,
    }


def _make_music_line(draw: random.Random, number: int) -> dict:
    row = {
        "customer_id": draw.randrange(20),
        "city": draw.choice(["Ash", "Elm"]),
        "country": draw.choice(COUNTRIES),
        "genre": draw.choice(["Jazz", "jazz"]),
        "quantity": draw.choice([1, -1]),
        "unit_price": draw.choice(_to_decimals("0.99", "0")),
    }
    return _inject_nulls(draw, row) | {"line_id": number}


def _make_visit(draw: random.Random, number: int) -> dict:
    row = {
        "department": draw.choice(
            ["all", "Eyes", "eyes", f"Ward {draw.randrange(60)}"]
        ),
        "gender": draw.choice("FMX"),
        "age": draw.choice([-1, 0, 17, 18, 34, 35, 64, 65]),
        "wait_minutes": draw.choice([0, 30, 31]),
        "surgery_minutes": draw.choice([None, 0, 45]),
        "satisfaction": draw.choice([None, 0, 10]),
    }
    return _inject_nulls(draw, row) | {"patient_id": number % 50}


def _make_indicator(draw: random.Random, number: int) -> dict:
    name, year = [
        *(("co2_per_capita", year) for year in (1999, 2000, 2010, 2020, 2021)),
        *((name, 2020) for name in ("population", "gdp", "rainfall")),
    ][number % 8]
    amounts = [5e6, 5e6 + 1, 8e7, 8e7] if name == "population" else [0.0, 2.5, 2.5, 7.0]
    amount = draw.choice([*amounts, *amounts, None, math.nan])
    return {
        "country": f"Land {number // 8}",
        "report_year": year,
        "indicator_name": name,
        "amount": amount,
    }


def _make_fuel_row(draw: random.Random, number: int) -> dict:
    amounts = {
        name: draw.choice([None, math.nan, 0.0, 1.5])
        for name in ("coal", "oil", "gas", "cement")
    }
    return amounts | {
        "country": f"Land {number % 2}",
        "report_year": 1800 + number // 2,
    }


def _make_upload(draw: random.Random, number: int) -> dict:
    content = draw.choice(
        [b"", b"PK\x03\x04", b"Quantity,Country\r\n2.0,\xc9ire\r\n\r\n,\n"]
    )
    name = draw.choice(["drop.csv", "drop.xlsx"])
    feed = draw.choice(["retail", "house"])
    return {"file_id": number, "feed": feed, "file_name": name, "file_bytes": content}


_ROW_FACTORIES: dict[str, Callable[[random.Random, int], dict]] = {
    "retail_transactions": _make_transaction,
    "retail_raw": _make_raw_line,
    "upload_files": _make_upload,
    "shop_order_rows": _make_shop_row,
    "member_spend": _make_member,
    "house_sales": _make_house,
    "garden_sales": _make_garden_sale,
    "garden_accounts": _make_garden_account,
    "music_lines": _make_music_line,
    "hospital_visits": _make_visit,
    "country_indicators": _make_indicator,
    "fuel_emissions": _make_fuel_row,
}


def write_edge_case_tables(
    template_dir: str, output_dir: Path, rows: int = 400, seed: int = 0
) -> str:
    """Write every edge-case table to ``output_dir``, using the Parquet schemas from ``template_dir``."""
    for table, make_row in _ROW_FACTORIES.items():
        draw = random.Random(f"{table} {seed}")
        schema = pq.read_schema(Path(template_dir) / f"{table}.parquet")
        records = [make_row(draw, number) for number in range(rows)]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
