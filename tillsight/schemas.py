"""Schemas of the tables and files that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Monetary values use decimals, so sums do not depend on the order of addition. Prices can be fractions of a cent.
MONEY_SCALE = 8
PRICE_TYPE = DecimalType(10 + MONEY_SCALE, MONEY_SCALE)
LINE_VALUE_TYPE = DecimalType(16 + MONEY_SCALE, MONEY_SCALE)
REVENUE_TYPE = DecimalType(26 + MONEY_SCALE, MONEY_SCALE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INVOICE_LINE_FIELDS = {
    "invoice_no": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoice_date": TimestampNTZType(),
    "unit_price": PRICE_TYPE,
    "customer_id": LongType(),
    "country": StringType(),
}

RAW_LINES = _build_schema(row_seq=LongType(), **_INVOICE_LINE_FIELDS)

STORED_LINES = _build_schema(
    transaction_id=LongType(), **_INVOICE_LINE_FIELDS, total_price=LINE_VALUE_TYPE
)

FACT_TABLE = _build_schema(
    transaction_id=LongType(),
    **_INVOICE_LINE_FIELDS,
    total_price=LINE_VALUE_TYPE,
    year=IntegerType(),
    month=IntegerType(),
    year_month=StringType(),
    day_of_week=StringType(),
)

FACT_REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "total_price",
)

CUSTOMER_DIMENSION = _build_schema(
    customer_id=LongType(),
    country=StringType(),
    first_purchase_date=TimestampNTZType(),
    last_purchase_date=TimestampNTZType(),
    total_transactions=LongType(),
    total_revenue=REVENUE_TYPE,
    avg_order_value=DoubleType(),
)

PRODUCT_DIMENSION = _build_schema(
    stock_code=StringType(),
    description=StringType(),
    avg_unit_price=DoubleType(),
    total_quantity_sold=LongType(),
    total_revenue=REVENUE_TYPE,
    num_transactions=LongType(),
)

# Monthly subtotal tables, which let a merge skip reading unaffected months.
INVOICE_MONTHS = _build_schema(
    year_month=StringType(),
    invoice_no=StringType(),
    last_id=LongType(),
    revenue=REVENUE_TYPE,
)

CUSTOMER_MONTHS = _build_schema(
    year_month=StringType(),
    customer_id=LongType(),
    country=StringType(),
    first_id=LongType(),
    first_purchase=TimestampNTZType(),
    last_purchase=TimestampNTZType(),
    revenue=REVENUE_TYPE,
    valued_lines=LongType(),
)

PRODUCT_MONTHS = _build_schema(
    year_month=StringType(),
    stock_code=StringType(),
    description=StringType(),
    first_id=LongType(),
    items=LongType(),
    revenue=REVENUE_TYPE,
    price_sum=REVENUE_TYPE,
    priced_lines=LongType(),
)

# Header-to-column mappings for each type of source file.
RETAIL_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

SHOP_HEADERS = {
    "Order ID": "order_id",
    "Product": "product",
    "Quantity Ordered": "quantity_ordered",
    "Price Each": "price_each",
    "Order Date": "order_date",
    "Purchase Address": "purchase_address",
}

SPEND_HEADERS = {
    "Avg. Session Length": "avg_session_length",
    "Time on App": "time_on_app",
    "Time on Website": "time_on_website",
    "Length of Membership": "length_of_membership",
    "Yearly Amount Spent": "yearly_amount_spent",
}

HOUSE_HEADERS = {
    "id": "house_id",
    "date": "sale_date",
    "price": "price",
    "bedrooms": "bedrooms",
    "bathrooms": "bathrooms",
    "sqft_living": "sqft_living",
    "sqft_lot": "sqft_lot",
    "floors": "floors",
    "waterfront": "waterfront",
    "view": "view_rating",
    "condition": "condition_rating",
    "grade": "grade",
    "yr_built": "yr_built",
    "zipcode": "zipcode",
    "lat": "latitude",
    "long": "longitude",
}
