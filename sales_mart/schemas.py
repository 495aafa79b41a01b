"""Schemas of the raw input, the staging tables, the warehouse and the reports."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(29, 4)
TOTAL = DecimalType(38, 4)
MONEY = DecimalType(38, 2)

# The eight fields of an invoice line, as delivered.
TEXT_FIELDS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVOICE_LINES = _struct(
    *[(name, StringType()) for name in TEXT_FIELDS],
    ("file_name", StringType()),
    ("batch_id", LongType()),
    ("landed_at", TimestampNTZType()),
)

INVOICE_FILES = _struct(
    ("batch_id", LongType()),
    ("file_name", StringType()),
    ("landed_at", TimestampNTZType()),
    ("content", BinaryType()),
)

ORDER_ITEMS = _struct(
    ("id", LongType()),
    ("invoice_number", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", IntegerType()),
    ("invoice_date", StringType()),
    ("full_date", TimestampNTZType()),
    ("price", PRICE),
    ("customer_id", StringType()),
    ("country", StringType()),
    ("batch_id", LongType()),
)

DEFECTED_ORDER_ITEMS = _struct(
    ("id", LongType()),
    *[(name, StringType()) for name in TEXT_FIELDS],
    ("defect_reasons", ArrayType(StringType(), True)),
    ("batch_id", LongType()),
)

# Rejected records of uploaded files also keep the record as it stood in the file.
DEFECTED_RECORDS = _struct(*[(f.name, f.dataType) for f in DEFECTED_ORDER_ITEMS.fields], ("record", StringType()))

DIM_CUSTOMER = _struct(("customer_sk", StringType()), ("customer_id", StringType()))

DIM_PRODUCT = _struct(
    ("product_sk", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
)

DIM_DATE = _struct(
    ("date_sk", StringType()),
    ("full_date", TimestampNTZType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", StringType()),
)

DIM_LOCATION = _struct(("location_sk", StringType()), ("country", StringType()))

FACT_ORDER_ITEM = _struct(
    ("fact_order_item_sk", StringType()),
    ("invoice_number", StringType()),
    ("product_sk", StringType()),
    ("customer_sk", StringType()),
    ("date_sk", StringType()),
    ("location_sk", StringType()),
    ("quantity", IntegerType()),
    ("price", PRICE),
    ("amount", AMOUNT),
    ("batch_id", LongType()),
    ("year_month", StringType()),
)

FACT_ORDER = _struct(
    ("fact_order_sk", StringType()),
    ("invoice_number", StringType()),
    ("customer_sk", StringType()),
    ("location_sk", StringType()),
    ("min_date_sk", StringType()),
    ("max_date_sk", StringType()),
    ("total_amount", TOTAL),
)

# Stored tables carry a few extra columns for the loaders: the batch that
# introduced a product, the minute of each fact line, and the first and last
# minute of each order. Queries return the public columns above.
STORED_PRODUCT = _struct(
    *[(f.name, f.dataType) for f in DIM_PRODUCT.fields],
    ("batch_id", LongType()),
    ("batch_landed_at", TimestampNTZType()),
)

STORED_FACT_ORDER_ITEM = _struct(
    *[(f.name, f.dataType) for f in FACT_ORDER_ITEM.fields],
    ("full_date", TimestampNTZType()),
)

STORED_FACT_ORDER = _struct(
    *[(f.name, f.dataType) for f in FACT_ORDER.fields],
    ("min_full_date", TimestampNTZType()),
    ("max_full_date", TimestampNTZType()),
)

LOADED_BATCHES = _struct(("batch_id", LongType()), ("first_landed_at", TimestampNTZType()))

WAREHOUSE_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": STORED_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "fact_order_item": STORED_FACT_ORDER_ITEM,
    "fact_order": STORED_FACT_ORDER,
    "loaded_batches": LOADED_BATCHES,
}

PUBLIC_COLUMNS = {
    "dim_customer": DIM_CUSTOMER.fieldNames(),
    "dim_product": DIM_PRODUCT.fieldNames(),
    "dim_date": DIM_DATE.fieldNames(),
    "dim_location": DIM_LOCATION.fieldNames(),
    "fact_order_item": FACT_ORDER_ITEM.fieldNames(),
    "fact_order": FACT_ORDER.fieldNames(),
}
