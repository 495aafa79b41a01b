"""Jobs that build the star schema into an empty warehouse and query its joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.functions.dates import weekday_code, year_month_label
from sales_mart.functions.keys import surrogate_key as key_of
from sales_mart.functions.money import format_money as money_text
from sales_mart.functions.money import line_amount as amount_of
from sales_mart.functions.money import round_money as round2
from sales_mart.jobs import inputs
from sales_mart.jobs.warehouse_sql import key_sql, with_warehouse
from sales_mart.operators.members import new_members
from sales_mart.plans import star as builders
from sales_mart.schemas import TOTAL
from sales_mart.session import run_dir
from sales_mart.sources.tables import overwrite_table, read_table
from sales_mart.schemas import DIM_CUSTOMER, DIM_DATE, DIM_LOCATION, DIM_PRODUCT, FACT_ORDER, FACT_ORDER_ITEM


def _written(spark: SparkSession, name: str, df: DataFrame, schema) -> DataFrame:
    """Write a built table to a new run folder and return it read back."""
    path = f"{run_dir(spark, name)}/{name}"
    overwrite_table(df, path, schema)
    return read_table(spark, path, schema)


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged stock code with its MD5 surrogate key."""
    codes = inputs.staged(spark, tables_dir).select("stock_code").distinct()
    return codes.select("stock_code", key_of(F.col("stock_code")).alias("product_sk"))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the customer dimension."""
    return _written(spark, "dim_customer", builders.customer_members(inputs.staged(spark, tables_dir)), DIM_CUSTOMER)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the product dimension."""
    return _written(spark, "dim_product", builders.product_members(inputs.staged(spark, tables_dir)), DIM_PRODUCT)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the minute-level date dimension."""
    return _written(spark, "dim_date", builders.date_members(inputs.staged(spark, tables_dir)), DIM_DATE)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the location dimension."""
    return _written(spark, "dim_location", builders.location_members(inputs.staged(spark, tables_dir)), DIM_LOCATION)


def fact_order_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the line fact."""
    fact = builders.fact_lines(*inputs.staged_with_products(spark, tables_dir))
    return _written(spark, "fact_order_item", fact, FACT_ORDER_ITEM)


def fact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the order fact from all line fact rows."""
    return _written(spark, "fact_order", inputs.star(spark, tables_dir)["fact_order"], FACT_ORDER)


def lookup_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with their product key; lines of unknown codes drop."""
    joined = builders.attach_products(*inputs.staged_with_products(spark, tables_dir))
    return joined.select("invoice_number", "stock_code", "product_sk", "quantity", "price", "full_date")


def lookup_computed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with the date key of their parsed minute."""
    staged = inputs.staged_once(spark, tables_dir)
    dates = builders.date_members(staged).select("full_date", "date_sk")
    return staged.join(dates, "full_date").select("invoice_number", "invoice_date", "full_date", "date_sk")


def lookup_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with customer and location keys; no line drops."""
    staged = inputs.staged_once(spark, tables_dir)
    keyed = builders.with_member_key(staged, "customer_id", "customer_sk", builders.customer_members(staged))
    keyed = builders.with_member_key(keyed, "country", "location_sk", builders.location_members(staged))
    return keyed.select("invoice_number", "customer_id", "customer_sk", "country", "location_sk")


def _star_rows(star: dict) -> DataFrame:
    fact = star["fact_order_item"].select("invoice_number", "product_sk", "date_sk", "amount")
    products = star["dim_product"].select("product_sk", "stock_code", "description")
    dates = star["dim_date"].select("date_sk", "full_date", "year", "month")
    return fact.join(products, "product_sk").join(dates, "date_sk").select(
        "invoice_number", "stock_code", "description", "full_date", "year", "month", "amount"
    )


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line fact rows widened with product and calendar attributes."""
    return _star_rows(inputs.star(spark, tables_dir))


def role_date_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the minute and month of its first line (date in the role of first time)."""
    star = inputs.star(spark, tables_dir)
    dates = star["dim_date"].select(F.col("date_sk").alias("min_date_sk"), F.col("full_date").alias("first_time"), "year", "month")
    return star["fact_order"].join(dates, "min_date_sk").select(
        "fact_order_sk", "invoice_number", "first_time", "year", "month", "total_amount"
    )


def anti_join_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of valid lines that the stored customer dimension lacks."""
    staged = inputs.staged(spark, tables_dir)
    ids = staged.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return new_members(ids, inputs.stored_dims(spark, tables_dir)["customers"], "customer_id")


def anti_join_after_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch in landing order, the order groups no earlier batch had."""
    validated = inputs.validated_delivered(spark, tables_dir)
    from sales_mart.operators.validation import valid_typed

    rows = valid_typed(validated, F.col("landed_at").alias("first_landed_at"))
    keys = ["invoice_number", "customer_id", "country"]
    per_batch = rows.groupBy(*keys, "first_landed_at", "batch_id").agg(
        F.sum(amount_of(F.col("quantity"), F.col("price"))).cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    first = Window.partitionBy(*keys).orderBy("first_landed_at", "batch_id")
    return (
        per_batch.withColumn("_n", F.row_number().over(first))
        .where("_n = 1")
        .select("batch_id", *keys, "total_amount", "lines")
    )


def unmatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose stock code never has a description, so no product row."""
    dropped = builders.unmatched(*inputs.staged_with_products(spark, tables_dir))
    return dropped.select("invoice_number", "stock_code", "quantity", "price", "full_date", "customer_id", "batch_id")


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known countries of valid lines."""
    return builders.location_members(inputs.staged(spark, tables_dir)).select("country")


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact signed totals and line counts per (invoice, customer, country)."""
    rows = inputs.staged(spark, tables_dir)
    return rows.groupBy("invoice_number", "customer_id", "country").agg(
        F.sum(amount_of(F.col("quantity"), F.col("price"))).cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def grouped_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last minute of each order group and their date keys."""
    from sales_mart.functions.keys import time_key

    fact = inputs.star(spark, tables_dir)["fact_order_item"]
    grouped = fact.groupBy("invoice_number", "customer_sk", "location_sk").agg(
        F.min("full_date").alias("min_full_date"), F.max("full_date").alias("max_full_date")
    )
    return grouped.select(
        "invoice_number",
        "customer_sk",
        "location_sk",
        "min_full_date",
        "max_full_date",
        time_key(F.col("min_full_date")).alias("min_date_sk"),
        time_key(F.col("max_full_date")).alias("max_date_sk"),
    )


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock code's description from its latest valid line (ties: smallest text)."""
    return builders.product_members(inputs.staged(spark, tables_dir)).select("stock_code", "description")


def latest_per_key_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock code's description by the old rule: the largest invoice time text wins.

    Texts compare by code point, so '9/9/2010 8:00' beats '12/1/2010 8:00';
    ties on the text go to the smallest description.
    """
    rows = inputs.staged(spark, tables_dir).where(F.col("description").isNotNull())
    largest = rows.groupBy("stock_code").agg(F.max("invoice_date").alias("invoice_date"))
    best = rows.join(largest, ["stock_code", "invoice_date"], "left_semi")
    return best.groupBy("stock_code").agg(F.min("description").alias("description"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of every distinct minute of valid lines."""
    return builders.date_members(inputs.staged(spark, tables_dir)).select("full_date", "year", "month", "day")


def weekday_code_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday code of every calendar day with valid lines ('0' is Sunday)."""
    days = inputs.staged(spark, tables_dir).select(F.to_date("full_date").alias("day")).distinct()
    return days.select("day", weekday_code(F.col("day")).alias("weekday"))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed exact amount of every valid line."""
    rows = inputs.staged(spark, tables_dir)
    return rows.select(
        "invoice_number", "stock_code", "quantity", "price", amount_of(F.col("quantity"), F.col("price")).alias("amount")
    )


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order total and its value rounded half away from zero to cents."""
    orders = inputs.star(spark, tables_dir)["fact_order"]
    return orders.select("fact_order_sk", "total_amount", round2(F.col("total_amount")).alias("rounded"))


def year_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'YYYY-MM' label of every month with valid lines."""
    rows = inputs.staged(spark, tables_dir)
    months = rows.select(F.year("full_date").alias("year"), F.month("full_date").alias("month")).distinct()
    return months.select("year", "month", year_month_label(F.col("year"), F.col("month")).alias("year_month"))


def format_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line amount as two-decimal text."""
    rows = inputs.staged(spark, tables_dir)
    amounts = rows.select(amount_of(F.col("quantity"), F.col("price")).alias("amount")).distinct()
    return amounts.select("amount", money_text(F.col("amount")).alias("text"))



# What the jobs above return, stated in SQL over the same tables. The line
# fact's own key is left open, so the line fact itself has no statement here.

SURROGATE_KEY_SQL = with_warehouse(
    f"""
SELECT stock_code, {key_sql('stock_code')} AS product_sk FROM (SELECT DISTINCT stock_code FROM staged)
"""
)

DIM_CUSTOMER_SQL = with_warehouse("SELECT customer_sk, customer_id FROM dim_customer")

DIM_PRODUCT_SQL = with_warehouse("SELECT product_sk, stock_code, description FROM dim_product")

DIM_DATE_SQL = with_warehouse("SELECT date_sk, full_date, year, month, day, weekday FROM dim_date")

DIM_LOCATION_SQL = with_warehouse("SELECT location_sk, country FROM dim_location")

FACT_ORDER_SQL = with_warehouse(
    """
SELECT fact_order_sk, invoice_number, customer_sk, location_sk, min_date_sk, max_date_sk, total_amount
FROM fact_order
"""
)

LOOKUP_INNER_SQL = with_warehouse(
    """
SELECT s.invoice_number, s.stock_code, p.product_sk, s.quantity, s.price, s.full_date
FROM staged s JOIN dim_product p ON s.stock_code = p.stock_code
"""
)

LOOKUP_COMPUTED_KEY_SQL = with_warehouse(
    """
SELECT s.invoice_number, s.invoice_date, s.full_date, d.date_sk
FROM staged s JOIN dim_date d ON s.full_date = d.full_date
"""
)

LOOKUP_LEFT_SQL = with_warehouse(
    """
SELECT s.invoice_number, s.customer_id, c.customer_sk, s.country, l.location_sk
FROM staged s
LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
LEFT JOIN dim_location l ON s.country = l.country
"""
)

_STAR_ROWS = """
SELECT f.invoice_number, p.stock_code, p.description, d.full_date, d.year, d.month, f.amount
FROM fact_order_item f
JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_date d ON f.date_sk = d.date_sk
"""

STAR_JOIN_SQL = with_warehouse(_STAR_ROWS)

ROLE_DATE_JOIN_SQL = with_warehouse(
    """
SELECT o.fact_order_sk, o.invoice_number, d.full_date AS first_time, d.year, d.month, o.total_amount
FROM fact_order o JOIN dim_date d ON o.min_date_sk = d.date_sk
"""
)

ANTI_JOIN_NEW_KEYS_SQL = with_warehouse(
    """
SELECT DISTINCT customer_id FROM staged s
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_customer c WHERE c.customer_id = s.customer_id)
"""
)

ANTI_JOIN_AFTER_AGG_SQL = with_warehouse(
    """
SELECT batch_id, invoice_number, customer_id, country, total_amount, lines
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_number, customer_id, country
                               ORDER BY first_landed_at, batch_id) AS nth
  FROM (
    SELECT s.batch_id, f.first_landed_at, s.invoice_number, s.customer_id, s.country,
           CAST(sum(CAST(s.quantity AS DECIMAL(38,0)) * s.price) AS DECIMAL(38,4)) AS total_amount,
           count(*) AS lines
    FROM staged s JOIN first_landing f ON s.batch_id = f.batch_id
    GROUP BY s.batch_id, f.first_landed_at, s.invoice_number, s.customer_id, s.country
  )
) WHERE nth = 1
"""
)

UNMATCHED_LINES_SQL = with_warehouse(
    """
SELECT invoice_number, stock_code, quantity, price, full_date, customer_id, batch_id
FROM staged s WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.stock_code = s.stock_code)
"""
)

DISTINCT_MEMBERS_SQL = with_warehouse("SELECT DISTINCT country FROM staged WHERE country IS NOT NULL")

GROUPED_SUM_SQL = with_warehouse(
    """
SELECT invoice_number, customer_id, country,
       CAST(sum(CAST(quantity AS DECIMAL(38,0)) * price) AS DECIMAL(38,4)) AS total_amount,
       count(*) AS lines
FROM staged GROUP BY invoice_number, customer_id, country
"""
)

GROUPED_MIN_MAX_SQL = with_warehouse(
    """
SELECT invoice_number, customer_sk, location_sk, min_time AS min_full_date, max_time AS max_full_date,
       min_date_sk, max_date_sk
FROM fact_order
"""
)

LATEST_PER_KEY_SQL = with_warehouse("SELECT stock_code, description FROM dim_product")

LATEST_PER_KEY_TEXT_ORDER_SQL = with_warehouse(
    """
SELECT stock_code, description FROM (
  SELECT stock_code, description,
         row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date DESC, description ASC) AS pick
  FROM staged WHERE description IS NOT NULL AND stock_code IS NOT NULL
) WHERE pick = 1
"""
)

DATE_PARTS_SQL = with_warehouse("SELECT full_date, year, month, day FROM dim_date")

WEEKDAY_CODE_SQL = with_warehouse(
    """
SELECT DISTINCT CAST(full_date AS DATE) AS day, CAST(dayofweek(full_date) AS VARCHAR) AS weekday FROM staged
"""
)

LINE_AMOUNT_SQL = with_warehouse(
    """
SELECT invoice_number, stock_code, quantity, price,
       CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(29,4)) AS amount
FROM staged
"""
)

ROUND_MONEY_SQL = with_warehouse(
    """
SELECT fact_order_sk, total_amount, CAST(ROUND(total_amount, 2) AS DECIMAL(38,2)) AS rounded FROM fact_order
"""
)

YEAR_MONTH_LABEL_SQL = with_warehouse(
    """
SELECT DISTINCT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%Y-%m') AS year_month
FROM staged
"""
)

FORMAT_MONEY_SQL = with_warehouse(
    """
SELECT DISTINCT amount, CAST(CAST(ROUND(amount, 2) AS DECIMAL(38,2)) AS VARCHAR) AS text
FROM (SELECT CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(29,4)) AS amount FROM staged)
"""
)
