"""Staged tables whose numbering is left open: content, density and stability of ids."""

import pytest
from pyspark.sql import functions as F

from sales_mart.jobs import star
from sales_mart.jobs.warehouse_sql import with_warehouse
from sales_mart.operators.numbering import place_in_table, with_stored_id
from sales_mart.plans.staging import ingest
from sales_mart.schemas import INVOICE_LINES, ORDER_ITEMS
from sales_mart.sources.lines import delivered_lines
from sales_mart.sources.tables import read_table
from sql_compare import differences, duck_tables

STAGED_SQL = with_warehouse(
    """
SELECT invoice_number, stock_code, description, quantity, invoice_date, full_date, price, customer_id,
       country, batch_id
FROM staged
"""
)

DEFECTS_SQL = with_warehouse(
    """
SELECT raw_invoice AS invoice, raw_stock_code AS stock_code, raw_description AS description,
       raw_quantity AS quantity, raw_invoice_date AS invoice_date, raw_price AS price,
       raw_customer_id AS customer_id, raw_country AS country, defect_reasons, batch_id
FROM delivered WHERE NOT is_valid
"""
)

LINE_FACT_SQL = with_warehouse(
    """
SELECT invoice_number, product_sk, customer_sk, date_sk, location_sk, quantity, price, amount, batch_id,
       year_month
FROM fact_order_item
"""
)


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_tables(odd_tables)


def _assert_dense(df, column):
    n = df.count()
    stats = df.agg(F.min(column), F.max(column), F.count_distinct(column)).first()
    assert (stats[0], stats[1], stats[2]) == ((1, n, n) if n else (None, None, 0))


@pytest.mark.parametrize("files", [1, 3])
def test_stored_rows_are_numbered_densely_over_uneven_files(spark, scratch, files):
    path = f"{scratch}/stored_{files}"
    for number in range(files):
        spark.range(10**number).withColumn("odd", F.col("id") % 2 == 1).coalesce(1).write.partitionBy("odd").mode("append").parquet(path)
    stored = spark.read.parquet(path)
    for odd in (True, False):
        side = stored.where(F.col("odd") == odd)
        numbered = with_stored_id(side.select(F.col("id").alias("value"), *place_in_table()))
        assert sorted(numbered.columns) == ["id", "value"]
        assert sorted(r["value"] for r in numbered.collect()) == sorted(r["id"] for r in side.collect())
        _assert_dense(numbered, "id")


def test_batches_delivered_again_add_nothing(spark):
    lines = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 6, "b"), (2, 6, "c")], "batch_id long, landed_at long, invoice string")
    assert sorted(r["invoice"] for r in delivered_lines(lines).collect()) == ["a", "a", "c"]


def test_line_fact_rows_and_keys(spark, odd_tables, odd_duck):
    fact = star.fact_order_item(spark, odd_tables)
    assert differences(fact.drop("fact_order_item_sk"), odd_duck, LINE_FACT_SQL) == []
    assert fact.select("fact_order_item_sk").distinct().count() == fact.count()
    again = star.fact_order_item(spark, odd_tables)
    assert sorted(tuple(r) for r in fact.collect()) == sorted(tuple(r) for r in again.collect())


def test_ingest_names_a_missing_column(spark, scratch):
    lines = spark.createDataFrame([], INVOICE_LINES).drop("price")
    with pytest.raises(ValueError, match="price"):
        ingest(spark, lines, f"{scratch}/staged", f"{scratch}/quarantine")


def test_ingest_of_nothing_gives_zero_counts_and_empty_typed_tables(spark, scratch):
    lines = spark.createDataFrame([], INVOICE_LINES)
    counts = ingest(spark, lines, f"{scratch}/staged", f"{scratch}/quarantine").first()
    assert tuple(counts) == (0, 0, 0)
    staged = read_table(spark, f"{scratch}/staged", ORDER_ITEMS)
    assert staged.count() == 0
    assert staged.schema == ORDER_ITEMS
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0


def test_ingest_replaces_earlier_tables(spark, odd_tables, scratch):
    lines = spark.read.parquet(f"{odd_tables}/invoice_lines.parquet")
    first = ingest(spark, lines, f"{scratch}/staged", f"{scratch}/quarantine").first()
    second = ingest(spark, lines, f"{scratch}/staged", f"{scratch}/quarantine").first()
    assert tuple(first) == tuple(second)
    assert read_table(spark, f"{scratch}/staged", ORDER_ITEMS).count() == first["valid_rows"]
