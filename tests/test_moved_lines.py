"""How often lines are moved and stored on their way into the warehouse, on lines made up for the tests."""

import re
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from sales_mart.operators import numbering
from sales_mart.operators.members import lookup_key
from sales_mart.operators.validation import defects_as_text, kept_by_outcome, validate, valid_typed
from sales_mart.plans import star
from sales_mart.plans.selling import fill_from_invoice
from sales_mart.plans.staging import ingest
from sales_mart.plans.warehouse import LINE_ORDER, LINE_PARTITIONS
from sales_mart.schemas import DIM_CUSTOMER, DIM_LOCATION, INVOICE_LINES
from sales_mart.sources.lines import spread_evenly
from sales_mart.streaming.load import StreamedWarehouse
from sql_compare import readings, spark_rows

AT = datetime(2010, 1, 5)


def _lines(spark, rows):
    """Lines from (invoice, stock code, customer, country, batch)."""
    full = [(i, code, "text", "2", "1/4/2010 10:00", "1.5", who, where, "f", b, AT) for i, code, who, where, b in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


def _moves(df, column):
    """The exchanges of a plan that deal rows out by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [keys for keys in re.findall(r"Exchange \w+partitioning\(([^)]*)", plan) if column in keys]


def test_line_fact_moves_lines_once_and_numbers_copies(spark):
    rows = [("i", "A", "c", "France", 1)] * 3 + [("i", "A", "c", "France", 2), ("j", "B", None, None, 1), ("j", "X", None, None, 1)]
    lines = valid_typed(validate(_lines(spark, rows)))
    products = spark.createDataFrame([("a", "A"), ("b", "B")], "product_sk string, stock_code string")
    customers = spark.createDataFrame([("own", "c")], "customer_sk string, customer_id string")
    fact = star.fact_lines(lines, products, customers)
    assert len(_moves(fact, "batch_id")) == 1
    found = fact.collect()
    assert len({row["fact_order_item_sk"] for row in found}) == len(found) == 5
    assert sorted((row["product_sk"], row["customer_sk"] or "") for row in found) == [("a", "own")] * 4 + [("b", "")]


def test_lines_are_read_once_to_look_up_their_members(spark, scratch):
    rows = [("i", "A", "c", "France", 1)] * 2 + [("i", "A", None, "France", 1), ("j", "A", "d", None, 1), ("j", "A", None, None, 2), ("k", "A", "", "Spain", 2)]
    staged = _lines(spark, rows).select(F.col("invoice").alias("invoice_number"), "stock_code", "customer_id", "country")
    staged.write.parquet(f"{scratch}/staged")
    customers = spark.createDataFrame([("own2", "c"), ("own", "c"), ("none", None), ("empty", "")], DIM_CUSTOMER)
    locations = spark.createDataFrame([("fr", "France")], DIM_LOCATION)
    keyed = lookup_key(spark.read.parquet(f"{scratch}/staged"), customers, "customer_id", "customer_sk")
    keyed = lookup_key(keyed, locations, "country", "location_sk")
    assert readings(keyed, "staged") == 1
    expected = [("i", None, "fr"), ("i", "own", "fr"), ("i", "own", "fr"), ("j", None, None), ("j", None, None), ("k", "empty", None)]
    assert sorted(map(tuple, keyed.select("invoice_number", "customer_sk", "location_sk").collect()), key=str) == sorted(expected, key=str)


def test_lines_without_a_member_are_dealt_out(spark):
    # An invoice may be called like a member.
    lines = _lines(spark, [("France", "A", "c", None, 1), ("j", "A", "c", None, 1), ("k", "A", "c", "France", 1)])
    found = lookup_key(lines, spark.createDataFrame([("fr", "France")], DIM_LOCATION), "country", "location_sk", spread="invoice")
    assert "invoice" in _moves(found, "country")[0]
    assert {(row["invoice"], row["location_sk"]) for row in found.collect()} == {("France", None), ("j", None), ("k", "fr")}


def test_only_lines_that_lie_unevenly_are_spread(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    lines = _lines(spark, [("i", "A", "c", "France", b) for b in range(8 * cores)])
    lines.repartition(2 * cores).write.parquet(f"{scratch}/even")
    lines.coalesce(1).write.parquet(f"{scratch}/one_file")
    for name, moves in (("even", 0), ("one_file", 1 if cores > 2 else 0)):
        spread = spread_evenly(spark.read.parquet(f"{scratch}/{name}"))
        assert len(_moves(spread, "batch_id")) == moves
        assert spark_rows(spread.orderBy("batch_id")) == spark_rows(lines.orderBy("batch_id"))
    assert spread_evenly(lines.where("batch_id < 0")).isEmpty()


def _refuse_partitions(self, *columns):
    raise AssertionError("a partitioned write sorts all rows by its partitions")


def test_ingest_parts_lines_without_sorting_them(spark, scratch, monkeypatch):
    lines = _lines(spark, [("i", "A", "c", "France", 1), (None, "B", "c", "Spain", 1), ("j", "C", "c", "France", 2)])
    monkeypatch.setattr(DataFrameWriter, "partitionBy", _refuse_partitions)
    assert tuple(ingest(spark, lines, f"{scratch}/staged", f"{scratch}/quarantine").first()) == (3, 2, 1)


def test_stored_line_fact_is_sorted_once(spark):
    lines = valid_typed(validate(_lines(spark, [("i", "A", "c", "France", 1)] * 3)))
    fact = star.fact_lines(lines, spark.createDataFrame([("a", "A")], "product_sk string, stock_code string"))
    stored = fact.sortWithinPartitions(*LINE_PARTITIONS, *LINE_ORDER)
    assert stored._jdf.queryExecution().executedPlan().toString().count("Sort [batch_id") == 1


def test_tasks_that_number_copies_grow_in_number_not_in_size(spark, monkeypatch):
    tasks = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(numbering, "SORTED_ROWS", 10)
    numbered = numbering.with_copy_numbers(spark.range(10 * tasks - 5), ["id"], ["id"])
    assert f", {tasks}), REPARTITION_BY_NUM" in numbered._jdf.queryExecution().executedPlan().toString()


def test_streamed_rows_replace_their_micro_batch_without_a_sort(spark, scratch, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "partitionBy", _refuse_partitions)
    wh = StreamedWarehouse(spark, scratch)
    rows = spark.createDataFrame([("f", "France"), ("s", "Spain")], DIM_LOCATION)
    wh._write("dim_location", rows, 0)
    assert wh._write("dim_location", rows, 1).count() == 2
    assert wh._write("dim_location", rows.where("country = 'Spain'"), 1).count() == 1
    assert wh._streamed("dim_location").where("epoch = 0").count() == 2


def test_stored_lines_hold_only_what_their_outcome_needs(spark):
    checked = validate(_lines(spark, [("i", "A", "NA", "France", 1), (None, "B", "c", "NA", 1)]))
    kept = kept_by_outcome(checked)
    assert spark_rows(valid_typed(kept)) == spark_rows(valid_typed(checked))
    assert spark_rows(defects_as_text(kept)) == spark_rows(defects_as_text(checked))
    assert kept.where("is_valid AND (invoice IS NOT NULL OR country IS NOT NULL)").isEmpty()
    assert kept.where("NOT is_valid AND _c_stock_code IS NOT NULL").isEmpty()


def test_missing_customer_and_country_are_filled_in_one_go(spark):
    rows = [("i", "A", "c", None, 1), ("i", "B", None, "France", 1), ("i", "C", None, "Spain", 1), ("j", "D", None, None, 1)]
    staged = valid_typed(validate(_lines(spark, rows)))
    filled = fill_from_invoice(staged, "customer_id", "country")
    assert sorted(tuple(row) for row in filled.select("stock_code", "customer_id", "country").collect()) == [
        ("A", "c", None),
        ("B", "c", "France"),
        ("C", "c", "Spain"),
        ("D", None, None),
    ]
    assert len(_moves(filled, "invoice_number")) <= 3
