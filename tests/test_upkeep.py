"""Upkeep of a warehouse and loads of two feeds, on lines made up for the tests."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from sales_mart.plans.upkeep import forget_customers, merge_spellings
from sales_mart.plans.warehouse import Warehouse, full_etl
from sales_mart.schemas import DEFECTED_ORDER_ITEMS, DIM_CUSTOMER, INVOICE_LINES, ORDER_ITEMS, PUBLIC_COLUMNS
from sales_mart.sources.tables import read_table
from sql_compare import readings, spark_rows

OLD, NEW = datetime(2010, 1, 5), datetime(2011, 1, 5, 0, 0, 1)


def _lines(spark, rows):
    """Lines from (invoice, stock code, quantity, customer, country, batch, landed)."""
    full = [(i, code, "text", q, "1/4/2010 10:00", "1.5", who, where, "f", b, at) for i, code, q, who, where, b, at in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


def _tables(wh):
    return {name: sorted(spark_rows(wh.public(name)), key=str) for name in PUBLIC_COLUMNS}


@pytest.fixture()
def built(spark, scratch):
    def build(rows):
        wh, lines = Warehouse(spark, scratch), _lines(spark, rows)
        full_etl(spark, lines, scratch)
        return wh, lines

    return build


def test_spellings_merge_into_the_one_most_used(built):
    wh, _ = built(
        [
            ("i", "A", "1", "c", "United Kingdom", 1, OLD),
            ("i", "a", "2", "c", "united  kingdom ", 1, OLD),
            ("j", "a", "4", "C", "united  kingdom ", 2, NEW),
            ("k", "B", "8", None, "UnitedKingdom", 2, NEW),
        ]
    )
    found = {tuple(row) for row in merge_spellings(wh).collect()}
    assert found == {
        ("dim_product", "A", "a", 1, Decimal("1.5")),
        ("dim_customer", "C", "c", 1, Decimal("6")),
        ("dim_location", "United Kingdom", "united  kingdom ", 1, Decimal("1.5")),
    }
    orders = {row["invoice_number"]: row["total_amount"] for row in wh.public("fact_order").collect()}
    assert orders == {"i": Decimal("4.5"), "j": Decimal("6"), "k": Decimal("12")}
    assert wh.table("fact_order").count() == 3 and wh.table("dim_product").count() == 2
    before = _tables(wh)
    assert merge_spellings(wh).count() == 0 and _tables(wh) == before


def test_lines_are_read_once_to_find_merged_members(built, monkeypatch):
    wh, _ = built([("i", "A", "1", "c", "UK", 1, OLD), ("i", "a", "2", "C", "uk", 2, NEW), ("j", None, "2", None, None, 2, NEW)])
    found, stage_run = [], Warehouse.stage_run

    def noted(self, name, df):
        found.append(readings(df, "fact_order_item"))
        return stage_run(self, name, df)

    monkeypatch.setattr(Warehouse, "stage_run", noted)
    assert merge_spellings(wh).count() == 3
    assert sum(found) == 1


def test_members_with_equal_keys_or_no_name_merge_as_before(spark, scratch):
    wh = Warehouse(spark, scratch)
    customers = [("own", "c"), ("own", "C"), ("x", None), ("y", None), ("z", " c"), ("u", "d"), ("v", "d")]
    wh.seed(customers=spark.createDataFrame(customers, DIM_CUSTOMER))
    wh.load(_lines(spark, [("i", "A", "1", "c", "UK", 1, OLD), ("i", "A", "2", None, None, 1, OLD)]))
    assert {tuple(row) for row in merge_spellings(wh).collect()} == {
        ("dim_customer", " c", "C", 0, Decimal("0")),
        ("dim_customer", "d", "d", 0, Decimal("0")),
    }
    assert {row["customer_sk"] for row in wh.table("dim_customer").collect()} == {"own", "x", "y", "u"}


def test_customers_are_forgotten_with_their_old_deliveries(spark, built):
    wh, lines = built(
        [
            ("i", "A", "1", "gone", "UK", 1, OLD),
            ("i", "A", "2", "stays", "UK", 1, OLD),
            ("i", "A", "0", "defect", "UK", 1, OLD),
            ("i", "A", "4", "stays", "UK", 2, NEW),
            # Landed exactly at the cut-off.
            ("j", "A", "8", "edge", "UK", 3, datetime(2010, 1, 5, 0, 0, 1)),
        ]
    )
    for _ in range(2):
        forget_customers(wh, lines, keep_days=365)
        assert {row["customer_id"] for row in wh.public("dim_customer").collect()} == {"stays", "edge"}
        orders = sorted((r["invoice_number"], r["customer_sk"] is None, r["total_amount"]) for r in wh.public("fact_order").collect())
        assert orders == [("i", False, 6), ("i", True, Decimal("4.5")), ("j", False, 12)]
        staged = read_table(spark, wh.path("order_items"), ORDER_ITEMS).collect()
        assert sorted((r["quantity"], r["customer_id"]) for r in staged if r["customer_id"]) == [(4, "stays"), (8, "edge")]
        assert len(staged) == 4
        assert [r["customer_id"] for r in read_table(spark, wh.path("defected_order_items"), DEFECTED_ORDER_ITEMS).collect()] == [None]


def test_forgetting_reads_deliveries_once_and_writes_tables_once(spark, scratch, monkeypatch):
    rows = [("i", "A", "1", "gone", "UK", 1, OLD), ("i", "A", "2", "stays", "UK", 2, NEW), ("i", "A", "2", "late", "UK", 1, NEW)]
    _lines(spark, rows).write.parquet(f"{scratch}/deliveries")
    lines, wh = spark.read.parquet(f"{scratch}/deliveries"), Warehouse(spark, f"{scratch}/warehouse")
    full_etl(spark, lines, wh.root)
    found, save = Counter(), DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        found.update({table: readings(self._df, f"{scratch}/{table}") for table in ("deliveries", "warehouse/_stripped")})
        return save(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    forget_customers(wh, lines, keep_days=365)
    assert found == {"deliveries": 1, "warehouse/_stripped": 0}
    staged = read_table(spark, wh.path("order_items"), ORDER_ITEMS).collect()
    assert {(row["quantity"], row["customer_id"]) for row in staged} == {(1, None), (2, "stays")}
    assert sorted(row["id"] for row in staged) == [1, 2]
