"""Streaming jobs stopped and restarted give the batch result.

The test lands the ``odd`` invoice lines as a sequence of files in landing
order, runs each stream over the first half, stops it, lands the rest and
runs it again from its checkpoint. The final state must equal what the batch
jobs state for the whole table.
"""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from sales_mart.jobs.inputs import stored_dims
from sales_mart.plans.warehouse import Warehouse
from sales_mart.jobs.warehouse_sql import with_warehouse
from sales_mart.schemas import DIM_PRODUCT, INVOICE_LINES, PUBLIC_COLUMNS
from sales_mart.streaming import ingest, load, revenue
from sales_mart.streaming.load import StreamedWarehouse
from sql_compare import differences, duck_tables, spark_rows
from test_staging_and_ids import DEFECTS_SQL, STAGED_SQL

FILES = 6


def _land(lines, folder, first, last):
    """Write delivery groups ``first``..``last - 1`` as files of ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        part = lines[i]
        pq.write_table(part, f"{folder}/part-{i:03d}.parquet")
        # Landing order is file order for the stream source.
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def _deliveries(tables_dir):
    table = pq.read_table(f"{tables_dir}/invoice_lines.parquet")
    table = table.sort_by([("landed_at", "ascending"), ("batch_id", "ascending")])
    times = table.column("landed_at").to_pylist()
    distinct = sorted(set(times))
    size = -(-len(distinct) // FILES)
    groups = []
    for k in range(0, len(distinct), size):
        lo, hi = distinct[k], distinct[min(k + size, len(distinct)) - 1]
        mask = pc.and_(pc.greater_equal(table.column("landed_at"), lo), pc.less_equal(table.column("landed_at"), hi))
        group = table.filter(mask)
        # Each group lands as two files, so that deliveries are split over files.
        groups += [group.slice(0, len(group) // 2), group.slice(len(group) // 2)]
    return groups


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_tables(odd_tables)


@pytest.fixture(scope="module")
def deliveries(odd_tables):
    return _deliveries(odd_tables)


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, deliveries, odd_duck, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/stream"
    half = len(deliveries) // 2
    _land(deliveries, landing, 0, half)
    ingest.ingest_stream(spark, landing, out, max_files_per_trigger=1)
    _land(deliveries, landing, half, len(deliveries))
    ingest.ingest_stream(spark, landing, out, max_files_per_trigger=2)
    assert differences(ingest.staged(spark, out), odd_duck, STAGED_SQL) == []
    assert differences(ingest.quarantined(spark, out), odd_duck, DEFECTS_SQL) == []


def test_revenue_stream_counts_late_lines_in_their_month(spark, deliveries, odd_duck, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/stream"
    half = len(deliveries) // 2
    _land(deliveries, landing, 0, half)
    revenue.revenue_stream(spark, landing, out, max_files_per_trigger=1)
    _land(deliveries, landing, half, len(deliveries))
    revenue.revenue_stream(spark, landing, out)
    expected = with_warehouse(
        """
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(ROUND(sum(CAST(quantity AS DECIMAL(38,0)) * price), 2) AS DECIMAL(38,2)) AS revenue,
       count(*) AS lines
FROM staged GROUP BY 1, 2
"""
    )
    assert differences(revenue.monthly_revenue(spark, out), odd_duck, expected) == []


def _mixed_files():
    """Made-up deliveries cut into files that arrive in no useful order.

    Product N is first described by batch 2, product M by batch 3 and product S is stored. Batch 1's repeat
    arrives before its first delivery, and batch 2 lies on both sides of the others.
    """
    day = [datetime(2010, 2, d) for d in range(1, 8)]

    def line(batch, landed, invoice, code, text, when="1/8/2010 17:37", customer="7"):
        return (invoice, code, text, "2", when, "1.25", customer, "France", f"f{batch}", batch, landed)

    def first(landed):
        return [line(1, landed, "1", "S", None), line(1, landed, "2", "N", None), line(1, landed, "2", "M", "m1")]

    second = [line(2, day[1], "1", "N", "n", customer=None)] * 2 + [line(2, day[1], "2", "N", "nn", "1/9/2010 8:00")]
    third = [line(3, day[2], "3", "M", "m3", "1/10/2010 9:00"), line(3, day[2], "2", "K", None)]
    return [third[:1], first(day[5]), second[:1], first(day[0])[1:], third[1:] + second[1:2], first(day[0])[:1], second[2:]]


@pytest.mark.parametrize("files_per_trigger", [1, 2, None])
def test_loaded_tables_do_not_depend_on_the_order_of_files(spark, scratch, files_per_trigger):
    files = _mixed_files()
    stored = spark.createDataFrame([("sk", "S", "old")], DIM_PRODUCT)
    batch = Warehouse(spark, f"{scratch}/batch")
    batch.seed(products=stored)
    batch.load(spark.createDataFrame([row for rows in files for row in rows], INVOICE_LINES))
    streamed = StreamedWarehouse(spark, f"{scratch}/streamed")
    streamed.seed(products=stored)
    schema = to_arrow_schema(INVOICE_LINES)
    tables = [pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema) for rows in files]
    _land(tables, f"{scratch}/landing", 0, len(tables))
    load.load_stream(spark, f"{scratch}/landing", streamed, f"{scratch}/checkpoint", files_per_trigger)
    for name in PUBLIC_COLUMNS:
        assert sorted(spark_rows(streamed.public(name)), key=str) == sorted(spark_rows(batch.public(name)), key=str), name


def test_a_replayed_micro_batch_changes_nothing(spark, scratch):
    files = [spark.createDataFrame(rows, INVOICE_LINES) for rows in _mixed_files()]
    wh = StreamedWarehouse(spark, f"{scratch}/warehouse")
    wh.seed()
    for epoch in (0, 1, 2, 3):
        wh.add(files[epoch], epoch)
    before = {name: sorted(spark_rows(wh.public(name)), key=str) for name in PUBLIC_COLUMNS}
    wh.add(files[3], 3)
    assert {name: sorted(spark_rows(wh.public(name)), key=str) for name in PUBLIC_COLUMNS} == before
