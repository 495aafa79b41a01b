"""Streaming jobs run to completion over the delivered invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from sales_mart.jobs import inputs
from sales_mart.jobs.warehouse_sql import with_warehouse
from sales_mart.session import run_dir
from sales_mart.streaming import ingest, load, revenue


def _source(tables_dir: str) -> str:
    # A pattern that only this table matches: the file stream source takes a single file by a pattern only.
    return f"{tables_dir}/invoice_lines.parque[t]"


def streaming_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream deliveries into staging and quarantine; return the staged valid lines."""
    out = f"{run_dir(spark, 'streaming_ingest')}/stream"
    ingest.ingest_stream(spark, _source(tables_dir), out)
    return ingest.staged(spark, out)


def streaming_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream deliveries into the stored warehouse; return the order fact."""
    wh = load.StreamedWarehouse(spark, f"{run_dir(spark, 'streaming_load')}/warehouse")
    wh.seed(**inputs.stored_dims(spark, tables_dir))
    load.load_stream(spark, _source(tables_dir), wh, f"{wh.root}_checkpoint")
    return wh.public("fact_order")


def streaming_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream deliveries into monthly revenue; return the final monthly totals."""
    out = f"{run_dir(spark, 'streaming_monthly_revenue')}/stream"
    revenue.revenue_stream(spark, _source(tables_dir), out)
    return revenue.monthly_revenue(spark, out)


# What the jobs above return once the whole table has been consumed, stated
# in SQL over the same tables.

STREAMING_INGEST_SQL = with_warehouse(
    """
SELECT invoice_number, stock_code, description, quantity, invoice_date, full_date, price, customer_id,
       country, batch_id
FROM staged
"""
)

STREAMING_MONTHLY_REVENUE_SQL = with_warehouse(
    """
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(ROUND(sum(CAST(quantity AS DECIMAL(38,0)) * price), 2) AS DECIMAL(38,2)) AS revenue,
       count(*) AS lines
FROM staged GROUP BY 1, 2
"""
)
