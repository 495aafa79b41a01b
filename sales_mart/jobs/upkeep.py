"""Jobs that tidy a built warehouse: merged spellings and forgotten customers."""

from pyspark.sql import DataFrame, SparkSession

from sales_mart.jobs import inputs
from sales_mart.jobs.warehouse_sql import key_sql, time_key_sql, with_warehouse
from sales_mart.plans.upkeep import TYPED_MEMBERS, forget_customers, merge_spellings
from sales_mart.plans.warehouse import Warehouse, full_etl
from sales_mart.session import run_dir

# How long a customer's name stays with the lines delivered for them.
KEEP_DAYS = 365


def _built(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A new warehouse of all delivered lines."""
    wh = Warehouse(spark, f"{run_dir(spark, job)}/warehouse")
    full_etl(spark, inputs.lines(spark, tables_dir), wh.root)
    return wh


def member_spelling_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge members that differ only in case or spacing, so that their sales count together; return those that went."""
    return merge_spellings(_built(spark, tables_dir, "member_spelling_merge"))


def customer_anonymisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip customers from lines received more than a year ago, as a retention policy demands; return the orders."""
    wh = _built(spark, tables_dir, "customer_anonymisation")
    forget_customers(wh, inputs.lines(spark, tables_dir), KEEP_DAYS)
    return wh.public("fact_order")


# What the jobs above return, stated in SQL over the same tables.

CUSTOMER_ANONYMISATION_SQL = with_warehouse(
    f"""
, stripped AS (
  SELECT f.* EXCLUDE (customer_sk),
         CASE WHEN first_landed_at >= (SELECT max(landed_at) FROM invoice_lines) - INTERVAL {24 * KEEP_DAYS} HOUR
              THEN f.customer_sk END AS customer_sk
  FROM fact_order_item f JOIN first_landing USING (batch_id)
)
SELECT {key_sql("invoice_number", "customer_sk", "location_sk")} AS fact_order_sk, invoice_number, customer_sk, location_sk,
       {time_key_sql("min(full_date)")} AS min_date_sk, {time_key_sql("max(full_date)")} AS max_date_sk,
       sum(amount) AS total_amount
FROM stripped GROUP BY invoice_number, customer_sk, location_sk
"""
)


def _merged_sql(table: str, natural: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, member, merged_into, lines, amount FROM (
  SELECT *, first_value(member) OVER (PARTITION BY spelling ORDER BY lines DESC, member) AS merged_into FROM (
    SELECT {natural} AS member, trim(lower(regexp_replace({natural}, '[ \\t\\r\\n\\x{{00A0}}]+', ' ', 'g'))) AS spelling,
           (SELECT count(*) FROM fact_order_item f WHERE f.{key} = d.{key}) AS lines,
           (SELECT coalesce(sum(amount), 0) FROM fact_order_item f WHERE f.{key} = d.{key}) AS amount
    FROM {table} d
  )
) WHERE member != merged_into"""


MEMBER_SPELLING_MERGE_SQL = with_warehouse(
    "\nUNION ALL".join(_merged_sql(table, *keys) for table, keys in TYPED_MEMBERS.items())
)
