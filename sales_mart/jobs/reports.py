"""Report jobs over the star schema of all delivered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.jobs import inputs
from sales_mart.jobs.warehouse_sql import with_warehouse
from sales_mart.plans import reports as rp
from sales_mart.plans.warehouse import Warehouse, full_etl
from sales_mart.schemas import TOTAL
from sales_mart.session import run_dir, work_root
from sales_mart.sources.report_sink import read_report_lines, write_report

YEAR, THROUGH_MONTH, TOP_N = 2010, 4, 5


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.top_customers(star["fact_order"], star["dim_customer"], TOP_N)


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.top_products_by_month(star["fact_order_item"], star["dim_product"], YEAR, THROUGH_MONTH, TOP_N)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.monthly_revenue(star["fact_order"], star["dim_date"])


def rank_over_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by exact revenue within every month of line time."""
    star = inputs.star(spark, tables_dir)
    monthly = rp.monthly_product_revenue(star["fact_order_item"], star["dim_product"])
    return rp.rank_products_by_month(monthly)


def filter_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-ranked products of every month."""
    return rank_over_aggregate(spark, tables_dir).where(F.col("rank") <= TOP_N)


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide line rows whose own minute falls in 2010 up to April."""
    star = inputs.star(spark, tables_dir)
    fact = star["fact_order_item"].where(
        (F.col("year_month") >= f"{YEAR:04d}-01") & (F.col("year_month") <= f"{YEAR:04d}-{THROUGH_MONTH:02d}")
    )
    products = star["dim_product"].select("product_sk", "stock_code", "description")
    dates = star["dim_date"].select("date_sk", "full_date", "year", "month")
    return (
        fact.select("invoice_number", "product_sk", "date_sk", "amount")
        .join(products, "product_sk")
        .join(dates, "date_sk")
        .select("invoice_number", "stock_code", "description", "full_date", "year", "month", "amount")
    )


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the highest total net revenue, with positions."""
    star = inputs.star(spark, tables_dir)
    per_product = star["fact_order_item"].groupBy("product_sk").agg(F.sum("amount").alias("revenue"))
    named = per_product.join(star["dim_product"].select("product_sk", "stock_code"), "product_sk")
    best = named.orderBy(F.desc("revenue"), F.asc("stock_code")).limit(TOP_N)
    # At most TOP_N rows: numbering them in one task is bounded.
    w = Window.orderBy(F.desc("revenue"), F.asc("stock_code"))
    return best.select(
        F.row_number().over(w).cast("int").alias("position"), "stock_code", F.col("revenue").cast(TOTAL).alias("revenue")
    )


def multi_key_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly top-five ranking sorted by year, month and revenue, with positions.

    The input holds at most five rows per month, so the global numbering is
    over a bounded set.
    """
    ranked = filter_rank(spark, tables_dir)
    order = [F.asc("year"), F.asc("month"), F.desc("revenue"), F.asc("stock_code")]
    w = Window.orderBy(*order)
    return (
        ranked.select(F.row_number().over(w).cast("long").alias("position"), "year", "month", "stock_code", "revenue")
        .orderBy("position")
    )


def report_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of each report in its sort order."""
    return rp.report_head(rp.reports(inputs.star(spark, tables_dir), YEAR, THROUGH_MONTH, TOP_N))


def order_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket size next to monthly revenue: orders and their mean value per month."""
    star = inputs.star(spark, tables_dir)
    return rp.order_value_by_month(star["fact_order"], star["dim_date"])


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.revenue_by_country(star["fact_order_item"], star["dim_location"])


def orders_spanning_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.orders_spanning_months(star["fact_order"], star["dim_date"])


def line_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = inputs.star(spark, tables_dir)
    return rp.line_order_reconciliation(star["fact_order_item"], star["fact_order"], star["dim_date"])


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of known customers by first-order month, with their repeat share."""
    star = inputs.star(spark, tables_dir)
    return rp.customer_repeat_rate(star["fact_order"], star["dim_date"])


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold and returned quantity per stock code over the line fact."""
    star = inputs.star(spark, tables_dir)
    return rp.return_rate_by_product(star["fact_order_item"], star["dim_product"])


def export_reports(spark: SparkSession, named: dict, out_dir: str) -> DataFrame:
    """Write each report to the CSV file ``out_dir/<name>.csv``; return the written lines."""
    parts = []
    for name, df in named.items():
        path = f"{out_dir}/{name}.csv"
        write_report(df, path, rp.report_order(name))
        parts.append(read_report_lines(spark, path, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the three reports as CSV files and return their lines."""
    named = rp.reports(inputs.star(spark, tables_dir), YEAR, THROUGH_MONTH, TOP_N)
    return export_reports(spark, named, f"{work_root(spark)}/report_csv_sink")


def publish(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Compute the reports from a loaded warehouse and export them; return row counts."""
    lines = export_reports(spark, rp.reports(wh.star(), YEAR, THROUGH_MONTH, TOP_N), out_dir)
    return lines.where(F.col("line_no") > 1).groupBy("report").agg(F.count(F.lit(1)).alias("rows"))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into an empty warehouse, then the three reports exported as CSV.

    A failing load raises before any report is written.
    """
    root = run_dir(spark, "publish_reports")
    full_etl(spark, inputs.lines(spark, tables_dir), f"{root}/warehouse")
    return publish(spark, Warehouse(spark, f"{root}/warehouse"), f"{root}/reports")


# What the jobs above return, stated in SQL over the same tables.

_TOP_CUSTOMERS = f"""
SELECT customer_id, total_spent FROM (
  SELECT c.customer_id, CAST(ROUND(sum(o.total_amount), 2) AS DECIMAL(38,2)) AS total_spent
  FROM fact_order o JOIN dim_customer c ON o.customer_sk = c.customer_sk
  GROUP BY c.customer_id
) ORDER BY total_spent DESC, customer_id ASC LIMIT {TOP_N}
"""

_MONTHLY_PRODUCTS = """
SELECT d.year, d.month, p.stock_code, p.description, CAST(sum(f.amount) AS DECIMAL(38,4)) AS revenue,
       CAST(row_number() OVER (PARTITION BY d.year, d.month
                               ORDER BY sum(f.amount) DESC, p.stock_code ASC) AS INTEGER) AS rank
FROM fact_order_item f
JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_date d ON f.date_sk = d.date_sk
GROUP BY d.year, d.month, p.stock_code, p.description
"""

_TOP_PRODUCTS_BY_MONTH = f"""
SELECT year, month, stock_code, description, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS total_revenue
FROM ({_MONTHLY_PRODUCTS})
WHERE year = {YEAR} AND month <= {THROUGH_MONTH} AND rank <= {TOP_N}
"""

_MONTHLY_REVENUE = """
SELECT d.year, d.month, CAST(ROUND(sum(o.total_amount), 2) AS DECIMAL(38,2)) AS monthly_revenue,
       printf('%04d-%02d', d.year, d.month) AS year_month
FROM fact_order o JOIN dim_date d ON o.min_date_sk = d.date_sk
GROUP BY d.year, d.month
"""

TOP_CUSTOMERS_SQL = with_warehouse(_TOP_CUSTOMERS)

TOP_PRODUCTS_BY_MONTH_SQL = with_warehouse(_TOP_PRODUCTS_BY_MONTH)

MONTHLY_REVENUE_SQL = with_warehouse(_MONTHLY_REVENUE)

RANK_OVER_AGGREGATE_SQL = with_warehouse(_MONTHLY_PRODUCTS)

FILTER_RANK_SQL = with_warehouse(f"SELECT * FROM ({_MONTHLY_PRODUCTS}) WHERE rank <= {TOP_N}")

FILTER_PERIOD_SQL = with_warehouse(
    f"""
SELECT f.invoice_number, p.stock_code, p.description, d.full_date, d.year, d.month, f.amount
FROM fact_order_item f
JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_date d ON f.date_sk = d.date_sk
WHERE d.year = {YEAR} AND d.month <= {THROUGH_MONTH}
"""
)

TOP_K_SQL = with_warehouse(
    f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC) AS INTEGER) AS position,
       stock_code, revenue
FROM (
  SELECT p.stock_code, CAST(sum(f.amount) AS DECIMAL(38,4)) AS revenue
  FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
  GROUP BY p.stock_code
) QUALIFY position <= {TOP_N}
"""
)

MULTI_KEY_SORT_SQL = with_warehouse(
    f"""
SELECT row_number() OVER (ORDER BY year, month, revenue DESC, stock_code) AS position,
       year, month, stock_code, revenue
FROM ({_MONTHLY_PRODUCTS}) WHERE rank <= {TOP_N}
"""
)

REPORT_HEAD_SQL = with_warehouse(
    f"""
SELECT 'top_customers' AS report,
       CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS position,
       customer_id AS label, total_spent AS value
FROM ({_TOP_CUSTOMERS}) QUALIFY position <= 5
UNION ALL
SELECT 'top_products_by_month',
       CAST(row_number() OVER (ORDER BY year, month, total_revenue DESC, stock_code) AS INTEGER) AS position,
       printf('%04d-%02d', year, month) || ' ' || stock_code, total_revenue
FROM ({_TOP_PRODUCTS_BY_MONTH}) QUALIFY position <= 5
UNION ALL
SELECT 'monthly_revenue',
       CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS position, year_month, monthly_revenue
FROM ({_MONTHLY_REVENUE}) QUALIFY position <= 5
"""
)

ORDER_VALUE_BY_MONTH_SQL = with_warehouse(
    """
SELECT year, month, orders,
       CAST(CAST(sign(total) * ((2 * abs(total) + 100 * orders) // (200 * orders)) AS DECIMAL(30,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS mean_order_value,
       printf('%04d-%02d', year, month) AS year_month
FROM (
  SELECT d.year, d.month, count(*) AS orders, CAST(sum(o.total_amount) * 10000 AS HUGEINT) AS total
  FROM fact_order o JOIN dim_date d ON o.min_date_sk = d.date_sk GROUP BY d.year, d.month
)
"""
)

REVENUE_BY_COUNTRY_SQL = with_warehouse(
    """
SELECT l.country, CAST(ROUND(sum(f.amount), 2) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT f.customer_sk) AS customers
FROM fact_order_item f LEFT JOIN dim_location l ON f.location_sk = l.location_sk
GROUP BY l.country
"""
)

ORDERS_SPANNING_MONTHS_SQL = with_warehouse(
    """
SELECT fact_order_sk, invoice_number, min_time AS first_time, max_time AS last_time, total_amount
FROM fact_order WHERE strftime(min_time, '%Y-%m') <> strftime(max_time, '%Y-%m')
"""
)

LINE_ORDER_RECONCILIATION_SQL = with_warehouse(
    """
SELECT (SELECT CAST(sum(amount) AS DECIMAL(38,4)) FROM fact_order_item) AS line_total,
       (SELECT CAST(sum(total_amount) AS DECIMAL(38,4)) FROM fact_order) AS order_total,
       (SELECT CAST(sum(m) AS DECIMAL(38,4)) FROM (
          SELECT sum(o.total_amount) AS m FROM fact_order o JOIN dim_date d ON o.min_date_sk = d.date_sk
          GROUP BY d.year, d.month)) AS monthly_total,
       (SELECT count(*) FROM fact_order_item) AS line_count,
       (SELECT count(*) FROM fact_order) AS order_count
"""
)


CUSTOMER_REPEAT_RATE_SQL = with_warehouse(
    """
SELECT CAST(cohort // 100 AS INTEGER) AS cohort_year, CAST(cohort % 100 AS INTEGER) AS cohort_month,
       count(*) AS customers, count(*) FILTER (WHERE months >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM (
  SELECT customer_sk, min(year(min_time) * 100 + month(min_time)) AS cohort,
         count(DISTINCT year(min_time) * 100 + month(min_time)) AS months
  FROM fact_order WHERE customer_sk IS NOT NULL GROUP BY customer_sk)
GROUP BY cohort
"""
)

RETURN_RATE_BY_PRODUCT_SQL = with_warehouse(
    """
SELECT p.stock_code,
       CAST(sum(CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END) AS BIGINT) AS sold_quantity,
       CAST(sum(CASE WHEN f.quantity < 0 THEN -f.quantity ELSE 0 END) AS BIGINT) AS returned_quantity,
       CASE WHEN sum(CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END) > 0
            THEN CAST(sum(CASE WHEN f.quantity < 0 THEN -f.quantity ELSE 0 END) AS DOUBLE)
                 / CAST(sum(CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END) AS DOUBLE) END AS return_rate
FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY p.stock_code
"""
)


def _csv_text(value: str) -> str:
    return (
        f"CASE WHEN regexp_matches({value}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({value}, '\"', '\"\"') || '\"' ELSE {value} END"
    )


REPORT_CSV_SINK_SQL = with_warehouse(
    f"""
SELECT 'top_customers' AS report, 1 AS line_no, 'customer_id,total_spent' AS text
UNION ALL
SELECT 'top_customers', CAST(1 + row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER),
       {_csv_text('customer_id')} || ',' || CAST(total_spent AS VARCHAR)
FROM ({_TOP_CUSTOMERS})
UNION ALL
SELECT 'top_products_by_month', 1, 'year,month,stock_code,description,total_revenue'
UNION ALL
SELECT 'top_products_by_month',
       CAST(1 + row_number() OVER (ORDER BY year, month, total_revenue DESC, stock_code) AS INTEGER),
       CAST(year AS VARCHAR) || ',' || CAST(month AS VARCHAR) || ',' || {_csv_text('stock_code')} || ','
       || {_csv_text('description')} || ',' || CAST(total_revenue AS VARCHAR)
FROM ({_TOP_PRODUCTS_BY_MONTH})
UNION ALL
SELECT 'monthly_revenue', 1, 'year,month,monthly_revenue,year_month'
UNION ALL
SELECT 'monthly_revenue', CAST(1 + row_number() OVER (ORDER BY year, month) AS INTEGER),
       CAST(year AS VARCHAR) || ',' || CAST(month AS VARCHAR) || ',' || CAST(monthly_revenue AS VARCHAR)
       || ',' || year_month
FROM ({_MONTHLY_REVENUE})
"""
)

PUBLISH_REPORTS_SQL = with_warehouse(
    f"""
SELECT 'top_customers' AS report, count(*) AS rows FROM ({_TOP_CUSTOMERS})
UNION ALL SELECT 'top_products_by_month', count(*) FROM ({_TOP_PRODUCTS_BY_MONTH})
UNION ALL SELECT 'monthly_revenue', count(*) FROM ({_MONTHLY_REVENUE})
"""
)
