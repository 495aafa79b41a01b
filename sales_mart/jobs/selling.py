"""Jobs on returns, baskets, customers, products, prices and late files of all delivered lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sales_mart.jobs import inputs
from sales_mart.jobs.warehouse_sql import WAREHOUSE_CTES, with_warehouse
from sales_mart.plans import selling
from sales_mart.plans.star import attach_products
from sales_mart.plans.warehouse import Warehouse
from sales_mart.session import run_dir
from sales_mart.sources.lines import first_deliveries

# The month whose demand is forecast.
FORECAST_MONTH = date(2011, 11, 1)


def return_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each returned line with the customer's latest earlier sale of the product, to charge it to the month of sale."""
    return selling.match_returns(attach_products(*inputs.staged_with_products(spark, tables_dir)))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on at least a hundredth of all invoices, with their lift, for cross-selling."""
    return selling.products_bought_together(attach_products(*inputs.staged_with_products(spark, tables_dir)))


def product_description_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descriptions each product has carried and when, to report old months under the text of their time."""
    return selling.description_history(inputs.staged(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buying customer scored by recency, frequency and spend, to choose whom to mail."""
    star = inputs.star(spark, tables_dir)
    return selling.score_customers(star["fact_order"], star["dim_customer"])


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, invoices and customers per month and country with every subtotal, as the base of a pivot table."""
    return selling.sales_cube(attach_products(*inputs.staged_with_products(spark, tables_dir)))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue grew as late files landed, to decide when a month can be closed."""
    lines = attach_products(*inputs.staged_with_products(spark, tables_dir))
    return selling.restated_revenue(lines, first_deliveries(inputs.lines(spark, tables_dir)))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales charged far from the product's usual price, with the amount at stake, to correct mistaken invoices."""
    return selling.price_outliers(attach_products(*inputs.staged_with_products(spark, tables_dir)))


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse over lines that take a missing customer or country from their invoice; return its orders."""
    staged = inputs.staged_once(spark, tables_dir).drop("invoice_date")
    wh = Warehouse(spark, f"{run_dir(spark, 'order_attribution')}/warehouse")
    # Kept as a table: every dimension and the line fact read the filled lines.
    filled = wh.stage_run("_filled_lines", selling.fill_from_invoice(staged, "customer_id", "country"))
    wh.build(filled, inputs.lines(spark, tables_dir))
    return wh.public("fact_order")


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units of each product that next month's orders will need, to buy stock in time."""
    return selling.forecast_units(inputs.staged(spark, tables_dir), FORECAST_MONTH)


# What the jobs above return, stated in SQL over the same tables.

RETURN_MATCHING_SQL = with_warehouse(
    """
, returned AS (
  SELECT row_number() OVER () AS line, * FROM fact_order_item WHERE quantity < 0
)
SELECT invoice_number, stock_code, customer_id, full_date AS returned_at, quantity, amount, sale_invoice, sold_at
FROM (
  SELECT r.*, s.invoice_number AS sale_invoice, s.full_date AS sold_at,
         row_number() OVER (PARTITION BY r.line ORDER BY s.full_date DESC NULLS LAST, s.invoice_number) AS pick
  FROM returned r
  LEFT JOIN fact_order_item s
    ON s.quantity > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.full_date <= r.full_date
) WHERE pick = 1
"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_warehouse(
    """
, basket AS (
  SELECT DISTINCT invoice_number, stock_code FROM fact_order_item WHERE quantity > 0
),
single AS (
  SELECT stock_code, count(*) AS baskets FROM basket GROUP BY stock_code
),
total AS (
  SELECT count(DISTINCT invoice_number) AS n FROM basket
)
SELECT product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       CAST(baskets_both * n AS DOUBLE) / (a.baskets * b.baskets) AS lift
FROM (
  SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS baskets_both
  FROM basket x JOIN basket y ON x.invoice_number = y.invoice_number AND x.stock_code < y.stock_code
  GROUP BY x.stock_code, y.stock_code
), total, single a, single b
WHERE a.stock_code = product_a AND b.stock_code = product_b AND 100 * baskets_both >= n
"""
)

PRODUCT_DESCRIPTION_HISTORY_SQL = with_warehouse(
    """
, monthly AS (
  SELECT stock_code, month, description FROM (
    SELECT stock_code, CAST(date_trunc('month', full_date) AS DATE) AS month, description,
           row_number() OVER (PARTITION BY stock_code, date_trunc('month', full_date)
                              ORDER BY count(*) DESC, description) AS pick
    FROM staged WHERE description IS NOT NULL
    GROUP BY stock_code, date_trunc('month', full_date), description
  ) WHERE pick = 1
),
started AS (
  SELECT * FROM (
    SELECT *, lag(description) OVER (PARTITION BY stock_code ORDER BY month) AS before FROM monthly
  ) WHERE before IS DISTINCT FROM description
)
SELECT stock_code, CAST(row_number() OVER w AS INTEGER) AS version, description, month AS valid_from,
       lead(month) OVER w AS valid_to
FROM started WINDOW w AS (PARTITION BY stock_code ORDER BY month)
"""
)

CUSTOMER_RFM_SQL = with_warehouse(
    """
, customer_order AS (
  SELECT c.customer_id, CAST(o.min_time AS DATE) AS day, o.total_amount
  FROM fact_order o JOIN dim_customer c ON o.customer_sk = c.customer_sk
),
buyer AS (
  SELECT customer_id,
         CAST((SELECT max(CAST(min_time AS DATE)) FROM fact_order) - max(day) FILTER (WHERE total_amount > 0) AS INTEGER)
           AS recency_days,
         count(*) FILTER (WHERE total_amount > 0) AS purchases,
         CAST(ROUND(sum(total_amount), 2) AS DECIMAL(38,2)) AS total_spent
  FROM customer_order GROUP BY customer_id HAVING purchases > 0
)
SELECT customer_id, recency_days, purchases, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // (SELECT count(*) FROM buyer) AS INTEGER)
         AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // (SELECT count(*) FROM buyer) AS INTEGER)
         AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // (SELECT count(*) FROM buyer) AS INTEGER)
         AS spend_score
FROM buyer
"""
)

SALES_CUBE_SQL = with_warehouse(
    """
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       year, month, CASE WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS country_level, country,
       CAST(ROUND(sum(amount), 2) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT invoice_number) AS invoices, count(DISTINCT customer_id) AS customers
FROM (
  SELECT *, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month FROM fact_order_item
)
GROUP BY GROUPING SETS ((year, month, country), (year, country), (country), (year, month), (year), ())
"""
)

REVENUE_RESTATEMENT_SQL = with_warehouse(
    """
, landed AS (
  SELECT f.year_month AS sales_month, strftime(b.first_landed_at, '%Y-%m') AS landing_month,
         count(*) AS lines, CAST(sum(f.amount) AS DECIMAL(38,4)) AS added
  FROM fact_order_item f JOIN first_landing b ON f.batch_id = b.batch_id GROUP BY 1, 2
)
SELECT sales_month, landing_month, lines, added,
       CAST((SELECT sum(added) FROM landed e WHERE e.sales_month = l.sales_month
             AND e.landing_month <= l.landing_month) AS DECIMAL(38,4)) AS known,
       CAST(coalesce((SELECT sum(added) FROM landed e WHERE e.sales_month = l.sales_month
             AND e.landing_month > l.landing_month), 0) AS DECIMAL(38,4)) AS outstanding
FROM landed l
"""
)

PRICE_OUTLIERS_SQL = with_warehouse(
    """
, sold AS (
  SELECT * FROM fact_order_item WHERE quantity > 0 AND price > 0
),
usual AS (
  SELECT stock_code, min(price) AS usual_price FROM (
    SELECT stock_code, price, row_number() OVER (PARTITION BY stock_code ORDER BY price) AS place,
           count(*) OVER (PARTITION BY stock_code) AS sales
    FROM sold
  ) WHERE 2 * place >= sales GROUP BY stock_code
)
SELECT invoice_number, stock_code, customer_id, full_date, quantity, price, usual_price,
       CAST((price - usual_price) * quantity AS DECIMAL(38,4)) AS difference
FROM sold JOIN usual USING (stock_code)
WHERE 2 * price >= 3 * usual_price OR 2 * price <= usual_price
"""
)

_FILLED_LINES = """
staged AS (
  SELECT u.* REPLACE (coalesce(u.customer_id, k.customer) AS customer_id, coalesce(u.country, k.place) AS country)
  FROM unfilled u JOIN (
    SELECT invoice_number, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer,
           CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS place
    FROM unfilled GROUP BY invoice_number
  ) k ON u.invoice_number = k.invoice_number
),
dim_customer AS ("""

ORDER_ATTRIBUTION_SQL = (
    "WITH "
    + WAREHOUSE_CTES.strip().replace("\nstaged AS (", "\nunfilled AS (").replace("\ndim_customer AS (", _FILLED_LINES)
    + """
SELECT fact_order_sk, invoice_number, customer_sk, location_sk, min_date_sk, max_date_sk, total_amount FROM fact_order
"""
)

DEMAND_FORECAST_SQL = with_warehouse(
    f"""
, sold AS (
  SELECT stock_code, quantity, datediff('month', full_date, TIMESTAMP '{FORECAST_MONTH}') AS ago FROM staged WHERE quantity > 0
)
SELECT stock_code,
       (SELECT median(units) FROM (
          SELECT coalesce(sum(s.quantity), 0) AS units
          FROM unnest([1, 2, 3, 12]) m(ago) LEFT JOIN sold s ON s.ago = m.ago AND s.stock_code = p.stock_code GROUP BY m.ago
       )) AS forecast_units,
       CAST((SELECT coalesce(sum(quantity), 0) FROM sold s WHERE ago = 0 AND s.stock_code = p.stock_code) AS BIGINT) AS actual_units
FROM (SELECT DISTINCT stock_code FROM sold WHERE ago > 0) p
"""
)
