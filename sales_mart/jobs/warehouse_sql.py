"""The warehouse stated in plain SQL (DuckDB dialect), as a test of the jobs.

``with_warehouse(select)`` prefixes a final SELECT with common table
expressions that restate, row by row, what the Spark jobs compute over the
``invoice_lines`` table: missing-value tokens, typed values, defect reasons,
delivered lines, the staged valid lines, the four dimensions built into an
empty warehouse and the two facts. The jobs' modules define one such query
per job whose result SQL can state exactly; tests compare the two.

Ids whose numbering the jobs leave open (staging ids, line-fact keys) are
not stated here.
"""

from sales_mart.functions.cleaning import NULL_TOKENS
from sales_mart.schemas import TEXT_FIELDS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _clean(field: str) -> str:
    return f"CASE WHEN {field} = '' OR {field} IN ({_TOKENS}) THEN NULL ELSE {field} END AS {field}"


def key_sql(*values: str) -> str:
    """SQL of the surrogate key of a list of text values (see functions.keys)."""
    pieces = [f"CASE WHEN {v} IS NULL THEN '-' ELSE CAST(length({v}) AS VARCHAR) || ':' || {v} END" for v in values]
    return "md5(" + " || ".join(pieces) + ")"


def time_key_sql(ts: str) -> str:
    return key_sql(f"strftime({ts}, '%Y-%m-%d %H:%M:%S')")


_TIME = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"


def _time_part(i: int) -> str:
    return f"CAST(regexp_extract(invoice_date, '^{_TIME}$', {i}) AS INTEGER)"


_FULL_DATE = f"""CASE WHEN regexp_full_match(invoice_date, '{_TIME}')
            AND {_time_part(4)} <= 23 AND {_time_part(5)} <= 59
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {_time_part(3)}, {_time_part(1)},
                              {_time_part(2)}, {_time_part(4)}, {_time_part(5)}) AS TIMESTAMP) END"""

_QUANTITY = r"""CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(quantity, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END"""

_PRICE = r"""CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(ROUND(TRY_CAST(regexp_extract(trim(price, ' '), '^[+-]?[0-9]+(\.[0-9]{0,5})?', 0)
                                      AS DECIMAL(38,5)), 4) AS DECIMAL(18,4)) END"""

_RAW_FIELDS = ", ".join(f"{f} AS raw_{f}" for f in TEXT_FIELDS)
_CLEAN_FIELDS = ",\n    ".join(_clean(f) for f in TEXT_FIELDS)

WAREHOUSE_CTES = f"""
tokens AS (
  SELECT
    {_CLEAN_FIELDS},
    file_name, batch_id, landed_at, {_RAW_FIELDS}
  FROM invoice_lines
),
typed AS (
  SELECT *,
    {_QUANTITY} AS quantity_value,
    {_PRICE} AS price_value,
    {_FULL_DATE} AS full_date
  FROM tokens
),
checked AS (
  SELECT *,
    list_filter([
      CASE WHEN invoice IS NULL THEN 'missing_invoice' END,
      CASE WHEN stock_code IS NULL THEN 'missing_stock_code' END,
      CASE WHEN quantity IS NULL THEN 'missing_quantity'
           WHEN quantity_value IS NULL THEN 'bad_quantity'
           WHEN quantity_value = 0 THEN 'zero_quantity' END,
      CASE WHEN invoice_date IS NULL THEN 'missing_date'
           WHEN full_date IS NULL THEN 'bad_date' END,
      CASE WHEN price IS NULL THEN 'missing_price'
           WHEN price_value IS NULL THEN 'bad_price'
           WHEN price_value = 0 THEN 'zero_price' END
    ], lambda r: r IS NOT NULL) AS defect_reasons
  FROM typed
),
validity AS (
  SELECT *, len(defect_reasons) = 0 AS is_valid FROM checked
),
first_landing AS (
  SELECT batch_id, min(landed_at) AS first_landed_at FROM invoice_lines GROUP BY batch_id
),
delivered AS (
  SELECT v.* FROM validity v
  JOIN first_landing f ON v.batch_id = f.batch_id AND v.landed_at = f.first_landed_at
),
staged AS (
  SELECT invoice AS invoice_number, stock_code, description, quantity_value AS quantity,
         raw_invoice_date AS invoice_date, full_date, price_value AS price, customer_id, country,
         batch_id, landed_at
  FROM delivered WHERE is_valid
),
dim_customer AS (
  SELECT {key_sql('customer_id')} AS customer_sk, customer_id
  FROM (SELECT DISTINCT customer_id FROM staged WHERE customer_id IS NOT NULL)
),
dim_product AS (
  SELECT {key_sql('stock_code')} AS product_sk, stock_code, description
  FROM (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code ORDER BY full_date DESC, description ASC) AS pick
    FROM staged WHERE description IS NOT NULL AND stock_code IS NOT NULL
  ) WHERE pick = 1
),
dim_date AS (
  SELECT {time_key_sql('full_date')} AS date_sk, full_date,
         CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
         CAST(day(full_date) AS INTEGER) AS day, CAST(dayofweek(full_date) AS VARCHAR) AS weekday
  FROM (SELECT DISTINCT full_date FROM staged)
),
dim_location AS (
  SELECT {key_sql('country')} AS location_sk, country
  FROM (SELECT DISTINCT country FROM staged WHERE country IS NOT NULL)
),
fact_order_item AS (
  SELECT s.invoice_number, p.product_sk,
         CASE WHEN s.customer_id IS NULL THEN NULL ELSE {key_sql('s.customer_id')} END AS customer_sk,
         {time_key_sql('s.full_date')} AS date_sk,
         CASE WHEN s.country IS NULL THEN NULL ELSE {key_sql('s.country')} END AS location_sk,
         s.quantity, s.price,
         CAST(CAST(s.quantity AS DECIMAL(38,0)) * s.price AS DECIMAL(29,4)) AS amount,
         s.batch_id, strftime(s.full_date, '%Y-%m') AS year_month,
         s.stock_code, s.description AS line_description, s.full_date, s.customer_id, s.country
  FROM staged s JOIN dim_product p ON s.stock_code = p.stock_code
),
fact_order AS (
  SELECT {key_sql('invoice_number', 'customer_sk', 'location_sk')} AS fact_order_sk,
         invoice_number, customer_sk, location_sk,
         {time_key_sql('min_time')} AS min_date_sk, {time_key_sql('max_time')} AS max_date_sk,
         total_amount, min_time, max_time
  FROM (
    SELECT invoice_number, customer_sk, location_sk, min(full_date) AS min_time,
           max(full_date) AS max_time, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
    FROM fact_order_item GROUP BY invoice_number, customer_sk, location_sk
  )
)"""


def with_warehouse(select: str) -> str:
    """A complete query: the warehouse expressions, then ``select``."""
    return "WITH " + WAREHOUSE_CTES.strip() + "\n" + select.strip() + "\n"


# The warehouse an incremental load leaves when it starts from the stored
# dimensions (dw_customer, dw_product, dw_location) and applies the delivered
# batches one at a time in landing order. A stored member keeps its key and
# description; a new product takes the latest description of the first batch
# that describes it; a line enters the fact only when its product exists by
# the time its batch loads.
STORED_WAREHOUSE_CTES = f"""
batch_order AS (
  SELECT batch_id, row_number() OVER (ORDER BY first_landed_at, batch_id) AS seq FROM first_landing
),
loaded AS (
  SELECT s.*, b.seq FROM staged s JOIN batch_order b ON s.batch_id = b.batch_id
),
new_product AS (
  SELECT stock_code, description, seq FROM (
    SELECT stock_code, description, seq,
           row_number() OVER (PARTITION BY stock_code ORDER BY seq, full_date DESC, description) AS pick
    FROM loaded l
    WHERE description IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dw_product p WHERE p.stock_code = l.stock_code)
  ) WHERE pick = 1
),
inc_product AS (
  SELECT product_sk, stock_code, description, 0 AS seq FROM dw_product
  UNION ALL
  SELECT {key_sql('stock_code')}, stock_code, description, seq FROM new_product
),
inc_customer AS (
  SELECT customer_sk, customer_id FROM dw_customer
  UNION ALL
  SELECT {key_sql('customer_id')}, customer_id FROM (
    SELECT DISTINCT customer_id FROM loaded l WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dw_customer c WHERE c.customer_id = l.customer_id))
),
inc_location AS (
  SELECT location_sk, country FROM dw_location
  UNION ALL
  SELECT {key_sql('country')}, country FROM (
    SELECT DISTINCT country FROM loaded l WHERE country IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dw_location c WHERE c.country = l.country))
),
inc_date AS (
  SELECT date_sk, full_date, year, month, day, weekday FROM dim_date
),
inc_line AS (
  SELECT l.invoice_number, p.product_sk, c.customer_sk, {time_key_sql('l.full_date')} AS date_sk,
         g.location_sk, l.quantity, l.price,
         CAST(CAST(l.quantity AS DECIMAL(38,0)) * l.price AS DECIMAL(29,4)) AS amount,
         l.batch_id, l.seq, l.full_date
  FROM loaded l
  JOIN inc_product p ON l.stock_code = p.stock_code AND p.seq <= l.seq
  LEFT JOIN inc_customer c ON l.customer_id = c.customer_id
  LEFT JOIN inc_location g ON l.country = g.country
),
inc_order AS (
  SELECT {key_sql('invoice_number', 'customer_sk', 'location_sk')} AS fact_order_sk,
         invoice_number, customer_sk, location_sk,
         {time_key_sql('min_time')} AS min_date_sk, {time_key_sql('max_time')} AS max_date_sk,
         total_amount, min_time, max_time
  FROM (
    SELECT invoice_number, customer_sk, location_sk, min(full_date) AS min_time,
           max(full_date) AS max_time, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
    FROM inc_line GROUP BY invoice_number, customer_sk, location_sk
  )
),
frozen_order AS (
  SELECT {key_sql('invoice_number', 'customer_sk', 'location_sk')} AS fact_order_sk,
         invoice_number, customer_sk, location_sk,
         {time_key_sql('min_time')} AS min_date_sk, {time_key_sql('max_time')} AS max_date_sk,
         total_amount
  FROM (
    SELECT invoice_number, customer_sk, location_sk, min(full_date) AS min_time,
           max(full_date) AS max_time, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
    FROM (
      SELECT *, min(seq) OVER (PARTITION BY invoice_number, customer_sk, location_sk) AS first_seq
      FROM inc_line
    ) WHERE seq = first_seq
    GROUP BY invoice_number, customer_sk, location_sk
  )
)"""


def with_stored_warehouse(select: str) -> str:
    """A complete query over the incrementally loaded warehouse, then ``select``."""
    return "WITH " + WAREHOUSE_CTES.strip() + ",\n" + STORED_WAREHOUSE_CTES.strip() + "\n" + select.strip() + "\n"
