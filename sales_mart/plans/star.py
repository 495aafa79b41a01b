"""Star-schema builders: pure DataFrame -> DataFrame functions.

Dimension keys are MD5 surrogates of the natural key, so a member's key is
known without looking it up. Lookups against a stored dimension are only
needed for members stored earlier with keys of their own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.functions.dates import seconds_of, weekday_code
from sales_mart.functions.keys import surrogate_key, time_key
from sales_mart.functions.money import line_amount
from sales_mart.operators.members import lookup_key
from sales_mart.operators.numbering import with_copy_numbers
from sales_mart.operators.ranking import latest_per_key
from sales_mart.schemas import TOTAL

# The typed fields that identify a line within its batch; identical lines are
# told apart by their copy number.
LINE_IDENTITY = [
    "batch_id",
    "invoice_number",
    "stock_code",
    "description",
    "quantity",
    "full_date",
    "price",
    "customer_id",
    "country",
]
# By these, lines are dealt to tasks before they are stored: a batch lies together, in order of time.
LINE_PLACE = ["batch_id", "full_date", "invoice_number", "stock_code"]
ORDER_KEYS = ["invoice_number", "customer_sk", "location_sk"]


def customer_members(staged: DataFrame) -> DataFrame:
    """One member per distinct non-null customer_id (exact text)."""
    ids = staged.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.select(surrogate_key(F.col("customer_id")).alias("customer_sk"), "customer_id")


def location_members(staged: DataFrame) -> DataFrame:
    """One member per distinct non-null country (exact text)."""
    names = staged.where(F.col("country").isNotNull()).select("country").distinct()
    return names.select(surrogate_key(F.col("country")).alias("location_sk"), "country")


def date_members(staged: DataFrame) -> DataFrame:
    """One member per distinct minute, with calendar parts."""
    minutes = staged.where(F.col("full_date").isNotNull()).select("full_date").distinct()
    return minutes.select(
        time_key(F.col("full_date")).alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        weekday_code(F.col("full_date")).alias("weekday"),
    )


def product_members(staged: DataFrame, by_batch: bool = False) -> DataFrame:
    """One member per stock code with its latest known description.

    Latest means the latest full_date, ties to the smallest description. With
    ``by_batch`` the description comes from the first batch (by first landing
    time, then batch_id) that describes the code, and the member records that
    batch as batch_id and batch_landed_at.
    """
    described = staged.where(F.col("description").isNotNull() & F.col("stock_code").isNotNull())
    prefix = ("first_landed_at", "batch_id") if by_batch else ()
    best = latest_per_key(described, "stock_code", "description", seconds_of(F.col("full_date")), prefix)
    cols = [surrogate_key(F.col("stock_code")).alias("product_sk"), "stock_code", "description"]
    if by_batch:
        cols += ["batch_id", F.col("first_landed_at").alias("batch_landed_at")]
    return best.select(*cols)


def with_member_key(lines: DataFrame, natural: str, sk: str, stored: DataFrame = None) -> DataFrame:
    """Attach the dimension key of ``natural``; null when it is null.

    Without a stored dimension the key is the surrogate of the natural key
    (no join). With one, stored members keep their stored keys and the others
    get the surrogate.
    """
    computed = F.when(F.col(natural).isNotNull(), surrogate_key(F.col(natural)))
    if stored is None:
        return lines.withColumn(sk, computed)
    looked = lookup_key(lines, stored, natural, sk, "_stored_sk")
    return looked.withColumn(sk, F.coalesce(F.col("_stored_sk"), computed)).drop("_stored_sk")


def priced_lines(lines: DataFrame, customers: DataFrame = None, locations: DataFrame = None, *extra) -> DataFrame:
    """Line fact rows without a key of their own, from staged lines that already carry their product_sk.

    Customer and location keys that the lines carry too are kept.

    Enough for every report: no line is grouped or shuffled. The minute
    (full_date) is kept for the order roll-up.
    """
    keyed = lines
    for natural, sk, stored in (("customer_id", "customer_sk", customers), ("country", "location_sk", locations)):
        if sk not in lines.columns:
            keyed = with_member_key(keyed, natural, sk, stored)
    return keyed.select(
        *extra,
        "invoice_number",
        "product_sk",
        "customer_sk",
        time_key(F.col("full_date")).alias("date_sk"),
        "location_sk",
        "quantity",
        "price",
        line_amount(F.col("quantity"), F.col("price")).alias("amount"),
        "batch_id",
        F.left(F.col("full_date").cast("string"), F.lit(7)).alias("year_month"),
        "full_date",
    )


def keyed_lines(numbered: DataFrame, customers: DataFrame = None, locations: DataFrame = None) -> DataFrame:
    """``priced_lines`` with the key that the stored line fact needs, from lines with a ``copy_no``.

    The key is hashed from the line's batch, typed fields and copy number, so
    it is unique and the same on every rerun.
    """
    identity = [F.col(c).cast("string") for c in [*LINE_IDENTITY, "copy_no"]]
    return priced_lines(numbered, customers, locations, surrogate_key(*identity).alias("fact_order_item_sk"))


def fact_lines(lines: DataFrame, products: DataFrame, customers: DataFrame = None, locations: DataFrame = None) -> DataFrame:
    """The stored line fact of those ``lines`` that have a product, batch by batch; identical lines stay separate rows.

    ``customers`` and ``locations`` hold the members stored with keys of their
    own. Lines move once, before they get their long keys: they are dealt out in
    ranges, which keeps identical lines together and parts a large batch.
    """
    columns = list(LINE_IDENTITY)
    # A lookup leaves the number of lines as it is, so they are counted before.
    count = lines.count()
    for natural, sk, stored in (("customer_id", "customer_sk", customers), ("country", "location_sk", locations)):
        if stored is not None:
            lines = with_member_key(lines, natural, sk, stored)
            columns.append(sk)
    numbered = with_copy_numbers(lines, columns, LINE_PLACE, count=count)
    # One short row per product. Sent to the lines, it leaves them where they are.
    return keyed_lines(numbered.join(F.broadcast(product_keys(products)), "stock_code"))


def product_keys(products: DataFrame) -> DataFrame:
    """One key per stock code (the smallest), so a lookup never multiplies lines."""
    return products.groupBy("stock_code").agg(F.min("product_sk").alias("product_sk"))


def attach_products(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Inner lookup of product_sk by exact stock code; unmatched lines drop."""
    return staged.join(product_keys(products), "stock_code", "inner")


def unmatched(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines whose stock code has no product row."""
    return staged.join(products.select("stock_code"), "stock_code", "left_anti")


def _order_rows(rows: DataFrame, first: str, last: str, amount: str) -> DataFrame:
    grouped = rows.groupBy(*ORDER_KEYS).agg(
        F.min(first).alias("min_full_date"),
        F.max(last).alias("max_full_date"),
        F.sum(amount).cast(TOTAL).alias("total_amount"),
    )
    return grouped.select(
        surrogate_key(*[F.col(k) for k in ORDER_KEYS]).alias("fact_order_sk"),
        *ORDER_KEYS,
        time_key(F.col("min_full_date")).alias("min_date_sk"),
        time_key(F.col("max_full_date")).alias("max_date_sk"),
        "total_amount",
        "min_full_date",
        "max_full_date",
    )


def orders(fact: DataFrame) -> DataFrame:
    """Roll line fact rows up to orders (invoice, customer, location).

    Null keys form their own groups. First and last minutes are compared as
    times; the date keys are those of these minutes. Hot orders are combined
    map-side by the partial aggregate.
    """
    return _order_rows(fact, "full_date", "full_date", "amount")


def merge_orders(parts: DataFrame) -> DataFrame:
    """Whole orders from rows of ``orders`` that each cover some of an order's lines."""
    return _order_rows(parts, "min_full_date", "max_full_date", "total_amount")


def first_batch_orders(run_fact: DataFrame) -> DataFrame:
    """Orders as they stand after the first batch (in landing order) that has them.

    ``run_fact`` carries first_landed_at per line. Lines are first summed per
    order and batch; only then is each order's first batch picked, so a hot
    order never reaches the window as more rows than batches it spans.
    """
    per_batch = run_fact.groupBy(*ORDER_KEYS, "first_landed_at", "batch_id").agg(
        F.min("full_date").alias("min_full_date"),
        F.max("full_date").alias("max_full_date"),
        F.sum("amount").alias("total_amount"),
    )
    w = Window.partitionBy(*ORDER_KEYS).orderBy("first_landed_at", "batch_id")
    first = per_batch.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    return first.select(
        surrogate_key(*[F.col(k) for k in ORDER_KEYS]).alias("fact_order_sk"),
        *ORDER_KEYS,
        time_key(F.col("min_full_date")).alias("min_date_sk"),
        time_key(F.col("max_full_date")).alias("max_date_sk"),
        F.col("total_amount").cast(TOTAL).alias("total_amount"),
        "min_full_date",
        "max_full_date",
    )


def build_star(staged: DataFrame, products: DataFrame) -> dict:
    """The star schema of staged lines and their product members, lazily, for reports.

    Returns the six tables (with the stored extra columns, and without the
    line fact's own key, which no report reads).
    """
    fact = priced_lines(attach_products(staged, products))
    return {
        "dim_customer": customer_members(staged),
        "dim_product": products,
        "dim_date": date_members(staged),
        "dim_location": location_members(staged),
        "fact_order_item": fact,
        "fact_order": orders(fact),
    }
