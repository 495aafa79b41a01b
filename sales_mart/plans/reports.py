"""Revenue reports over the star schema.

Each report aggregates the fact first and joins the (smaller) dimension to
the aggregate, so dimension joins see one row per key rather than one per
line or order.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.functions.dates import year_month_label
from sales_mart.functions.money import round_money
from sales_mart.operators.ranking import top_k, top_n_per_group
from sales_mart.schemas import MONEY, TOTAL

# Sort order of each report: (column, descending) pairs.
REPORT_SORT = {
    "top_customers": [("total_spent", True), ("customer_id", False)],
    "top_products_by_month": [("year", False), ("month", False), ("total_revenue", True), ("stock_code", False)],
    "monthly_revenue": [("year", False), ("month", False)],
}


def report_order(name: str) -> list:
    """Sort columns of report ``name``."""
    return [F.desc(c) if descending else F.asc(c) for c, descending in REPORT_SORT[name]]


def top_customers(fact_order: DataFrame, dim_customer: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` known customers with the highest rounded net spend.

    Anonymous orders are excluded; returns reduce the total; ties go to the
    smaller customer_id.
    """
    per_key = fact_order.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk").agg(
        F.sum("total_amount").alias("total")
    )
    joined = per_key.join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
    spent = joined.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        round_money(F.sum("total")).alias("total_spent")
    )
    return top_k(spent, report_order("top_customers"), n)


def monthly_product_revenue(fact_order_item: DataFrame, dim_product: DataFrame, first_month: str = None, last_month: str = None) -> DataFrame:
    """Exact revenue per (year, month, stock_code, description) of line time.

    ``first_month``/``last_month`` ('YYYY-MM') restrict the scan to those
    line months; on the stored line fact, sorted by month, this skips row groups.
    """
    lines = fact_order_item
    if first_month:
        lines = lines.where(F.col("year_month") >= first_month)
    if last_month:
        lines = lines.where(F.col("year_month") <= last_month)
    per_product = lines.groupBy("year_month", "product_sk").agg(F.sum("amount").alias("revenue"))
    named = per_product.join(dim_product.select("product_sk", "stock_code", "description"), "product_sk")
    return named.select(
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        F.substring("year_month", 6, 2).cast("int").alias("month"),
        "stock_code",
        "description",
        F.col("revenue").cast(TOTAL).alias("revenue"),
    )


def rank_products_by_month(monthly: DataFrame) -> DataFrame:
    """Rank 1, 2, ... of each product in its month by revenue, ties by stock_code."""
    from sales_mart.operators.ranking import rank_within

    return rank_within(monthly, ["year", "month"], [F.desc("revenue"), F.asc("stock_code")], "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_products_by_month(
    fact_order_item: DataFrame, dim_product: DataFrame, year: int = 2010, through_month: int = 4, n: int = 5
) -> DataFrame:
    """The ``n`` highest-revenue products in each month of ``year`` up to ``through_month``."""
    monthly = monthly_product_revenue(fact_order_item, dim_product, f"{year:04d}-01", f"{year:04d}-{through_month:02d}")
    best = top_n_per_group(monthly, ["year", "month"], [F.desc("revenue"), F.asc("stock_code")], n)
    return best.select("year", "month", "stock_code", "description", round_money(F.col("revenue")).alias("total_revenue"))


def monthly_totals(fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Exact net revenue per (year, month) of each order's first minute."""
    per_minute = fact_order.groupBy("min_date_sk").agg(F.sum("total_amount").alias("total"))
    dated = per_minute.join(dim_date.select("date_sk", "year", "month"), per_minute.min_date_sk == dim_date.date_sk)
    return dated.groupBy("year", "month").agg(F.sum("total").cast(TOTAL).alias("total"))


def monthly_revenue(fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue per month of each order's first minute, with a 'YYYY-MM' label."""
    totals = monthly_totals(fact_order, dim_date)
    return totals.select(
        "year",
        "month",
        round_money(F.col("total")).alias("monthly_revenue"),
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
    ).orderBy("year", "month")


def order_value_by_month(fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and their mean value per month of each order's first minute.

    The mean is rounded once, half away from zero, from the exact total: it is
    worked out in whole cents, as decimal division would round before.
    """
    per_minute = fact_order.groupBy("min_date_sk").agg(
        F.sum("total_amount").alias("total"), F.count(F.lit(1)).alias("orders")
    )
    dated = per_minute.join(dim_date.select(F.col("date_sk").alias("min_date_sk"), "year", "month"), "min_date_sk")
    months = dated.groupBy("year", "month").agg(
        F.sum("total").cast(TOTAL).alias("total"), F.sum("orders").cast("long").alias("orders")
    )
    cents = F.expr("if(total < 0, -1, 1) * ((200 * abs(total) + orders) div (2 * orders))").cast("decimal(36,0)")
    return months.select(
        "year",
        "month",
        "orders",
        (cents * F.lit(Decimal("0.01"))).cast(MONEY).alias("mean_order_value"),
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
    )


def revenue_by_country(fact_order_item: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Net revenue, lines and distinct customers per country (null country kept)."""
    per_pair = fact_order_item.groupBy("location_sk", "customer_sk").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    located = per_pair.join(dim_location.select("location_sk", "country"), "location_sk", "left")
    return located.groupBy("country").agg(
        round_money(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count("customer_sk").cast("long").alias("customers"),
    )


def orders_spanning_months(fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders whose first and last minutes lie in different calendar months."""
    first = dim_date.select(F.col("date_sk").alias("min_date_sk"), F.col("full_date").alias("first_time"))
    last = dim_date.select(F.col("date_sk").alias("max_date_sk"), F.col("full_date").alias("last_time"))
    spans = fact_order.where(F.col("min_date_sk") != F.col("max_date_sk")).join(first, "min_date_sk").join(last, "max_date_sk")
    differs = F.struct(F.year("first_time"), F.month("first_time")) != F.struct(F.year("last_time"), F.month("last_time"))
    return spans.where(differs).select("fact_order_sk", "invoice_number", "first_time", "last_time", "total_amount")


def customer_repeat_rate(fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per first-order month, known customers and the share ordering in two or more months.

    An order's month is the calendar month of its first minute. Orders are
    reduced to distinct (customer, minute) pairs before the date join, then
    to distinct (customer, month) pairs, so the per-customer grouping sees at
    most one row per month even for a customer holding most of the orders.
    """
    known = fact_order.where(F.col("customer_sk").isNotNull()).select("customer_sk", "min_date_sk").distinct()
    months = dim_date.select(F.col("date_sk").alias("min_date_sk"), (F.col("year") * 100 + F.col("month")).alias("ym"))
    active = known.join(months, "min_date_sk").select("customer_sk", "ym").distinct()
    per_customer = active.groupBy("customer_sk").agg(F.min("ym").alias("cohort"), F.count(F.lit(1)).alias("months"))
    cohorts = per_customer.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum(F.when(F.col("months") >= 2, 1).otherwise(0)).cast("long").alias("repeat_customers"),
    )
    return cohorts.select(
        (F.col("cohort") / 100).cast("int").alias("cohort_year"),
        (F.col("cohort") % 100).cast("int").alias("cohort_month"),
        "customers",
        "repeat_customers",
        (F.col("repeat_customers").cast("double") / F.col("customers").cast("double")).alias("repeat_rate"),
    )


def return_rate_by_product(fact_order_item: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per stock code, sold and returned quantity and their ratio.

    Returns are the lines of negative quantity. The fact is summed per
    product key (partial aggregation before the shuffle) and the product
    dimension is joined to the one row per key. The ratio is null for a code
    that was never sold.
    """
    qty = F.col("quantity").cast("long")
    per_product = fact_order_item.groupBy("product_sk").agg(
        F.sum(F.when(qty > 0, qty).otherwise(0)).cast("long").alias("sold_quantity"),
        F.sum(F.when(qty < 0, -qty).otherwise(0)).cast("long").alias("returned_quantity"),
    )
    named = per_product.join(dim_product.select("product_sk", "stock_code"), "product_sk")
    sold = F.col("sold_quantity")
    return named.select(
        "stock_code",
        "sold_quantity",
        "returned_quantity",
        F.when(sold > 0, F.col("returned_quantity").cast("double") / sold.cast("double")).alias("return_rate"),
    )


def line_order_reconciliation(fact_order_item: DataFrame, fact_order: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row with line, order and monthly totals and the two row counts.

    The three inputs are projected to a common layout, unioned and summed in
    one global aggregate.
    """
    none = F.lit(None).cast(TOTAL)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    lines = fact_order_item.select(
        F.col("amount").cast(TOTAL).alias("l"), none.alias("o"), none.alias("m"), one.alias("lc"), zero.alias("oc")
    )
    ords = fact_order.select(
        none.alias("l"), F.col("total_amount").alias("o"), none.alias("m"), zero.alias("lc"), one.alias("oc")
    )
    months = monthly_totals(fact_order, dim_date).select(
        none.alias("l"), none.alias("o"), F.col("total").alias("m"), zero.alias("lc"), zero.alias("oc")
    )
    total = lines.unionByName(ords).unionByName(months).agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast(TOTAL).alias("line_total"),
        F.coalesce(F.sum("o"), F.lit(0)).cast(TOTAL).alias("order_total"),
        F.coalesce(F.sum("m"), F.lit(0)).cast(TOTAL).alias("monthly_total"),
        F.coalesce(F.sum("lc"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.sum("oc"), F.lit(0)).cast("long").alias("order_count"),
    )
    return total


def reports(star: dict, year: int = 2010, through_month: int = 4, n: int = 5) -> dict:
    """The three published reports from a star schema."""
    return {
        "top_customers": top_customers(star["fact_order"], star["dim_customer"], n),
        "top_products_by_month": top_products_by_month(
            star["fact_order_item"], star["dim_product"], year, through_month, n
        ),
        "monthly_revenue": monthly_revenue(star["fact_order"], star["dim_date"]),
    }


def report_head(named: dict, n: int = 5) -> DataFrame:
    """First ``n`` rows of each report in its sort order, as (report, position, label, value)."""
    from sales_mart.operators.ranking import rank_within

    labels = {
        "top_customers": (F.col("customer_id"), F.col("total_spent")),
        "top_products_by_month": (
            F.concat(year_month_label(F.col("year"), F.col("month")), F.lit(" "), F.col("stock_code")),
            F.col("total_revenue"),
        ),
        "monthly_revenue": (F.col("year_month"), F.col("monthly_revenue")),
    }
    parts = []
    for name, df in named.items():
        label, value = labels[name]
        head = df.orderBy(*report_order(name)).limit(n).select(label.alias("label"), value.alias("value"), *df.columns)
        ranked = rank_within(head.withColumn("_r", F.lit(name)), ["_r"], report_order(name), "position")
        parts.append(
            ranked.select(
                F.lit(name).alias("report"),
                F.col("position").cast("int"),
                "label",
                F.col("value").cast("decimal(38,2)").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
