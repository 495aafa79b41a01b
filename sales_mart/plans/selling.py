"""What the line and order facts tell about returns, baskets, customers, products, prices and late files."""

from datetime import date
from decimal import Decimal
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.functions.money import line_amount, round_money
from sales_mart.operators.asof import latest_up_to
from sales_mart.operators.ranking import top_n_per_group
from sales_mart.operators.scoring import relative_score
from sales_mart.schemas import MONEY, TOTAL
from sales_mart.session import run_dir

# How many months before the forecast one its sales are told from.
FORECAST_MONTHS = (1, 2, 3, 12)


def match_returns(lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier sale of its product.

    ``lines`` are staged lines of known products. A return has a negative
    quantity. Its sale is the latest one of the same customer and stock code
    up to the minute of the return; within one minute the smallest invoice
    counts. The sale stays null when there is none, or when the return has no
    customer. Each return gives one row, repeated returns included.
    """
    returns = lines.where("quantity < 0").select(
        "invoice_number",
        "stock_code",
        "customer_id",
        F.col("full_date").alias("returned_at"),
        "quantity",
        line_amount(F.col("quantity"), F.col("price")).alias("amount"),
    )
    sales = lines.where("quantity > 0").select(
        "customer_id", "stock_code", F.col("full_date").alias("returned_at"), F.col("invoice_number").alias("sale_invoice")
    )
    product = ["customer_id", "stock_code"]
    sold = latest_up_to(returns, sales, product, "returned_at", "sale_invoice", "sold_at")
    # Returns without a customer can't match, so they aren't sent to the join.
    named = returns.where("customer_id IS NOT NULL").join(sold, [*product, "returned_at"], "left")
    unnamed = returns.where("customer_id IS NULL")
    return named.unionByName(unnamed, allowMissingColumns=True).select(*returns.columns, "sale_invoice", "sold_at")


def products_bought_together(lines: DataFrame, min_share: Decimal = Decimal("0.01")) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all invoices hold together.

    ``lines`` are staged lines of known products; returned lines don't count. An
    invoice is the set of its different stock codes. ``lift`` compares how often both
    are on one invoice with how often they would be by chance.

    A pair can't be more frequent than either product, so rare products are
    left out before pairs are formed. That leaves at most the mean number of
    products per invoice, divided by ``min_share``, whatever the number of
    invoices. Invoices with the same frequent products are counted first and
    paired once.
    """
    spark = lines.sparkSession
    path = f"{run_dir(spark, 'products_bought_together')}/baskets"
    lines.where("quantity > 0").select("invoice_number", "stock_code").distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    n = baskets.agg(F.count_distinct("invoice_number")).first()[0]
    least = ceil(min_share * n)

    frequent = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    kept = baskets.join(F.broadcast(frequent.select("stock_code")), "stock_code", "left_semi")
    sets = kept.groupBy("invoice_number").agg(F.array_sort(F.collect_set("stock_code")).alias("codes"))
    sets = sets.groupBy("codes").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (
        sets.select("baskets", "codes", F.posexplode("codes").alias("place", "product_a"))
        .select("baskets", "product_a", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("baskets_both"))
        .where(F.col("baskets_both") >= least)
    )
    for side in "ab":
        counts = frequent.select(F.col("stock_code").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
        pairs = pairs.join(F.broadcast(counts), f"product_{side}")
    both, a, b = (F.col(f"baskets_{which}").cast("double") for which in ("both", "a", "b"))
    return pairs.select(
        "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", (both * F.lit(float(n)) / (a * b)).alias("lift")
    )


def description_history(staged: DataFrame) -> DataFrame:
    """The periods in which each product carried one description.

    A month's description is the one on most of its lines, ties to the
    smallest text. Neighbouring months with equal descriptions form a period,
    which lasts until the next one starts; months without a description don't
    interrupt it. A description that comes back later opens a new period.
    """
    counted = (
        staged.where("description IS NOT NULL")
        .groupBy("stock_code", F.trunc("full_date", "month").alias("valid_from"), "description")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    monthly = top_n_per_group(counted, ["stock_code", "valid_from"], [F.desc("lines"), "description"], 1)
    # One row per product and month from here on.
    in_time = Window.partitionBy("stock_code").orderBy("valid_from")
    changed = ~F.lag("description").over(in_time).eqNullSafe(F.col("description"))
    starts = monthly.withColumn("changed", changed).where("changed")
    return starts.select(
        "stock_code",
        F.row_number().over(in_time).cast("int").alias("version"),
        "description",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def score_customers(fact_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every buying customer, each scored from 1 to 5.

    A purchase is an order of a known customer with a total above zero; its
    day is that of the order's first line. Recency counts the days up to the
    latest order of anyone. Spend is the rounded total of all the customer's
    orders, returns included. Each score tells what share of the customers does
    strictly worse, so customers with equal values get equal scores.
    """
    spark = fact_order.sparkSession
    day, bought = F.to_date("min_full_date"), F.col("total_amount") > 0
    per_key = fact_order.groupBy("customer_sk").agg(
        F.max(day).alias("last_order"),
        F.max(F.when(bought, day)).alias("last_purchase"),
        F.count_if(bought).alias("purchases"),
        F.sum("total_amount").alias("total"),
    )
    # Orders without a customer stay in as one row: they count for the latest day.
    path = f"{run_dir(spark, 'customer_scores')}/totals"
    per_key.join(dim_customer.select("customer_sk", "customer_id"), "customer_sk", "left").groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("purchases"),
        round_money(F.sum("total")).alias("total_spent"),
    ).write.parquet(path)
    totals = spark.read.parquet(path)

    latest = totals.agg(F.max("last_order")).first()[0]
    buyers = totals.where("customer_id IS NOT NULL AND purchases > 0").select(
        "customer_id",
        F.date_diff(F.lit(latest).cast("date"), "last_purchase").alias("recency_days"),
        "purchases",
        "total_spent",
        (-F.date_diff(F.lit(latest).cast("date"), "last_purchase")).alias("recency"),
    )
    return buyers.select(
        "customer_id",
        "recency_days",
        "purchases",
        "total_spent",
        relative_score(buyers, "recency").alias("recency_score"),
        relative_score(buyers, "purchases").alias("frequency_score"),
        relative_score(buyers, "total_spent").alias("spend_score"),
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Revenue, units, invoices and customers per month and country, with every subtotal.

    ``time_level`` and ``country_level`` tell what a row sums up; columns that
    it sums over are null. Lines of unknown country form a group of their own.
    An invoice or customer of several groups counts once in their subtotal, so
    lines are first added up per invoice, customer, month and country.
    """
    sums = lines.groupBy(
        F.year("full_date").alias("year"), F.month("full_date").alias("month"), "country", "invoice_number", "customer_id"
    ).agg(
        F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount"), F.sum("quantity").alias("units")
    )
    year, month, country = F.col("year"), F.col("month"), F.col("country")
    times = [[year, month], [year], []]
    cube = sums.groupingSets([[*time, *place] for time in times for place in ([country], [])], year, month, country)
    totals = cube.agg(
        F.when(F.grouping("month") == 0, "month").when(F.grouping("year") == 0, "year").otherwise("all").alias("time_level"),
        F.when(F.grouping("country") == 0, "country").otherwise("all").alias("country_level"),
        F.round(F.sum("amount"), 2).cast(MONEY).alias("revenue"),
        F.sum("units").alias("units"),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.select(
        "time_level", "year", "month", "country_level", "country", "revenue", "units", "invoices", "customers"
    )


def restated_revenue(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """How each sales month's revenue grew with the months in which its lines landed.

    ``batches`` has the first landing time of every batch. ``known`` is the
    revenue by the end of a landing month, ``outstanding`` what landed later.
    """
    per_batch = lines.groupBy(F.date_format("full_date", "yyyy-MM").alias("sales_month"), "batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("added")
    )
    landed = per_batch.join(batches, "batch_id").groupBy(
        "sales_month", F.date_format("first_landed_at", "yyyy-MM").alias("landing_month")
    )
    months = landed.agg(F.sum("lines").alias("lines"), F.sum("added").cast(TOTAL).alias("added"))
    # At most one row per pair of months from here on.
    whole = Window.partitionBy("sales_month")
    so_far = whole.orderBy("landing_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("added").over(so_far)
    return months.select(
        "sales_month",
        "landing_month",
        "lines",
        "added",
        known.cast(TOTAL).alias("known"),
        (F.sum("added").over(whole) - known).cast(TOTAL).alias("outstanding"),
    )


def price_outliers(lines: DataFrame, high: Decimal = Decimal("1.5"), low: Decimal = Decimal("0.5")) -> DataFrame:
    """Sales at ``high`` times a product's usual price or more, or at ``low`` times it or less.

    The usual price is the smallest one that at least half of the product's
    sales cost at most: an exact median, from counts per price. ``difference``
    is what the customer paid too much. Returns and prices below zero don't count.
    """
    sold = lines.where("quantity > 0 AND price > 0")
    prices = sold.groupBy("stock_code", "price").agg(F.count(F.lit(1)).alias("sales"))
    whole = Window.partitionBy("stock_code")
    up_to = F.sum("sales").over(whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = prices.withColumn("reached", 2 * up_to >= F.sum("sales").over(whole)).where("reached")
    # One row per product, written first so that Spark knows its size: the sales of a frequent product stay spread.
    path = f"{run_dir(lines.sparkSession, 'price_outliers')}/usual"
    half.groupBy("stock_code").agg(F.min("price").alias("usual_price")).write.parquet(path)
    usual = F.col("usual_price")
    off = (F.col("price") >= usual * F.lit(high)) | (F.col("price") <= usual * F.lit(low))
    return sold.join(lines.sparkSession.read.parquet(path), "stock_code").where(off).select(
        "invoice_number",
        "stock_code",
        "customer_id",
        "full_date",
        "quantity",
        "price",
        "usual_price",
        ((F.col("price") - usual) * F.col("quantity").cast("decimal(10,0)")).cast(TOTAL).alias("difference"),
    )


def fill_from_invoice(staged: DataFrame, *columns: str) -> DataFrame:
    """Staged lines whose missing ``columns`` are those of their invoice.

    Each column is decided on its own: it is filled if the invoice has exactly
    one known value. Only lines that miss one are sent to the lookup.
    """
    single = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in columns]
    values = staged.select("invoice_number", *columns).distinct().groupBy("invoice_number").agg(*single)
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
    missing = staged.where(~whole).join(values, "invoice_number", "left")
    filled = missing.withColumns({c: F.coalesce(c, f"_{c}") for c in columns})
    return staged.where(whole).unionByName(filled.select(*staged.columns))


def forecast_units(lines: DataFrame, month: date) -> DataFrame:
    """The units of each product that the orders of ``month`` will need, from sales before it, and those they did.

    The forecast is the median of the three months before and the same month a
    year earlier, a month without sales counting as 0: a single bulk order, or
    a season that has passed, doesn't carry over. Products first sold in the
    month or later are left out.
    """
    start = F.lit(month).cast("timestamp_ntz")

    def units(months_before: int) -> Column:
        since = start - F.make_ym_interval(F.lit(0), F.lit(months_before))
        until = start - F.make_ym_interval(F.lit(0), F.lit(months_before - 1))
        sold = F.when((F.col("full_date") >= since) & (F.col("full_date") < until), F.col("quantity"))
        return F.coalesce(F.sum(sold), F.lit(0)).cast("long")

    sold = lines.where("quantity > 0").groupBy("stock_code").agg(
        F.min("full_date").alias("first_sold"),
        F.sort_array(F.array(*map(units, FORECAST_MONTHS))).alias("before"),
        units(0).alias("actual_units"),
    )
    middle = (F.col("before")[1].cast("double") + F.col("before")[2]) / 2
    return sold.where(F.col("first_sold") < start).select("stock_code", middle.alias("forecast_units"), "actual_units")
