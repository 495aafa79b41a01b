"""Upkeep of a stored warehouse: merge members spelled in several ways, and forget customers of old deliveries.

Both jobs read the tables as stored and rewrite only what changes: the line
fact by partition, then orders and dimensions. A run repeated over the whole
tables changes nothing. Tables replaced as a whole are first written to a folder
inside the warehouse, from which their files are moved. Should a run stop
meanwhile, that folder holds the files not moved yet.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.plans import star
from sales_mart.plans.warehouse import LINE_PARTITIONS, Warehouse
from sales_mart.schemas import DEFECTED_ORDER_ITEMS, ORDER_ITEMS, TOTAL, WAREHOUSE_TABLES
from sales_mart.sources.lines import first_deliveries
from sales_mart.sources.tables import overwrite_table, read_table, replace_table

# Natural and surrogate key of each dimension whose members people type.
TYPED_MEMBERS = {
    "dim_customer": ("customer_id", "customer_sk"),
    "dim_product": ("stock_code", "product_sk"),
    "dim_location": ("country", "location_sk"),
}
MERGED_MEMBERS = "_merged_members"


def spelling(text: Column) -> Column:
    """A text without differences in case and spacing: spaces, tabs, line breaks and no-break spaces."""
    return F.trim(F.lower(F.regexp_replace(text, r"[ \t\r\n\u00A0]+", " ")))


def shared_spellings(name: str, members: DataFrame) -> DataFrame:
    """The members of dimension ``name`` whose ``spelling`` another one shares; only these can go."""
    natural, key = TYPED_MEMBERS[name]
    spelled = members.select(
        F.lit(name).alias("table_name"),
        spelling(F.col(natural)).alias("spelling"),
        F.col(natural).alias("member"),
        F.col(key).alias("old_sk"),
    )
    alike = F.count(F.lit(1)).over(Window.partitionBy("spelling"))
    return spelled.where("spelling IS NOT NULL").withColumn("_alike", alike).where("_alike > 1").drop("_alike")


def member_lines(shared: DataFrame, lines: DataFrame) -> DataFrame:
    """Number and amount of the lines of each ``shared`` member by batch, for all dimensions in one reading."""
    keys = {name: F.col(key) for name, (_, key) in TYPED_MEMBERS.items()}
    by_member = lines.withColumns(keys).unpivot(["batch_id", "amount"], list(keys), "table_name", "old_sk")
    # Few members share a spelling. Sent to the lines, they leave them where they are.
    used = by_member.join(F.broadcast(shared.select("table_name", "old_sk")), ["table_name", "old_sk"], "left_semi")
    return used.groupBy("table_name", "old_sk", "batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )


def merged_members(shared: DataFrame, used: DataFrame) -> DataFrame:
    """The members that go, each with the one that stays, and what their lines amount to.

    Of ``shared`` members with equal ``spelling`` the one with most lines stays,
    then the smallest by code point. ``used`` holds their ``member_lines``.
    """
    total = used.groupBy("table_name", "old_sk").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    counted = shared.join(total, ["table_name", "old_sk"], "left").withColumns(
        {"lines": F.coalesce("lines", F.lit(0)), "amount": F.coalesce("amount", F.lit(0)).cast(TOTAL)}
    )
    best = F.min(F.struct(-F.col("lines"), F.col("member").alias("merged_into"), F.col("old_sk").alias("new_sk")))
    stays = counted.withColumn("_best", best.over(Window.partitionBy("table_name", "spelling")))
    return stays.select("*", "_best.merged_into", "_best.new_sk").where("old_sk != new_sk").drop("spelling", "_best")


def _rewrite_lines(wh: Warehouse, changed: DataFrame) -> None:
    """Replace the partitions of the line fact that ``changed`` holds whole, then build all orders anew.

    ``changed`` holds lines as they are read from the stored fact, batch by batch.
    """
    wh.replace_lines(changed)
    overwrite_table(star.orders(wh.table("fact_order_item")), wh.path("fact_order"), WAREHOUSE_TABLES["fact_order"])


def _keep_members(wh: Warehouse, name: str, kept: DataFrame) -> None:
    replace_table(kept, wh.path(name), WAREHOUSE_TABLES[name], wh.path(f"_kept_{name}"))


def merge_spellings(wh: Warehouse) -> DataFrame:
    """Merge members of a warehouse that differ only in case or spacing.

    Their lines get the key of the member that stays, so the sales of both
    count together. Returns one row per member that went.
    """
    lines = wh.table("fact_order_item")
    found = [shared_spellings(name, wh.table(name)) for name in TYPED_MEMBERS]
    shared = wh.stage_run("_shared_spellings", reduce(DataFrame.unionByName, found))
    used = wh.stage_run("_member_lines", member_lines(shared, lines))
    merged = wh.stage_run(MERGED_MEMBERS, merged_members(shared, used))
    partitions = used.join(merged, ["table_name", "old_sk"], "left_semi").select(*LINE_PARTITIONS).distinct()
    changed = lines.join(F.broadcast(partitions), LINE_PARTITIONS, "left_semi")
    for name, (_, key) in TYPED_MEMBERS.items():
        keys = merged.where(F.col("table_name") == name).select(F.col("old_sk").alias(key), F.col("new_sk").alias(f"_{key}"))
        # Few members go. Sent to the lines, they leave them where they are, however many a member has.
        changed = changed.join(F.broadcast(keys), key, "left")
    new_keys = {key: F.coalesce(f"_{key}", key) for _, key in TYPED_MEMBERS.values()}
    _rewrite_lines(wh, changed.withColumns(new_keys))
    for name, (_, key) in TYPED_MEMBERS.items():
        gone = merged.where(F.col("table_name") == name).select(F.col("old_sk").alias(key))
        _keep_members(wh, name, wh.table(name).join(gone, key, "left_anti"))
    return merged.select("table_name", "member", "merged_into", "lines", "amount")


def forget_customers(wh: Warehouse, deliveries: DataFrame, keep_days: int) -> None:
    """Strip the customer from lines that landed more than ``keep_days`` before the latest delivery.

    The age of a line is that of its batch's first delivery, not of the sale.
    Staged, quarantined and fact lines stay, without their customer; customers
    that no staged line names any more leave the dimension.
    """
    batches = wh.stage_run("_delivered_batches", first_deliveries(deliveries, F.max("landed_at").alias("last_landed_at")))
    latest = batches.agg(F.max("last_landed_at").alias("latest"))
    cut_off = F.col("latest") - F.make_dt_interval(F.lit(keep_days))
    old = batches.join(F.broadcast(latest)).where(F.col("first_landed_at") < cut_off)
    old = wh.stage_run("_old_batches", old.select("batch_id", F.lit(True).alias("_old")))
    for name, schema in {"order_items": ORDER_ITEMS, "defected_order_items": DEFECTED_ORDER_ITEMS}.items():
        rows = read_table(wh.spark, wh.path(name), schema).join(F.broadcast(old), "batch_id", "left")
        stripped = rows.withColumn("customer_id", F.when(F.col("_old").isNull(), F.col("customer_id")))
        replace_table(stripped, wh.path(name), schema, wh.path(f"_stripped_{name}"))
    lines = wh.table("fact_order_item").join(F.broadcast(old), "batch_id", "left_semi")
    _rewrite_lines(wh, lines.withColumn("customer_sk", F.lit(None).cast("string")))
    named = read_table(wh.spark, wh.path("order_items"), ORDER_ITEMS).select("customer_id").distinct()
    _keep_members(wh, "dim_customer", wh.table("dim_customer").join(named, "customer_id", "left_semi"))
