"""The stored warehouse: repeat-safe batch loads into Parquet tables.

A load takes every delivered batch not loaded before and applies it with the
rules of loading batches one at a time in landing order (first landing time,
then batch_id), but as one set of Spark jobs rather than a loop per batch:

* new customers, locations and minutes do not depend on batch order, because
  their keys are surrogates of their natural keys;
* a new product takes its description from the first batch that describes
  it, and a line only finds a product introduced by its own or an earlier
  batch (a line whose code is not yet known is dropped for good);
* orders are rebuilt from all stored lines (or, in insert-only mode, inserted
  once with the totals of the first batch that has them).

Every step is safe to repeat: dimensions append only members they lack, line
partitions (one per batch) are replaced rather than appended, orders
are overwritten, and the batch is registered last. Recovery after a stop is a
rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.functions.keys import surrogate_key
from sales_mart.operators.members import new_members, null_safe_anti_join, one_key_per_member
from sales_mart.operators.validation import typed, validate
from sales_mart.plans import star
from sales_mart.schemas import PUBLIC_COLUMNS, WAREHOUSE_TABLES
from sales_mart.sources.lines import first_deliveries, spread_evenly
from sales_mart.sources.tables import (
    COMPRESSION,
    append_table,
    overwrite_table,
    read_table,
    replace_partitions,
)

# A batch is loaded, replaced and listed as one folder. Late lines put many months
# into a batch, so months are kept apart by the order of lines, not by folders.
# New lines come in this order from the numbering of copies, so they aren't sorted again.
LINE_PARTITIONS = ["batch_id"]
LINE_ORDER = ["full_date"]
STAGED_RUN = "_run_lines"
RUN_BATCHES = "_run_batches"
RUN_PRODUCTS = "_run_products"
KEPT_PRODUCTS = "_kept_products"


class Warehouse:
    """A warehouse of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """A stored table with its stored columns; empty before the first load."""
        return read_table(self.spark, self.path(name), WAREHOUSE_TABLES[name])

    def public(self, name: str) -> DataFrame:
        """A warehouse table with its public columns only."""
        return self.table(name).select(*PUBLIC_COLUMNS[name])

    def star(self) -> dict:
        return {name: self.table(name) for name in PUBLIC_COLUMNS}

    def seed(self, customers: DataFrame = None, products: DataFrame = None, locations: DataFrame = None) -> None:
        """Start from stored dimensions (keys kept) and no dates, facts or batches."""
        empty = {name: self.spark.createDataFrame([], WAREHOUSE_TABLES[name]) for name in WAREHOUSE_TABLES}
        given = {"dim_customer": customers, "dim_product": products, "dim_location": locations}
        for name, schema in WAREHOUSE_TABLES.items():
            df = given.get(name)
            parts = LINE_PARTITIONS if name == "fact_order_item" else ()
            overwrite_table(df if df is not None else empty[name], self.path(name), schema, parts)

    def stage_run(self, name: str, df: DataFrame) -> DataFrame:
        """Write a run's working table and read it back (cuts lineage)."""
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def own_keys(self, name: str, natural: str, sk: str) -> DataFrame:
        """The members stored with a key other than their surrogate, or None; only these have to be looked up."""
        keys = one_key_per_member(self.table(name), natural, sk).where(F.col(sk) != surrogate_key(F.col(natural)))
        # Written first, so that Spark knows its size and need not bring each member's lines together.
        keys = self.stage_run(f"_own_keys_{name}", keys)
        return None if keys.isEmpty() else keys

    def replace_lines(self, fact: DataFrame) -> None:
        """Replace the batches of the line fact that ``fact`` holds, whose lines already lie batch by batch."""
        schema = WAREHOUSE_TABLES["fact_order_item"]
        replace_partitions(fact, self.path("fact_order_item"), schema, LINE_PARTITIONS, LINE_ORDER, gathered=True)

    def pending_batches(self, lines: DataFrame, max_batches: int = None) -> DataFrame:
        """Delivered batches not loaded yet, optionally only the first ``max_batches``."""
        pending = first_deliveries(lines).join(self.table("loaded_batches").select("batch_id"), "batch_id", "left_anti")
        if max_batches:
            pending = pending.orderBy("first_landed_at", "batch_id").limit(max_batches)
        return pending

    def load(self, lines: DataFrame, per_batch: bool = True, orders_mode: str = "recompute", max_batches: int = None, again: bool = False) -> int:
        """Load the delivered batches of ``lines`` not loaded before.

        With ``again``, batches loaded before are loaded once more from all
        their lines, which replaces what they brought the first time.

        Returns the number of batches loaded. ``per_batch=False`` treats the
        whole run as one load (the rules of a single full load);
        ``orders_mode="insert_only"`` never updates a stored order.
        """
        pending = first_deliveries(lines) if again else self.pending_batches(lines, max_batches)
        batches = self.stage_run(RUN_BATCHES, pending)
        n = batches.count()
        if n == 0:
            return 0
        first = batches.withColumnRenamed("first_landed_at", "landed_at")
        delivered = lines.join(first, ["batch_id", "landed_at"], "left_semi")
        # Kept before the invalid lines are left out: Spark would move that filter, and with it
        # the validation, to where the lines are not spread yet.
        checked = typed(validate(spread_evenly(delivered)), F.col("landed_at").alias("first_landed_at"), "is_valid")
        staged = self.stage_run(STAGED_RUN, checked.drop("invoice_date")).where("is_valid").drop("is_valid")
        if again:
            # Products that these batches brought are described anew from all their lines.
            kept = self.stage_run(KEPT_PRODUCTS, self.table("dim_product").join(batches, "batch_id", "left_anti"))
            overwrite_table(kept, self.path("dim_product"), WAREHOUSE_TABLES["dim_product"])
        self.apply(staged, batches, per_batch=per_batch, orders_mode=orders_mode)
        return n

    def apply(self, staged: DataFrame, batches: DataFrame, per_batch: bool = True, orders_mode: str = "recompute") -> None:
        """Apply staged valid lines of ``batches`` to the stored tables."""
        # 1. dimensions: append the members not stored yet
        append_table(
            new_members(star.customer_members(staged), self.table("dim_customer"), "customer_id"),
            self.path("dim_customer"),
            WAREHOUSE_TABLES["dim_customer"],
        )
        append_table(
            new_members(star.location_members(staged), self.table("dim_location"), "country"),
            self.path("dim_location"),
            WAREHOUSE_TABLES["dim_location"],
        )
        append_table(
            new_members(star.date_members(staged), self.table("dim_date"), "full_date"),
            self.path("dim_date"),
            WAREHOUSE_TABLES["dim_date"],
        )
        append_table(
            new_members(star.product_members(staged, by_batch=per_batch), self.table("dim_product"), "stock_code"),
            self.path("dim_product"),
            WAREHOUSE_TABLES["dim_product"],
        )

        # 2. line fact: lines whose product is known by their batch
        products = self.table("dim_product")
        if per_batch:
            # A batch counts as loaded once it is registered, so a stopped run leaves no trace here.
            loaded = self.table("loaded_batches").select("batch_id", F.lit(True).alias("_loaded"))
            products = products.join(loaded, "batch_id", "left")
            best = F.min(F.struct("product_sk", "_loaded", "batch_landed_at", "batch_id"))
            products = products.groupBy("stock_code").agg(best.alias("_p")).select("stock_code", "_p.*")
            # Written first, so that Spark knows its size and need not bring each product's lines together.
            products = self.stage_run(RUN_PRODUCTS, products)
            lines = staged.join(
                products.withColumnsRenamed({"batch_id": "_p_batch", "batch_landed_at": "_p_landed"}),
                "stock_code",
            ).join(loaded.withColumnRenamed("_loaded", "_again"), "batch_id", "left")
            known = (
                F.col("_p_batch").isNull()
                | (F.col("_loaded").isNotNull() & F.col("_again").isNull())
                | (
                    F.struct(F.col("_p_landed"), F.col("_p_batch"))
                    <= F.struct(F.col("first_landed_at"), F.col("batch_id"))
                )
            )
            lines = lines.where(known)
        else:
            lines = staged
        customers = self.own_keys("dim_customer", "customer_id", "customer_sk")
        locations = self.own_keys("dim_location", "country", "location_sk")
        self.replace_lines(star.fact_lines(lines, products, customers, locations))

        # 3. orders
        stored_lines = self.table("fact_order_item")
        if orders_mode == "insert_only":
            run_lines = stored_lines.join(batches, "batch_id")
            candidates = star.first_batch_orders(run_lines)
            fresh = null_safe_anti_join(candidates, self.table("fact_order"), star.ORDER_KEYS)
            append_table(fresh, self.path("fact_order"), WAREHOUSE_TABLES["fact_order"])
        elif orders_mode == "recompute":
            overwrite_table(star.orders(stored_lines), self.path("fact_order"), WAREHOUSE_TABLES["fact_order"])
        else:
            raise ValueError(f"unknown orders_mode: {orders_mode}")

        # 4. register the batches last
        append_table(
            batches.join(self.table("loaded_batches").select("batch_id"), "batch_id", "left_anti"),
            self.path("loaded_batches"),
            WAREHOUSE_TABLES["loaded_batches"],
        )

    def build(self, staged: DataFrame, lines: DataFrame) -> None:
        """Build the whole star schema anew from the staged lines of all deliveries of ``lines``."""
        self.seed()
        self.apply(staged, self.stage_run(RUN_BATCHES, first_deliveries(lines)), per_batch=False)

    def load_all(self, lines: DataFrame, batches_per_run: int = None, **options) -> int:
        """Load runs of at most ``batches_per_run`` batches until none is left."""
        total = 0
        while True:
            n = self.load(lines, max_batches=batches_per_run, **options)
            total += n
            if n == 0 or not batches_per_run:
                return total


def full_etl(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Ingest, then build the whole star schema into an empty warehouse.

    Any failing step raises and stops the job. Returns one row per written
    table with its row count.
    """
    from sales_mart.plans.staging import ingest
    from sales_mart.schemas import ORDER_ITEMS, DEFECTED_ORDER_ITEMS

    wh = Warehouse(spark, root)
    ingest(spark, lines, wh.path("order_items"), wh.path("defected_order_items"))
    wh.build(read_table(spark, wh.path("order_items"), ORDER_ITEMS), lines)
    counts = [
        read_table(spark, wh.path("order_items"), ORDER_ITEMS).select(F.lit("order_items").alias("table_name")),
        read_table(spark, wh.path("defected_order_items"), DEFECTED_ORDER_ITEMS).select(
            F.lit("defected_order_items").alias("table_name")
        ),
    ]
    counts += [wh.table(name).select(F.lit(name).alias("table_name")) for name in PUBLIC_COLUMNS]
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
