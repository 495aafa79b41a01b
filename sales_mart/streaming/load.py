"""Continuous warehouse loading, one micro-batch of deliveries at a time.

The final tables are those of the incremental load, however the deliveries are
spread over files and triggers. A line counts if its product was stored before
or is described by its own or an earlier batch. When files arrive out of order,
that can become true later: lines whose product isn't known yet wait, and each
micro-batch looks at its own lines and the waiting ones only.

Every micro-batch writes partitions of its own and reads only what earlier
ones wrote, so a replay puts the same rows in the same place. It registers its
deliveries last; readers see the registered micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from sales_mart.functions.keys import surrogate_key
from sales_mart.operators.members import new_members
from sales_mart.operators.numbering import with_copy_numbers
from sales_mart.operators.ranking import top_n_per_group
from sales_mart.operators.validation import typed, validate
from sales_mart.plans import star
from sales_mart.plans.warehouse import Warehouse
from sales_mart.schemas import ORDER_ITEMS, WAREHOUSE_TABLES
from sales_mart.session import run_dir
from sales_mart.sources.lines import first_deliveries, spread_evenly
from sales_mart.sources.tables import COMPRESSION, conform, overwrite_table, read_table
from sales_mart.streaming.deliveries import line_stream, run_stream

LINES = StructType(
    [ORDER_ITEMS[name] for name in star.LINE_IDENTITY]
    + [StructField("landed_at", TimestampNTZType()), StructField("copy_no", LongType())]
)
STREAMED = {
    "lines": LINES,
    "waiting": LINES,
    "described": StructType(
        [
            StructField("stock_code", StringType()),
            StructField("description", StringType()),
            StructField("batch_id", LongType()),
            StructField("described_at", TimestampNTZType()),
        ]
    ),
    "deliveries": StructType([*WAREHOUSE_TABLES["loaded_batches"].fields, StructField("rebuilt", BooleanType())]),
    **{name: schema for name, schema in WAREHOUSE_TABLES.items() if name != "loaded_batches"},
}
# Members that never change once they are stored: table, builder and natural key.
MEMBERS = [
    ("dim_customer", star.customer_members, "customer_id"),
    ("dim_location", star.location_members, "country"),
    ("dim_date", star.date_members, "full_date"),
]


def _known() -> Column:
    """Whether a line's product was stored before or described by this or an earlier batch."""
    introduced = F.struct("product_landed_at", "product_batch") <= F.struct("landed_at", "batch_id")
    return F.col("product_sk").isNotNull() & (F.col("product_batch").isNull() | introduced)


class StreamedWarehouse(Warehouse):
    """A warehouse that a stream adds to; its seeded dimensions lie beside what the stream brought.

    The order table holds, for every micro-batch, the orders that its lines
    touched. ``table`` adds these parts up, so no stored order is read or
    written again when lines arrive.
    """

    def _streamed(self, name: str) -> DataFrame:
        schema = StructType([*STREAMED[name].fields, StructField("epoch", LongType())])
        return read_table(self.spark, self.path(f"stream/{name}"), schema)

    def _write(self, name: str, rows: DataFrame, epoch: int) -> DataFrame:
        """Write the rows of a micro-batch and read them back."""
        # All rows go to one partition. Written to its folder, they needn't be sorted by it.
        overwrite_table(rows, self.path(f"stream/{name}/epoch={epoch}"), STREAMED[name])
        return self._streamed(name).where(F.col("epoch") == epoch)

    def _last(self, before: int = None) -> tuple[int, int]:
        """The last registered micro-batch (before one), and the one that last built the facts from all lines."""
        done = self._streamed("deliveries")
        if before is not None:
            done = done.where(F.col("epoch") < before)
        last, rebuilt = done.agg(F.max("epoch"), F.max(F.when(F.col("rebuilt"), F.col("epoch")))).first()
        return (-1 if last is None else last), (rebuilt or 0)

    def _as_of(self, name: str, last: int, since: int = 0) -> DataFrame:
        """A warehouse table after micro-batch ``last``."""
        rows = self._streamed(name).where(F.col("epoch") <= last)
        if name == "dim_product":
            return rows.where(F.col("epoch") == last) if last >= 0 else super().table(name)
        if name.startswith("fact_"):
            rows = rows.where(F.col("epoch") >= since)
            return star.merge_orders(rows) if name == "fact_order" else rows
        return super().table(name).unionByName(rows.drop("epoch"))

    def table(self, name: str) -> DataFrame:
        last, since = self._last()
        if name == "loaded_batches":
            return self._streamed("deliveries").groupBy("batch_id").agg(F.min("first_landed_at").alias("first_landed_at"))
        return conform(self._as_of(name, last, since), WAREHOUSE_TABLES[name])

    def add(self, micro: DataFrame, epoch: int) -> None:
        """Apply the delivered lines of one micro-batch."""
        last, _ = self._last(before=epoch)
        arrived = first_deliveries(micro)
        earlier = self._streamed("deliveries").where(F.col("epoch") <= last).select("batch_id", "first_landed_at")
        both = arrived.join(earlier.groupBy("batch_id").agg(F.min("first_landed_at").alias("before")), "batch_id", "left")
        batches, continued, moved = both.agg(
            F.count(F.lit(1)), F.count_if(F.col("first_landed_at") == F.col("before")), F.count_if(F.col("first_landed_at") < F.col("before"))
        ).first()
        if not batches:
            return
        # A delivery that landed before the one taken so far replaces it and changes the order of batches.
        rebuild = moved > 0
        firsts = earlier.unionByName(arrived).groupBy("batch_id").agg(F.min("first_landed_at").alias("landed_at"))

        lines = self._write("lines", self._new_lines(micro, firsts, last, continued > 0), epoch)
        for name, members, natural in MEMBERS:
            self._write(name, new_members(members(lines), self._as_of(name, last), natural), epoch)
        products = self._describe(lines, firsts, last, epoch)

        if rebuild:
            stored = self._streamed("lines").where(F.col("epoch") <= epoch)
            lines = stored.join(firsts, ["batch_id", "landed_at"], "left_semi")
        else:
            lines = lines.unionByName(self._streamed("waiting").where(F.col("epoch") == last))
        placed = lines.drop("epoch").join(products, "stock_code", "left")
        self._write("waiting", placed.where(~_known()), epoch)
        fact = star.keyed_lines(placed.where(_known()), super().table("dim_customer"), super().table("dim_location"))
        fact = self._write("fact_order_item", fact, epoch)
        self._write("fact_order", star.orders(fact), epoch)
        self._write("deliveries", arrived.withColumn("rebuilt", F.lit(rebuild)), epoch)

    def _new_lines(self, micro: DataFrame, firsts: DataFrame, last: int, continued: bool) -> DataFrame:
        """Valid lines of first deliveries, identical ones numbered on from those stored before."""
        # One row per delivery. Sent to the lines, it leaves them where they are.
        taken = micro.join(F.broadcast(firsts), ["batch_id", "landed_at"], "left_semi")
        checked = typed(validate(spread_evenly(taken)), "landed_at", "is_valid").drop("invoice_date")
        path = f"{run_dir(self.spark, 'streamed_lines')}/lines"
        checked.write.option("compression", COMPRESSION).parquet(path)
        valid = self.spark.read.schema(checked.schema).parquet(path).where("is_valid")
        lines = with_copy_numbers(valid, [*star.LINE_IDENTITY, "landed_at"], star.LINE_PLACE)
        if not continued:
            return lines
        line = surrogate_key(*[F.col(c).cast("string") for c in [*star.LINE_IDENTITY, "landed_at"]]).alias("line")
        stored = self._streamed("lines").where(F.col("epoch") <= last)
        stored = stored.join(micro.select("batch_id").distinct(), "batch_id", "left_semi")
        copies = stored.groupBy(line).agg(F.count(F.lit(1)).alias("copies"))
        numbered = lines.select("*", line).join(copies, "line", "left")
        return numbered.withColumn("copy_no", F.col("copy_no") + F.coalesce("copies", F.lit(0)))

    def _describe(self, lines: DataFrame, firsts: DataFrame, last: int, epoch: int) -> DataFrame:
        """Write the product dimension anew; return each stock code's key and the batch that introduced it.

        A new product has the latest description of the first batch that
        describes it. The dimension is small: it grows with the product range.
        """
        texts = lines.where("description IS NOT NULL").groupBy("stock_code", "description", "batch_id")
        self._write("described", texts.agg(F.max("full_date").alias("described_at")), epoch)
        stored = super().table("dim_product")
        described = self._streamed("described").where(F.col("epoch") <= epoch).join(firsts, "batch_id")
        order = ["landed_at", "batch_id", F.desc("described_at"), "description"]
        first = top_n_per_group(new_members(described, stored, "stock_code"), ["stock_code"], order, 1)
        fresh = first.select(
            surrogate_key(F.col("stock_code")).alias("product_sk"),
            "stock_code",
            "description",
            "batch_id",
            F.col("landed_at").alias("batch_landed_at"),
        )
        products = self._write("dim_product", stored.unionByName(fresh), epoch)
        best = F.min(F.struct("product_sk", "batch_landed_at", "batch_id")).alias("product")
        return products.groupBy("stock_code").agg(best).select(
            "stock_code",
            "product.product_sk",
            F.col("product.batch_landed_at").alias("product_landed_at"),
            F.col("product.batch_id").alias("product_batch"),
        )


def load_stream(
    spark: SparkSession,
    source: str,
    warehouse: StreamedWarehouse,
    checkpoint: str,
    max_files_per_trigger: int = None,
    available_now: bool = True,
):
    """Apply landing deliveries to the warehouse with the rules of the incremental load.

    A warehouse and its checkpoint belong together.
    """

    def process(micro: DataFrame, epoch: int) -> None:
        StreamedWarehouse(micro.sparkSession, warehouse.root).add(micro, epoch)

    return run_stream(line_stream(spark, source, max_files_per_trigger), process, checkpoint, available_now)
