"""Reading delivered invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.schemas import TEXT_FIELDS
from sales_mart.session import run_dir


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines from Parquet with every one of the eight fields as text."""
    df = spark.read.parquet(path)
    present = [f for f in TEXT_FIELDS if f in df.columns]
    return df.withColumns({f: F.col(f).cast("string") for f in present})


def first_deliveries(lines: DataFrame, *extra) -> DataFrame:
    """One row per batch_id: the landing time of its first delivery, and ``extra`` aggregates.

    A small aggregate (one row per delivered file), combined map-side.
    """
    return lines.groupBy("batch_id").agg(F.min("landed_at").alias("first_landed_at"), *extra)


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Lines of the first delivery of each batch; later repeats add nothing.

    Identical lines within one delivery all stay. The list of batches is
    written first, so that Spark knows how short it is and sends it to the
    lines, rather than bringing each batch's lines together in one task.
    """
    path = f"{run_dir(lines.sparkSession, 'first_deliveries')}/batches"
    first = first_deliveries(lines).withColumnRenamed("first_landed_at", "landed_at")
    first.write.parquet(path)
    return lines.join(lines.sparkSession.read.schema(first.schema).parquet(path), ["batch_id", "landed_at"], "left_semi")


def lie_evenly(lines: DataFrame) -> bool:
    """Whether no task that reads ``lines`` gets more than twice its share of them.

    Only the columns that choose the lines are read for this; for a stored
    table as it is, the row counts in its files are enough.
    """
    held = lines.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("lines"))
    most, total = held.agg(F.max("lines"), F.sum("lines")).first()
    return total is None or most * lines.sparkSession.sparkContext.defaultParallelism <= 2 * total


def spread_evenly(lines: DataFrame) -> DataFrame:
    """The same lines in partitions of even size; lines that lie evenly already stay where they are.

    Deliveries come in files of any size, and a Parquet file with one row group
    is read by one task. Lines that are about to be validated and stored are
    spread before that work, while they are still narrow. Lines of one batch
    stay together where they can: they are much alike, so they take little room
    in shuffles and in the files written from them.
    """
    return lines if lie_evenly(lines) else lines.hint("rebalance", "batch_id")
