"""Streaming input and the registry of deliveries already taken."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.schemas import INVOICE_LINES, LOADED_BATCHES
from sales_mart.sources.lines import first_deliveries
from sales_mart.sources.tables import read_table, replace_partitions
from pyspark.sql.types import LongType, StructField, StructType

REGISTRY = StructType([*LOADED_BATCHES.fields, StructField("epoch", LongType())])


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int = None) -> DataFrame:
    """Invoice lines as a stream of landing files (a directory or a glob)."""
    reader = spark.readStream.schema(INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def take_new_deliveries(micro: DataFrame, registry_path: str, epoch: int) -> DataFrame:
    """Lines of this micro-batch that belong to the first delivery of their batch.

    A batch is registered with the landing time of its first delivery, and
    every line of that delivery is taken, in whichever micro-batch it arrives.
    Batches are registered under the micro-batch id, so a replayed
    micro-batch sees only what earlier micro-batches took and registers the
    same batches again.
    """
    spark = micro.sparkSession
    taken = read_table(spark, registry_path, REGISTRY).where(F.col("epoch") != epoch).select("batch_id")
    fresh = first_deliveries(micro).join(taken, "batch_id", "left_anti")
    replace_partitions(fresh.withColumn("epoch", F.lit(epoch).cast("long")), registry_path, REGISTRY, ["epoch"])
    firsts = read_table(spark, registry_path, REGISTRY)
    return micro.join(
        firsts.select("batch_id", F.col("first_landed_at").alias("landed_at")), ["batch_id", "landed_at"], "left_semi"
    )


def run_stream(stream: DataFrame, process, checkpoint: str, available_now: bool = True, once_per: str = None):
    """Run ``process(df, epoch)`` over the stream until the input is consumed."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif once_per:
        writer = writer.trigger(processingTime=once_per)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
