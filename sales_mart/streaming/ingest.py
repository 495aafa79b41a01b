"""Continuous validation: staged valid lines and quarantined defects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sales_mart.operators.validation import defects_as_text, validate, valid_typed
from sales_mart.schemas import DEFECTED_ORDER_ITEMS, ORDER_ITEMS
from sales_mart.sources.tables import read_table, replace_partitions
from sales_mart.streaming.deliveries import line_stream, run_stream, take_new_deliveries

EPOCH = StructField("epoch", LongType())
STAGED = StructType([f for f in ORDER_ITEMS.fields if f.name != "id"] + [EPOCH])
QUARANTINED = StructType([f for f in DEFECTED_ORDER_ITEMS.fields if f.name != "id"] + [EPOCH])


def ingest_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = None, available_now: bool = True):
    """Validate landing deliveries into ``out_dir``/staged and ``out_dir``/quarantine.

    A delivery of an already taken batch adds nothing; lines are never
    dropped for lateness.
    """

    def process(micro: DataFrame, epoch: int) -> None:
        lines = take_new_deliveries(micro, f"{out_dir}/registry", epoch)
        checked = validate(lines)
        tag = F.lit(epoch).cast("long").alias("epoch")
        replace_partitions(valid_typed(checked).select("*", tag), f"{out_dir}/staged", STAGED, ["epoch"])
        replace_partitions(defects_as_text(checked).select("*", tag), f"{out_dir}/quarantine", QUARANTINED, ["epoch"])

    stream = line_stream(spark, source, max_files_per_trigger)
    return run_stream(stream, process, f"{out_dir}/_checkpoint", available_now)


def staged(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/staged", STAGED).drop("epoch")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/quarantine", QUARANTINED).drop("epoch")
