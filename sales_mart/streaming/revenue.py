"""Continuously maintained net revenue per month of invoice time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sales_mart.functions.money import line_amount, round_money
from sales_mart.operators.validation import validate, valid_typed
from sales_mart.schemas import TOTAL
from sales_mart.sources.tables import read_table, replace_partitions
from sales_mart.streaming.deliveries import line_stream, run_stream, take_new_deliveries

PARTIALS = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("revenue", TOTAL),
        StructField("lines", LongType()),
        StructField("epoch", LongType()),
    ]
)


def revenue_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = None, available_now: bool = True):
    """Keep exact monthly sums of every micro-batch under ``out_dir``/partials.

    Each micro-batch adds one small partial (one row per month it touches);
    late lines count in their own month, none is dropped.
    """

    def process(micro: DataFrame, epoch: int) -> None:
        rows = valid_typed(validate(take_new_deliveries(micro, f"{out_dir}/registry", epoch)))
        partial = rows.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month")).agg(
            F.sum(line_amount(F.col("quantity"), F.col("price"))).cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        replace_partitions(partial.withColumn("epoch", F.lit(epoch).cast("long")), f"{out_dir}/partials", PARTIALS, ["epoch"])

    stream = line_stream(spark, source, max_files_per_trigger)
    return run_stream(stream, process, f"{out_dir}/_checkpoint", available_now)


def monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: revenue rounded to cents and line count per month."""
    partials = read_table(spark, f"{out_dir}/partials", PARTIALS)
    return partials.groupBy("year", "month").agg(
        round_money(F.sum("revenue")).alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )
