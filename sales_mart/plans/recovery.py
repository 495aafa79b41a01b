"""Recover quarantined lines whose time is written year first.

Such a line moves from the quarantine to the staging table in two writes. Each
looks at what is stored rather than at how far a run came, so a run that
stopped anywhere is finished by running it again:

1. Lines to recover are appended to the staging table unless it holds them. A
   recovered line keeps its quarantine id there, as a negative number, which no
   other staged line has.
2. The quarantine without the recovered lines is written beside the old one,
   inside the table's folder, and counts once it is listed. A new ingest
   replaces the folder, and with it these later versions.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sales_mart.functions.cleaning import parse_iso_time
from sales_mart.operators.validation import validate, valid_typed
from sales_mart.schemas import DEFECTED_ORDER_ITEMS, ORDER_ITEMS
from sales_mart.sources.tables import append_table, overwrite_table, read_table

VERSIONS = StructType([StructField("version", LongType()), StructField("folder", StringType())])


def recoverable(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines whose only fault is a year-first time, in the staging layout with their quarantine id."""
    only_time = F.col("defect_reasons") == F.array(F.lit("bad_date"))
    found = quarantine.where(only_time & parse_iso_time(F.col("invoice_date")).isNotNull())
    timed = validate(found.drop("defect_reasons")).withColumns(
        {"_c_full_date": parse_iso_time(F.col("invoice_date")), "is_valid": F.lit(True)}
    )
    return valid_typed(timed, "id")


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/_later/versions", VERSIONS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine at ``path`` without the lines recovered since its ingest."""
    latest = _versions(spark, path).orderBy(F.desc("version")).first()
    return read_table(spark, f"{path}/_later/{latest['folder']}" if latest else path, DEFECTED_ORDER_ITEMS)


def recovered_lines(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staged lines that came out of the quarantine."""
    return read_table(spark, staging_path, ORDER_ITEMS).where("id < 0")


def stage_recovered(spark: SparkSession, staging_path: str, quarantine_path: str) -> None:
    """Append the recoverable lines that the staging table doesn't hold yet."""
    found = recoverable(read_quarantine(spark, quarantine_path)).withColumn("id", -F.col("id"))
    missing = found.join(recovered_lines(spark, staging_path).select("id"), "id", "left_anti")
    append_table(missing, staging_path, ORDER_ITEMS)


def release_recovered(spark: SparkSession, staging_path: str, quarantine_path: str) -> None:
    """Take the lines that the staging table holds out of the quarantine."""
    before = read_quarantine(spark, quarantine_path)
    staged = recovered_lines(spark, staging_path).select((-F.col("id")).alias("id"))
    if before.join(staged, "id", "left_semi").isEmpty():
        return
    folder = uuid.uuid4().hex
    overwrite_table(before.join(staged, "id", "left_anti"), f"{quarantine_path}/_later/{folder}", DEFECTED_ORDER_ITEMS)
    version = _versions(spark, quarantine_path).count() + 1
    listed = spark.createDataFrame([(version, folder)], VERSIONS)
    append_table(listed.coalesce(1), f"{quarantine_path}/_later/versions", VERSIONS)


def recover_quarantined(spark: SparkSession, staging_path: str, quarantine_path: str) -> None:
    """Move every recoverable line from the quarantine to the staging table, once."""
    stage_recovered(spark, staging_path, quarantine_path)
    release_recovered(spark, staging_path, quarantine_path)
