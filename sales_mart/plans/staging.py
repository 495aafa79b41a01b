"""Staging: validate delivered lines, stage the valid ones, quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.operators.numbering import piece_of_table, place_in_table, with_stored_id
from sales_mart.operators.validation import defects_as_text, kept_by_outcome, validate, valid_typed
from sales_mart.schemas import DEFECTED_ORDER_ITEMS, ORDER_ITEMS
from sales_mart.session import run_dir
from sales_mart.sources.lines import delivered_lines, spread_evenly
from sales_mart.sources.tables import COMPRESSION, overwrite_table, read_table


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as it lies and read it back."""
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest(spark: SparkSession, lines: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Validate delivered lines and replace the staging and quarantine tables.

    Both tables are overwritten on every run, the quarantine also when empty.
    A missing required column raises an error naming it. Returns one row of
    counts (total_rows, valid_rows, defective_rows) read from what was written.
    """
    # Both tables come from one validation of the delivered lines, kept in the
    # shared folder. Each side is then written to files of its own, where its
    # lines get their numbers, in the order of the first copy. Writing both at
    # once, partitioned by outcome, would sort all lines, which takes far more
    # room than one more copy.
    root = run_dir(spark, "validated_lines")
    validated = _kept(kept_by_outcome(validate(spread_evenly(delivered_lines(lines)))), f"{root}/lines")
    valid = _kept(valid_typed(validated, *piece_of_table()), f"{root}/valid").select("*", *place_in_table())
    rejected = _kept(defects_as_text(validated, *piece_of_table()), f"{root}/rejected").select("*", *place_in_table())
    pieces = ("_from", "_block", "_file")
    overwrite_table(with_stored_id(valid, pieces=pieces), staging_path, ORDER_ITEMS)
    overwrite_table(with_stored_id(rejected, pieces=pieces), quarantine_path, DEFECTED_ORDER_ITEMS)
    staged = read_table(spark, staging_path, ORDER_ITEMS).select(F.lit(True).alias("ok"))
    rejected = read_table(spark, quarantine_path, DEFECTED_ORDER_ITEMS).select(F.lit(False).alias("ok"))
    return staged.unionByName(rejected).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("ok").alias("valid_rows"),
        F.count_if(~F.col("ok")).alias("defective_rows"),
    )
