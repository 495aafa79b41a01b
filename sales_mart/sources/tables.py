"""Stored Parquet tables: typed reads, appends and overwrites."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Surrogate keys are hex text, which this codec halves and the default one leaves as it is.
COMPRESSION = "zstd"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (missing ones as null)."""
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; empty before the first write."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing table is caught here
        return conform(df, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _by_partition(df: DataFrame, partition_by) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution write each partition from few
    tasks (few files) while still splitting a partition that is too large.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, schema: StructType, partition_by=()) -> None:
    """Replace the table at ``path`` (an empty frame still writes an empty typed table)."""
    writer = _by_partition(conform(df, schema), partition_by).write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, schema: StructType, copy: str) -> None:
    """Replace the table at ``path``, which ``df`` may read.

    Its rows are written once, to the folder ``copy``, and their files then moved.
    """
    overwrite_table(df, copy, schema)
    spark = df.sparkSession
    overwrite_table(spark.createDataFrame([], schema), path, schema)
    hadoop = spark._jvm.org.apache.hadoop.fs
    written = hadoop.Path(copy, "part-*")
    files = written.getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(written):
        if not files.rename(part.getPath(), hadoop.Path(path, part.getPath().getName())):
            raise OSError(f"can't move {part.getPath()} to {path}")


def append_table(df: DataFrame, path: str, schema: StructType, partition_by=()) -> None:
    """Append rows, creating the table with ``schema`` when absent."""
    writer = _by_partition(conform(df, schema), partition_by).write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(
    df: DataFrame, path: str, schema: StructType, partition_by, order_by=(), gathered: bool = False
) -> None:
    """Overwrite only the partitions present in ``df`` (idempotent re-runs).

    Files are sorted by ``order_by``, so that a filter on it skips row groups.
    Rows that are ``gathered`` by output partition already aren't moved again.
    """
    rows = conform(df, schema)
    if not gathered:
        rows = _by_partition(rows, partition_by)
    if order_by:
        rows = rows.sortWithinPartitions(*partition_by, *order_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )
