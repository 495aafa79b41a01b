"""Repeatable numbering of rows without funnelling data into one task.

For ids, identical rows are first collapsed into one row with a count (a
map-side combined aggregate), so that a group of copies, however large, never
lands in a single task; numbers are then expanded again in bounded chunks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.functions.keys import as_key_text, surrogate_key
from sales_mart.session import run_dir, work_root

COUNT = "_copies"
CHUNK = 1 << 20
# Number of hash buckets used to number distinct rows; fixed so that ids do
# not depend on the cluster's partitioning.
BUCKETS = 65536
# So many rows a task can sort in memory.
SORTED_ROWS = 1 << 21


def _expand(df: DataFrame, start: str, count: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """One row per value start..start+count-1 of each input row.

    Rows with more than ``chunk`` copies are split into chunks that are spread
    over the cluster before the inner expansion.
    """
    small = df.where(F.col(count) <= chunk).withColumn(
        out, F.explode(F.sequence(F.col(start), F.col(start) + F.col(count) - 1))
    )
    big = (
        df.where(F.col(count) > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk))))
        .repartition("_chunk", start)
        .withColumn("_lo", F.col(start) + F.col("_chunk") * chunk)
        .withColumn("_hi", F.least(F.col("_lo") + chunk, F.col(start) + F.col(count)) - 1)
        .withColumn(out, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        .drop("_chunk", "_lo", "_hi")
    )
    return small.unionByName(big)


def with_copy_numbers(df: DataFrame, columns, place, out: str = "copy_no", count: int = None) -> DataFrame:
    """Number identical rows (equal on ``columns``) 1..k as ``out``.

    Returns one row per input row with ``columns`` and ``out``; other columns
    are dropped. Rows are dealt to tasks in ranges of ``place``, some of the
    columns, and each task has them in that order. So rows that are alike move
    side by side, which takes little room, and can be stored as they come.
    The number of tasks follows that of the rows: by the little room that they
    take while they move, Spark would give a task more than it can sort in memory.
    They are counted unless their ``count`` is known.
    """
    rows = df.select(*columns)
    count = rows.count() if count is None else count
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-count // SORTED_ROWS))
    dealt = rows.repartitionByRange(tasks, *place)
    # A window sorts by its partition columns in the order given.
    same = Window.partitionBy(*place, *[c for c in columns if c not in place]).orderBy(place[0])
    return dealt.withColumn(out, F.row_number().over(same).cast("long"))


def with_sequential_id(df: DataFrame, out: str = "id", buckets: int = BUCKETS) -> DataFrame:
    """Number all rows 1..n densely; a rerun gives every row the same id.

    Distinct rows are ordered by the MD5 of their content within one of a
    fixed number of buckets; bucket sizes (a table of at most ``buckets``
    rows) give each bucket its offset. Identical rows get consecutive ids.

    The input is read once: the counted, bucket-ordered distinct rows are
    checkpointed to the session's shared checkpoint folder, and the bucket
    sizes and the expansion both read that copy.
    """
    columns = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias(COUNT))
    digest = surrogate_key(*[as_key_text(F.col(c), types[c]) for c in columns])
    width = len(format(buckets - 1, "x"))
    counted = counted.withColumn("_h", digest).withColumn(
        "_b", F.coalesce(F.conv(F.substring("_h", 1, width), 16, 10).cast("int"), F.lit(0))
    )
    in_bucket = Window.partitionBy("_b").orderBy("_h", *columns).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    work_root(df.sparkSession)
    ranked = counted.withColumn("_run", F.sum(COUNT).over(in_bucket)).drop("_h").checkpoint(eager=True)
    sizes = ranked.groupBy("_b").agg(F.max("_run").alias("_size"))
    # At most ``buckets`` rows: a bounded table, safe to order in one task and
    # to broadcast.
    every = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_offset", F.sum("_size").over(every) - F.col("_size")).drop("_size")
    numbered = ranked.join(F.broadcast(offsets), "_b").withColumn(
        "_start", F.col("_offset") + F.col("_run") - F.col(COUNT) + 1
    )
    out_df = _expand(numbered, "_start", COUNT, out)
    return out_df.select(F.col(out).cast("long").alias(out), *columns)


def place_in_table() -> list[Column]:
    """Where a row of a stored Parquet table lies: its file, and its row number there."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def piece_of_table() -> list[Column]:
    """The piece of a stored table that a row was read with: its file, and where the piece starts there."""
    return [F.col("_metadata.file_path").alias("_from"), F.col("_metadata.file_block_start").alias("_block")]


def with_stored_id(stored: DataFrame, out: str = "id", pieces=("_file",)) -> DataFrame:
    """Number the rows of whole stored files 1..n densely, file by file.

    Rows copied from another table can keep its order: ``pieces`` then names
    the columns of ``piece_of_table``, stored with the copy, before ``_file``.

    ``stored`` holds every row of its files with the columns of
    ``place_in_table``, which the ids replace. No row is sorted or moved: a
    row's id is its number in its file plus the rows of the files before. Where
    ids must not depend on how a table was written, use ``with_sequential_id``.
    """
    spark = stored.sparkSession
    # One row per piece, whose rows follow each other in a file, so one task can
    # add the sizes up. They are written, so that Spark knows how small they are
    # when it joins them to the rows.
    before = Window.orderBy(*pieces).rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy(*pieces).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    files = files.select(*pieces, (earlier - F.col("_first")).alias("_before"))
    path = f"{run_dir(spark, 'stored_ids')}/files"
    files.write.parquet(path)
    placed = stored.join(spark.read.schema(files.schema).parquet(path), list(pieces))
    return placed.withColumn(out, F.col("_before") + F.col("_row") + 1).drop(*pieces, "_row", "_before")
