"""Assign rows to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no table of
ring positions is kept, and one more shard takes its share of the rows without
moving any row between the older ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.session import work_root

# Rows of a shard are numbered in this many parts at once.
PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard 0..shards-1 of a key.

    From its current shard the key jumps ahead to the next shard count at which
    it would move; the last shard reached before ``shards`` is its own. Each
    jump's length comes from a hash of the key and the current shard. A null
    key is a key like any other.
    """

    def jump(state: Column, _step: Column) -> Column:
        here = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + 1) / F.lit(2.0**53)
        ahead = F.least((here + 1) / draw, F.lit(float(shards))).cast("long")
        return F.when(here >= shards, state).otherwise(
            F.struct(here.alias("shard"), F.greatest(ahead, here + 1).alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Each jump moves ahead by one shard at least.
    return F.reduce(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one (null text: 1), ``slot`` numbers
    each shard's rows from 0 without gaps, and ``grown_shard`` is the shard
    with one more shard. Other columns are left out. Rows with equal keys share
    a shard, and each has a slot of its own; a null key counts as a key, and an
    empty table gives no rows.
    """
    work_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    # Slots are numbered part by part; the row's place in its input file spreads repeated rows over the parts.
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.monotonically_increasing_id()), F.lit(PARTS)).cast("int").alias("part"),
    ).checkpoint()
    # At most shards x PARTS rows.
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("key", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place")).alias("slot"),
            "grown_shard",
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write documents as Parquet, one folder ``shard=N`` per shard, to a new folder."""
    docs.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)
