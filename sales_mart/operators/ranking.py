"""Latest-per-key, ranking within groups and global top-k."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value: str, time: Column, order_prefix=()) -> DataFrame:
    """For each ``key``, the ``value`` of its latest ``time``; ties to the smallest value.

    ``order_prefix`` columns, when given, are minimised first (used to pick the
    first batch). Rows are first combined to the latest time of each different
    value, by hashing and before the shuffle; only these few rows per key are
    then put in order. Returns ``key``, ``value`` and the prefix columns.
    """
    latest = df.groupBy(key, *order_prefix, value).agg(F.max(time).alias("_latest"))
    best = top_n_per_group(latest, [key], [*order_prefix, F.desc("_latest"), value], 1, "_n")
    return best.select(key, value, *order_prefix)


def rank_within(df: DataFrame, partition, order, out: str = "rank") -> DataFrame:
    """Dense 1, 2, 3 ... numbering within each partition by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_n_per_group(df: DataFrame, partition, order, n: int, out: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each partition (planned as a window group limit)."""
    return rank_within(df, partition, order, out).where(F.col(out) <= n)


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """Global top k by ``order`` (a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)
