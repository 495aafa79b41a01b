"""Dimension membership: new members and key lookups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_members(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Candidates whose ``key`` the existing table does not hold (exact match)."""
    return candidates.join(existing.select(key), key, "left_anti")


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``keys``, null equal to null."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def one_key_per_member(dim: DataFrame, natural: str, sk: str) -> DataFrame:
    """One key per natural key (the smallest), so a lookup never multiplies lines."""
    return dim.where(F.col(natural).isNotNull()).groupBy(natural).agg(F.min(sk).alias(sk))


def lookup_key(
    lines: DataFrame, dim: DataFrame, natural: str, sk: str, out: str = None, spread: str = "invoice_number"
) -> DataFrame:
    """Left lookup of ``sk`` by exact ``natural`` key as ``out``; null keys get null.

    Lines with a null key (for example anonymous sales, a large share of all
    lines) match nothing. If the join deals lines out, these go by ``spread``,
    so they never pile up in one partition.
    """
    out = out or sk
    keys = one_key_per_member(dim, natural, sk).select(F.col(natural).alias("_member"), F.col(sk).alias(out))
    same = (F.coalesce(natural, spread) == F.col("_member")) & F.col(natural).isNotNull()
    return lines.join(keys, same, "left").drop("_member")
