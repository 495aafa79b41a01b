"""Stable surrogate keys computed from natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _piece(col: Column) -> Column:
    return F.when(col.isNull(), F.lit("-")).otherwise(F.concat(F.length(col).cast("string"), F.lit(":"), col))


def key_text(*cols: Column) -> Column:
    """Unambiguous text encoding of a list of values.

    Each value becomes '-' when null, else '<number of characters>:<text>'.
    Different lists never share an encoding.
    """
    return F.concat(*[_piece(c) for c in cols])


def _second(ts: Column) -> Column:
    """A time as 'yyyy-MM-dd HH:mm:ss'; a time without a zone stays as written in any session."""
    return F.left(ts.cast("string"), F.lit(19))


def as_key_text(col: Column, dtype=None) -> Column:
    """Text form of a value for hashing; timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return _second(col)
    return col.cast("string")


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 encoding of ``key_text(cols)``.

    Equal value lists give equal keys in every run and on every cluster, so a
    dimension member's key depends on its natural key alone.
    """
    return F.md5(key_text(*cols))


def time_key(ts: Column) -> Column:
    """Surrogate key of a minute of the date dimension."""
    return surrogate_key(_second(ts))
