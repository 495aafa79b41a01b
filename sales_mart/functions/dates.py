"""Calendar helpers on zone-less timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_code(ts: Column) -> Column:
    """Weekday as one character: '0' Sunday, '1' Monday ... '6' Saturday."""
    return (F.dayofweek(ts) - 1).cast("string")


def year_month_label(year: Column, month: Column) -> Column:
    """Zero-padded 'YYYY-MM' label."""
    return F.format_string("%04d-%02d", year, month)


def seconds_of(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less wall-clock time.

    Exact and monotonic, with no time-zone conversion, so it can order times
    inside aggregate structs.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
