"""As-of lookup: the latest fact at or before a moment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_up_to(moments: DataFrame, facts: DataFrame, keys: list, at: str, value: str, found_at: str) -> DataFrame:
    """For every different (``keys``, ``at``) of ``moments``, the latest of ``facts`` not after it.

    Among facts at the same time the smallest ``value`` counts. Returns the
    keys, ``at``, ``value`` and ``found_at``, the last two null when there is
    no such fact. Rows with a null in ``keys`` or ``at``, and facts without a
    value, take no part.

    Times are looked up month by month. A moment whose own month holds no
    earlier fact takes the last fact of the months before, of which a key has
    one row each, so that no task gets more than one key's month.
    """
    known = [*keys, at]
    asked = moments.dropna(subset=known).select(*known, F.lit(None).cast(facts.schema[value].dataType).alias(value))
    events = facts.dropna(subset=[*known, value]).select(*known, value).unionByName(asked).distinct()
    events = events.withColumn("_month", F.trunc(at, "month"))

    # A moment comes after the facts of its own time, the smallest value last among these.
    in_month = Window.partitionBy(*keys, "_month").orderBy(F.asc(at), F.desc_nulls_last(value))
    fact = F.when(F.col(value).isNotNull(), F.struct(F.col(at).alias("at"), F.col(value).alias("value")))
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.select(
        "*",
        F.last(fact, ignorenulls=True).over(so_far).alias("_found"),
        F.lead(F.lit(True)).over(in_month).isNull().alias("_month_ends"),
    )

    months = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.where("_month_ends").select(
        *keys, "_month", F.last("_found", ignorenulls=True).over(months).alias("_earlier")
    )
    found = seen.where(F.col(value).isNull()).drop(value).join(before, [*keys, "_month"], "left")
    best = F.coalesce("_found", "_earlier")
    return found.select(*known, best["value"].alias(value), best["at"].alias(found_at))
