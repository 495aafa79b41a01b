"""Scores by relative position among all rows, without ordering them in one task."""

from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024


def _least_of_each_score(rows: DataFrame, value: str, scores: int, ranges: int) -> dict:
    """The smallest value that earns each score, for the scores that any row has."""
    spark = rows.sparkSession
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_near", F.col(value).cast("double"))
    edges = counts.approxQuantile("_near", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    if not edges:
        return {}
    splits = [-float("inf"), *sorted(set(edges)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_near", outputCol="_range").transform(counts)

    # One row per range: how many rows lie in the ranges before it.
    sizes = sorted(tuple(row) for row in ranged.groupBy("_range").agg(F.sum("_rows")).collect())
    below = list(accumulate((n for _, n in sizes), initial=0))
    starts = spark.createDataFrame([(r, b) for (r, _), b in zip(sizes, below)], "_range double, _below long")
    earlier = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("_below") + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    scored = ranged.join(F.broadcast(starts), "_range").select(value, worse.alias("_worse"))
    score = F.expr(f"1 + ({scores} * _worse) div {below[-1]}")
    return dict(scored.groupBy(score.alias("score")).agg(F.min(value)).collect())


def relative_score(rows: DataFrame, value: str, scores: int = 5, ranges: int = RANGES) -> Column:
    """A score from 1 to ``scores`` for every row, higher for a higher ``value``.

    It is 1 plus the whole part of ``scores`` * w / n, where n is the number
    of ``rows`` and w the number of rows with a smaller value, so equal values
    get equal scores. ``value`` is a number without nulls; ``rows`` is read
    three times.

    Equal values are counted first. The different values are then put in
    order within ranges of about equal size, and only the size of each range
    and the least value of each score leave the cluster.
    """
    least = _least_of_each_score(rows, value, scores, ranges)
    reached = [F.when(F.col(value) >= F.lit(start), score) for score, start in least.items()]
    return F.greatest(F.lit(1), F.lit(1), *reached).cast("int")
