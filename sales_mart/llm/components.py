"""Connected groups of a distributed link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.session import work_root


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member of every linked member's group: rows ``member``, ``leader``.

    ``links`` has ``a`` and ``b`` of one comparable type. Each turn ties every
    member to the smallest neighbour known so far, first among its larger
    neighbours, then among its smaller ones, until all hang on their group's
    smallest member. Links stay distributed throughout.
    """
    work_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("member"), F.col("b").alias("leader")).unionByName(
                stars.select(F.col("b").alias("member"), F.col("b").alias("leader")).distinct()
            )
        before = state
        # Larger neighbours move to the smallest neighbour of the member between them.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct().checkpoint()
        # Smaller neighbours, and the member itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = (
            small.where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
