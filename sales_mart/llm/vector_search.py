"""Exact search for the vectors with the highest inner products, by MaxScore.

A query's terms are the components of its vector. Each has a bound on what it
can add to a score. The terms with the largest bounds are essential: their
postings are traversed for all candidates. The others are probed term by term,
and only for candidates that could still reach the best scores found so far.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates per shard, and queries that search it together.
SHARD_ROWS = 8192
QUERY_ROWS = 4096
# Candidates between two updates of the score to beat.
STRIDE = 2048
# Terms probed at once.
PROBE = 8


def max_score(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, own, k: int) -> list[tuple[float, int]]:
    """The ``k`` best (score, id) of a query; ties go to the smaller id.

    ``postings`` has a row of weights per term, a column per candidate. The
    candidate with id ``own`` takes no part.
    """
    reach = np.maximum(query * postings.min(axis=1), query * postings.max(axis=1))
    spread = reach - np.minimum(query * postings.min(axis=1), query * postings.max(axis=1))
    terms = np.argsort(-spread, kind="stable")
    # What the terms from each place on can add at most.
    rest = np.append(np.cumsum(reach[terms][::-1])[::-1], 0.0)
    best: list[tuple[float, int]] = []
    for at in range(0, len(ids), STRIDE):
        live = np.flatnonzero(ids[at : at + STRIDE] != own) + at
        beat = best[-1][0] if len(best) == k else -np.inf
        # Terms are essential until those left could no longer lift an average candidate to the score to beat.
        middle = np.cumsum((reach - spread / 2)[terms])
        essential = int(np.argmax(middle + rest[1:] < beat)) + 1 if (middle + rest[1:] < beat).any() else len(terms)
        scores = query[terms[:essential]] @ postings[terms[:essential]][:, live]
        for start in range(essential, len(terms), PROBE):
            competitive = scores + rest[start] >= beat
            live, scores = live[competitive], scores[competitive]
            if not len(live):
                break
            some = terms[start : start + PROBE]
            scores = scores + query[some] @ postings[np.ix_(some, live)]
        best += zip(scores.tolist(), ids[live].tolist())
        best = sorted(best, key=lambda hit: (-hit[0], hit[1]))[:k]
    return best


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query vector.

    ``vectors`` has ``vec_id`` (a whole number) and ``weights`` (an array of
    whole numbers as doubles, all of one length); ``is_query`` is the condition
    that makes a row a query. Rows without weights take no part; rows that
    share the query's id count as the query itself. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, fewer than ``k`` rows per query
    if there are fewer candidates.
    """
    usable = vectors.where("weights is not null and vec_id is not null").select("vec_id", "weights")
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    shards = usable.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    # Every block of queries meets every shard of candidates once.
    candidates = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id", "weights"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)))
    )
    searches = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1)))
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(asked) and len(held):
            postings = np.ascontiguousarray(np.stack(held["weights"].to_numpy()).T)
            ids = held["vec_id"].to_numpy()
            for query_id, weights in zip(asked["vec_id"].tolist(), asked["weights"]):
                hits += [(query_id, i, int(s)) for s, i in max_score(weights, postings, ids, query_id, k)]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"])

    found = (
        searches.groupBy("shard", "block")
        .cogroup(candidates.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
