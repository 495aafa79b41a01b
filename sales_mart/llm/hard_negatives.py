"""Mine hard negatives by scanning vectors column by column (BOND).

Candidates are held by dimension. An anchor reads the dimensions in descending
order of its own magnitudes there, so that partial inner products soon say most.
What the dimensions still unread can add at least and at most bounds every
candidate's score; those that can no longer count drop out of the bitmap, and
the few that remain get exact scores.

One scan finds each anchor's positives, the best of its own label. A second one
finds, for each positive, the best of other labels whose score lies in a window
below the positive's.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates per shard, and anchors that scan it together.
SHARD_ROWS = 8192
ANCHOR_ROWS = 8192
# Dimensions read between two looks at the bounds.
STEP = 8


class Columns:
    """The dimensions of a shard's vectors."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def best_in_windows(
        self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that may be among the ``k`` best of some window of scores, and their exact scores.

        Window ``i`` reaches from ``low[i]`` to ``high[i]``, both included;
        ``allowed`` marks the candidates that take part. None of the ``k``
        highest scores in a window is missing, nor any that ties with them.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the dimensions from each place on add at least and at most.
        least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0.0)
        most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0.0)
        live, low = np.flatnonzero(allowed), low.copy()
        scores = np.zeros(len(live))
        for start in range(0, len(order), STEP):
            some = order[start : start + STEP]
            whole = len(live) == self.values.shape[1]
            scores = scores + anchor[some] @ (self.values[some] if whole else self.values[np.ix_(some, live)])
            rest = min(start + STEP, len(order))
            at_least, at_most = scores + least[rest], scores + most[rest]
            possible = np.zeros(len(live), bool)
            for i in range(len(low)):
                sure = at_least[(at_least >= low[i]) & (at_most <= high[i])]
                if len(sure) >= k:
                    # ``k`` candidates in the window reach this score whatever comes.
                    low[i] = np.partition(sure, len(sure) - k)[len(sure) - k]
                possible |= (at_most >= low[i]) & (at_least <= high[i])
            live, scores = live[possible], scores[possible]
            if not len(live):
                break
        return live, scores


def _scan(anchors: DataFrame, candidates: DataFrame, search, schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every shard of candidates of the same dimension."""
    shards = candidates.count() // SHARD_ROWS + 1
    blocks = anchors.count() // ANCHOR_ROWS + 1

    def each(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    keys = ["shard", "block", "dimensions"]
    held = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id", "weights"), F.lit(shards)))
    held = held.withColumn("block", each(blocks))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks))).withColumn("shard", each(shards))
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, schema)


def _best(rows: DataFrame, group: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each group with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives a little less similar than it.

    ``vectors`` has ``vec_id`` and ``label`` (whole numbers) and ``weights``
    (an array of whole numbers as doubles); ``is_anchor`` is the condition that
    makes a row an anchor. Similarity is the inner product; ties go to the
    smaller id. Positives are the ``positives`` most similar other rows of the
    anchor's label. Negatives have another label and a score from
    ``low_percent`` to ``high_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; no row where nothing fits. Rows
    with a null id, label or weights take no part, and vectors only meet others
    of their length. Of rows that share an anchor's id, the one with the
    smallest label, then weights, is the anchor, and the others aren't its
    candidates; other rows that share an id each count.
    """
    usable = vectors.where("vec_id is not null and label is not null and weights is not null").select(
        "vec_id", "label", "weights", F.size("weights").alias("dimensions")
    )
    anchors = (
        usable.where(is_anchor)
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(F.min(F.struct("label", "weights", "dimensions")).alias("anchor"))
        .select("anchor_id", "anchor.*")
    )

    def find_positives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(asked) and len(held):
            columns, ids, labels = Columns(np.stack(held["weights"])), held["vec_id"].to_numpy(), held["label"].to_numpy()
            low, high = np.array([-np.inf]), np.array([np.inf])
            for anchor_id, label, weights in zip(asked["anchor_id"].tolist(), asked["label"], asked["weights"]):
                own = (labels == label) & (ids != anchor_id)
                live, scores = columns.best_in_windows(weights, own, low, high, positives)
                best = np.lexsort((ids[live], -scores))[:positives]
                hits += zip([anchor_id] * len(best), ids[live[best]].tolist(), scores[best].astype(int).tolist())
        return pd.DataFrame(hits, columns=["anchor_id", "positive_id", "positive_score"])

    found = _scan(anchors, usable, find_positives, "anchor_id long, positive_id long, positive_score long")
    of_anchor = (
        _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
        .select("anchor_id", *[F.col(f"positives.{name}").alias(name) for name in ("positive_id", "positive_score")])
    )

    def find_negatives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(asked) and len(held):
            columns, ids, labels = Columns(np.stack(held["weights"])), held["vec_id"].to_numpy(), held["label"].to_numpy()
            for row in asked.itertuples():
                goal = np.asarray(row.positive_score, np.int64)
                # Scores are whole numbers: the window's ends round inwards.
                low, high = -(-goal * low_percent // 100), goal * high_percent // 100
                other = (labels != row.label) & (ids != row.anchor_id)
                live, scores = columns.best_in_windows(
                    row.weights, other, low.astype(float), high.astype(float), negatives
                )
                order = np.lexsort((ids[live], -scores))
                live, scores = live[order], scores[order]
                for place, positive_id in enumerate(row.positive_id):
                    fits = np.flatnonzero((scores >= low[place]) & (scores <= high[place]))[:negatives]
                    hits += [
                        (row.anchor_id, place, positive_id, int(goal[place]), int(ids[live[i]]), int(scores[i]))
                        for i in fits
                    ]
        columns = ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(hits, columns=columns)

    schema = (
        "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    mined = _scan(anchors.join(of_anchor, "anchor_id"), usable, find_negatives, schema)
    return _best(mined, ["anchor_id", "place"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
