"""Hard negatives against sorting all scores."""

import random

import numpy as np
import pytest

from sales_mart.llm import hard_negatives
from sales_mart.llm.hard_negatives import Columns, mine_hard_negatives

FIELDS = "vec_id long, label int, weights array<double>, score double, rank string"


def plain_negatives(rows, anchors):
    """Every anchor's positives and their negatives, from the scores of all rows."""
    rows, found = [r for r in rows if None not in r[:3]], []
    for anchor_id in anchors:
        own = [r for r in rows if r[0] == anchor_id]
        if not own:
            continue
        _, label, weights = min(own, key=lambda r: (r[1], r[2]))[:3]
        scored = [
            (-int(np.dot(weights, r[2])), r[0], r[1]) for r in rows if r[0] != anchor_id and len(r[2]) == len(weights)
        ]
        for score, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fits = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score]
            for rank, (other, negative, _) in enumerate(sorted(fits)[:3]):
                found.append((anchor_id, positive, rank + 1, negative, -score, -other))
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [hard_negatives.SHARD_ROWS, 40])
def test_negatives_equal_those_of_an_exhaustive_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", shard_rows // 4)
    pick = random.Random(2)
    # Few different components, so that many scores tie.
    rows = [(i, pick.randrange(3), [float(pick.randint(-2, 3)) for _ in range(20)], None, None) for i in range(300)]
    rows += [(i + 1000, 1, list(rows[7][2]), 0.5, "x") for i in range(60)]
    rows += [(2**60 + 4, 1, list(rows[7][2]), None, None)]
    # Repeated ids, nulls, and vectors of other lengths.
    rows += [rows[0], (10, 2, list(rows[3][2]), None, None), (None, 1, rows[0][2], None, None), (20, None, rows[0][2], None, None)]
    rows += [(30, 1, None, None, None), (5000, 1, [1.0, 2.0], None, None), (5010, 1, [3.0, 1.0], None, None), (5011, 2, [2.0, 1.0], None, None)]
    rows += [(6000, 1, [], None, None)]
    vectors = spark.createDataFrame(rows, FIELDS).repartition(3)
    mined = mine_hard_negatives(vectors, "vec_id % 10 = 0").collect()
    ids = sorted({r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    expected = plain_negatives(rows, ids)
    assert sorted(tuple(r) for r in mined) == expected and len(expected) > 300
    assert any(r[0] == 2**60 + 4 for r in expected) and any(r[0] == 5000 for r in expected)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], FIELDS), "true").count() == 0


def test_bounds_drop_no_candidate_of_a_window():
    pick = np.random.default_rng(4)
    vectors = pick.integers(-40, 60, (500, 32)).astype(float)
    columns = Columns(vectors)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        top = np.sort(scores)[-2]
        low, high = np.array([top * 0.2, -np.inf]), np.array([top * 0.6, np.inf])
        live, exact = columns.best_in_windows(anchor, np.ones(500, bool), low, high, 3)
        assert (scores[live] == exact).all() and len(live) < 60
        for a, b in zip(low, high):
            best = np.sort(scores[(scores >= a) & (scores <= b)])[-3:]
            assert set(np.flatnonzero(np.isin(scores, best))) <= set(live)
