"""Periodic runs against a search of every start and period."""

import random

import numpy as np

from sales_mart.llm.periodic_runs import find_periodic_runs, find_runs


def plain_runs(words, min_length=12):
    """Every maximal stretch with a period, by trying all periods, smallest first."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 2 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_those_of_an_exhaustive_search():
    pick = random.Random(5)
    cases = [[0] * 50, [0, 1] * 40, [0] * 11, [0] * 12, list(range(6)) * 2, [0, 1, 0, 1, 0, 0, 1, 0, 1, 0] * 3]
    for _ in range(400):
        letters, size = pick.randint(1, 4), pick.randint(1, 120)
        words = [pick.randrange(letters) for _ in range(size)]
        if pick.random() < 0.7:
            at, period = pick.randrange(size), pick.randint(1, size)
            for i in range(at, size):
                words[i] = words[at + (i - at) % period]
        cases.append(words)
    for min_length in (2, 12):
        for words in cases:
            found = find_runs(np.array([*words, 99]), len(words), min_length)
            assert [tuple(run) for run in found.tolist()] == plain_runs(words, min_length), words


def test_very_long_runs_and_many_texts(spark):
    # Made-up texts: one that repeats three words for long, one whose period is itself periodic.
    long = "ab cd ef " * 30_000
    nested = ("x y x y x y z " * 5 + "w ") * 3
    docs = spark.createDataFrame([(1, long), (2, nested), (None, None), (4, "")], "doc_id long, text string")
    rows = {row["doc"]["doc_id"]: row for row in find_periodic_runs(docs.where("true")).where("size(runs) >= 0").collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(0, 90_000, 3)] and rows[1]["collapsed"] == "ab cd ef"
    assert [tuple(r) for r in rows[2]["runs"]] == plain_runs(nested.split())
    assert rows[4]["collapsed"] == "" and rows[None]["runs"] == []
