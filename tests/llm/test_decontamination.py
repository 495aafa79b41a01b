"""Benchmark passages in documents against a search for every window of words."""

import random
import re

import pytest

from sales_mart.llm import decontamination
from sales_mart.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    """Hit word numbers and item ids, by looking for every window everywhere."""
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        length = min(10, len(item))
        windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
        for at in range(len(words) - length + 1):
            if tuple(words[at : at + length]) in windows:
                hit.update(range(at, at + length))
                found.add(item_id)
    return hit, sorted(str(i) for i in found if i is not None)


def _check(found, items, text_of):
    for row in found.collect():
        text = text_of[row["doc"]["doc_id"]]
        hit, ids = plain_hits(text, items)
        assert row["n_words"] == len(_words(text))
        assert [i for start, end in row["spans"] for i in range(start, end)] == sorted(hit)
        assert all(a[1] < b[0] for a, b in zip(row["spans"], row["spans"][1:]))
        assert row["items"] == ids


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents and items over few words, so that passages of all lengths are shared."""
    pick = random.Random(11)

    def prose(size, words=6):
        return " ".join(pick.choice(["Ab", "cé", "d1", "E", "f", "gh"][:words]) for _ in range(size))

    items = [(i, prose(pick.randint(10, 40), 4)) for i in range(12)]
    items += [(20, "one Two three"), (21, "zz"), (22, ""), (23, None), (None, "alpha beta gamma"), (20, "one Two three")]
    items += [(100, items[0][1]), (9, items[0][1])]
    docs = []
    for i in range(150):
        parts = [prose(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            words = pick.choice(items)[1] or ""
            words = words.split(" ")
            cut = pick.randint(0, len(words))
            parts += ["-".join(words[cut : cut + pick.randint(1, 14)]).upper(), prose(pick.randint(0, 5))]
        docs.append((i, ", ".join(parts)))
    return docs, items


@pytest.mark.parametrize("map_bits", [decontamination.MAP_BITS, 8])
def test_passages_equal_those_of_an_exhaustive_search(spark, corpus, monkeypatch, map_bits):
    monkeypatch.setattr(decontamination, "MAP_BITS", map_bits)
    docs, items = corpus
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert found.count() == len(docs)
    _check(found, items, dict(docs))
