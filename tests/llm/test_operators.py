"""Each operator against a plain statement of its result, on awkward rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sales_mart.llm import byte_bpe, jobs, packing
from sales_mart.llm.jaccard_join import RECALL, VALUES, _likely, least_alike, near_duplicates
from sales_mart.llm.language_id import count_phrases, identify_languages, labelled_samples, suffix_automaton
from sales_mart.llm.ngram_lm import score_corpus, score_texts
from sales_mart.llm.ngram_trie import FREQUENCIES, Level, map_levels, pack_levels, quantise
from sales_mart.llm.quality_rules import judge_documents
from sales_mart.llm.secret_scan import  trigram_query
from sales_mart.llm.vector_search import top_products


def _tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _spans(row, column):
    return [(s["kind"], s["start"], s["end"]) for s in row[column]]


def test_trigram_queries_hold_what_every_match_contains():
    assert trigram_query("abcd|abxy") == [[{"abc", "bcd"}, {"abx", "bxy"}]]
    assert trigram_query("ab?cde+F") == [[{"abc", "bcd"}, {"acd"}]]
    assert trigram_query("[0-9]+") == []


def test_words_are_encoded_as_in_their_text():
    encoder = packing.WordEncoder(_tokenizer("word_bpe_49k.json").decode())
    texts = ["", "Heat, heat$$$ (heat); it's 'll,'s,.", "\u0130$ \u00df. e\u0301, \u00bd! \u4e8c- a\u00a0,b", "heat$$$ <|endoftext|>.\n\n"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    windows, offsets = packing.best_fit_decreasing([3, 6, 4, 7, 1], 10)
    assert list(windows) == [0, 1, 1, 0, 2] and list(offsets) == [7, 0, 6, 0, 0]


def test_phrases_are_longest_matches():
    sample, text = "abracadabra", "abradabraxcad"
    phrases, at = 0, 0
    while at < len(text):
        size = max([k for k in range(1, len(text) - at + 1) if text[at : at + k] in sample], default=1)
        phrases, at = phrases + 1, at + size
    assert count_phrases(text, suffix_automaton(sample)) == phrases


def test_sketches_let_similar_pairs_pass():
    # One in 12,000 pairs with a similarity of 0.8 has just 38 equal bytes.
    sketches = np.zeros((2, VALUES), np.uint8)
    sketches[1, 38:] = 1
    least = least_alike(0.8, RECALL)
    assert _likely(sketches, np.array([100, 100]), 0, 0.8, least).tolist() == [1]
    agreeing = np.random.default_rng(1).binomial(VALUES, 0.8, 3_000_000)
    assert (agreeing < least).mean() < 1 - RECALL


def _coded(count):
    return FREQUENCIES[quantise(np.array([count]))][0]


def test_language_model_holds_rare_ngrams_of_a_large_corpus(spark):
    pick = np.random.default_rng(3)
    # Made-up words; one pair among 400,000 tokens occurs in its order twice, its words also apart.
    noise = [" ".join(f"w{k}" for k in pick.integers(0, 2000, 4000)) for _ in range(100)]
    texts = [*noise, "left right", "left right", "left", "right", "right left"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learned = F.col("doc_id") < 104
    rows = {r["doc_id"]: r for r in score_corpus(table, learned).collect()}
    assert rows[100]["score"] > rows[104]["score"] + 2 and rows[100]["base_score"] == pytest.approx(rows[104]["base_score"])
    # The same from two tables, and as stated plainly.
    apart = {r["doc_id"]: r["score"] for r in score_texts(table, table.where(learned)).collect()}
    assert apart == pytest.approx({i: r["score"] for i, r in rows.items()})
    counts, total = Counter(), 0
    for text in texts[:104]:
        words = [*text.split(), ""]
        total += len(words)
        counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    distinct = sum(len(gram) == 1 for gram in counts)
    for doc_id in (0, 100, 104):
        words, expected = [*texts[doc_id].split(), ""], 0.0
        for i in range(len(words)):
            p = (counts[(words[i],)] + 0.1) / (total + 0.1 * (distinct + 1))
            for n in range(1, min(i, 2) + 1):
                # Longer n-grams are held as one-byte codes, single words exactly.
                seen, before = (counts[tuple(words[i - n : i + k])] for k in (1, 0))
                p = (_coded(seen) + 2 * p) / ((before if n == 1 else _coded(before)) + 2)
            expected += np.log10(p)
        assert rows[doc_id]["score"] == pytest.approx(expected)


def test_trie_finds_its_ngrams_and_no_others():
    pick = np.random.default_rng(5)
    held = np.unique(pick.integers(0, 200, (3000, 2)), axis=0)
    values = quantise(held[:, 1] % 7 + 1)
    level = map_levels(pack_levels([Level.parts(200, held[:, 0], held[:, 1], values)]))[0]
    context, word = np.divmod(np.arange(40_000), 200)
    place = {tuple(pair): i for i, pair in enumerate(held.tolist())}
    expected = [place.get(pair, -1) for pair in zip(context.tolist(), word.tolist())]
    assert level.find(context, word).tolist() == expected
    counts = [pair[1] % 7 + 1 if pair in place else 0 for pair in zip(context.tolist(), word.tolist())]
    assert FREQUENCIES[level.look_up(context, word)].tolist() == counts
    empty = map_levels(pack_levels([Level.parts(9, held[:0, 0], held[:0, 1], values[:0])]))[0]
    assert not empty.look_up(np.arange(9), np.arange(9)).any()


def test_codes_stay_within_a_seventh_below_the_count():
    counts = np.unique(np.append(np.arange(1, 5000), 10 ** np.arange(4, 14)))
    coded = FREQUENCIES[quantise(counts)]
    assert (coded <= counts).all() and (coded > counts / 1.2).all() and (coded[:4] == counts[:4]).all()


def test_search_matches_all_products(spark):
    pick = np.random.default_rng(2)
    vectors = pick.integers(-3, 4, (400, 12)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None)]
    table = spark.createDataFrame(rows, "vec_id long, weights array<double>")
    got = sorted(tuple(r) for r in top_products(table, F.col("vec_id") % 50 == 0).collect())
    expected = []
    for query in range(0, 400, 50):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)]
    assert got == expected
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_large_ids_stay_exact_beside_a_null_one(spark):
    ids = {None, 2**60 + 1}
    docs = spark.createDataFrame([(i, f"a text of {i}") for i in ids], "doc_id long, text string").coalesce(1)
    packed = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json").decode())
    encoded = byte_bpe.encode_documents(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"), jobs.PIECES)
    for result in (packed, encoded, near_duplicates(docs)):
        assert {r["doc_id"] for r in result.collect()} == ids


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([("\u00bd = 10.0.0.1 \u00b2 \u2167",), ("ba ne li",)], "text string")
    told = {r["doc"]["text"][:2]: r["lang_pred"] for r in identify_languages(docs, {"aa": "ba ne li ro "}).collect()}
    assert told == {"\u00bd ": "und", "ba": "aa"}


def test_samples_are_whole_texts_of_a_bounded_number_of_documents(spark):
    rows = [(i, f"lang{i % 300}", "x" * 50 + " end") for i in range(900)] + [(i, "aa", "a" * 70 + " end") for i in range(9)]
    rows.append((0, "bb", "b" * 500 + " end"))
    rows += [(i, "bb", None) for i in range(9)] + [(i, "cc", "c" * 500 + " end") for i in range(4)]
    samples = labelled_samples(spark.createDataFrame(rows, "doc_id long, lang string, text string"), samples=5, chars=100)
    assert len(samples) == 200 and samples["aa"] == ("a" * 70 + " end ") * 2 and samples["cc"] == "c" * 500 + " end "


def test_pages_that_are_mostly_menu_are_rejected(spark):
    # Made-up pages of one host: 24 words of menu and 5 words of their own.
    menu = "\n".join(" ".join(f"menu{chr(97 + i)}{chr(97 + k)}" for k in range(6)) for i in range(4))
    rows = [(menu + "\n" + " ".join(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}{k}x" for k in "abcde"), "host") for i in range(200)]
    judged = judge_documents(spark.createDataFrame(rows, "text string, source string"))
    assert judged.where("kept or cleaned like '%menu%'").count() == 0
