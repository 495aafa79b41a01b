"""Train an n-gram language model on a corpus and score texts with it.

The model is a trie of every n-gram of the training texts, however rare, so it
grows with them. It never lies in one place: each level is spread over parts by
a hash of the context. The task of a part counts its n-grams over the whole
corpus, codes them as trie levels and looks up what the chunks of texts ask for.
Each chunk then scores its texts from the answers.

What travels are sorted arrays of hashes and counts, one per chunk, part and
order, in which each chunk names an n-gram once. Answers for more than single
words are one-byte codes.
"""

import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sales_mart.llm.ngram_trie import FREQUENCIES, Level, map_levels, pack_levels, quantise
from sales_mart.llm.workers import worth_remembering

ORDER = 3
# How many observations the estimate from a shorter context counts for.
PRIOR = 2.0
# The token that ends a text; words are never empty.
END = b""
TEXTS_AT_ONCE = 500
# A chunk is closed once it has this many tokens; a part serves about this many characters of text.
CHUNK_TOKENS, PART_CHARS = 1_250_000, 5_000_000
# Of 10 billion n-grams, one in 28,000 shares its hash with another.
KEY_BITS = 48
# The lower bits tell the last word within its context, which the upper bits tell.
WORD_BITS = 24
WORD_MASK = np.uint64((1 << WORD_BITS) - 1)
# The last words of a context are dealt to so many groups, lest one frequent word fill a part.
SPREAD = 32
MIXER = np.uint64(0x9E3779B97F4A7C15)
ROWS = "chunk long, part long, data array<binary>, counts array<binary>"


def tokens(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and the end token."""
    return [*text.encode().lower().split(), END]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[at : at + TEXTS_AT_ONCE]


def word_hash(word: bytes) -> int:
    return xxh3_64_intdigest(word) >> 64 - KEY_BITS


class WordHashes(dict):
    """The hash of each word, kept for the words that come early."""

    def __missing__(self, word: bytes) -> int:
        value = word_hash(word)
        if worth_remembering(word, self):
            self[word] = value
        return value


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of any width as compressed bytes, all lowest bytes first."""
    width = numbers.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, width).T.tobytes()
    return bytes([width]) + len(planes).to_bytes(7, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given, unsigned."""
    width, size = data[0], int.from_bytes(data[1:8], "little")
    planes = pa.Codec("zstd").decompress(data[8:], size, asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Sorted numbers as the compressed steps between them."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def first_context(part: int, parts: int) -> int:
    """The first of the contexts that a part holds."""
    return (part << KEY_BITS - WORD_BITS) // parts


def part_bounds(keys: np.ndarray, parts: int) -> list[int]:
    """Where each part starts and ends in sorted hashes."""
    edges = np.array([first_context(part, parts) << WORD_BITS for part in range(1, parts)], np.uint64)
    return [0, *np.searchsorted(keys, edges).tolist(), len(keys)]


def count_words(texts: DataFrame, parts: int) -> tuple[int, int]:
    """How many tokens all texts have together, and how many different ones."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = set(), 0
        for batch in chain(_texts(batches), [None]):
            if batch is not None:
                for text in batch["text"]:
                    words = tokens(text)
                    found.update(words)
                    n += len(words)
            if len(found) > 800_000 or batch is None:
                keys = np.sort(np.fromiter(map(word_hash, found), np.uint64, len(found)))
                bounds = part_bounds(keys, parts)
                rows = [(p, 0, pack_sorted(keys[i:j])) for p, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
                yield pd.DataFrame([(0, n, pack_sorted(keys[:0])), *rows], columns=["part", "tokens", "words"])
                found, n = set(), 0

    def distinct(part: pd.DataFrame) -> pd.DataFrame:
        words = np.unique(np.concatenate([unpack_sorted(data) for data in part["words"]]))
        return pd.DataFrame({"tokens": [part["tokens"].sum()], "distinct": [len(words)]})

    collected = texts.select("text").mapInPandas(collect, "part long, tokens long, words binary")
    counted = collected.groupBy("part").applyInPandas(distinct, "tokens long, distinct long")
    return tuple(n or 0 for n in counted.agg(F.sum("tokens"), F.sum("distinct")).first())


def _mix(numbers: np.ndarray) -> np.ndarray:
    mixed = (numbers ^ (numbers >> np.uint64(32))) * MIXER
    return mixed ^ (mixed >> np.uint64(32))


def ngram_keys(words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For every length up to ``order``, a hash of the n-gram that ends at each token.

    ``words`` has the hashes of all texts' tokens, ``starts`` the place of each
    text's first. The hash is 0 where a text has too few tokens before.
    """
    keys = np.zeros((order, len(words)), np.uint64)
    keys[0] = words
    for shorter, longer in zip(keys, keys[1:]):
        context, word = shorter[:-1], words[1:]
        group = _mix(context * np.uint64(SPREAD) + word % np.uint64(SPREAD)) >> np.uint64(64 - KEY_BITS + WORD_BITS)
        last = _mix(_mix(context) + word) >> np.uint64(64 - WORD_BITS)
        longer[1:] = np.where(context == 0, 0, (group << np.uint64(WORD_BITS)) | last)
        longer[starts] = 0
    return keys


class Counts:
    """How often each of a chunk's n-grams occurs in the training texts."""

    def __init__(self, keys: np.ndarray, found: list[np.ndarray]):
        """``found`` has, per order, the counts of the sorted distinct keys."""
        self.order = len(keys)
        self.whole = keys != 0
        self.counts = [counts[np.unique(own, return_inverse=True)[1]] for own, counts in zip(keys, found)]

    def log_p(self, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of all tokens, as single words and after those before them.

        Single words are smoothed by adding 0.1 to each count. A longer context
        takes the estimate of the one a word shorter as its prior.
        """
        base = p = (self.counts[0] + 0.1) / (tokens + 0.1 * (distinct + 1))
        for n in range(1, self.order):
            context = np.append(0, self.counts[n - 1][:-1])
            p = np.where(self.whole[n], (self.counts[n] + PRIOR * p) / (context + PRIOR), p)
        return np.log10(base), np.log10(p)


def distinct_keys(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and how many of each are marked as ``learned``."""
    # Sorted with the mark as the lowest bit.
    marked = np.sort((keys << np.uint64(1)) | learned)
    found = marked >> np.uint64(1)
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    return found[first], np.add.reduceat(marked & np.uint64(1), first)


def _chunks(rows: DataFrame, parts: int, order: int) -> DataFrame:
    """The texts in chunks: a row of each chunk's hashed words, and one per part with the n-grams it is asked for."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        texts, words, held = [], [], 0
        for batch in chain(_texts(batches), [None]):
            if batch is not None:
                found = list(map(tokens, batch["text"]))
                texts.append(batch[["doc_id", "learned", "scored"]].assign(size=list(map(len, found))))
                held += int(texts[-1]["size"].sum())
                words.append(np.fromiter(map(hashes.__getitem__, chain.from_iterable(found)), np.uint64))
            if held and (batch is None or held >= CHUNK_TOKENS):
                yield rows_of(number, pd.concat(texts), np.concatenate(words))
                texts, words, held, number = [], [], 0, number + 1

    def rows_of(chunk: int, texts: pd.DataFrame, words: np.ndarray) -> pd.DataFrame:
        sizes = texts["size"].to_numpy()
        keys = ngram_keys(words, np.cumsum(sizes) - sizes, order)
        learned = np.repeat(texts["learned"].to_numpy(np.uint64), sizes)
        asked, counts = zip(*(distinct_keys(own, learned) for own in keys))
        bounds = [part_bounds(own, parts) for own in asked]
        out = []
        for part in range(parts):
            places = [slice(*ends[part : part + 2]) for ends in bounds]
            if any(place.start < place.stop for place in places):
                names = [pack_sorted(own[place]) for own, place in zip(asked, places)]
                out.append((chunk, part, names, [pack(own[place]) for own, place in zip(counts, places)]))
        if texts["scored"].any():
            distinct, places, uses = np.unique(words, return_inverse=True, return_counts=True)
            # Frequent words first: most places are small numbers then.
            order_of_use = np.argsort(-uses)
            distinct, places = distinct[order_of_use], np.argsort(order_of_use)[places]
            scored = texts["scored"].to_numpy(bool)
            own = (texts["doc_id"].tolist(), scored, sizes, pack(distinct), pack(places))
            out.append((chunk, -1 - chunk, [pickle.dumps(own)], None))
        return pd.DataFrame(out, columns=["chunk", "part", "data", "counts"])

    return rows.mapInPandas(split, ROWS)


def _look_up(keys: list[np.ndarray], counts: list[np.ndarray], start: int, end: int, exact: bool) -> list[bytes]:
    """Build a part's level of one order from what every chunk counted, and tell each what the level holds on its n-grams."""
    asked, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(asked)).astype(np.uint64)
    held = totals > 0
    context, word = (asked >> np.uint64(WORD_BITS)).astype(np.int64) - start, (asked & WORD_MASK).astype(np.int64)
    values = totals[held] if exact else quantise(totals[held])
    level = map_levels(pack_levels([Level.parts(end - start, context[held], word[held], values)]))[0]
    found = level.look_up(context, word)[place]
    return list(map(pack, np.split(found, np.cumsum([len(own) for own in keys])[:-1])))


def _answer(asked: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Build a part of the trie from the counts of all chunks, and tell each chunk what it holds on its n-grams."""
    part = int(asked["part"].iloc[0])
    if part < 0:
        return asked
    answers = []
    for order, (keys, counts) in enumerate(zip(zip(*asked["data"]), zip(*asked["counts"])), start=1):
        keys, counts = list(map(unpack_sorted, keys)), list(map(unpack, counts))
        answers.append(_look_up(keys, counts, first_context(part, parts), first_context(part + 1, parts), order == 1))
    return asked.assign(data=None, counts=list(map(list, zip(*answers))))


def _score(rows: DataFrame, order: int) -> DataFrame:
    """Score the texts marked ``scored`` with a model of those marked ``learned``.

    ``rows`` has ``doc_id``, ``text`` and the two marks.
    """
    id_type = rows.schema["doc_id"].dataType
    rows = rows.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"), "learned", "scored")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # Enough to spread over all tasks evenly.
    parts = max(chars // PART_CHARS + 1, 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    n_tokens, n_distinct = count_words(rows.where("learned"), parts)

    def score(answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("part")
        own = answers[answers["part"] < 0]
        if own.empty:
            return pd.DataFrame(columns=["doc_id", "n_tokens", "n_known", "base_score", "score"])
        ids, scored, sizes, distinct, places = pickle.loads(own["data"].iloc[0][0])
        starts = np.cumsum(sizes) - sizes
        keys = ngram_keys(unpack(distinct)[unpack(places)], starts, order)
        words, *longer = ([unpack(data) for data in own] for own in zip(*answers["counts"].iloc[1:]))
        counts = Counts(keys, [np.concatenate(words), *(FREQUENCIES[np.concatenate(codes)] for codes in longer)])
        base, log_p = counts.log_p(n_tokens, n_distinct)
        return pd.DataFrame(
            {
                "doc_id": ids,
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts.counts[0] > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(log_p, starts),
            }
        )[scored]

    return (
        _chunks(rows, parts, order)
        .groupBy("part")
        .applyInPandas(lambda asked: _answer(asked, parts), ROWS)
        .groupBy("chunk")
        .applyInPandas(score, "doc_id string, n_tokens long, n_known long, base_score double, score double")
        .select(
            F.col("doc_id").cast(id_type),
            "n_tokens",
            "n_known",
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text with a model learned from the ``training`` texts.

    Both tables have ``doc_id`` and ``text``; other columns are left out. One
    row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under
    additive smoothing of single words) and ``score`` (under the n-gram model).
    A null text counts as empty: its end token alone. Repeated rows get equal
    scores.
    """
    scored = docs.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("scored"))
    learned = training.select(
        F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "text",
        F.lit(True).alias("learned"),
        F.lit(False).alias("scored"),
    )
    return _score(scored.union(learned), order)


def score_corpus(docs: DataFrame, learned: Column, order: int = ORDER) -> DataFrame:
    """As ``score_texts``, with the rows of ``docs`` that meet a condition as training texts; reads them once."""
    marks = F.coalesce(learned, F.lit(False)).alias("learned"), F.lit(True).alias("scored")
    return _score(docs.select("doc_id", "text", *marks), order)
