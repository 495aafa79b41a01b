"""Find texts whose five-word sequences overlap by a given Jaccard similarity.

A chosen-path join. Every text's set of word sequences is described by min-hash
values, tokens that two sets share with the probability of their similarity.
Each run puts the sets that share one token into a bucket. Buckets that are too
large are split again on further sampled tokens; small ones are compared pair
by pair: first by estimates, then, where some look similar, on the texts' full
sets. Enough runs are made to reach the target recall.

What leaves a bucket is one row per text, its number of links and the group it
belongs to there, so that even a bucket of similar texts gives no more rows than
it has members.
"""

from collections.abc import Iterator
from itertools import batched
from math import ceil, comb, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sales_mart.llm.components import connected_groups
from sales_mart.llm.workers import per_worker, worth_remembering
from sales_mart.session import work_root

SIMILARITY = 0.8
RECALL = 0.99999
SHINGLE = 5
# Largest bucket that is compared pair by pair: texts, and word sequences in all of them.
BUCKET, BUCKET_ITEMS = 2000, 2_000_000
# How often a large bucket is split on sampled tokens, and on how many each time.
SPLITS, BRANCHES = 4, 2
# Min-hash values per set: all are used to estimate similarity, the first ones as tokens to split on.
VALUES, TOKENS = 64, 24
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, VALUES, dtype=np.uint64) * 2 + 1
MIXER = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sets of hashed word sequences."""

    def __init__(self, size: int):
        self.size = size
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """The sorted hashes of a text's sequences of ``size`` words; all its words if there are fewer."""
        words = text.encode().split()
        new = set(words).difference(self.known)
        for word in new:
            self.known[word] = xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        for word in new:
            if not worth_remembering(word, self.known):
                del self.known[word]
        size = min(self.size, len(hashes))
        if not size:
            return hashes
        sequences = hashes[: len(hashes) - size + 1].copy()
        for k in range(1, size):
            sequences = (sequences ^ (sequences >> np.uint64(29))) * MIXER + hashes[k : len(hashes) - size + 1 + k]
        return np.unique(sequences)


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``VALUES`` min-hash values of each set; no set may be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    members = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(members * m, starts) for m in MULTIPLIERS], axis=1)


def sketch(values: np.ndarray) -> np.ndarray:
    """One byte of each min-hash value, to estimate similarities from."""
    return (values >> np.uint64(20)).astype(np.uint8)


def describe(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Describe every text's set: ``doc_id``, ``text_key``, ``set_id``, ``items``, ``tokens`` and ``sketch``.

    Texts with equal sets have the same ``set_id``; it is null for texts without words.
    """
    get_shingler = per_worker(docs.sparkSession, size, Shingler)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = get_shingler()
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.iloc[at : at + 500]
                sets = [shingler.shingles(text) for text in batch["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                out = batch[["doc_id", "text_key"]].assign(set_id=None, items=[len(s) for s in sets])
                tokens, sketches = [None] * len(sets), [None] * len(sets)
                if full:
                    values = min_hashes([sets[i] for i in full])
                    for i, value in zip(full, values):
                        tokens[i] = value[:TOKENS].view(np.int64)
                        sketches[i] = sketch(value).tobytes()
                ids = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                yield out.assign(set_id=ids, tokens=tokens, sketch=sketches)

    # Pandas would round large ids beside a null one, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    described = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        rows, "doc_id string, text_key long, set_id binary, items int, tokens array<long>, sketch binary"
    )
    return described.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _branch(pending: DataFrame) -> DataFrame:
    """Send each set of a bucket on to smaller ones, by tokens that the bucket's id samples."""
    chosen = F.transform(
        F.sequence(F.lit(1), F.lit(BRANCHES)),
        lambda k: F.pmod(F.xxhash64("bucket", k), F.lit(TOKENS)).cast("int"),
    )
    paths = F.transform(chosen, lambda place: F.xxhash64("bucket", place, F.col("tokens")[place]))
    return pending.select("set_id", "items", "tokens", F.explode(F.array_distinct(paths)).alias("bucket"))


def chosen_paths(sets: DataFrame, runs: int) -> DataFrame:
    """The buckets to compare pair by pair: rows ``bucket``, ``set_id``.

    A bucket that is still too large after the last split, because its sets are
    alike, is laid out in tiles so that every two of its sets meet.
    """
    first = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda run: F.xxhash64(run, F.col("tokens")[run % TOKENS]),
    )
    pending = sets.select("set_id", "items", "tokens", F.explode(first).alias("bucket"))
    excess = F.greatest(F.col("members") / BUCKET, F.col("all_items") / BUCKET_ITEMS)
    done = []
    for split in range(SPLITS + 1):
        counts = (
            pending.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("items").alias("all_items"))
            .where("members > 1")
        )
        sized = pending.join(counts, "bucket").withColumn("excess", excess)
        # Two sets can't be told apart by splitting further.
        sized = sized.withColumn("fits", (F.col("excess") <= 1) | (F.col("members") == 2)).checkpoint()
        done.append(sized.where("fits").select("bucket", "set_id"))
        large = sized.where("not fits")
        if large.isEmpty():
            break
        if split < SPLITS:
            pending = _branch(large)
        else:
            tiles = F.ceil(2 * F.col("excess"))
            tile = F.pmod(F.xxhash64("set_id"), tiles)
            other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
            tiled = large.select("bucket", "set_id", tile.alias("tile"), other.alias("other"))
            done.append(
                tiled.select(F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other")), "set_id")
            )
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.union(more)
    return buckets


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each bucket, from batches in which equal buckets follow each other."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch}
        if rest:
            columns = {name: np.concatenate([rest[name], values]) for name, values in columns.items()}
        edges = [0, *(np.flatnonzero(np.diff(columns["bucket"])) + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield {name: values[start:end] for name, values in columns.items()}
        rest = {name: values[edges[-1] :] for name, values in columns.items()}
    if rest and len(rest["bucket"]):
        yield rest


def _shared_bits(lists: list[np.ndarray]) -> np.ndarray:
    """A row of bits per list, a bit for every value that two or more of the lists hold."""
    _, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    owner, held = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), shared[place]
    owner, column = owner[held], column[place[held]]
    bits = np.zeros((len(lists), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    return bits


def least_alike(similarity: float, recall: float = RECALL) -> int:
    """How many of ``VALUES`` sketch bytes agree at least, but for half of the pairs that the recall lets go."""
    missed, least = 0.0, 0
    while least < VALUES:
        missed += comb(VALUES, least) * similarity**least * (1 - similarity) ** (VALUES - least)
        if missed > (1 - recall) / 2:
            break
        least += 1
    return least


def _likely(sketches: np.ndarray, items: np.ndarray, i: int, similarity: float, least: int) -> np.ndarray:
    """The members after ``i`` that look similar to it, by their sketches and sizes."""
    near = np.minimum(items[i + 1 :], items[i]) >= similarity * np.maximum(items[i + 1 :], items[i])
    alike = (sketches[i + 1 :] == sketches[i]).sum(axis=1) >= least
    return np.flatnonzero(near & alike) + i + 1


def link_bucket(sets: list[np.ndarray], paths: list[np.ndarray], bucket: int, similarity: float, least: int):
    """Links within a bucket: each member's number of them, and the first member it is tied to.

    Pairs that already meet in a bucket with a smaller id are left to that bucket.
    """
    items, sketches = np.array([len(s) for s in sets]), sketch(min_hashes(sets))
    bits, met = _shared_bits(sets), _shared_bits([path[path < bucket] for path in paths])
    links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in range(len(sets) - 1):
        later = _likely(sketches, items, i, similarity, least)
        later = later[~(met[later] & met[i]).any(axis=1)]
        shared = np.bitwise_count(bits[later] & bits[i]).sum(axis=1, dtype=np.int64)
        linked = later[shared >= similarity * (items[later] + items[i] - shared)]
        if len(linked):
            links[i] += len(linked)
            links[linked] += 1
            joined = np.unique(group[np.append(linked, i)])
            group[np.isin(group, joined)] = joined[0]
    return links, group


def similar_sets(
    sets: DataFrame, docs: DataFrame, similarity: float, runs: int, least: int, size: int = SHINGLE
) -> DataFrame:
    """Links between sets with at least the given Jaccard similarity, summed up by bucket.

    ``sets`` describes each distinct set once, with the document that
    represents it; ``docs`` has the texts. Rows ``set_id``, ``n_links`` and
    ``leader``: over all buckets the links of a set add up to their number, and
    the pairs of ``set_id`` and ``leader`` connect what links connect. Pairs
    are compared where ``least`` bytes of their sketches agree.
    """
    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batched(_groups(batches), 1000):
            found = []
            for group in groups:
                ids, items = group["set_id"], group["items"]
                sketches = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(ids), VALUES)
                likely = np.zeros(len(ids), bool)
                for i in range(len(ids) - 1):
                    partners = _likely(sketches, items, i, similarity, least)
                    likely[partners] = True
                    likely[i] |= len(partners) > 0
                found += [(group["bucket"][0], set_id) for set_id in ids[likely]]
            yield pd.DataFrame(found, columns=["bucket", "set_id"])

    get_shingler = per_worker(docs.sparkSession, size, Shingler)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = get_shingler()
        for group in _groups(batches):
            ids = group["set_id"]
            full = [shingler.shingles(text) for text in group["text"]]
            links, leaders = link_bucket(full, list(group["paths"]), group["bucket"][0], similarity, least)
            some = links > 0
            yield pd.DataFrame({"set_id": ids[some], "n_links": links[some], "leader": ids[leaders[some]]})

    buckets = chosen_paths(sets.select("set_id", "items", "tokens"), runs)
    likely = (
        buckets.join(sets.select("set_id", "items", "sketch"), "set_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(propose, "bucket long, set_id binary")
        .checkpoint()
    )
    paths = likely.groupBy("set_id").agg(F.sort_array(F.collect_set("bucket")).alias("paths"))
    members = paths.join(sets.select("set_id", "first"), "set_id")
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    return (
        members.join(texts, F.expr("first.text_key = _key and first.doc_id <=> _id"))
        .dropDuplicates(["set_id"])
        .select(F.explode("paths").alias("bucket"), "set_id", "paths", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(link, "set_id binary, n_links long, leader binary")
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates, and one of repeated rows.

    Keeps the document with the smallest id among those that links connect,
    and all columns.
    """
    firsts = near_duplicates(docs).where("is_first").select("doc_id", "text_key").distinct()
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key")
    )
    kept = rows.join(firsts, F.expr("_id <=> doc_id and _key = text_key"), "left_semi")
    repeated = Window.partitionBy("_id", "_key").orderBy(F.lit(0))
    return kept.withColumn("place", F.row_number().over(repeated)).where("place = 1").select("doc.*")


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, size: int = SHINGLE
) -> DataFrame:
    """The group of near-duplicates of every document: one row per row of ``docs``.

    Columns: ``doc_id`` and ``text_key``, a hash of the text; ``class_id``, the smallest ``doc_id`` among the texts
    that links connect; ``n_links``, how many other distinct texts are at least
    as similar as asked; ``n_copies``, how many documents have the same word
    sequences; and ``is_first``, true for one document of each group. ``docs``
    has ``doc_id`` and ``text``. Texts without words, null ones included, each
    stand alone. Repeated rows count as copies.
    """
    work_root(docs.sparkSession)
    # One run finds a pair with the probability of its similarity, less what splits may lose.
    # Half of the pairs that may be missed are left to the sketches.
    runs = ceil(log((1 - recall) / 2) / log(1 - similarity * (1 - (1 - similarity) ** BRANCHES) ** 2))
    described = describe(docs, size).checkpoint()
    sets = (
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.count(F.lit(1)).alias("n_copies"),
            F.first("items").alias("items"),
            F.first("tokens").alias("tokens"),
            F.first("sketch").alias("sketch"),
        )
        .checkpoint()
    )
    links = similar_sets(sets, docs, similarity, runs, least_alike(similarity, recall), size).checkpoint()
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_groups(links.select(F.col("set_id").alias("a"), F.col("leader").alias("b")))
    led = groups.join(sets.select(F.col("set_id").alias("member"), "first"), "member")
    classes = led.groupBy("leader").agg(F.min("first").alias("head")).join(groups, "leader")
    results = (
        sets.join(degrees, "set_id", "left")
        .join(classes.select(F.col("member").alias("set_id"), "head"), "set_id", "left")
        .select("set_id", "n_copies", "n_links", F.coalesce("head", "first").alias("head"))
    )
    return described.select("doc_id", "text_key", "set_id").join(results, "set_id", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        (F.col("set_id").isNull() | F.col("head").eqNullSafe(F.struct("doc_id", "text_key"))).alias("is_first"),
    )
