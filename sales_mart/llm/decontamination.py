"""Find passages of benchmark items in documents, by winnowing.

The fingerprint of a window of words is the smallest hash of the five-word
sequences in it. Neighbouring windows mostly share theirs, and equal windows
always do. Fingerprints of documents meet those of the benchmark twice: first
in a bit map of fixed size, which lets few others pass, then in a join, where
each hit is extended to its whole window of words and compared as text. So
every shared passage as long as a window is found, and nothing else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.texts import bind
from sales_mart.llm.workers import per_worker
from sales_mart.session import run_dir, work_root

# Words of a benchmark item that must follow each other in a document; shorter items count as a whole.
WINDOW = 10
GRAM = 5
# The bit map of fingerprints takes 8 MB, however large the benchmark is.
MAP_BITS = 26
# Texts are hashed together up to about this size.
BATCH_BYTES = 1 << 18
# ASCII letters in lower case, digits and all other characters make up words; the rest of ASCII separates them.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
FOUND = pa.struct(
    [("fingerprint", pa.int64()), ("words", pa.string()), ("length", pa.int64()), ("starts", pa.list_(pa.int64()))]
)
RESULT = (
    "struct<n_words:bigint,found:array<struct<fingerprint:bigint,words:string,length:bigint,starts:array<bigint>>>>"
)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class SplitTexts:
    """Texts laid side by side, split into words."""

    # A word's hash is a polynomial in its bytes, taken from running sums over all texts.
    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, texts: list[bytes]):
        self.bytes = b" ".join([b"", *texts, b""]).translate(WORD_BYTES)
        codes = np.frombuffer(self.bytes, np.uint8)
        edges = np.flatnonzero(np.diff(codes != 32)) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        # The number of the first word of every text, and of the word after the last.
        self.first = np.searchsorted(self.starts, text_starts)
        powers = np.full(len(codes), self.BASE, np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(np.cumprod(powers, out=powers) * codes))
        powers = np.cumprod(np.full(len(codes), self.INVERSE, np.uint64), out=powers)
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * powers[self.starts])

    def words(self, start: int, length: int) -> bytes:
        """Some words in a row, joined by one space."""
        return b" ".join(self.bytes[self.starts[start] : self.ends[start + length - 1]].split())


class Fingerprinter:
    """Finds the windows of texts whose fingerprint is in a bit map."""

    def __init__(self, source: tuple[bytes | None, list[int]]):
        # Without a bit map every window is taken, and short texts are windows of their own.
        self.known = None if source[0] is None else np.frombuffer(source[0], np.uint8)
        self.lengths = source[1]

    def _passes(self, fingerprints: np.ndarray) -> np.ndarray:
        if self.known is None:
            return np.ones(len(fingerprints), bool)
        bit = fingerprints & np.uint64((1 << MAP_BITS) - 1)
        return (self.known[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) > 0

    def windows(self, texts: list[bytes]) -> tuple[list[int], list[list[dict]]]:
        """How many words each text has, and its different windows that pass, with their places."""
        split = SplitTexts(texts)
        sizes, ends = np.diff(split.first), split.first[1:]
        found: list[dict] = [{} for _ in texts]
        text_of_word = np.repeat(np.arange(len(texts)), sizes)
        for length in self.lengths:
            if length > len(split.hashes):
                continue
            gram = min(GRAM, length)
            count = len(split.hashes) - gram + 1
            rolled = np.full(count, length, np.uint64)
            for k in range(gram):
                rolled = _mixed(rolled + split.hashes[k : k + count])
            prints = _smallest(rolled, length - gram + 1)
            places = np.flatnonzero(self._passes(prints))
            places = places[places + length <= ends[text_of_word[places]]]
            if self.known is None and length < WINDOW:
                places = places[sizes[text_of_word[places]] == length]
            for at, text, fingerprint in zip(
                places.tolist(), text_of_word[places].tolist(), prints[places].view(np.int64).tolist()
            ):
                words = split.words(at, length)
                window = found[text].setdefault(
                    (length, words), {"fingerprint": fingerprint, "words": words.decode(), "length": length, "starts": []}
                )
                window["starts"].append(at - int(split.first[text]))
        return sizes.tolist(), [list(windows.values()) for windows in found]


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in groups of about ``BATCH_BYTES``."""
    group, size = [], 0
    for text in texts.cast(pa.binary()):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    yield group


def _with_windows(texts: DataFrame, text: str, known: bytes | None, lengths: list[int]) -> DataFrame:
    """Adds ``n_words`` and the windows ``found`` to a table of texts and takes the text out."""
    get_fingerprinter = per_worker(texts.sparkSession, (known, lengths), Fingerprinter)

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fingerprinter = get_fingerprinter()
        for batch in batches:
            counts, found = [], []
            for group in _batches(batch):
                more_counts, more_found = fingerprinter.windows(group)
                counts += more_counts
                found += more_found
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(found, pa.list_(FOUND))], ["n_words", "found"]
            )

    columns = [F.col(name) for name in texts.columns if name != text]
    searched = texts.select(F.struct(*columns).alias("doc"), search.asNondeterministic()(F.col(text)).alias("searched"))
    return searched.select("doc", "searched.*")


def _bit_map(windows: DataFrame) -> bytes:
    """A bit for every fingerprint, in at most 2^(MAP_BITS - 6) rows of 64."""
    bit = F.col("fingerprint").bitwiseAND((1 << MAP_BITS) - 1)
    rows = (
        windows.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, int(fingerprint & 63))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (MAP_BITS - 6), "<i8")
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.tobytes()


def _spans(positions: Column) -> Column:
    """The stretches that numbers in ascending order make up: structs of start and end (exclusive)."""
    starts = F.filter(positions, lambda p, i: (i == 0) | (F.get(positions, i - 1) < p - 1))
    lasts = F.filter(positions, lambda p, i: F.coalesce(F.get(positions, i + 1) > p + 1, F.lit(True)))
    return F.zip_with(starts, lasts, lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find the words of documents that belong to a passage of a benchmark item.

    A passage is any ten words in a row of an item, or a whole item of fewer.
    Words are separated by ASCII characters other than letters and digits, and
    ASCII capitals equal small letters. One row per document: its columns but
    for the text inside ``doc``; ``n_words``; ``spans``, the stretches of words
    found (``start`` from 0, ``end`` exclusive); and ``items``, the different
    ids of items with a passage in the document, sorted as strings.

    A null or empty text has no words and matches nothing, as does an item
    without words. Items without an id still mark words but are not listed.
    Repeated documents each get the same result, repeated items count once.
    """
    spark = docs.sparkSession
    work_root(spark)
    folder = run_dir(spark, "decontamination")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    # Written, so that Spark knows how large they are when it plans the join.
    (
        _with_windows(items, "text", None, list(range(1, WINDOW + 1)))
        .select("doc.item", F.explode("found").alias("window"))
        .groupBy("window.fingerprint", "window.words", "window.length")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .write.parquet(folder)
    )
    windows = spark.read.parquet(folder)
    # At most one row per window length.
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    searched = (
        _with_windows(docs.select("*"), text, _bit_map(windows), lengths)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    hits = (
        searched.select("row", F.explode("found").alias("window"))
        .select("row", "window.*")
        .join(windows, ["fingerprint", "words", "length"])
        .groupBy("row")
        .agg(
            F.flatten(
                F.collect_list(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1))))
            ).alias("hit"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select("row", bind(F.sort_array(F.array_distinct("hit")), _spans).alias("spans"), F.sort_array("items").alias("items"))
    )
    nothing = {"spans": "array<struct<start:bigint,end:bigint>>", "items": "array<string>"}
    return (
        searched.drop("found")
        .join(hits, "row", "left")
        .select("doc", "n_words", *[F.coalesce(n, F.array().cast(t)).alias(n) for n, t in nothing.items()])
    )
