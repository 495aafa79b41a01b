"""Pack tokenised documents into training windows with little padding.

Documents longer than a window are first cut into full windows. What remains is
packed best-fit decreasing: the longest piece first, each into the open window
whose free room it fills best, found in a segment tree indexed by free room.
"""

import os
import string
import zlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sales_mart.llm.workers import per_worker, worth_remembering
from sales_mart.session import work_root

WINDOW = 2048
END_ID = 1
# Pieces are packed in groups of about this many windows, side by side.
GROUP_WINDOWS = 512
# ASCII marks that tokenizers keep apart from a letter or digit before them; an apostrophe may join both.
MARKS = string.punctuation.replace("'", "")


class WordEncoder:
    """Encodes texts one distinct word at a time.

    The tokenizer must drop white space and keep marks apart from the letters before them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> set[str]:
        """Remember the ids of new words, and of their parts before and after the first closing mark."""
        cuts = {}
        for word in words:
            stem = word.rstrip(MARKS)
            # In lower case a letter can end in an accent of its own, which marks may join.
            apart = stem[-1:].lower().isalnum()
            cuts[word] = (stem, word[len(stem) :]) if apart else (word, "")
        parts = {part for cut in cuts.values() for part in cut}.difference(self.known)
        new = list(parts)
        for part, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = encoding.ids
            self.known[part] = pack(f"<{len(ids)}I", *ids)
        for word, (stem, marks) in cuts.items():
            self.known[word] = self.known[stem] + self.known[marks]
        return parts | words

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = self._learn(set(words).difference(self.known))
            yield b"".join(map(self.known.__getitem__, words))
            for word in new:
                if not worth_remembering(word, self.known):
                    del self.known[word]


class OpenWindows:
    """Windows with room left, in a segment tree over the amount of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room for ``size``, if one has enough."""
        node = self.leaves + size
        if not self.open[node]:
            # Climb until a subtree to the right, with more room, holds a window; then keep left.
            while node & 1 or not self.open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of every piece; no length may exceed the capacity."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenWindows(capacity), 0
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        size = int(lengths[i])
        window, room = tree.take_tightest(size) or (used, capacity)
        used += window == used
        windows[i], offsets[i] = window, capacity - room
        if room > size:
            tree.add(window, room - size)
    return windows, offsets


def cut_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents, close each with ``end_id``, and cut them into pieces of at most a window.

    ``docs`` has ``doc_id`` and ``text``. One row per piece: ``doc_id``,
    ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.
    """
    get_encoder = per_worker(docs.sparkSession, tokenizer_json, WordEncoder)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = get_encoder()
        for batch in batches:
            pieces = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += end
                pieces += [
                    (doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                    for at in range(0, len(ids), 4 * window)
                    for part in [ids[at : at + 4 * window]]
                ]
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    # Pandas would round large ids beside a null one, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(cut, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens into windows: one row per piece.

    Adds ``sequence_id`` (the window) and ``offset`` (the piece's place there,
    gapless from 0) to the columns of ``cut_documents``. The tokenizer must
    suit ``WordEncoder``. A null or empty text is the end token alone; repeated
    rows are packed each on their own; other columns are left out.
    """
    work_root(docs.sparkSession)
    pieces = (
        cut_documents(docs, tokenizer_json, window, end_id)
        .withColumn("piece", F.monotonically_increasing_id())
        .checkpoint()
    )
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = tokens // (window * GROUP_WINDOWS) + 1

    id_type = pieces.schema["doc_id"].dataType

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        windows, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        return group.assign(sequence_id=(group["part"].to_numpy() << 32) + windows, offset=offsets).drop(
            columns=["part", "piece"]
        )

    fields = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (
        pieces.withColumns({"part": F.pmod(F.xxhash64("piece"), F.lit(groups)), "doc_id": F.col("doc_id").cast("string")})
        .groupBy("part")
        .applyInPandas(pack_group, fields)
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )
