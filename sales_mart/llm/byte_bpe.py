"""Byte-level BPE by a finite-state transducer, and streaming decoding.

The transducer reads a text's bytes once and emits tokens as soon as no later
byte can change them. It follows every way to cut the bytes read so far into
tokens that merging would leave apart; a set of such ways is one state. States
and steps are worked out when first needed and remembered.
"""

import base64
import codecs
import gc
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.workers import per_worker, worth_remembering

# States that a Python worker remembers.
REMEMBERED_STATES = 400_000


class Transducer:
    """Encodes pieces of text by merge ranks, as repeated merging of the lowest-ranked pair would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self._last_merge(token) for token, rank in ranks.items() if len(token) > 1}
        # A trie over the tokens that merging can produce, from node 0: next nodes by byte, and tokens.
        self.next: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for token, rank in ranks.items():
            if len(token) == 1 or self.halves[rank]:
                node = 0
                for byte in token:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                        self.token.append(None)
                    node = self.next[node][byte]
                self.token[node] = rank
        self._start_over()

    def _start_over(self) -> None:
        # A state is (steps by byte, ways); a way is (last token, tokens not yet certain, trie node).
        self.start: tuple[dict, tuple] = ({}, ((None, (), 0),))
        self.states = {}
        self.apart = {}

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one, or None if merging never gives it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(
                range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], float("inf"))
            )
            if parts[best] + parts[best + 1] not in self.ranks:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens that meet would have been merged each on its own side.

        Takes their merges back, latest first; a pair across the border that
        ranks before the merge taken back would have been merged instead.
        """
        latest = float("inf")
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < latest:
                return False
            if left in self.halves and (right not in self.halves or left > right):
                latest, left = left, self.halves[left][1]
            elif right in self.halves:
                # Of equal merges the leftmost goes first, and that is the one across the border.
                latest, right = right + 1, self.halves[right][0]
            else:
                return True

    def _step(self, state: tuple[dict, tuple], byte: int) -> tuple[tuple, tuple]:
        """The state after one more byte, and the tokens that are then certain."""
        ways = []
        for last, pending, node in state[1]:
            node = self.next[node].get(byte)
            if node is None:
                continue
            if self.next[node]:
                ways.append((last, pending, node))
            token = self.token[node]
            if token is not None:
                pair = (last, token)
                apart = self.apart.get(pair)
                if apart is None:
                    apart = self.apart[pair] = last is None or self.stay_apart(last, token)
                if apart:
                    ways.append((token, (*pending, token), 0))
        emitted = ()
        while ways[0][1] and all(way[1][:1] == ways[0][1][:1] for way in ways[1:]):
            emitted += ways[0][1][:1]
            ways = [(last, pending[1:], node) for last, pending, node in ways]
        ways = tuple(ways)
        known = self.states.get(ways)
        if known is None:
            known = self.states[ways] = ({}, ways)
        return known, emitted

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > REMEMBERED_STATES:
            self._start_over()
        state, tokens = self.start, []
        for byte in piece:
            step = state[0].get(byte)
            if step is None:
                step = state[0][byte] = self._step(state, byte)
            state, emitted = step
            if emitted:
                tokens += emitted
        # Exactly one way ends with a whole token here.
        tokens += next(pending for _, pending, node in state[1] if not node)
        return tokens


class Pieces(dict):
    """The tokens of pieces of text, worked out when first asked for."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = tuple(self.transducer.encode(piece.encode()))
        if worth_remembering(piece, self):
            self[piece] = tokens
        return tokens


class Encoding:
    """A vocabulary of ranked byte sequences with the pattern that splits texts into pieces."""

    def __init__(self, rank_lines: bytes, pattern: str):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        # States are only ever added, so looking for garbage among them often is in vain.
        gc.set_threshold(100_000, 50, 50)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.decimal = {rank: str(rank) for rank in self.transducer.bytes_of}
        self.split = regex.compile(pattern).findall
        self.known = Pieces(self.transducer)

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        pieces = self.split(text)
        return list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def decode(self, ids: Iterable[int], chunk: int = 4096) -> Iterator[str]:
        """The text of a stream of ids, in parts.

        A character whose bytes lie in several tokens appears once its last
        byte has been read; bytes that are not UTF-8 become U+FFFD.
        """
        reader = codecs.getincrementaldecoder("utf-8")(errors="replace")
        ids = list(ids)
        for at in range(0, len(ids), chunk):
            yield reader.decode(b"".join(map(self.transducer.bytes_of.__getitem__, ids[at : at + chunk])))
        yield reader.decode(b"", final=True)


def encode_documents(docs: DataFrame, rank_lines: bytes, pattern: str) -> DataFrame:
    """Encode every text and decode it again: ``doc_id``, ``ids`` and ``decoded``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A null
    text counts as empty and has no ids.
    """
    return _map_texts(docs, rank_lines, pattern, "ids array<int>, decoded string", lambda _, ids, text: (ids, text))


def fingerprint_documents(docs: DataFrame, rank_lines: bytes, pattern: str) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Columns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids,
    joined by commas) and ``decoded_sha256`` (of the UTF-8 bytes). Rows are
    treated as in ``encode_documents``.
    """

    def digest(encoding: Encoding, ids: list[int], text: str):
        listed = ",".join(map(encoding.decimal.__getitem__, ids))
        return (
            len(ids),
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    return _map_texts(
        docs, rank_lines, pattern, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest
    )


def _map_texts(docs: DataFrame, rank_lines: bytes, pattern: str, fields: str, result) -> DataFrame:
    get_encoding = per_worker(docs.sparkSession, rank_lines, lambda lines: Encoding(lines, pattern))
    names = ["doc_id", *(field.split()[0] for field in fields.split(", "))]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = get_encoding()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode(text)
                rows.append((doc_id, *result(encoding, ids, "".join(encoding.decode(ids)))))
            yield pd.DataFrame(rows, columns=names)

    # Pandas would round large ids beside a null one, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.mapInPandas(encode, f"doc_id string, {fields}")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
