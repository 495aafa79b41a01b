"""A compact, read-only trie of n-grams with quantised probabilities.

Every level lists the last words of its n-grams, grouped by the words before
them (their context) and sorted within it. Both the words, made monotone by
adding each group's last value to the next group, and the pointers to the
groups are Elias-Fano coded. All levels lie in one buffer that is mapped into
memory, not decoded.
"""

import mmap
import pickle

import numpy as np

# Numbers coded or searched at once, so that what is in work stays small.
BLOCK = 1 << 16
# The place of the n-th one in every byte, at 8 times the byte plus n.
BYTE_SELECT = np.argsort(~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") & 1, kind="stable")
BYTE_SELECT = BYTE_SELECT.astype(np.uint8).ravel()
# How often an n-gram may occur per one-byte code: exact while rare, then in steps of 15 %.
FREQUENCIES = np.append(0, np.unique(np.round(1.15 ** np.arange(265)))[:255])


class Bits:
    """A bit vector that finds its n-th one or zero."""

    def __init__(self, words: np.ndarray, before: np.ndarray):
        """``before`` has the number of ones before each word."""
        self.words, self.ones = words, before
        self.zeros = np.arange(len(before), dtype=np.int64) * 64 - before

    @staticmethod
    def parts(ones: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of a vector of ``size`` bits with ones at the given places."""
        bits = np.zeros((size // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        counts = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        return np.packbits(bits, bitorder="little").view(np.uint64), np.cumsum(counts) - counts

    def select(self, n: np.ndarray, one: bool) -> np.ndarray:
        """The places of the ones (or zeros) number ``n``, from 0."""
        before = self.ones if one else self.zeros
        word = np.searchsorted(before, n, side="right") - 1
        rest, left = self.words[word] if one else ~self.words[word], (n - before[word]).astype(np.uint8)
        place = word * 64
        # Halve the word, and go on in the half that has the bit, down to a byte.
        for half in (32, 16, 8):
            ones = np.bitwise_count(rest & np.uint64((1 << half) - 1))
            upper = left >= ones
            left = left - ones * upper
            rest = rest >> (upper * np.uint64(half))
            place += upper * half
        return place + BYTE_SELECT[(rest & np.uint64(255)).astype(np.int64) * 8 + left]


class Monotone:
    """An Elias-Fano coded sequence of numbers that never fall."""

    def __init__(self, low: np.ndarray, words: np.ndarray, before: np.ndarray, width: int):
        self.low, self.high, self.width = low, Bits(words, before), width

    @staticmethod
    def parts(values: np.ndarray) -> dict:
        """The arrays that code a sequence, with the lower bits packed and the upper ones in unary."""
        width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
        # A block has a multiple of 8 values, so each starts with a new byte.
        blocks = [values[at : at + BLOCK, None] >> np.arange(width) & 1 for at in range(0, len(values), BLOCK)]
        packed = b"".join(np.packbits(block.astype(bool), bitorder="little").tobytes() for block in blocks)
        packed = np.frombuffer(packed + bytes(16 + -len(packed) % 8), np.uint64)
        high = values >> width
        size = int(high[-1]) + len(values) + 2 if len(values) else 2
        words, before = Bits.parts(high + np.arange(len(values)), size)
        return {"low": packed, "words": words, "before": before, "width": width}

    def lower(self, i: np.ndarray) -> np.ndarray:
        """The lower bits of the values at the given places."""
        if not self.width:
            return np.zeros(len(i), np.int64)
        bit = i * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        # A value may reach into the next word.
        both = (self.low[word] >> shift) | ((self.low[word + 1] << np.uint64(1)) << (np.uint64(63) - shift))
        return (both & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return ((self.high.select(i, True) - i) << self.width) + self.lower(i)

    def find(self, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each value between ``start`` and ``end``, or -1: a search for its successor."""
        high = value >> self.width
        first = np.where(high > 0, self.high.select(np.maximum(high - 1, 0), False) - high + 1, 0)
        at, end = np.maximum(first, start), np.minimum(self.high.select(high, False) - high, end)
        wanted, found = value & ((1 << self.width) - 1), np.full(len(value), -1)
        live = np.flatnonzero(at < end)
        while len(live):
            low = self.lower(at[live])
            hit = low == wanted[live]
            found[live[hit]] = at[live[hit]]
            live = live[low < wanted[live]]
            at[live] += 1
            live = live[at[live] < end[live]]
        return found


def quantise(counts: np.ndarray) -> np.ndarray:
    """One-byte codes of counts: the place in ``FREQUENCIES`` of the largest that isn't above."""
    return (np.searchsorted(FREQUENCIES, counts, side="right") - 1).astype(np.uint8)


class Level:
    """The n-grams of one order, each with a value."""

    def __init__(self, parts: dict):
        self.words = Monotone(**parts["words"])
        self.pointers = Monotone(**parts["pointers"])
        self.largest = parts["largest"]
        self.values = parts["values"]

    @staticmethod
    def parts(contexts: int, context: np.ndarray, word: np.ndarray, values: np.ndarray) -> dict:
        """A level's arrays, from n-grams sorted by context (a number below ``contexts``) and word."""
        pointers = np.searchsorted(context, np.arange(contexts + 1))
        last = np.flatnonzero(np.append(context[1:] != context[:-1], len(context) > 0))
        # What each group adds to the next, so that values never fall.
        ends = np.append(0, np.cumsum(word[last]))
        monotone = word + np.repeat(ends[:-1], np.diff(last, prepend=-1))
        return {
            "words": Monotone.parts(monotone),
            "pointers": Monotone.parts(pointers),
            "largest": int(monotone[-1]) if len(monotone) else -1,
            "values": values,
        }

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The places of n-grams given by context and last word; -1 for those not held."""
        found = np.full(len(word), -1)
        if self.largest < 0:
            return found
        start, end = self.pointers.get(context), self.pointers.get(context + 1)
        wanted = word + np.where(start > 0, self.words.get(np.maximum(start - 1, 0)), 0)
        some = np.flatnonzero((start < end) & (wanted <= self.largest))
        found[some] = self.words.find(wanted[some], start[some], end[some])
        return found

    def look_up(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The values of n-grams, 0 for those not held."""
        found = np.zeros(len(word), self.values.dtype)
        for at in range(0, len(word), BLOCK):
            places = self.find(context[at : at + BLOCK], word[at : at + BLOCK])
            held = np.flatnonzero(places >= 0)
            found[at + held] = self.values[places[held]]
        return found


def pack_levels(levels: list[dict]) -> bytes:
    """Levels as one buffer: a table of contents, then every array."""
    contents, arrays, at = [], [], 0

    def place(value):
        nonlocal at
        if isinstance(value, dict):
            return {key: place(part) for key, part in value.items()}
        if not isinstance(value, np.ndarray):
            return value
        data = value.tobytes() + bytes(-value.nbytes % 8)
        arrays.append(data)
        at += len(data)
        return (at - len(data), len(value), value.dtype.str)

    contents = pickle.dumps([place(level) for level in levels])
    contents += bytes(-len(contents) % 8)
    return len(contents).to_bytes(8, "little") + contents + b"".join(arrays)


def map_levels(data: bytes) -> list[Level]:
    """Levels that read from a memory map of a packed buffer."""
    memory = mmap.mmap(-1, len(data))
    memory[:] = data
    size = int.from_bytes(memory[:8], "little")

    def view(value):
        if isinstance(value, dict):
            return {key: view(part) for key, part in value.items()}
        if not isinstance(value, tuple):
            return value
        return np.frombuffer(memory, value[2], value[1], 8 + size + value[0])

    return [Level(view(level)) for level in pickle.loads(memory[8 : 8 + size])]
