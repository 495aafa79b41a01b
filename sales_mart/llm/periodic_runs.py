"""Find stretches of a text that repeat themselves, by internal pattern matching.

A run is a stretch of words with a smallest period ``q`` that lasts at least
two periods and cannot be extended. Any run holds a dyadic block, an aligned
stretch of 2^k words, that occurs again ``q`` words later, in a neighbouring
window not much longer than the block. The suffix array gives the places of a
block as a range, and a wavelet tree over it the next of them after any place.
Within a window they form an arithmetic progression; its members are the
candidate periods, which are then extended word by word on both sides.

Many texts are searched at once: they are laid side by side with a word between
them that occurs nowhere else.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
# Texts are searched together up to about this many words.
BATCH_WORDS = 1 << 16
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class SuffixRanks:
    """The suffixes of a row of words in order, and the order of all stretches of 2^k words.

    ``levels[k][i]`` is the number of suffixes whose first 2^k words come
    before those at ``i``: the start of their range in the suffix array.
    ``sizes[k]`` has the size of a range at its start.
    """

    def __init__(self, words: np.ndarray, longest: int):
        order = np.argsort(words, kind="stable")
        ranks, sizes = np.empty(len(words), np.int64), np.ones(len(words), np.int64)
        starts, counts = self._groups(words[order])
        ranks[order] = np.repeat(starts, counts)
        sizes[starts] = counts
        self.levels, self.sizes = [ranks], [sizes]
        width = 1
        while 2 * width <= longest:
            # Only stretches that occur twice need more words to tell them apart.
            places = np.flatnonzero(sizes[ranks] > 1)
            if not len(places):
                break
            after = np.zeros(len(places), np.int64)
            inside = places + width < len(words)
            after[inside] = ranks[places[inside] + width] + 1
            keys = ranks[places] * (len(words) + 1) + after
            order = np.argsort(keys, kind="stable")
            places, keys = places[order], keys[order]
            starts, counts = self._groups(keys)
            old = ranks[places[starts]]
            first_of_old, _ = self._groups(ranks[places])
            offset = starts - first_of_old[np.searchsorted(first_of_old, starts, "right") - 1]
            ranks, sizes = ranks.copy(), sizes.copy()
            ranks[places] = np.repeat(old + offset, counts)
            sizes[old + offset] = counts
            self.levels.append(ranks)
            self.sizes.append(sizes)
            width *= 2
        self.suffixes = np.argsort(ranks, kind="stable")

    @staticmethod
    def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each group of equal values starts, and its size."""
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        return starts, np.diff(np.append(starts, len(ordered)))

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and from ``b`` on."""
        start = a
        for k in range(len(self.levels) - 1, -1, -1):
            step = (self.levels[k][a] == self.levels[k][b]).astype(np.int64) << k
            a, b = a + step, b + step
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree just before ``a`` and ``b``, where ``a`` is smaller."""
        start = a
        for k in range(len(self.levels) - 1, -1, -1):
            fits = a >= 1 << k
            left, right = np.where(fits, a - (1 << k), 0), np.where(fits, b - (1 << k), 0)
            step = (fits & (self.levels[k][left] == self.levels[k][right])).astype(np.int64) << k
            a, b = a - step, b - step
        return start - a


class WaveletTree:
    """Answers which values of a range of an array lie next to a given one."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(len(values)).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.append(0, np.cumsum(zero)))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values from place ``low`` to before ``high`` are below a limit."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            zeros_low, zeros_high = zeros[low], zeros[high]
            right = (limit >> bit & 1).astype(bool)
            found += np.where(right, zeros_high - zeros_low, 0)
            low = np.where(right, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(right, zeros[-1] + high - zeros_high, zeros_high)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The smallest value of each range that has ``below`` values of the range before it."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            zeros_low, zeros_high = zeros[low], zeros[high]
            right = below >= zeros_high - zeros_low
            below = below - np.where(right, zeros_high - zeros_low, 0)
            low = np.where(right, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(right, zeros[-1] + high - zeros_high, zeros_high)
            value += right.astype(np.int64) << bit
        return value


@cache
def block_windows(level: int, min_length: int) -> list[tuple[int, int]]:
    """Where blocks of 2^level words are looked for again: distances (first, end), at most a block's width apart.

    A run with period ``q`` repeats at least ``q`` and ``min_length - q`` words.
    It belongs to the widest blocks of which such a stretch always holds one.
    """
    width, windows = 1 << level, []
    for period in range(1, max(4 * width, min_length)):
        repeated = max(min_length - period, period)
        if 2 * width - 1 <= repeated < 4 * width - 1:
            if windows and windows[-1][1] == period and period - windows[-1][0] < width:
                windows[-1] = (windows[-1][0], period + 1)
            else:
                windows.append((period, period + 1))
    return windows


def _candidates(ranks: SuffixRanks, tree: WaveletTree, level: int, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of 2^level words and the distances at which they occur again nearby."""
    width, count = 1 << level, len(ranks.suffixes)
    windows = block_windows(level, min_length)
    blocks = np.arange(0, count, width)
    low = ranks.levels[level][blocks]
    again = ranks.sizes[level][low] > 1
    blocks, low = blocks[again], low[again]
    if not windows or not len(blocks):
        return blocks[:0], blocks[:0]
    high = low + ranks.sizes[level][low]
    below = {
        distance: tree.count_below(low, high, np.minimum(blocks + distance, count))
        for distance in sorted({distance for window in windows for distance in window})
    }
    before = np.concatenate([below[first] for first, _ in windows])
    members = np.concatenate([below[end] for _, end in windows]) - before
    found = members > 0
    blocks, low, high = (np.tile(values, len(windows))[found] for values in (blocks, low, high))
    before, members = before[found], members[found]
    first = tree.successor(low, high, before)
    step = tree.successor(low, high, before + (members > 1)) - first
    place = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
    period = np.repeat(first - blocks, members) + place * np.repeat(step, members)
    blocks, step = np.repeat(blocks, members), np.repeat(step, members)
    # Where the block's own short period lasts up to its next place, the longer one is not the smallest.
    shorter = (step > 0) & (step < period)
    lasting = np.zeros(len(blocks), np.int64)
    lasting[shorter] = step[shorter] + ranks.common_after(blocks[shorter], blocks[shorter] + step[shorter])
    keep = lasting < period + width
    return blocks[keep], period[keep]


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of a row of numbered words: rows of start, length and period, ordered by them.

    No run may be longer than ``longest``.
    """
    found = [np.zeros((0, 3), np.int64)]
    if longest >= max(min_length, 2):
        ranks = SuffixRanks(words, longest)
        tree = WaveletTree(ranks.suffixes)
        for level in range(len(ranks.levels)):
            blocks, period = _candidates(ranks, tree, level, min_length)
            start = blocks - ranks.common_before(blocks, blocks + period)
            length = blocks + period + ranks.common_after(blocks, blocks + period) - start
            long = length >= np.maximum(min_length, 2 * period)
            found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also keeps the multiples of its smallest period.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[first]


def _search(texts: list[list[bytes]], min_length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of split texts: how many each has, all of them, and each text without its repetitions."""
    lengths = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    numbered = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    row = np.zeros(ends[-1], np.int64)
    between = np.zeros(ends[-1], bool)
    between[ends - 1] = True
    row[~between] = numbered.indices.to_numpy()
    row[between] = len(numbered.dictionary) + np.arange(len(texts))
    runs = find_runs(row, int(lengths.max()), min_length)
    begin, length, period = runs.T
    # A repetition is what follows a run's first period.
    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, begin + length, -1)
    repeated = np.cumsum(change)[:-1] > 0
    text_of_run = np.searchsorted(starts, begin, "right") - 1
    counts = np.bincount(text_of_run, minlength=len(texts))
    collapsed = []
    for words, start, runs_here in zip(texts, starts.tolist(), counts.tolist()):
        if runs_here:
            words = [word for word, again in zip(words, repeated[start:].tolist()) if not again]
        collapsed.append(b" ".join(words))
    runs[:, 0] -= starts[text_of_run]
    return counts, runs, collapsed


def _batches(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
    """Split texts in groups of about ``BATCH_WORDS`` words."""
    group, size = [], 0
    for text in texts:
        # Splits on ASCII white space only.
        group.append(text.split())
        size += len(group[-1]) + 1
        if size >= BATCH_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_periodic_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Find every text's periodic runs and write the text without the repetitions.

    Returns all columns of ``docs`` inside ``doc``, ``runs`` and ``collapsed``.
    A run has ``start`` (the number of its first word, from 0), ``length`` and
    ``period`` in words; runs are ordered by start, then length. A run is at
    least ``min_length`` words and two periods long. ``collapsed`` has the
    words that belong to no run beyond its first period, joined by one space.
    Words are separated by ASCII white space. A null or empty text has no runs
    and collapses to the empty text; repeated rows each get the same result.
    """

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, runs, collapsed = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], []
            for group in _batches(text.as_py() or b"" for text in batch.cast(pa.binary())):
                more_counts, more_runs, more_collapsed = _search(group, min_length)
                counts.append(more_counts)
                runs.append(more_runs)
                collapsed += more_collapsed
            columns = [pa.array(column) for column in np.concatenate(runs).T]
            offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
            yield pa.StructArray.from_arrays(
                [
                    pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(RUN))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["runs", "collapsed"],
            )

    # Not to be worked out again where a later filter reads its result.
    found = docs.select(F.struct("*").alias("doc"), search.asNondeterministic()(F.col(text)).alias("found"))
    return found.select("doc", "found.*")
