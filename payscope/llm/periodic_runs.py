"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

The search goes up in scales: blocks of 1, 2, 4, ... words find the periods from
one block length up to two.  A run of four periods holds two neighbouring blocks
that each occur again exactly one period later.  Where a block occurs in the
words that follow it is where the sum of squared differences is zero.  That sum
comes from a convolution, worked out for all distances at once by a
number-theoretic transform modulo 65537.  Words have small random codes, small
enough that no sum reaches the modulus, so zero means zero.  Each distance found
seeds a run, which grows both ways on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import batch, known_id, mix, original_id, whole_text

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: A prime of which 65536, a power of two, is one less, and a generator.
PRIME, GENERATOR = 65_537, 3
#: Longer periods are searched with blocks of this length.
LONGEST_BLOCK = 32_768
#: Words of several texts searched together; a longer text is searched alone.
TOGETHER = 100_000


def _reduce(x: np.ndarray) -> np.ndarray:
    """Remainders around zero; exact, since all values stay below 2**53."""
    return x - PRIME * np.rint(x * (1 / PRIME))


class Transform:
    """The number-theoretic transform of blocks padded with as many zeros, as products of small matrices.

    A place ``k`` of the transform is stored at (``k % rows``, ``k // rows``).
    """

    def __init__(self, block: int):
        size = 2 * block
        self.block, self.size = block, size
        self.rows = size if size <= 128 else 1 << (size.bit_length() // 2)
        self.columns = size // self.rows
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        powers = [1]
        for _ in range(size - 1):
            powers.append(powers[-1] * root % PRIME)
        powers = _reduce(np.array(powers, float))
        k, j = np.arange(self.rows), np.arange(self.columns)
        self.by_row = powers[np.outer(k, k) * self.columns % size]
        self.by_column = powers[np.outer(j, j) * self.rows % size]
        self.turn = powers[np.outer(k, j) % size]
        back = -np.arange(size) % size
        self.by_row_back = _reduce(powers[back][np.outer(k, k) * self.columns % size] * pow(size, -1, PRIME))
        self.by_column_back = powers[back][np.outer(j, j) * self.rows % size]
        self.turn_back = powers[back][np.outer(k, j) % size]
        place = np.arange(size).reshape(self.columns, self.rows).T.reshape(-1)
        self.mirrored = back[place] % self.rows * self.columns + back[place] // self.rows
        self.shift = np.where(place % 2, -1.0, 1.0)

    def forward(self, blocks: np.ndarray) -> np.ndarray:
        half = self.by_row[:, : self.rows // 2]
        if self.columns == 1:
            return _reduce(blocks @ half.T)
        x = _reduce(half @ blocks.reshape(len(blocks), -1, self.columns))
        return _reduce(_reduce(x * self.turn) @ self.by_column).reshape(len(blocks), -1)

    def backward(self, x: np.ndarray) -> np.ndarray:
        """The first half of each inverse transform."""
        half = self.by_row_back[: self.rows // 2]
        if self.columns == 1:
            return _reduce(x @ half.T)
        x = _reduce(x.reshape(len(x), self.rows, self.columns) @ self.by_column_back)
        return _reduce(half @ _reduce(x * self.turn_back)).reshape(len(x), -1)


transform = cache(Transform)


def occurrences(scrambled: np.ndarray, scale: int) -> np.ndarray:
    """Whether the block at each multiple of ``scale`` (row) occurs again ``scale`` plus 0, 1, ... (column) words later."""
    block = min(scale, LONGEST_BLOCK)
    # Codes of so few bits that the squared differences of a whole block add up to less than the prime.
    bits = int(np.log2(np.sqrt((PRIME - 1) / block) + 1))
    count = -(-len(scrambled) // block)
    codes = np.zeros((count + 2) * block)
    codes[: len(scrambled)] = scrambled & np.uint64((1 << bits) - 1)
    tool = transform(block)
    blocks = tool.forward(codes.reshape(-1, block))
    following = blocks[:-1] + tool.shift * blocks[1:]

    step = scale // block
    at = np.repeat(np.arange(0, count, step), step)
    ahead = at + step + np.tile(np.arange(step), len(at) // step)
    at, ahead = at[ahead <= count], ahead[ahead <= count]
    products = tool.backward(_reduce(_reduce(blocks[at][:, tool.mirrored]) * _reduce(following[ahead])))
    squares = np.r_[0, np.cumsum(codes * codes)]
    sums = (squares[block:] - squares[:-block])[: (count + 1) * block].reshape(-1, block)
    difference = sums[at, :1] + sums[ahead] - 2 * products
    equal = difference == PRIME * np.rint(difference / PRIME)
    missing = -len(equal) % step
    return np.r_[equal, np.zeros((missing, block), bool)].reshape(-1, scale)


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The widest range around ``at`` whose words all equal the one a period later; empty if ``at`` itself doesn't."""
    end, step = at, 32
    while end + period < len(words):
        differ = words[end : end + step][: len(words) - end - period] != words[end + period : end + period + step]
        if differ.any():
            end += int(differ.argmax())
            break
        end += len(differ)
        step *= 2
    start, step = at, 32
    while end > at and start:
        low = max(0, start - step)
        differ = (words[low:start] != words[low + period : start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = low, step * 2
    return start, end


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, given as numbers that stand for words (0 or more)."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # Longest first, so that each scale reads a leading part; a number of its own follows each text.
    free = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    words = np.concatenate([x for n, i in enumerate(order) for x in (texts[i], [free + n])]).astype(np.int64)
    ends = np.cumsum([len(texts[i]) + 1 for i in order])
    scrambled = mix(words.astype(np.uint64) + np.uint64(1))
    found: dict[tuple[int, int], int] = {}
    covering = np.full(len(words), -1)
    runs: list[tuple[int, int]] = []  # period and end
    scale = 1
    while live := sum(len(t) >= max(MIN_WORDS, MIN_PERIODS * scale) for t in texts):
        part = words[: ends[live - 1]]
        again = occurrences(scrambled[: len(part)], scale)
        pairs = again[:-1] & again[1:]
        opens = pairs.copy()
        opens[1:] &= ~pairs[:-1]
        for row, beyond in zip(*(x.tolist() for x in np.nonzero(opens))):
            period = scale + beyond
            while row < len(pairs) and pairs[row, beyond]:
                at = row * scale
                known = runs[covering[at]] if covering[at] >= 0 else None
                if known and period % known[0] == 0 and at + period < known[1]:
                    end = known[1] - period  # a multiple of a period found before
                else:
                    start, end = _stretch(part, at, period)
                    if end - start + period >= max(MIN_WORDS, MIN_PERIODS * period) and (start, end + period) not in found:
                        found[start, end + period] = period
                        covering[start : end + period] = len(runs)
                        runs.append((period, end + period))
                row = max(row + 1, -(-end // scale))
        scale *= 2
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in found.items():
        n = int(np.searchsorted(ends, start, "right"))
        out[order[n]].append((start - int(ends[n]) + len(texts[order[n]]) + 1, end - start, period))
    return [sorted(x, key=lambda run: (run[0], run[2])) for x in out]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces; of each run only its first period stays."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


_FOUND = pa.schema([("id", pa.int64()), ("runs", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))), ("text", pa.string())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
        runs = find_runs(np.split(numbers, np.cumsum([len(t) for t in texts])[:-1]))
        named = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
        return batch(_FOUND, [ids, named, [without_repeats(t, r).decode() for t, r in zip(texts, runs)]])

    for rows in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            words = text.encode().split()
            if ids and size + len(words) > TOGETHER:
                yield searched(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(words)
            size += len(words)
        if ids:
            yield searched(ids, texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``runs``, ``text``) per row: all runs of the whole text, by start and period, and what is left without repeats.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of words with smallest period p, where words p apart are identical,
    that no neighbouring word extends; it has at least ``MIN_WORDS`` words and
    ``MIN_PERIODS`` times p.  Every run keeps its first p words in ``text``,
    unless another run drops them; words there are joined by one space.  Null
    and empty texts have no words.
    """
    rows = docs.select(known_id(id_col).alias("id"), whole_text(text_col).alias("text"))
    found = rows.mapInArrow(_search, "id long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumn("id", original_id("id"))
