"""Words of many texts at once, as NumPy arrays over one byte buffer.

Tokenizers and shingle sets treat every word of a text alike, and most words
of a corpus occur again and again.  These helpers find the words of a block of
texts, hash them, and keep what was computed for a word, without a Python
step per word.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
#: Bytes that are hashed at once, unless one span is longer; few enough to stay in a core's cache.
HASHED_BYTES = 1 << 17
#: Most rows that Spark hands to a worker at once where rows hold texts.
BATCH_ROWS = 1000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = b" \t\n\x0b\x0c\r"


_KEPT: list[Callable] = []
_LAST_USER = [""]


def kept_in_worker(build: Callable) -> Callable:
    """Keep what ``build`` returns between the tasks of a worker, until other modules' tasks need the memory."""
    cached = lru_cache(maxsize=1)(build)
    _KEPT.append(cached)
    return cached


def free_for(user: str) -> None:
    """Drop all that a worker keeps from tasks of modules other than ``user``."""
    if _LAST_USER[0] != user:
        _LAST_USER[0] = user
        for cached in _KEPT:
            cached.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in batches that stay small though rows hold whole texts.

    The batch size is a setting of the session; a larger one is lowered to
    ``BATCH_ROWS`` and stays so, since Spark reads it when the job runs.
    Workers first free what tasks of other modules left.
    """
    user = function.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_for(user)
        yield from function(batches)

    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into (first row, UTF-8 texts) blocks of about ``size`` bytes.

    A null is an empty text.  A text longer than ``size`` is a block of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = done = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield first, [t or b"" for t in column.slice(first, last - first).cast(pa.binary()).to_pylist()]
        first, done = last, ends[last - 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class ByteHasher:
    """64-bit hashes of many spans of one buffer, from running sums.

    With ``fold_case`` the letters A-Z count as a-z.
    """

    def __init__(self, fold_case: bool = False) -> None:
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            self.powers = np.full(n, _FACTOR, np.uint64)
            self.inverses = np.full(n, _INVERSE, np.uint64)
            self.powers[0] = self.inverses[0] = 1
            np.cumprod(self.powers, out=self.powers)
            np.cumprod(self.inverses, out=self.inverses)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each of the ascending, separate spans."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
            part = data[low : ends[j - 1]]
            self._grow(len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.values[part] * self.powers[: len(part)], out=sums[1:])
            a, b = starts[i:j] - low, ends[i:j] - low
            out[i:j] = (sums[b] - sums[a]) * self.inverses[a] + (b - a).astype(np.uint64)
            i = j
        return mix(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)


def sums_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's next ``count`` values; 0 for a row without values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class ChunkCache:
    """Keeps a few numbers for each distinct chunk of text, found by its hash.

    ``compute`` maps a list of chunks to their numbers.  The table has a fixed
    number of places; a chunk that meets another at its place replaces it and
    is computed again when needed, so memory stays bounded and results do not
    depend on what is held.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[Sequence[int]]], dtype: str, places: int = 1 << 21, most_values: int = 1 << 23) -> None:
        self.compute, self.dtype, self.places, self.most_values = compute, dtype, places, most_values
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.places, np.uint64)
        self.entries = np.zeros(self.places, np.int32)
        self.flat = np.zeros(0, self.dtype)
        self.bounds = np.zeros(1, np.int64)

    def values(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all chunks, joined, and how many each has."""
        if len(self.flat) > self.most_values:
            self.clear()
        place = (hashes & np.uint64(self.places - 1)).astype(np.int64)
        entry = self.entries[place]
        missing = np.flatnonzero(self.keys[place] != hashes)
        if len(missing):
            keys, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            rows = missing[first]
            found = self.compute([data[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)])
            new = np.arange(len(found), dtype=np.int32) + np.int32(len(self.bounds) - 1)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), self.dtype, int(sizes.sum()))])
            entry[missing] = new[back]
            self.keys[place[rows]] = keys
            self.entries[place[rows]] = new
        lengths = self.bounds[entry + 1] - self.bounds[entry]
        return self.flat[spread(self.bounds[entry], lengths)], lengths
