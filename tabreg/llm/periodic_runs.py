"""Stretches of a text that repeat a few words again and again.

A run is a stretch of words with a smallest period that holds at least four
times and can't be extended on either side.  Suffixes of the words are sorted,
and classes of suffixes that begin alike are united by decreasing length of
what they share.  Each class keeps its positions in order.  Where two positions
become neighbours that are no further apart than the words they share, the
stretch between them repeats; the one that starts it gives its run.

Only words whose next few words come again in the same text take part, as no
others can begin a run.  Texts are handled on their own, so a run never goes
from one into the next, and rows may be repeated.  Null texts and texts of
white space have no words and no runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import WHITE, ByteHasher, map_texts, mix, spread, text_blocks

#: How often the period of a run holds at least, and the fewest words of a run.
LEAST_EXPONENT, LEAST_WORDS = 4, 6
#: Words that two positions share at least where a run begins: all of the run but its first period.
_SHARED = min(max(LEAST_WORDS - period, (LEAST_EXPONENT - 1) * period) for period in range(1, LEAST_WORDS))
_PLACES = 1 << 11
_HASHER = ByteHasher()
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True


class Positions:
    """An ordered set of positions, kept in short sorted lists of near ones."""

    def __init__(self, position: int) -> None:
        self.lists = {position // _PLACES: [position]}
        self.names = [position // _PLACES]
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        return (position for name in self.names for position in self.lists[name])

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a position and return its neighbours."""
        name = position // _PLACES
        near = self.lists.get(name)
        if near is None:
            near = self.lists[name] = []
            insort(self.names, name)
        i = bisect_left(near, position)
        before = near[i - 1] if i else None
        after = near[i] if i < len(near) else None
        near.insert(i, position)
        self.size += 1
        if before is None or after is None:
            at = bisect_left(self.names, name)
            if before is None and at:
                before = self.lists[self.names[at - 1]][-1]
            if after is None and at + 1 < len(self.names):
                after = self.lists[self.names[at + 1]][0]
        return before, after


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first word, two words, four and so on, until all differ.

    A rank is the number of suffixes that come before; equal ranks mean equal
    beginnings of that many words.
    """
    n = len(words)
    _, group, counts = np.unique(words, return_inverse=True, return_counts=True)
    levels = [(np.cumsum(counts) - counts)[group].astype(np.int32)]
    rows = np.flatnonzero(counts[group] > 1)
    reach = 1
    while len(rows):
        rank = levels[-1]
        later = np.where(rows + reach < n, rank[np.minimum(rows + reach, n - 1)] + 1, 0)
        order = np.lexsort((later, rank[rows]))
        rows, later = rows[order], later[order]
        first = rank[rows]
        old = np.concatenate([[True], first[1:] != first[:-1]])
        new = old | np.concatenate([[True], later[1:] != later[:-1]])
        at = np.arange(len(rows), dtype=np.int32)
        finer = rank.copy()
        finer[rows] = first + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
        levels.append(finer)
        rows = np.sort(rows[~(new & np.append(new[1:], True))])
        reach *= 2
    return levels


def _shared_beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the next."""
    levels = _suffix_ranks(words)
    order = np.argsort(levels[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank, inside = levels[level], np.maximum(a, b) < len(words)
        equal = np.flatnonzero(inside)
        equal = equal[rank[a[equal]] == rank[b[equal]]]
        for values in (a, b, shared):
            values[equal] += 1 << level
    return order, shared


def find_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a row of word numbers, by start and period."""
    order, shared = _shared_beginnings(words)
    edges = np.flatnonzero(shared >= _SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}
    ends: dict[tuple[int, int], int] = {}

    def find(suffix: int) -> int:
        while (above := parent.setdefault(suffix, suffix)) != suffix:
            parent[suffix] = suffix = parent[above]
        return suffix

    for edge, length in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        small, large = find(edge), find(edge + 1)
        for name in (small, large):
            if name not in classes:
                classes[name] = Positions(int(order[name]))
        if classes[small].size > classes[large].size:
            small, large = large, small
        parent[small] = large
        members, added = classes[large], None
        for position in classes.pop(small):
            before, after = members.add(position)
            # Positions of the same old class share more than ``length`` words and were neighbours before.
            for start, later in ((None if before == added else before, position), (position, after)):
                if start is None or later is None:
                    continue
                period = later - start
                if period * (LEAST_EXPONENT - 1) <= length and period + length >= LEAST_WORDS and (not start or words[start - 1] != words[later - 1]):
                    # A multiple of the period may come up first, where a position between is still to be added.
                    ends[start, later + length] = min(period, ends.get((start, later + length), period))
            added = position
    return sorted((start, end - start, period) for (start, end), period in ends.items())


def text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (number of the first word, words, period)."""
    joined = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WHITE[data].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), counts)
    # Words of different texts never count as equal.
    words = mix(_HASHER.hashes(data, starts, ends) + mix(text.astype(np.uint64)))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    whole = max(0, len(words) - _SHARED + 1)
    windows = np.zeros(whole, np.uint64)
    for step in range(_SHARED if whole else 0):
        windows = mix(windows + words[step : step + whole])
    _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
    chosen = np.unique(text[:whole][times[group] > 1])
    if len(chosen):
        rows = spread(bounds[chosen], counts[chosen])
        firsts = np.cumsum(counts[chosen]) - counts[chosen]
        for start, length, period in find_periods(words[rows]):
            i = int(np.searchsorted(firsts, start, "right")) - 1
            runs[chosen[i]].append((start - int(firsts[i]), length, period))
    return runs


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, joined by spaces, without those that runs repeat."""
    words = text.split()
    if runs:
        repeated = np.zeros(len(words), bool)
        for start, length, period in runs:
            repeated[start + period : start + length] = True
        words = list(compress(words, ~repeated))
    return b" ".join(words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists start, length and period of each run in words, by start and
    period.  ``collapsed`` is the text's words joined by single spaces, where
    each run keeps only its first period.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                runs = text_runs(texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "runs": pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], kind),
                        "collapsed": pa.array([collapse(t, own).decode() for t, own in zip(texts, runs, strict=True)], pa.string()),
                    }
                )

    return map_texts(rows, find, f"doc_id {dict(rows.dtypes)['doc_id']}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then that of the
    smallest period.
    """
    most = F.expr(
        "aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),"
        " (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = find_runs(docs, id_col, text_col).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )
