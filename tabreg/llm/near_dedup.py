"""Groups of nearly equal documents, by MinHash with tensored banding.

Two small collections of half keys are computed per text, each from a few
minimum hashes.  Every pair of a first and a second half makes a table key, so
a few dozen minima serve a hundred and more tables.  Halves that no other text
has are dropped before keys are formed.

Texts that share a key, directly or through others, are candidates.  They are
compared by their full shingle sets, so no link rests on an estimate; within a
group only those are that share a rare shingle.  Texts with equal sets count as
one throughout.  A large candidate group is cut into
blocks, and each pair of blocks is compared in a task of its own; tasks return
at most one edge for each text, never all pairs.

Null texts and texts without words have an empty set and are linked with
nothing.  Document ids are whole numbers, unique and not null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import free_for, map_texts, mix, spread, text_blocks
from tabreg.llm.components import components
from tabreg.llm.joins import sent_if_small
from tabreg.llm.shingles import shingle_sets
from tabreg.session import stored

#: Minimum hashes in each half key.
MINIMA = 4
#: Chance that the halves of one collection all miss a pair at the threshold.
MISSED = 0.0001
#: Shingles, and texts, that one task compares with each other.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 100_000


def half_key_count(percent: int) -> int:
    """Half keys in each collection for a similarity threshold."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** MINIMA))


def half_keys(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Both collections of half keys of each text that has shingles, one row per text."""
    halves = half_key_count(percent)
    factors = np.random.default_rng(11).integers(0, 1 << 63, (2 * halves, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.zeros((len(starts), 2 * halves), np.uint64)
    for half in range(2 * halves if len(starts) else 0):
        for factor in factors[half]:
            out[:, half] = mix(out[:, half] + np.minimum.reduceat(shingles * factor, starts))
    return out


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, two sums that name the set, and half keys of every document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                shingles, sizes = shingle_sets(texts, words)
                full = sizes > 0
                starts = (np.cumsum(sizes) - sizes)[full]
                sums = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
                for i, total in enumerate(sums):
                    if len(starts):
                        total[full] = np.add.reduceat(mix(shingles + np.uint64(i)), starts)
                keys = iter(half_keys(shingles, sizes, percent).view(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_shingles": pa.array(sizes),
                        "set_a": pa.array(sums[0].view(np.int64)),
                        "set_b": pa.array(sums[1].view(np.int64)),
                        "halves": pa.array([next(keys) if has else None for has in full.tolist()], pa.list_(pa.int64())),
                    }
                )

    return map_texts(docs, sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, halves array<bigint>")


def _candidate_groups(sets: DataFrame, halves: int) -> DataFrame:
    """``doc_id`` and ``group`` of all texts that share a table key with another, directly or through others."""
    each = sets.select("doc_id", F.posexplode("halves").alias("place", "half"))
    shared = each.groupBy("place", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = stored(each.join(shared, ["place", "half"], "left_semi"), "shared-halves")
    first = live.where(F.col("place") < halves).select("doc_id", F.struct("place", "half").alias("first"))
    second = live.where(F.col("place") >= halves).select("doc_id", F.struct("place", "half").alias("second"))
    keys = stored(first.join(second, "doc_id").select("doc_id", F.xxhash64("first", "second").alias("key")), "table-keys")
    least = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = keys.join(least, "key").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    found = stored(components(edges), "candidates").select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    return found.unionByName(found.select(F.col("group").alias("doc_id"), "group").distinct())


def link(shingles: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    Where there are two blocks, only sets of different blocks are compared.
    Sets are taken in order of size, each with its rarest shingles first.  Two
    linked sets share one of their first few shingles, so an index of those
    finds all smaller sets that a set must be compared with.
    """
    order = np.argsort(sizes, kind="stable")
    ordered, block = sizes[order], blocks[order]
    across = block.min() != block.max()
    bounds = np.concatenate([[0], np.cumsum(ordered)])
    owner = np.repeat(np.arange(len(sizes)), ordered)
    _, flat, often = np.unique(shingles[spread((np.cumsum(sizes) - sizes)[order], ordered)], return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    flat = np.sort(owner * len(often) + rank[flat]) - owner * len(often)
    # All shingles but those that a set must share with a smaller one, or with a larger one, and one more.
    probed = np.minimum(ordered, ordered + 1 + -percent * ordered // 100)
    indexed = np.minimum(ordered, ordered + 1 + -2 * percent * ordered // (100 + percent))
    entries = spread(bounds[:-1], indexed)
    entries = entries[np.argsort(flat[entries], kind="stable")]
    holders, first = owner[entries], np.searchsorted(flat[entries], np.arange(len(often)))
    filled = np.zeros(len(often), np.int64)  # holders of each shingle so far
    united = np.ones(len(often), bool)  # whether those are all linked with each other
    marked = np.zeros(len(often), bool)
    parent = np.arange(len(sizes))

    def roots(members: np.ndarray) -> np.ndarray:
        found = parent[members]
        while not np.array_equal(above := parent[found], found):
            found = above
        parent[members] = found
        return found

    def compare(i: int, others: np.ndarray) -> None:
        """Link set ``i`` with those it resembles, passing over what it is linked with by then."""
        me, own = np.array([i]), flat[bounds[i] : bounds[i + 1]]
        others = others[(100 * ordered[others] >= percent * ordered[i]) & (~across | (block[others] != block[i]))]
        others = np.unique(others[roots(others) != roots(me)])[::-1]
        step = 16
        while len(others):
            some, others = others[:step], others[step:]
            marked[own] = True
            held = marked[flat[spread(bounds[some], ordered[some])]]
            marked[own] = False
            common = np.add.reduceat(held, np.cumsum(ordered[some]) - ordered[some], dtype=np.int64)
            linked = some[100 * common >= percent * (ordered[i] + ordered[some] - common)]
            if len(linked):
                joined = roots(np.append(linked, i))
                parent[joined] = joined.min()
                others = others[roots(others) != roots(me)]
            step *= 4

    for i in range(len(sizes)):
        keys = flat[bounds[i] : bounds[i] + probed[i]]
        keys = keys[filled[keys] > 0]
        if len(keys):
            latest = holders[first[keys] + filled[keys] - 1]
            compare(i, latest)
            # Once linked with one of a united shingle's holders, a set is linked with all of them.
            keys = keys[~united[keys] | (roots(latest) != roots(np.array([i])))]
            compare(i, holders[spread(first[keys], filled[keys])])
        keys = flat[bounds[i] : bounds[i] + indexed[i]]
        held = keys[filled[keys] > 0]
        united[held] &= roots(holders[first[held] + filled[held] - 1]) == roots(np.array([i]))
        filled[keys] += 1
    out = np.empty(len(sizes), np.int64)
    out[order] = order[roots(np.arange(len(sizes)))]
    return out


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect what the full sets of each unit's texts connect."""

    def compare(rows: pa.Table) -> pa.Table:
        free_for(__name__)
        rows = rows.combine_chunks().sort_by([("group", "ascending"), ("doc_id", "ascending")])
        groups = rows["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        ids, blocks = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        a, b = [], []
        for low, high in zip(cuts, cuts[1:], strict=False):
            parts = [shingle_sets(texts, words) for _, texts in text_blocks(rows["text"].slice(low, high - low).combine_chunks())]
            to = link(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), blocks[low:high], percent)
            moved = np.flatnonzero(to != np.arange(high - low))
            a.append(ids[low:high][moved])
            b.append(ids[low:high][to[moved]])
        return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})

    return members.groupBy("unit").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every ``doc_id``.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` percent of their union.  ``component_id`` is the smallest
    id that links reach, and that document is kept.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(rows, words, percent), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("least")), "equal-sets")
    single = signed.join(classes.select(F.col("least").alias("doc_id")), "doc_id", "left_semi")
    groups = stored(_candidate_groups(single, half_key_count(percent)).join(single.select("doc_id", "n_shingles"), "doc_id"), "groups")
    # A large group is cut into blocks; a unit is what one task compares.
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS))
    sizes = groups.groupBy("group").agg(blocks.alias("blocks"))
    total = groups.agg(F.sum("n_shingles")).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = groups.join(sizes, "group").select("doc_id", "group", "blocks", block.alias("block")).select("*", other)
    shared = F.pmod(F.xxhash64("group"), F.lit(8 * (1 + total // BLOCK_SHINGLES)))
    own = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    placed = placed.select("doc_id", "group", "block", F.when(F.col("blocks") == 1, shared).otherwise(own).alias("unit"))
    members = rows.join(sent_if_small(stored(placed, "units"), row_bytes=32), "doc_id")
    found = components(_links(members, words, percent))
    labels = classes.join(found, classes["least"] == found["node"], "left").select(*same, F.coalesce("component", "least").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(labels, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
