"""Packing documents into as few training sequences as possible.

Pieces of documents are packed best-fit, longest first, where they lie.  Full
sequences are done; the others are gathered in ever fewer groups and packed
again, each as one item, until one group holds all that is left or nothing
fits any more.  A group holds a bounded number of pieces, whatever the corpus.

Null texts count as empty and give one piece with the end id.  Every row of
the input is packed, repeated rows too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import map_texts, text_blocks
from tabreg.llm.token_files import with_end_ids
from tabreg.llm.word_ids import word_encoder
from tabreg.session import stored

#: Pieces that one task packs at once.
GROUP_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text and an end id, cut only where longer than ``capacity``.

    Columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of
    the piece's little-endian unsigned 32-bit ids.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids, counts = with_end_ids(*encoder.encode(texts), end_id)
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[doc] - piece * capacity, capacity)
                ends = np.cumsum(length)
                crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)).take(pa.array(doc)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(piece * capacity, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    return map_texts(rows, cut, f"doc_id {dict(rows.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each to the bin that it leaves least room in."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for r more tokens
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


_OWN = {"sequence_id": pa.int64(), "offset": pa.int64(), "filled": pa.int64()}


def _pack_again(rows: pa.Table, capacity: int) -> pa.Table:
    """Pack the sequences that the rows form, each as one item."""
    sequence, offset, filled = (rows[c].to_numpy() for c in _OWN)
    ids, first, back = np.unique(sequence, return_index=True, return_inverse=True)
    sizes = filled[first]
    bins, offsets = best_fit(sizes, capacity)
    names = np.zeros(int(bins.max()) + 1, np.int64)
    names[bins] = ids
    held = np.bincount(bins, sizes).astype(np.int64)
    return _placed(rows.drop_columns(list(_OWN)), names[bins[back]], offset + offsets[back], held[bins[back]])


def _placed(rows: pa.Table, *values: np.ndarray) -> pa.Table:
    for (name, kind), column in zip(_OWN.items(), values, strict=True):
        rows = rows.append_column(name, pa.array(column, kind))
    return rows


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence of each and its place there.

    Lengths are from 1 to ``capacity``.  Offsets leave no gaps and begin at 0.
    """
    if clash := set(_OWN) & set(pieces.columns):
        raise ValueError(f"columns of the result are taken: {sorted(clash)}")
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id bigint, offset bigint, filled bigint"

    def pack_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named, held, waiting = TaskContext.get().partitionId() << 33, 0, []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            ids = np.arange(named, named + len(rows))
            named += len(rows)
            waiting.append(_placed(rows, ids, np.zeros(len(rows), np.int64), rows[length_col].to_numpy()))
            held += len(rows)
            if held >= group_pieces:
                yield from _pack_again(pa.concat_tables(waiting), capacity).to_batches()
                held, waiting = 0, []
        if held:
            yield from _pack_again(pa.concat_tables(waiting), capacity).to_batches()

    def pack_group(rows: pa.Table) -> pa.Table:
        return _pack_again(rows.drop_columns("__group"), capacity)

    packed = stored(pieces.mapInArrow(pack_here, schema), "packed")
    done: list[DataFrame] = []
    before, groups = float("inf"), 0
    # Nothing can join a sequence that has less room than the least filled one needs.
    while (least := packed.agg(F.min("filled")).first()[0]) is not None:
        with_room = F.col("filled") + least <= capacity
        done.append(packed.where(~with_room))
        packed = packed.where(with_room)
        left = packed.count()
        if left == 0 or groups == 1 or left > 0.9 * before:
            break
        before, groups = left, -(-left // group_pieces)
        group = F.pmod(F.xxhash64("sequence_id", F.lit(left)), F.lit(groups))
        packed = stored(packed.withColumn("__group", group).groupBy("__group").applyInArrow(pack_group, schema), "packed")
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("filled")
