"""Dropping lines that many documents share.

Each line is known by a hash of its key: the line without outer white space,
A-Z in lower case.  The hashes are laid out in order of key, document and
position, over as many tasks as they need, so that a line in every document
is spread like any other.  A task reads its stretch once and passes on the
lines to drop; what it can't decide, because the key goes on in a neighbour's
stretch, is settled from one small row for each end of a stretch.  The result
is a compressed bitmap of kept lines per document; texts are not moved for it.

A null text is one empty line, and empty keys are never dropped.  Rows that
share a document id count as one document; each gets the bitmap of its own
text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import WHITE, map_texts, text_blocks
from tabreg.llm.joins import sent_if_small
from tabreg.session import stored

_LINE = "doc_id {0}, text_hash bigint, key binary, line int, n_lines int"


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def line_keys(docs: DataFrame) -> DataFrame:
    """Document, key and position of every line that has a key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                docs_of, keys, places, sizes = [], [], [], []
                for doc, text in enumerate(texts, first):
                    lines = text.split(b"\n")
                    for place, line in enumerate(lines):
                        if key := line.strip(WHITE):
                            docs_of.append(doc)
                            keys.append(xxhash.xxh3_128_digest(key.lower()))
                            places.append(place)
                            sizes.append(len(lines))
                held = pa.array(docs_of, pa.int64())
                columns = [batch["doc_id"].take(held), batch["text_hash"].take(held), pa.array(keys, pa.binary()), pa.array(places, pa.int32()), pa.array(sizes, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "key", "line", "n_lines"])

    return map_texts(docs, read, _LINE.format(dict(docs.dtypes)["doc_id"]))


class _Run:
    """One key while its lines stream by: documents seen so far, and lines that wait for the verdict."""

    def __init__(self, key: bytes, at_edge: bool) -> None:
        self.key, self.at_edge = key, at_edge
        self.docs, self.last = 0, object()
        self.waiting: list[tuple] = []


def shared_lines(lines: DataFrame, min_docs: int, keep_first: bool = False) -> DataFrame:
    """The lines whose key stands in at least ``min_docs`` documents.

    With ``keep_first`` the first of them, by document id and position, is
    left out, and so kept.
    """
    kind = dict(lines.dtypes)["doc_id"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = TaskContext.get().partitionId()
        run: _Run | None = None
        out: list[tuple] = []

        def end(last: bool) -> None:
            # The first and the last key of a stretch may have lines elsewhere.
            if run and (run.at_edge or last):
                out.extend((*row, None, stretch) for row in run.waiting)
                out.append((None, None, run.key, None, None, run.docs, stretch))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        names = ["doc_id", "text_hash", "key", "line", "n_lines", "docs", "stretch"]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch["doc_id"].type
            for row in zip(*(batch[c].to_pylist() for c in names[:5]), strict=True):
                if run is None or row[2] != run.key:
                    end(last=False)
                    run = _Run(row[2], at_edge=run is None)
                if row[0] != run.last:
                    run.docs, run.last = run.docs + 1, row[0]
                if run.at_edge:
                    out.append((*row, None, stretch))
                elif run.docs < min_docs:
                    run.waiting.append(row)
                else:
                    out.extend((*r, min_docs, stretch) for r in run.waiting)
                    run.waiting = []
                    out.append((*row, min_docs, stretch))
            yield batch_of(out)
            out = []
        end(last=True)
        yield batch_of(out)

    ordered = lines.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text_hash", "line")
    found = stored(ordered.mapInArrow(stream, _LINE.format(kind) + ", docs bigint, stretch int"), "shared-lines")
    # At most two rows for each task.
    edges = found.where("line is null").groupBy("key").agg(F.sum("docs").alias("all_docs"))
    shared = found.where("line is not null").join(F.broadcast(edges), "key", "left")
    shared = shared.where(F.coalesce("all_docs", "docs") >= min_docs)
    if keep_first:
        firsts = shared.groupBy("key").agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("first"))
        here = F.struct("doc_id", "text_hash", "line")
        shared = shared.join(firsts, "key").where(~here.eqNullSafe(F.col("first")))
    return shared.select("doc_id", "text_hash", "line", "n_lines")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """One row per text that loses lines: ``kept``, a compressed bitmap with a bit for each line that stays."""
    per_doc = dropped.groupBy("doc_id", "text_hash", "n_lines").agg(F.collect_set("line").alias("lines"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for n, lines in zip(batch["n_lines"].to_pylist(), batch["lines"].to_pylist(), strict=True):
                keep = np.ones(n, bool)
                keep[lines] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(maps, pa.binary())], ["doc_id", "text_hash", "kept"])

    return per_doc.mapInArrow(pack, f"doc_id {dict(dropped.dtypes)['doc_id']}, text_hash bigint, kept binary")


def dropped_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of kept lines for the documents that lose some to ``min_docs`` or more documents sharing them."""
    lines = stored(line_keys(_rows(docs, id_col, text_col)), "lines")
    return stored(keep_bitmaps(shared_lines(lines, min_docs, keep_first)), "kept-lines")


def without_lines(docs: DataFrame, maps: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with all its columns, and in each text only the lines that its bitmap keeps.

    ``maps`` is read several times and best stored before.  ``counts`` names two more columns: lines before, and lines dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    width = 16 + (maps.agg(F.max(F.octet_length("kept"))).first()[0] or 0)
    joined = own.join(sent_if_small(maps, width), own["own_id"].eqNullSafe(maps["doc_id"]) & (own["own_hash"] == maps["text_hash"]), "left").select("row", "kept")
    names, place = docs.columns, docs.columns.index(text_col)
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + "".join(f", `{c}` bigint" for c in counts or ())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["row"].flatten()
            for first, texts in text_blocks(columns[place]):
                kept = batch["kept"].slice(first, len(texts)).to_pylist()
                out, before, dropped = [], [], []
                for text, bits in zip(texts, kept, strict=True):
                    n = text.count(b"\n") + 1
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=n).tolist() if bits else None
                    out.append(text if keep is None else b"\n".join(line for line, k in zip(text.split(b"\n"), keep, strict=True) if k))
                    before.append(n)
                    dropped.append(0 if keep is None else n - sum(keep))
                rows = [c.slice(first, len(texts)) for c in columns]
                rows[place] = pa.array(out, pa.binary()).cast(pa.string())
                more = [pa.array(before, pa.int64()), pa.array(dropped, pa.int64())] if counts else []
                yield pa.RecordBatch.from_arrays([*rows, *more], [*names, *(counts or ())])

    return map_texts(joined, cut, schema)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without the lines that ``min_docs`` documents share, ``n_lines`` before and ``n_dropped``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return without_lines(rows, dropped_lines(rows, min_docs, keep_first), counts=("n_lines", "n_dropped"))
