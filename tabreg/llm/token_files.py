"""Token ids of a corpus as packed files in document order.

Ids are kept in blocks of 256.  A block stores its smallest id, then every id
less that minimum in a fixed number of bits that holds 19 in 20 of them;
the higher bits of the others stand in a list of exceptions.  An index holds
where each block's bits start, so a reader can go straight to any id.

A file is a Parquet table whose rows are runs of whole documents: their ids
and lengths, the packed blocks and the index.  Spark writes and commits it,
so lost tasks leave nothing behind, and any store that Spark reaches will do.

Null texts count as empty; documents are in ascending order of their id, null
ids first, and rows with equal ids follow each other in no fixed order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.chunks import map_texts, spread, text_blocks
from tabreg.llm.word_ids import word_encoder

BLOCK = 256
HELD = 0.95


def _places(width: int) -> Iterator[tuple[int, int, int]]:
    """For each position in a block: its 64-bit word, and the bits before it there."""
    for i in range(BLOCK):
        yield i, i * width // 64, i * width % 64


def pack_ids(ids: np.ndarray) -> dict[str, bytes | int]:
    """The blocks of an array of unsigned 32-bit ids."""
    n = len(ids)
    blocks = np.zeros((-(-n // BLOCK), BLOCK), np.uint64)
    blocks.ravel()[:n] = ids
    if n % BLOCK:
        blocks[-1, n % BLOCK :] = ids[-1]
    lows = blocks.min(axis=1) if n else np.zeros(0, np.uint64)
    blocks -= lows[:, None]
    k = int(HELD * (BLOCK - 1))
    held = np.partition(blocks, k, axis=1)[:, k] if n else lows
    widths = np.frexp(held.astype(np.float64))[1].astype(np.uint8)
    over = blocks >> widths[:, None].astype(np.uint64)
    rows, places = np.nonzero(over)
    starts = np.cumsum(widths.astype(np.int64) * (BLOCK // 64)) - widths.astype(np.int64) * (BLOCK // 64)
    packed = np.zeros(int(widths.sum(dtype=np.int64)) * (BLOCK // 64), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        values = np.ascontiguousarray((blocks[chosen] & np.uint64((1 << width) - 1)).T)
        words = np.zeros((width * BLOCK // 64 + 1, len(chosen)), np.uint64)
        for i, word, shift in _places(width):
            words[word] |= values[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= values[i] >> np.uint64(64 - shift)
        packed[starts[chosen][:, None] + np.arange(width * BLOCK // 64)] = words[:-1].T
    return {
        "n_ids": n,
        "lows": lows.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "block_starts": starts.astype("<u4").tobytes(),
        "packed": packed.astype("<u8").tobytes(),
        "exceptions": np.bincount(rows, minlength=len(blocks)).astype("<u2").tobytes(),
        "exception_places": places.astype(np.uint8).tobytes(),
        "exception_values": over[rows, places].astype("<u4").tobytes(),
    }


def unpack_ids(row: dict) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    widths = np.frombuffer(row["widths"], np.uint8)
    starts = np.frombuffer(row["block_starts"], "<u4").astype(np.int64)
    packed = np.frombuffer(row["packed"], "<u8")
    blocks = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        words = np.ascontiguousarray(packed[starts[chosen][:, None] + np.arange(width * BLOCK // 64)].T)
        values = np.empty((BLOCK, len(chosen)), np.uint64)
        for i, word, shift in _places(width):
            values[i] = words[word] >> np.uint64(shift)
            if shift + width > 64:
                values[i] |= words[word + 1] << np.uint64(64 - shift)
        blocks[chosen] = (values & np.uint64((1 << width) - 1)).T
    rows = np.repeat(np.arange(len(widths)), np.frombuffer(row["exceptions"], "<u2"))
    places = np.frombuffer(row["exception_places"], np.uint8)
    blocks[rows, places] |= np.frombuffer(row["exception_values"], "<u4").astype(np.uint64) << widths[rows].astype(np.uint64)
    blocks += np.frombuffer(row["lows"], "<u4").astype(np.uint64)[:, None]
    return blocks.ravel()[: row["n_ids"]].astype("<u4")


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The joined ids of texts and their counts, with an end id after each text."""
    out = np.full(len(ids) + len(counts), end_id, "<u4")
    before = np.cumsum(counts) - counts
    out[spread(before + np.arange(len(counts)), counts)] = ids
    return out, counts + 1


_PACKED = "n_ids bigint, lows binary, widths binary, block_starts binary, packed binary, exceptions binary, exception_places binary, exception_values binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, put ``end_id`` after it, and write the ids to a new folder in document order."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids, counts = with_end_ids(*encoder.encode(texts), end_id)
                doc_ids = pa.array([batch["doc_id"].slice(first, len(texts)).to_pylist()], pa.list_(batch["doc_id"].type))
                row = {"shard": pa.array([shard], pa.int32()), "before": pa.array([before], pa.int64()), "doc_ids": doc_ids, "lengths": pa.array([counts], pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_pydict(row | {k: pa.array([v]) for k, v in pack_ids(ids).items()})
                before += len(ids)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = dict(rows.dtypes)["doc_id"]
    packed = map_texts(ordered, pack, f"shard int, before bigint, doc_ids array<{kind}>, lengths array<bigint>, {_PACKED}")
    packed.write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each document of a folder of token files, read back.

    Columns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` of its little-endian ids and, with
    ``with_ids``, ``ids`` themselves.
    """
    runs = spark.read.parquet(path)
    totals = runs.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote a file.
    offsets = totals.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    kind = runs.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, counts = unpack_ids(row), np.array(row["lengths"], np.int64)
                ends = np.cumsum(counts)
                parts = [ids[b - n : b] for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], batch["doc_ids"].type.value_type),
                    "start": pa.array(ends - counts + row["offset"] + row["before"]),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return runs.join(F.broadcast(offsets), "shard").mapInArrow(unpack, schema)
