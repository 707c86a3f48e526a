"""Finding texts that are equal apart from white space.

Every partition builds a counting quotient filter of its texts' fingerprints:
the high bits name a slot, the low bits are kept in order with a count.  Slots
of the same name merge by their ordered remainders and lose nothing, so a
fingerprint that occurs once in the corpus is known to be unique.  Only the
texts of the others are compared, by the SHA-256 of their normalised bytes.
A text that a third of all rows repeat adds one count per partition.

Null and empty texts equal each other.  Of equal texts the row with the most
characters stays, then the one with the smallest document id; rows that agree
in both stay or go together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import WHITE, map_texts, text_blocks
from tabreg.session import stored

#: Fingerprints that one filter holds before it is passed on.
FILTER_SIZE = 1 << 20
#: High bits of a fingerprint that name its slot.
SLOT_BITS = 12


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fingerprint_bits: int = 64) -> DataFrame:
    """Characters, fingerprint and SHA-256 of every normalised text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                bare = [t.translate(None, WHITE) for t in texts]
                prints = np.array([xxhash.xxh3_64_intdigest(b) for b in bare], np.uint64)
                if fingerprint_bits < 64:
                    prints = prints >> np.uint64(64 - fingerprint_bits) << np.uint64(64 - fingerprint_bits)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_chars": pa.array([len(t.decode()) for t in texts], pa.int64()),
                        "fingerprint": pa.array(prints.view(np.int64)),
                        "text_sha256": pa.array([hashlib.sha256(b).hexdigest() for b in bare]),
                    }
                )

    return map_texts(rows, digest, f"doc_id {dict(rows.dtypes)['doc_id']}, n_chars bigint, fingerprint bigint, text_sha256 string")


def _counted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct fingerprint in order, with the sum of its counts."""
    kept, back = np.unique(prints, return_inverse=True)
    return kept, np.bincount(back, counts, len(kept)).astype(np.int64)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """``fingerprint`` of those that occur more than once, from merged counting quotient filters."""
    low_bits = np.uint64(64 - SLOT_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters(values: np.ndarray) -> pa.RecordBatch:
            kept, counts = _counted(values, np.ones(len(values)))
            slots, starts = np.unique(kept >> low_bits, return_index=True)
            remainders = np.split((kept & np.uint64((1 << int(low_bits)) - 1)).astype("<u8"), starts[1:])
            return pa.RecordBatch.from_pydict(
                {
                    "slot": pa.array(slots.astype(np.int32)),
                    "remainders": pa.array([r.tobytes() for r in remainders], pa.binary()),
                    "counts": pa.array([c.astype("<i8").tobytes() for c in np.split(counts, starts[1:])], pa.binary()),
                }
            )

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch["fingerprint"].to_numpy().view(np.uint64))
            held += len(batch)
            if held >= FILTER_SIZE:
                yield filters(np.concatenate(waiting))
                waiting, held = [], 0
        if held:
            yield filters(np.concatenate(waiting))

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = np.uint64(key[0].as_py()) << low_bits
        kept, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            remainders = np.frombuffer(b"".join(batch["remainders"].to_pylist()), "<u8")
            more = np.frombuffer(b"".join(batch["counts"].to_pylist()), "<i8")
            kept, counts = _counted(np.concatenate([kept, remainders]), np.concatenate([counts, more]))
        yield pa.RecordBatch.from_pydict({"fingerprint": pa.array((kept[counts > 1] | slot).view(np.int64))})

    built = prints.select("fingerprint").mapInArrow(build, "slot int, remainders binary, counts binary")
    return built.groupBy("slot").applyInArrow(merge, "fingerprint bigint")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fingerprint_bits: int = 64) -> DataFrame:
    """For every row: ``keep_id``, the id of the equal text that stays, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = stored(text_digests(docs, id_col, text_col, fingerprint_bits), "digests")
    again = stored(repeated_fingerprints(rows), "repeated-fingerprints")
    suspects = rows.join(again, "fingerprint", "left_semi")
    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"))).alias("best")
    groups = suspects.groupBy("text_sha256").agg(best, F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    joined = rows.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    stays = alone | (F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("n_chars") == -F.col("best.longest")))
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        stays.alias("kept"),
        "text_sha256",
    )
