"""Encoding and decoding of whole texts with a merge-type SentencePiece model.

Ids come from the agenda of symbol pairs in ``pieces``.  Every distinct part
of a batch's texts is also encoded by the sentencepiece library; where the two
differ, encoding ends with an error.  Decoding is the library's.

Nulls count as empty texts, which have only the end id.  Rows are taken one
by one, so repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import kept_in_worker, map_texts, text_blocks
from tabreg.llm.pieces import PieceCounter, PieceVocabulary, piece_vocabulary


class PieceEncoder:
    """Ids of blocks of texts, without begin and end ids."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.chunks = PieceCounter(vocabulary, self._checked, "<i4")

    def _checked(self, chunks: list[bytes]) -> list[list[int]]:
        texts = [c.decode() for c in chunks]
        ids = [self.vocabulary.encode(t) for t in texts]
        # A line feed joins with nothing: after it, the library encodes a part as inside a text.
        lead = len(self.vocabulary.library.encode("\n"))
        known = self.vocabulary.library.encode(["\n" + t for t in texts], num_threads=1)
        for text, own, all_ids in zip(texts, ids, known, strict=True):
            if own != all_ids[lead:]:
                raise ValueError(f"{text[:80]!r}: merging gives the ids {own[:20]}, the sentencepiece library {all_ids[lead:][:20]}")
        return ids

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        values, sizes = self.chunks.values(texts)
        return np.split(values, np.cumsum(sizes)[:-1])


@kept_in_worker
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(piece_vocabulary(path))


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the ids of every whole text with the end id."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        end = np.array([encoder.vocabulary.library.eos_id()], "<i4")
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids = [np.concatenate([x, end]) for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(first, len(texts)), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return map_texts(rows, encode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id`` and ``text``: what the ids spell; null ids spell an empty text."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_vocabulary(model_path).library
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return map_texts(rows, decode, f"doc_id {dict(rows.dtypes)['doc_id']}, text string")


def piece_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Round trip of every text in one pass: number of ids, SHA-256 of the ids and of the decoded text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        library = encoder.vocabulary.library
        spelled = [str(i) for i in range(library.get_piece_size())]
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids = [[*x.tolist(), library.eos_id()] for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_sha256": pa.array([hashlib.sha256(" ".join(map(spelled.__getitem__, x)).encode()).hexdigest() for x in ids]),
                        "decoded_sha256": pa.array([hashlib.sha256(library.decode(x).encode()).hexdigest() for x in ids]),
                    }
                )

    return map_texts(rows, digest, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
