"""Exact token counts of every prefix of a text.

The count of a prefix follows from shorter prefixes: its last piece is the one
that can stand after the last piece of the prefix before it, and two pieces
can stand side by side if merging their joined text gives the two again.  So
one pass over a word fills its whole table, and the table of a text joins
those of its words.  Kept as one signed byte per character (the change of the
count), it answers how many tokens any truncated text has, and where to cut a
text for a token budget, without encoding again.

Nulls and empty texts have no tokens.  Rows are taken one by one, so repeated
rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import kept_in_worker, map_texts, sums_by_row, text_blocks
from tabreg.llm.pieces import SPACE, PieceCounter, PieceVocabulary, piece_vocabulary

_MOST_PAIRS = 1 << 20


class PrefixTable:
    """Changes of the token count from character to character."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks = PieceCounter(vocabulary, self.changes, "i1")

    def _fits(self, last: str, piece: str) -> bool:
        if len(self.pairs) >= _MOST_PAIRS:
            self.pairs.clear()
        fits = self.vocabulary.merge(last + piece) == ([last, piece] if last else [piece])
        self.pairs[last, piece] = fits
        return fits

    def changes(self, chunks: list[bytes]) -> list[list[int]]:
        """For each character of each chunk, by how much it changes the number of tokens up to it.

        Chunks are taken in alphabetical order, so that each goes on from what
        it shares with the one before.
        """
        texts = [c.decode().replace(" ", SPACE) for c in chunks]
        out: list[list[int]] = [[]] * len(texts)
        lasts, steps, done = [""], [0], ""
        for row in sorted(range(len(texts)), key=texts.__getitem__):
            text = texts[row]
            same = 0
            for a, b in zip(text, done, strict=False):
                if a != b:
                    break
                same += 1
            del lasts[same + 1 :], steps[same + 1 :]
            self._extend(text, lasts, steps)
            out[row], done = steps[1:], text
        return out

    def _extend(self, text: str, lasts: list[str], steps: list[int]) -> None:
        """Fill in the last piece, and the change of the count, of all further prefixes."""
        ids, longest, pairs = self.vocabulary.ids, self.vocabulary.longest, self.pairs
        for end in range(len(lasts), len(text) + 1):
            for start in range(max(0, end - longest), end):
                piece = text[start:end]
                if piece in ids or start == end - 1:
                    fits = pairs.get((lasts[start], piece))
                    if fits or fits is None and self._fits(lasts[start], piece):
                        lasts.append(piece)
                        steps.append((1 if piece in ids else len(piece.encode())) - sum(steps[start + 1 : end]))
                        break

    def tables(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The changes of all texts, joined, and how many each has.

        A text that isn't empty has one more than its characters: the first is
        the space that the model puts before it.
        """
        return self.chunks.values(texts)


@kept_in_worker
def _prefix_table(path: str) -> PrefixTable:
    return PrefixTable(piece_vocabulary(path))


def prefix_token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", tables: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and, with ``tables``, the prefix table of every text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _prefix_table(model_path)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                changes, sizes = table.tables(texts)
                columns = {
                    "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                    "n_tokens": pa.array(sums_by_row(changes, sizes)),
                }
                if tables:
                    ends = np.cumsum(sizes)
                    columns["prefix_changes"] = pa.array([changes[b - n : b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return map_texts(rows, count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint" + ", prefix_changes binary" * tables)


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens, from its text's prefix table."""
    if budget < 0 or not changes:
        return 0
    counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)
    counts[0] = 0  # a text without characters has no tokens
    return int(np.flatnonzero(counts <= budget)[-1])


def fit_to_budget(docs: DataFrame, model_path: str, budget: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the longest prefix of each text that has at most ``budget`` tokens."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _prefix_table(model_path)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                changes, sizes = table.tables(texts)
                ends = np.cumsum(sizes).tolist()
                cut = [t.decode()[: longest_prefix(changes[b - n : b].tobytes(), budget)] for t, b, n in zip(texts, ends, sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(first, len(texts)), "text": pa.array(cut, pa.string())})

    return map_texts(rows, fit, f"doc_id {kind}, text string")
