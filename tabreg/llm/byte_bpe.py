"""Byte-level BPE: encoding and decoding of whole texts by a table of ranks.

The split pattern cuts a text into matches that are encoded separately.  The
ids of a match are built up a binary tree: its halves are encoded on their own
and then joined.  Only tokens near the seam can differ from those of the
joined bytes, so a window around it is encoded again, and grows until its
first and last token fit their outer neighbours.  Two tokens fit if merging
their joined bytes gives the same two again; a list of tokens in which all
neighbours fit is the encoding of its bytes, so the tokens outside the window
are final.  Decoding joins the tokens' bytes up such a tree.

Nulls count as empty texts, which have no ids.  Rows are taken one by one, so
repeated rows give repeated results; columns other than the id and the text
are not read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import WHITE, ByteHasher, ChunkCache, kept_in_worker, map_texts, sums_by_row, text_blocks

#: The split pattern that byte-level vocabularies of about 50,000 tokens use.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that are merged at once at the bottom of the tree, and ids that are decoded at once.
_LEAF_BYTES, _LEAF_IDS = 6, 4096
#: Most entries of each table of results that a worker keeps.
_MOST_KEPT = 1 << 18
_SHORT = 48
_NEVER = 1 << 62

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True
#: Second last bytes of the white space outside ASCII (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000).
_BEFORE_WIDE = np.zeros(256, bool)
_BEFORE_WIDE[[0xC2, 0x9A, 0x80, 0x81]] = True


class ByteVocabulary:
    """Ranks of byte strings, and merging by them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.merged: dict[bytes, list[int]] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteVocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        return self._tree(data) if whole is None else [whole]

    def _tree(self, data: bytes) -> list[int]:
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self._tree(data[:middle]), self._tree(data[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joined bytes of two encodings."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            low, high = max(0, len(left) - width), min(len(right), width)
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[low:] + right[:high])))
            if (not low or self.fits(left[low - 1], window[0])) and (high == len(right) or self.fits(window[-1], right[high])):
                return left[:low] + window + right[high:]
            width *= 2

    def fits(self, left: int, right: int) -> bool:
        """True if two tokens can stand side by side in an encoding."""
        fits = self.fitting.get((left, right))
        if fits is None:
            if len(self.fitting) >= _MOST_KEPT:
                self.fitting.clear()
            fits = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.fitting[left, right] = fits
        return fits

    def merge(self, data: bytes) -> list[int]:
        """Ids of a window: the adjacent pair of the lowest rank is merged first, the leftmost of equals."""
        if len(data) > _SHORT:
            return self._merge_long(data)
        ids = self.merged.get(data)
        if ids is None:
            if len(self.merged) >= _MOST_KEPT:
                self.merged.clear()
            ids = self.merged[data] = self._merge_short(data)
        return ids

    def _merge_short(self, data: bytes) -> list[int]:
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], _NEVER) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) != _NEVER:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NEVER)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """As for short windows, with the pairs in a heap; a part is named by where it starts."""
        ranks, size = self.ranks, len(data)
        end = list(range(1, size + 1))
        start_of = list(range(-1, size))  # for each place, where the part that ends there starts
        heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := data[i : i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle == size or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            start_of[stop] = i
            if stop < size and (new := ranks.get(data[i : end[stop]])) is not None:
                heappush(heap, (new, i, end[stop]))
            if i and (new := ranks.get(data[start_of[i] : stop])) is not None:
                heappush(heap, (new, start_of[i], stop))
        out, i = [], 0
        while i < size:
            out.append(ranks[data[i : end[i]]])
            i = end[i]
        return out

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class SpacedChunks:
    """Looks up ids for every stretch of texts from white space to the next white space.

    A byte-level split pattern always cuts between other characters and white
    space that follows them, so a text's ids are those of its stretches.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[Sequence[int]]]) -> None:
        self.hasher = ByteHasher()
        self.cache = ChunkCache(compute, "<i4")

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = _IS_WHITE[data[1:]] & ~_IS_WHITE[data[:-1]]
        start[2:-1] &= ~((data[1:-1] >= 0x80) & _BEFORE_WIDE[data[:-2]])
        start[bounds] = True
        cuts = np.flatnonzero(start)
        starts, ends = cuts[:-1], cuts[1:]
        ids, sizes = self.cache.values(joined, starts, ends, self.hasher.hashes(data, starts, ends))
        return ids, sums_by_row(sizes, np.diff(np.searchsorted(cuts, bounds)))


class ByteEncoder:
    """Ids of blocks of texts by one vocabulary and split pattern."""

    def __init__(self, vocabulary: ByteVocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self.matches = regex.compile(pattern).findall
        self.chunks = SpacedChunks(lambda chunks: [self._chunk(c.decode()) for c in chunks])

    def _chunk(self, text: str) -> list[int]:
        return [i for match in self.matches(text) for i in self.vocabulary.encode(match.encode())]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, sizes = self.chunks.ids(texts)
        return np.split(ids, np.cumsum(sizes)[:-1])


@kept_in_worker
def _encoder(path: str, pattern: str) -> ByteEncoder:
    """The worker's encoder, kept between tasks."""
    return ByteEncoder(ByteVocabulary.from_file(path), pattern)


def encode_bytes(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; strings of special tokens are ordinary text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path, pattern)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids = pa.array(encoder.encode(texts), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(first, len(texts)), "ids": ids})

    return map_texts(rows, encode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>")


def decode_bytes(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id`` and ``data``: the bytes that the ids stand for; null ids stand for none."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _encoder(ranks_path, SPLIT_PATTERN).vocabulary
        for batch in batches:
            data = [vocabulary.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "data": pa.array(data, pa.binary())})

    return map_texts(rows, decode, f"doc_id {dict(rows.dtypes)['doc_id']}, data binary")


def byte_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Round trip of every text in one pass: number of ids, SHA-256 of the ids and of the decoded bytes."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path, pattern)
        vocabulary = encoder.vocabulary
        spelled = {i: str(i) for i in vocabulary.tokens}
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids = [x.tolist() for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_sha256": pa.array([hashlib.sha256(",".join(map(spelled.__getitem__, x)).encode()).hexdigest() for x in ids]),
                        "decoded_sha256": pa.array([hashlib.sha256(vocabulary.decode(x)).hexdigest() for x in ids]),
                    }
                )

    return map_texts(rows, digest, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
