"""Alignment of the tokens that two vocabularies give for the same texts.

Texts are encoded whole by a byte-level vocabulary (A) and a merge-type
SentencePiece model (B), and both must spell the same bytes: a space and the
text.  Places where tokens of both end and the next tokens begin with a space
cut a text into windows of token ids.  Within a window the tokens are grouped
between the ends that they share; the grouping is kept for each pair of id
lists, found by its 64-bit hash, as most windows come again.

Each shared end links the A token and the B token that end there.  One of the
two is then a suffix of the other, so the vocabularies alone bound how many
pairs can ever be linked: a few hundred thousand, whatever the corpus.  Counts
of pairs are therefore sent whole to every task.

Texts that are null or empty, and those whose tokens don't spell them exactly
(such as texts with the character that stands for a space in B), have no
tokens.  Rows are taken one by one, so repeated rows give repeated results and
count in the corpus as often as they occur.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm.byte_bpe import SpacedChunks
from tabreg.llm.chunks import ByteHasher, ChunkCache, kept_in_worker, map_texts, text_blocks
from tabreg.llm.pieces import SPACE, PieceCounter, piece_vocabulary
from tabreg.llm.word_ids import byte_letters
from tabreg.session import stored


class TokenAligner:
    """Both vocabularies, the pairs that can be linked, and known windows."""

    def __init__(self, a_path: str, b_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(a_path)
        tokenizer.encode_special_tokens = True
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
        pieces = piece_vocabulary(b_path)
        self.b_bytes = [pieces.library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(pieces.library.get_piece_size())]
        for byte, i in enumerate(pieces.bytes):
            self.b_bytes[i] = bytes([byte])
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # How each token of A, then of B, is written inside a group and at the end of its side.
        self.names = [f"{i}{mark}" for table, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(table)) for mark in (",", end)]
        self.tokenizer = tokenizer
        self.a_chunks = SpacedChunks(self._encode_a)
        # A line feed joins with nothing: after it, the library encodes a part as inside a text.
        lead = len(pieces.library.encode("\n"))
        self.b_chunks = PieceCounter(pieces, lambda chunks: [ids[lead:] for ids in pieces.library.encode([b"\n" + c for c in chunks], num_threads=1)], "<i4")
        self.pairs = self._possible_pairs()
        self.hasher = ByteHasher()
        self.windows = ChunkCache(self._group, "<i8")

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of which one token is a suffix of the other, as ascending numbers."""
        width = len(self.b_bytes)
        ids: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
        for table, found in zip((self.a_bytes, self.b_bytes), ids, strict=True):
            for i, token in enumerate(table):
                found.setdefault(token, []).append(i)
        pairs = {a * width + b for a, token in enumerate(self.a_bytes) for k in range(len(token)) for b in ids[1].get(token[k:], ())}
        pairs |= {a * width + b for b, token in enumerate(self.b_bytes) for k in range(len(token)) for a in ids[0].get(token[k:], ())}
        return np.array(sorted(pairs), np.int64)

    def _encode_a(self, chunks: list[bytes]) -> list[list[int]]:
        """A ids of stretches that each start with white space.

        They are encoded as one text and told apart by their sizes, except
        those that end in white space, which would join with the next.
        """
        texts = [c.decode() for c in chunks]
        alone = [i for i, t in enumerate(texts) if t[-1:].isspace()]
        found: dict[int, list[int]] = {}
        if alone:
            encoded = self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False)
            found = {i: e.ids for i, e in zip(alone, encoded, strict=True)}
            for i in alone:
                texts[i], chunks[i] = "", b""
        ids = self.tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids
        ends = np.searchsorted(np.cumsum(self.a_sizes[ids]), np.cumsum([len(c) for c in chunks]), "right").tolist()
        return [found.get(i) or ids[start:end] for i, (start, end) in enumerate(zip([0, *ends], ends, strict=False))]

    def _shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``a`` and in ``b`` of the tokens that end together, and the byte after each."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        b_last = np.flatnonzero(ends[0, b_ends])
        return np.flatnonzero(ends[1, a_ends]), b_last, b_ends[b_last]

    def _interleaved(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> np.ndarray:
        """The A tokens up to the first of the given places, the B tokens up to there, and so on; B ids follow those of A."""
        a_stops, b_stops = np.append(0, a_last + 1), np.append(0, b_last + 1)
        out = np.empty(len(a) + len(b), np.int32)
        out[np.arange(len(a)) + np.repeat(b_stops[:-1], np.diff(a_stops))] = a
        out[np.arange(len(b)) + np.repeat(a_stops[1:], np.diff(b_stops))] = b + len(self.a_bytes)
        return out

    def _group(self, windows: list[bytes]) -> list[list[int]]:
        """The alignment of each window: its tokens in the order of the groups.

        A token is twice its number, plus one at the end of its side of a
        group.  The upper half of the number holds the linked pair, counted
        from one, where a group ends.
        """
        tokens = np.frombuffer(b"".join(windows), "<i4")
        of_a = tokens < len(self.a_bytes)
        a, b = tokens[of_a], tokens[~of_a] - len(self.a_bytes)
        a_last, b_last, _ = self._shared_ends(a, b)
        out = 2 * self._interleaved(a, b, a_last, b_last).astype(np.int64)
        out[a_last + np.append(0, b_last[:-1] + 1)] += 1
        pairs = np.searchsorted(self.pairs, a[a_last] * np.int64(len(self.b_bytes)) + b[b_last])
        out[a_last + b_last + 1] += 1 + ((pairs + 1) << 32)
        values, stops = out.tolist(), np.cumsum([len(w) // 4 for w in windows]).tolist()
        return [values[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]

    def align(self, texts: list[bytes]) -> Iterator[tuple[int, int, str, bytes]]:
        """Number of A and B tokens, groups and linked pairs of each text."""
        spelled = [b" " + t if t else t for t in texts]
        a_ids, a_counts = self.a_chunks.ids(spelled)
        b_ids, b_counts = self.b_chunks.values(texts)
        a_parts, b_parts = np.split(a_ids, np.cumsum(a_counts)[:-1]), np.split(b_ids, np.cumsum(b_counts)[:-1])
        exact = [
            bool(text) and self._spells(self.a_bytes, a, text) and self._spells(self.b_bytes, b, text)
            for text, a, b in zip(spelled, a_parts, b_parts, strict=True)
        ]
        if not all(exact):
            a_ids, b_ids = a_ids[np.repeat(exact, a_counts)], b_ids[np.repeat(exact, b_counts)]
        aligned = self._windows(b"".join(compress(spelled, exact)), a_ids, b_ids)
        done = 0
        for holds, n_a, n_b in zip(exact, a_counts.tolist(), b_counts.tolist(), strict=True):
            if holds:
                own = aligned[done : done + n_a + n_b]
                done += n_a + n_b
                links = own >> 32
                groups = "".join(map(self.names.__getitem__, (own & 0xFFFFFFFF).tolist()))
                yield n_a, n_b, groups[:-1], (links[links > 0] - 1).astype("<u4").tobytes()
            else:
                yield 0, 0, "", b""

    @staticmethod
    def _spells(table: list[bytes], ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(table.__getitem__, ids.tolist())) == text

    def _windows(self, text: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Cut joined texts at shared ends that a space follows, and look up the alignment of each window.

        Every text starts with a space, so none shares a window with the next.
        """
        a_last, b_last, after = self._shared_ends(a, b)
        spaced = np.frombuffer(text + b" ", np.uint8)[after] == ord(" ")
        a_last, b_last = a_last[spaced], b_last[spaced]
        data = self._interleaved(a, b, a_last, b_last).astype("<i4").tobytes()
        ends = 4 * (a_last + b_last + 2)
        starts = np.append(0, ends)[:-1]
        return self.windows.values(data, starts, ends, self.hasher.hashes(np.frombuffer(data, np.uint8), starts, ends))[0]


@kept_in_worker
def _aligner(a_path: str, b_path: str) -> TokenAligner:
    """The worker's aligner, kept between tasks."""
    return TokenAligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links`` of every whole text.

    ``groups`` lists the ids of both sides as ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that; it is empty for texts without tokens.
    ``links`` holds a 32-bit number for each linked pair.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                n_a, n_b, groups, links = zip(*aligner.align(texts), strict=True)
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.array(links, pa.binary())]
                ids = batch["doc_id"].slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_a", "n_b", "groups", "links"])

    return map_texts(rows, align, f"doc_id {dict(rows.dtypes)['doc_id']}, n_a bigint, n_b bigint, groups string, links binary")


def _numbers(links: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(data, "<u4") for data in links.to_pylist()]


def link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How often each pair of tokens is linked: ``pair``, ``a_id``, ``b_id`` and ``n_links``.

    ``aligned`` is a result of ``align_tokens`` with the same vocabularies.
    Each task adds up its own texts before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _aligner(a_path, b_path).pairs
        width = len(_aligner(a_path, b_path).b_bytes)
        totals = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for links in _numbers(batch["links"]):
                np.add.at(totals, links, 1)
        seen = np.flatnonzero(totals)
        columns = [seen, pairs[seen] // width, pairs[seen] % width, totals[seen]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pair", "a_id", "b_id", "n_links"])

    counts = aligned.select("links").mapInArrow(count, "pair bigint, a_id bigint, b_id bigint, n_links bigint")
    return counts.groupBy("pair", "a_id", "b_id").agg(F.sum("n_links").alias("n_links"))


def alignment_report(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every text, and how common its links are in the whole corpus.

    ``n_best`` counts the links that are the most common ones of their B token,
    ties included; ``count_sum`` adds up the corpus counts of all links.
    """
    aligned = stored(align_tokens(docs, a_path, b_path, id_col, text_col, digest=True), "aligned")
    counts = stored(link_counts(aligned, a_path, b_path), "link-counts")
    highest = counts.groupBy("b_id").agg(F.max("n_links").alias("highest"))
    # At most as many rows as the vocabularies have possible pairs.
    rows = counts.join(highest, "b_id").select("pair", "n_links", (F.col("n_links") == F.col("highest")).alias("best")).toArrow()
    pair, n_links, best = (rows[c].to_numpy() for c in ("pair", "n_links", "best"))
    size = int(pair.max()) + 1 if len(pair) else 0
    totals, leads = np.zeros(size, np.int64), np.zeros(size, bool)
    totals[pair], leads[pair] = n_links, best

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = _numbers(batch["links"])
            columns = {
                "n_links": [len(x) for x in links],
                "n_best": [int(leads[x].sum()) for x in links],
                "count_sum": [int(totals[x].sum()) for x in links],
            }
            own = [batch[c] for c in ("doc_id", "n_a", "n_b", "groups")]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, pa.int64()) for c in columns.values())], ["doc_id", "n_a", "n_b", "groups_sha256", *columns])

    kind = dict(aligned.dtypes)["doc_id"]
    found = aligned.mapInArrow(add_up, f"doc_id {kind}, n_a bigint, n_b bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint")
    # Each shared end closes one group and links one pair.
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
