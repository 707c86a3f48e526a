"""Merge-type SentencePiece vocabularies: encoding with an agenda of symbol pairs.

A text starts as single characters.  All adjacent pairs that form a piece wait
in an agenda ordered by the piece's score; the best pair is joined, its new
neighbours enter the agenda, and so on until none is left.  Characters outside
the vocabulary become byte pieces.

No merge crosses a spot whose two characters stand side by side in no piece,
so a text is cut there and each distinct part is encoded once per worker.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tabreg.llm.chunks import ByteHasher, ChunkCache, kept_in_worker, sums_by_row

SPACE = "▁"
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_SHORT = 64
_NEVER = float("inf")
_HIGH = 128  # stands for every character outside ASCII


class PieceVocabulary:
    """Pieces, scores and merge rules of one model file."""

    def __init__(self, path: str) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{path}: only merge-type models that keep texts as they are can be used")
        kinds = (_NORMAL, _USER_DEFINED, _UNUSED)
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in kinds}
        self.order = {p.piece: -p.score for p in model.pieces if p.type in kinds}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == _BYTE]
        self.longest = max(map(len, self.ids))
        self.joined = np.zeros((_HIGH + 1, _HIGH + 1), bool)
        for piece in self.ids:
            kinds_of = [min(ord(c), _HIGH) for c in piece.replace(SPACE, " ")]
            self.joined[kinds_of[:-1], kinds_of[1:]] = True
        self.joined[_HIGH, _HIGH] = True

    def merge(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are written as ``SPACE``."""
        return self._merge_short(list(text)) if len(text) <= _SHORT else self._merge_long(text)

    def _merge_short(self, parts: list[str]) -> list[str]:
        """The agenda of a word is a short list: find its first best pair by looking through it."""
        score = self.order.get
        agenda = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while agenda and (best := min(agenda)) != _NEVER:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(parts[i] + parts[i + 1], _NEVER)
            if i:
                agenda[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """The agenda of a long text is a heap."""
        order = self.order
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = [(order[pair], i, pair) for i in range(len(parts) - 1) if (pair := text[i : i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j == len(parts) or not parts[i] or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (new := pair + parts[k]) in order:
                    heappush(agenda, (order[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in order:
                heappush(agenda, (order[new], h, new))
        return [p for p in parts if p]

    def encode(self, chunk: str) -> list[int]:
        """Ids of a chunk of a text."""
        ids: list[int] = []
        for piece in self.merge(chunk.replace(" ", SPACE)):
            found = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if found is None else [found]
        return ids

    def cut(self, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The joined texts, each after the space that the model puts first; where chunks start; chunks per text."""
        spelled = [b" " + t.replace(SPACE.encode(), b" ") if t else t for t in texts]
        joined = b"".join(spelled)
        data = np.frombuffer(joined, np.uint8)
        kind = np.minimum(data, _HIGH)
        start = np.ones(len(data) + 1, bool)
        start[1:-1] = ~self.joined[kind[:-1], kind[1:]]
        bounds = np.cumsum([0, *map(len, spelled)])
        start[bounds] = True
        cuts = np.flatnonzero(start)
        return joined, cuts, np.diff(np.searchsorted(cuts, bounds))


class PieceCounter:
    """Looks up numbers for every chunk of blocks of texts."""

    def __init__(self, vocabulary: PieceVocabulary, compute, dtype: str) -> None:
        self.vocabulary = vocabulary
        self.hasher = ByteHasher()
        self.cache = ChunkCache(compute, dtype)

    def values(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts, joined, and how many each text has."""
        joined, cuts, per_text = self.vocabulary.cut(texts)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = self.hasher.hashes(np.frombuffer(joined, np.uint8), starts, ends)
        values, lengths = self.cache.values(joined, starts, ends, hashes)
        return values, sums_by_row(lengths, per_text)


@kept_in_worker
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The worker's copy of one model, kept between tasks."""
    return PieceVocabulary(path)
