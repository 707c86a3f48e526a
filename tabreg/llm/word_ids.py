"""Token ids of whole texts by the tokenizers library, word by word.

A vocabulary that lower-cases and drops white space encodes each
space-separated word on its own, so the ids of a text are those of its words
in order.  The library encodes each distinct word once per worker; texts that
spell a special token, and vocabularies of another kind, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from tabreg.llm.chunks import WHITE, ByteHasher, ChunkCache, kept_in_worker, sums_by_row

#: Capitals whose lower case differs between a text and a single character.
_LOWER_BY_CONTEXT = re.compile("[\u03a3\u0130]")

#: Kinds of bytes: white space, ASCII letters, ASCII punctuation, all others.
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[:128] = _MARK
_KIND[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
_KIND[[b for b in range(128) if chr(b).isdigit() or b < 32 or b == 127]] = _OTHER
_KIND[list(WHITE)] = _SPACE


def _splits_at_white_space(tokenizer: Tokenizer) -> bool:
    spec = json.loads(tokenizer.to_str())
    steps = [spec["normalizer"] or {}, *(spec["normalizer"] or {}).get("normalizers", [])]
    before = [spec["pre_tokenizer"] or {}, *(spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    return any(s.get("type") == "Lowercase" for s in steps) and any(
        s.get("type") == "Split" and s.get("invert") and s.get("behavior") == "Removed" for s in before
    )


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Ids of blocks of texts, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = _splits_at_white_space(self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.letters = byte_letters()
        self.hasher = ByteHasher(fold_case=True)
        self.cache = ChunkCache(lambda words: [self._word(w) for w in words], "<u4")

    def _word(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and text.isascii():
            return [t.id for t in self.tokenizer.model.tokenize(text.lower())]
        if text.isalpha() and unicodedata.is_normalized("NFC", text) and not _LOWER_BY_CONTEXT.search(text):
            letters = text.lower().encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(letters)]
        # A lower-cased dotted I ends in a mark, which belongs to the marks after it.
        if text[-1] in ".,!?;:" and text[:-1].isalpha() and "\u0130" not in text:
            return self._word(word[:-1]) + self._word(word[-1:])
        return self._whole(text)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, joined, and the number of ids of each text."""
        whole = {i: np.array(self._whole(t.decode()), "<u4") for i, t in enumerate(texts) if not self.by_word or self.special and self.special.search(t)}
        kept = [b"" if i in whole else t for i, t in enumerate(texts)] if whole else texts
        joined = b" ".join([b"", *kept, b""])
        data = np.frombuffer(joined, np.uint8)
        kind = _KIND[data]
        before, after = kind[:-1], kind[1:]
        # A mark after a letter always begins a new word of the vocabulary.
        cut = (before == _LETTER) & (after == _MARK)
        starts = np.flatnonzero((after != _SPACE) & ((before == _SPACE) | cut)) + 1
        ends = np.flatnonzero((before != _SPACE) & ((after == _SPACE) | cut)) + 1
        ids, lengths = self.cache.values(joined, starts, ends, self.hasher.hashes(data, starts, ends))
        bounds = np.cumsum([0, *(len(t) + 1 for t in kept)])
        counts = sums_by_row(lengths, np.diff(np.searchsorted(starts, bounds)))
        if whole:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [whole.get(i, part) for i, part in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


@kept_in_worker
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for one vocabulary file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
