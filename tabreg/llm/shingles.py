"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from tabreg.llm.chunks import WHITE, ByteHasher, mix

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True
_HASHER = ByteHasher(fold_case=True)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, joined, and how many each has.

    A shingle is the 64-bit hash of ``words`` words in a row, A-Z as a-z.  A
    text with fewer words is one shingle; one without words has none.
    """
    joined = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WHITE[data].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = _HASHER.hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    counts = np.diff(bounds)
    rolled = np.zeros(len(hashes), np.uint64)
    for step in range(words):
        later = np.zeros(len(hashes), np.uint64)
        later[: max(0, len(hashes) - step)] = hashes[step:]
        if step:
            # A short text ends before its last words: nothing of the next text may follow.
            short = np.repeat(np.where(counts < words, bounds[1:], len(hashes)), counts)
            later[np.arange(len(hashes)) + step >= short] = 0
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + later + np.uint64(step + 1))
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    kept, out = [], []
    for first, size in zip(bounds[:-1].tolist(), sizes.tolist(), strict=True):
        part = np.sort(rolled[first : first + size])
        part = part[np.concatenate([[True], part[1:] != part[:-1]])] if size else part
        out.append(part)
        kept.append(len(part))
    return (np.concatenate(out) if out else rolled), np.array(kept, np.int64)
