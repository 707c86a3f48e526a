"""Fingerprints of documents that add up over paragraphs.

Every paragraph has a vector: four 32-bit hashes of its whole text, the
number of its phrases, and how many phrases have each of 60 hash bits set.  A
document's fingerprint is the sum of its paragraphs' vectors, the hashes taken
modulo 2**32.  So documents with the same paragraphs in any order agree,
paragraphs can be added to or taken from a fingerprint without the rest of the
text, and two fingerprints tell how much their texts have in common.  Counts hold
up to 2**32 - 1 phrases, more than one text can have.

All functions build columns of built-in expressions.  A null text counts as
empty.  Every text has at least one paragraph, which may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A phrase ends with its paragraph, or at a space after one of these.
PHRASE_END = r"\n|(?<=[rs.,;:!?]) "

_WORD = (1 << 32) - 1
#: Numbers that hold the bit counts, two in each.
_LANES = 30
_LANE_BITS = 32
#: The lowest bit of each of two counts that share a number.
_ONES = 1 | 1 << _LANE_BITS
#: The highest bit of a hash, set in every phrase's to count them.
_COUNTED = -(1 << 63)
_HASHES = 4


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of 4 hash sums, 30 numbers of two bit counts each, and the phrase count."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n", -1), _paragraph_hashes)
    phrases = F.transform(F.split(text, PHRASE_END, -1), lambda p: F.xxhash64(p).bitwiseOR(F.lit(_COUNTED)))
    return F.concat(F.aggregate(paragraphs, _zeros(_HASHES), _add_hashes), F.aggregate(phrases, _zeros(_LANES + 1), _count_bits))


def _zeros(n: int) -> Column:
    return F.array(*[F.lit(0).cast("bigint")] * n)


def _paragraph_hashes(paragraph: Column) -> Column:
    hashes = [F.xxhash64(paragraph), F.xxhash64(paragraph, F.lit(1))]
    return F.array(*[_bits(h, shift, _WORD) for h in hashes for shift in (0, 32)])


def _add_hashes(total: Column, hashes: Column) -> Column:
    return F.zip_with(total, hashes, lambda x, y: (x + y).bitwiseAND(F.lit(_WORD)))


def _count_bits(lanes: Column, phrase: Column) -> Column:
    """Bit counts after one more phrase's hash; the last lane has the highest bit, which all phrases have."""
    shifts = F.array(*[F.lit(i) for i in (*range(_LANES), 63)])
    return F.zip_with(lanes, shifts, lambda lane, shift: lane + F.call_function("shiftrightunsigned", phrase, shift).bitwiseAND(F.lit(_ONES)))


def _bits(value: Column, shift: int, mask: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(mask))


def add(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of all paragraphs of two fingerprints; with ``sign`` -1, of the first without those of the second."""
    total = F.zip_with(a, b, lambda x, y: x + y * sign)
    return F.transform(total, lambda x, i: F.when(i < _HASHES, x.bitwiseAND(F.lit(_WORD))).otherwise(x))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def _surplus(fingerprint: Column) -> Column:
    """For each hash bit, phrases that have it set less those that haven't."""
    phrases = F.element_at(fingerprint, -1)
    lanes = F.slice(fingerprint, _HASHES + 1, _LANES)
    counts = F.concat(*[_each_lane(lanes, k * _LANE_BITS) for k in range(2)])
    return F.transform(counts, lambda n: 2 * n - phrases)


def _each_lane(lanes: Column, shift: int) -> Column:
    return F.transform(lanes, lambda x: _bits(x, shift, _WORD))


def _energy(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, 0 to 1, from their fingerprints; 1 if these are equal."""
    x, y = _surplus(a), _surplus(b)
    apart = _energy(F.zip_with(x, y, lambda p, q: p - q))
    both = _energy(x) + _energy(y)
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))
