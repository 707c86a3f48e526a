import random

import pytest
import tiktoken

from tabreg.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, ByteVocabulary, byte_digests, decode_bytes, encode_bytes

#: Parts of made-up texts: letters that merge, white space of all kinds, marks, digits, other scripts.
PARTS = ["a", " ", "  ", "\n", "x", "é", "ing", " the", " ", "　", "日本", "'s", "12", "!?", "İ", " ", "ab", "aaaa", "\x1c", "\x85", "🎉"]


@pytest.fixture(scope="module")
def ranks_path(vocabulary):
    return vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def own(ranks_path):
    return ByteVocabulary.from_file(ranks_path)


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def test_ids_equal_the_librarys_on_random_texts(own, library):
    choice = random.Random(3)
    texts = ["".join(choice.choice(PARTS) for _ in range(choice.randrange(40))) for _ in range(5000)]
    for text, ids in zip(texts, ByteEncoder(own).encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text


def test_long_matches_are_joined_right(own, library):
    choice = random.Random(4)
    for parts in (["a"], ["a", "b"], ["a", "ab", "x", "ing"]):
        text = "".join(choice.choice(parts) for _ in range(3000))
        assert own.encode(text.encode()) == library.encode_ordinary(text)


def test_joining_two_encodings_encodes_the_joined_bytes(own):
    choice = random.Random(5)
    for _ in range(500):
        left, right = (bytes(choice.choice(b"ainget") for _ in range(choice.randrange(20))) for _ in range(2))
        assert own.join(own.merge(left), own.merge(right)) == own.merge(left + right)


def test_texts_come_back(odd_docs, no_docs, ranks_path, library):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    encoded = encode_bytes(odd_docs, ranks_path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in decode_bytes(encoded, ranks_path).collect()} == texts
    digests = byte_digests(odd_docs, ranks_path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in digests} == {i: len(library.encode_ordinary(t)) for i, t in texts.items()}
    assert byte_digests(no_docs, ranks_path).count() == 0
