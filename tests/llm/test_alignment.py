from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabreg.llm.alignment import align_tokens, alignment_report
from tabreg.llm.word_ids import byte_letters


@pytest.fixture(scope="module")
def paths(vocabulary):
    return vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def expected(odd_docs, paths):
    """Groups and links of each text, found token by token."""
    a_library = Tokenizer.from_file(paths[0])
    a_library.encode_special_tokens = True
    b_library = SentencePieceProcessor(model_file=paths[1])
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    b_bytes = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b_library.id_to_piece, range(32000)))]
    found = {}
    for row in odd_docs.collect():
        text = row["text"] or ""
        b = b_library.encode(text)
        groups, links = found[row["doc_id"]] = [], []
        if not text or b"".join(b_bytes[i] for i in b) != (" " + text).encode():
            continue
        a = a_library.encode(" " + text, add_special_tokens=False).ids
        a_ends = {end: i + 1 for i, end in enumerate(accumulate(len([byte_of[c] for c in a_library.id_to_token(t)]) for t in a))}
        i = j = 0
        for m, end in enumerate(accumulate(len(b_bytes[t]) for t in b), 1):
            if k := a_ends.get(end):
                groups.append((a[i:k], b[j:m]))
                links.append((a[k - 1], b[m - 1]))
                i, j = k, m
    return found


@pytest.fixture(scope="module")
def short_docs(odd_docs):
    return odd_docs.where("text is null or length(text) < 100")


def test_groups_end_where_both_vocabularies_end(odd_docs, paths, expected):
    for row in align_tokens(odd_docs, *paths).collect():
        groups = [tuple([int(i) for i in side.split(",")] for side in group.split("|")) for group in row["groups"].split(";") if group]
        assert groups == expected[row["doc_id"]][0]


def test_report_counts_links_over_all_texts(short_docs, no_docs, paths, expected):
    rows = {r["doc_id"]: r for r in alignment_report(short_docs, *paths).collect()}
    counts = Counter(link for i in rows for link in expected[i][1])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i, row in rows.items():
        links = expected[i][1]
        assert (row["n_links"], row["n_groups"]) == (len(links), len(links))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)
        assert (row["groups_sha256"] == "") == (not links)
    assert alignment_report(no_docs, *paths).count() == 0


def test_texts_that_tokens_do_not_spell_have_none(spark, paths):
    docs = spark.createDataFrame([(1, "a▁b"), (2, None), (3, ""), (4, "a b"), (4, "a b")], "doc_id bigint, text string").withColumn("links", F.lit(1))
    rows = [(r["doc_id"], r["n_a"] > 0, r["count_sum"]) for r in alignment_report(docs, *paths).orderBy("doc_id").collect()]
    assert rows == [(1, False, 0), (2, False, 0), (3, False, 0), (4, True, 4), (4, True, 4)]
