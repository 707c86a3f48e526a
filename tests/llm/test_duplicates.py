import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tabreg.llm.exact_dedup import equal_texts
from tabreg.llm.line_dedup import drop_shared_lines, dropped_lines, without_lines
from tabreg.llm.near_dedup import near_duplicates

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(spark, keep_first):
    # Line "hot" stands in every text, so its rows fill several sorted stretches.
    texts = [f"Hot\nown {i}\n\n hot \ngroup {i % 40}\npair {i // 2}" for i in range(300)] + [None, "", "hot"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = {r["doc_id"]: r for r in drop_shared_lines(docs_of(spark, texts), min_docs=5, keep_first=keep_first).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    holders, first = {}, {}
    for i, text in enumerate(texts):
        for place, line in enumerate((text or "").split("\n")):
            holders.setdefault(key(line), set()).add(i)
            first.setdefault(key(line), (i, place))
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for p, x in enumerate(lines) if not key(x) or len(holders[key(x)]) < 5 or keep_first and first[key(x)] == (i, p)]
        assert (rows[i]["text"], rows[i]["n_lines"], rows[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_go_from_tables_with_other_columns(odd_docs, no_docs):
    out = without_lines(odd_docs, dropped_lines(odd_docs, min_docs=3))
    assert out.dtypes == odd_docs.dtypes
    kept = {r["doc_id"]: r["text"] for r in out.collect()}
    before = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    shared = {"one line that  many share.", "second line."}
    assert kept == {i: "\n".join(x for x in t.split("\n") if key(x) not in shared) for i, t in before.items()}
    assert drop_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("bits", [64, 3])
def test_equal_texts(spark, odd_docs, no_docs, bits):
    # With 3 bits most fingerprints collide, and the digests must tell the texts apart.
    texts = ["a b", "ab", "a  b", None, "", "\n", "ab c", *[f"text {i % 30}" + " " * (i % 4) for i in range(200)]]
    rows = {r["doc_id"]: r for r in equal_texts(docs_of(spark, texts), fingerprint_bits=bits).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(f"[{SPACE}]", "", text or ""), []).append(i)
    for bare, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            digest = hashlib.sha256(bare.encode()).hexdigest()
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, digest)
    assert equal_texts(odd_docs).count() == odd_docs.count()
    assert equal_texts(no_docs).count() == 0


def components_by_brute_force(texts, words, percent):
    sets = []
    for text in texts:
        found = [key(w) for w in re.findall(f"[^{SPACE}]+", text or "")]
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if size else set())
    names = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return sets, names


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    # Texts made up for the test: chains of small edits, so that ends of a group are no near copies of each other.
    choose = random.Random(3)
    texts = [None, "", "  ", "two words", "Two  WORDS", "one"]
    for family in range(12):
        text = [f"w{choose.randrange(4000)}" for _ in range(120)]
        for _ in range(14):
            texts.append(" ".join(text))
            text[choose.randrange(120)] = f"new{choose.randrange(10**9)}"
    # Short texts that share most shingles, some just enough of them to be linked.
    texts += [" ".join([*(f"same{w}" for w in range(20)), *(f"own{i}-{w}" for w in range(1 + i % 4))]) for i in range(80)]
    sets, names = components_by_brute_force(texts, 3, 85)
    for block in (2_000_000, 400):  # the smaller one cuts every group into blocks
        monkeypatch.setattr("tabreg.llm.near_dedup.BLOCK_SHINGLES", block)
        rows = {r["doc_id"]: r for r in near_duplicates(docs_of(spark, texts), words=3, percent=85).collect()}
        assert {i: tuple(r)[1:] for i, r in rows.items()} == {i: (len(sets[i]), names[i], names[i] == i) for i in range(len(texts))}
    assert near_duplicates(odd_docs).where(F.col("component_id").isNull()).count() == 0
    assert near_duplicates(no_docs).count() == 0
