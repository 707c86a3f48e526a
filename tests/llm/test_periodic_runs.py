import hashlib
import random

from tabreg.llm.periodic_runs import collapse, find_runs, run_report, text_runs


def runs_by_trying_all_periods(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = any(s <= start and s + n >= start + length and period % p == 0 for s, n, p in found)
            if length >= max(6, 4 * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    choice = random.Random(1)
    for _ in range(1500):
        texts = []
        for _ in range(choice.randrange(1, 4)):
            words = []
            for _ in range(choice.randrange(6)):
                words += [choice.choice("abc") for _ in range(choice.randrange(1, 6))] * choice.randrange(1, 8)
                words = words[: len(words) - choice.randrange(3)]
            texts.append(" ".join(words).encode())
        assert text_runs(texts) == [runs_by_trying_all_periods(t.split()) for t in texts], texts


def test_repeated_words_are_dropped_after_the_first_period():
    text = b"x a b a b\na b  a b a y y y y y y"
    runs = text_runs([text])[0]
    assert runs == [(1, 9, 2), (10, 6, 1)]
    assert collapse(text, runs) == b"x a b y"


def test_odd_texts(odd_docs, no_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    rows = {r["doc_id"]: r for r in find_runs(odd_docs).collect()}
    for i, text in texts.items():
        long = text.startswith("word word")
        assert [tuple(run) for run in rows[i]["runs"]] == ([(0, 9000, 1)] if long else [])
        assert rows[i]["collapsed"].encode() == (b"word" if long else b" ".join(text.encode().split()))
    assert run_report(no_docs).count() == 0


def test_report_names_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c d d d d d d"), (2, None)], "doc_id bigint, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (3, 8, 6, 1, 6000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,8,2\n8,6,1\n14,6,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, nothing, nothing)
