import random
import zlib

import pytest

from tabreg.llm.toxicity import score_toxicity


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts and labels made up for the test: toxic ones hold invented insults."""
    choose = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words = [f"word{choose.randrange(300)}" for _ in range(40)]
        if i % 3 == 0:
            for place in choose.sample(range(40), 4):
                words[place] = "you " + choose.choice(["grobnik", "slurvish", "mudwit"])
        rows.append((i, " ".join(words), "mine"))
        labels.append((i, int(i % 3 == 0)))
    rows += [(900, None, "mine"), (901, "", "mine"), (901, "", "mine")]
    labels += [(902, 1), (5, None), (None, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_held_out_texts_are_told_apart(made_up):
    docs, labels = made_up
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 903
    assert all(r["held_out"] == is_held_out(r["doc_id"]) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held_out = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    right = sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held_out)
    assert right >= 0.98 * len(held_out)
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 900)


def test_without_labels_or_texts_nothing_is_toxic(made_up):
    docs, labels = made_up
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
