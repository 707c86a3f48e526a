import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabreg.llm.packing import best_fit, pack_pieces, token_pieces
from tabreg.llm.piece_codec import PieceEncoder, decode_pieces, encode_pieces
from tabreg.llm.pieces import PieceVocabulary
from tabreg.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from tabreg.llm.token_prefix import fit_to_budget, longest_prefix, prefix_token_counts
from tabreg.llm.word_ids import word_encoder
from tabreg.session import scratch_path


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def word_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_every_prefix_has_the_librarys_count(odd_docs, vocabulary, pieces):
    texts = texts_of(odd_docs)
    rows = prefix_token_counts(odd_docs, vocabulary("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(pieces.encode(text)))
        counts = np.cumsum(np.frombuffer(row["prefix_changes"], np.int8), dtype=np.int64)
        for end in range(1, min(len(text), 60) + 1):
            assert counts[end] == len(pieces.encode(text[:end])), text[:end]


def test_budget_cuts_at_the_longest_fitting_prefix(odd_docs, vocabulary, pieces):
    texts = texts_of(odd_docs)
    for row in fit_to_budget(odd_docs, vocabulary("piece_bpe_32k.model"), 7).collect():
        text = texts[row["doc_id"]][:200]
        fitting = [end for end in range(len(text) + 1) if len(pieces.encode(text[:end])) <= 7]
        assert row["text"] == texts[row["doc_id"]][: fitting[-1]]
    assert longest_prefix(b"", 5) == 0


def test_piece_ids_equal_the_librarys_and_decode(odd_docs, no_docs, vocabulary, pieces):
    texts = texts_of(odd_docs)
    encoded = encode_pieces(odd_docs, vocabulary("piece_bpe_32k.model"))
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert ids == {i: [*pieces.encode(t), pieces.eos_id()] for i, t in texts.items()}
    decoded = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, vocabulary("piece_bpe_32k.model")).collect()}
    assert decoded == {i: pieces.decode(x) for i, x in ids.items()}
    assert encode_pieces(no_docs, vocabulary("piece_bpe_32k.model")).count() == 0


def test_wrong_merges_end_the_encoding(vocabulary, monkeypatch):
    encoder = PieceEncoder(PieceVocabulary(vocabulary("piece_bpe_32k.model")))
    assert encoder.encode([b"some words"])[0].tolist() == encoder.vocabulary.library.encode("some words")
    monkeypatch.setattr(encoder.vocabulary, "merge", list)
    with pytest.raises(ValueError, match="merging gives"):
        encoder.encode([b"other texts"])


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 100_000])
def test_packed_ids_come_back(n):
    random = np.random.default_rng(n)
    for ids in (random.integers(0, 50_000, n), random.zipf(1.4, n) % 2**32, np.full(n, 2**32 - 1)):
        assert (unpack_ids(pack_ids(ids.astype("<u4"))) == ids).all()


def test_token_files_hold_all_ids_in_document_order(spark, odd_docs, no_docs, vocabulary, word_ids):
    path = scratch_path(spark, "files")
    write_token_files(odd_docs, path, vocabulary("word_bpe_49k.json"), 1)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts_of(odd_docs).items()), strict=True):
        ids = word_ids(text)
        assert (row["doc_id"], row["start"], row["ids"], row["n_tokens"]) == (doc_id, start, ids, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = scratch_path(spark, "files")
    write_token_files(no_docs, empty, vocabulary("word_bpe_49k.json"), 1)
    assert read_token_files(spark, empty).count() == 0


def test_word_ids_equal_the_librarys_on_random_texts(vocabulary, word_ids):
    # Made-up words, among them capitals whose lower case ends in a mark.
    parts = ["BİLGİ", "YENİ", "SERGİ", ".", ", ", " ", "!", "a", "ing", "É", "ΑΣ", "12", "'s", "-", "ß", "日本", "(", "I'M", "…"]
    choice = random.Random(1)
    texts = ["".join(choice.choice(parts) for _ in range(choice.randrange(8))) for _ in range(5000)]
    ids, counts = word_encoder(vocabulary("word_bpe_49k.json")).encode([t.encode() for t in texts])
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert [*own.tolist(), 1] == word_ids(text), text


def test_sequences_have_no_gaps_and_few_are_needed(spark):
    lengths = np.random.default_rng(5).exponential(25, 3000).astype(int) % 100 + 1
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "item bigint, length bigint").repartition(7)
    packed = pack_pieces(rows, 100, group_pieces=1000).toPandas()
    assert sorted(packed["item"]) == list(range(3000))
    for _, bin_rows in packed.sort_values("offset").groupby("sequence_id"):
        assert bin_rows["offset"].tolist() == (bin_rows["length"].cumsum() - bin_rows["length"]).tolist()
        assert bin_rows["length"].sum() <= 100
    assert packed["sequence_id"].nunique() <= 1.01 * lengths.sum() / 100 + 1


def test_items_that_cannot_share_a_sequence_end_the_packing(spark):
    rows = spark.range(500).selectExpr("id", "60L AS length")
    assert pack_pieces(rows, 100, group_pieces=50).select("sequence_id").distinct().count() == 500
    assert best_fit(np.array([60, 40, 50, 50]), 100)[0].max() == 1


def test_pieces_of_long_texts(odd_docs, no_docs, vocabulary, word_ids):
    found = {}
    for row in token_pieces(odd_docs, vocabulary("word_bpe_49k.json"), 1, 4096).collect():
        found.setdefault(row["doc_id"], {})[row["piece"]] = row
    for doc_id, text in texts_of(odd_docs).items():
        ids = word_ids(text)
        parts = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        assert len(parts) == len(found[doc_id])
        for i, part in enumerate(parts):
            row = found[doc_id][i]
            assert (row["start"], row["length"], row["ids_crc32"]) == (4096 * i, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert pack_pieces(token_pieces(no_docs, vocabulary("word_bpe_49k.json"), 1, 4096), 4096).count() == 0
