"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import alignment, byte_bpe, exact_dedup, line_dedup, near_dedup, packing, piece_codec, token_files, token_prefix, toxicity, wrappers
from tabreg.session import scratch_path
from tabreg.sources.tables import read_table

#: Longest training sequence, in tokens.
SEQUENCE_TOKENS = 4096
#: Id that ends each document in token files and packed sequences.
END_ID = 1


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def dropped_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one sequence."""
    docs = read_table(spark, folder, "documents")
    counts = token_prefix.prefix_token_counts(docs, tokenizer_path("piece_bpe_32k.model"), tables=False)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and report each document as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and place of every piece of the corpus."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_codec.piece_digests(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, and the one that stays."""
    return exact_dedup.equal_texts(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 percent of their three-word shingles, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return wrappers.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    return byte_bpe.byte_digests(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    docs = read_table(spark, folder, "documents")
    return alignment.alignment_report(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
