"""From raw documents to packed training sequences.

Four stages, each written as a Parquet table that the next one reads: toxic
documents go, then lines that many documents share, then all but one of each
group of near duplicates; what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import line_dedup, near_dedup, packing, toxicity
from tabreg.llm.joins import sent_if_small
from tabreg.llm.queries import END_ID, SEQUENCE_TOKENS, tokenizer_path
from tabreg.session import stored
from tabreg.sources.tables import read_table


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``gone``."""
    ids = sent_if_small(stored(gone.select("doc_id").distinct(), "dropped-ids"), row_bytes=16)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't count as toxic; the classifier learns from the folder's labels."""
    scores = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scores.where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share; ``n_chars`` follows the text."""
    dropped = line_dedup.dropped_lines(docs)
    return line_dedup.without_lines(docs, dropped).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
