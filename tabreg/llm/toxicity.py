"""Toxicity of texts: boosted trees over dense features, with isotonic calibration.

Which words insult is learned from labelled texts: beginnings of words, whole
words among them, that stand in many more toxic texts than others.  Beginnings
catch inflected and compounded forms in any language.  The trees then see how
dense such words are, how near they stand to words like "you", and how common
capitals, loud punctuation and symbols inside words are.

The word list comes from one part of the training rows and the trees from the
other, so that the trees see words as they will meet them in new texts.  Null
texts count as empty.  Rows whose label is null are not used, and without
labels of both kinds every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import ByteHasher, map_texts, sums_by_row, text_blocks
from tabreg.session import stored

#: Most labelled texts that the word list, and the trees, are fitted on.
LEXICON_ROWS = 20_000
TRAINING_ROWS = 200_000
#: Longest word list.
LEXICON_SIZE = 10_000
#: Bytes in the beginnings of words that are looked at, besides whole words.
STEMS = range(4, 12)
#: Score from which a text counts as toxic.
TOXIC = 0.7
#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu te toi vous votre vos ton ta tes du dich dir dein deine ihr euch euer usted ustedes tú ti tus vosotros"
#: English insults, known without labels.
INSULTS = "idiot idiots moron morons loser losers scum trash garbage clown clowns stupid pathetic worthless disgusting dumb dumbass jerk jerks bastard bastards bitch asshole imbecile retard freak creep pig filth vermin coward fool fools"

_NEAR = 5
_WORD, _CAPITAL, _LOUD, _SYMBOL = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[128:] = _WORD
_KIND[[b for b in range(128) if chr(b).isalpha()]] = _WORD
_KIND[[b for b in range(128) if chr(b).isupper()]] |= _CAPITAL
_KIND[list(b"!?")] = _LOUD
_KIND[list(b"0123456789@$*#%+")] |= _SYMBOL
_HASHER = ByteHasher(fold_case=True)

FEATURES = ["listed", "listed_share", "strongest", "insult_share", "near_you", "capitals", "loud", "disguised", "length"]


@dataclass
class Words:
    """The words of a block of texts: where they are, and the text of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the words that long or longer and the hashes of their beginnings; last, whole words."""
        for size in STEMS:
            rows = np.flatnonzero(self.ends - self.starts > size)
            yield rows, _HASHER.hashes(self.data, self.starts[rows], self.starts[rows] + size)
        yield np.arange(len(self.starts)), _HASHER.hashes(self.data, self.starts, self.ends)


def _words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff((_KIND[data] & _WORD).view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, bounds)), bounds)


def _hash_words(words: str) -> np.ndarray:
    return np.sort([*_words([words.encode()]).stems()][-1][1])


def text_features(texts: list[bytes], stems: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The dense features of each text, given hashes of word beginnings in order and how toxic each is."""
    words = _words(texts)
    strength = np.zeros(len(words.starts))
    hashes = np.zeros(0, np.uint64)
    for rows, hashes in words.stems():
        if len(stems):
            place = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
            strength[rows] = np.maximum(strength[rows], np.where(stems[place] == hashes, scores[place], 0))
    insult = np.isin(hashes, _hash_words(INSULTS))
    listed = (strength > 0) | insult
    you = np.isin(hashes, _hash_words(SECOND_PERSON))
    seen = np.concatenate([[0], np.cumsum(you)])
    place = np.arange(len(you))
    near = seen[np.minimum(place + _NEAR + 1, len(you))] - seen[np.maximum(place - _NEAR, 0)] > 0
    counts = np.maximum(words.counts, 1)
    kind = _KIND[words.data]
    inside = np.zeros(len(kind), bool)
    inside[1:-1] = (kind[1:-1] & _SYMBOL > 0) & (kind[:-2] & _WORD > 0) & (kind[2:] & _WORD > 0)
    sizes = np.diff(words.bounds)
    flags = [kind & _CAPITAL > 0, kind & _LOUD > 0, inside]
    capitals, loud, disguised = (sums_by_row(f[1:], sizes) for f in flags)
    strongest = np.zeros(len(texts))
    full = words.counts > 0
    if len(strength):
        strongest[full] = np.maximum.reduceat(strength, (np.cumsum(words.counts) - words.counts)[full])
    hits = sums_by_row(listed, words.counts)
    return np.stack(
        [
            np.log1p(hits),
            hits / counts,
            strongest,
            sums_by_row(insult, words.counts) / counts,
            sums_by_row(listed & near, words.counts) / np.maximum(hits, 1),
            capitals / sizes,
            loud / sizes,
            disguised / counts,
            np.log1p(words.counts),
        ],
        axis=1,
    )


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows at most, chosen by a hash of the document id."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / n))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of toxic word beginnings in order, and how much likelier toxic texts have each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for first, texts in text_blocks(batch["text"]):
                words = _words(texts)
                text_of = np.repeat(np.arange(len(texts)), words.counts)
                stems = [(text_of[rows], hashes) for rows, hashes in words.stems()]
                of, hashes = (np.concatenate(c) for c in zip(*stems, strict=True))
                order = np.lexsort((of, hashes))
                of, hashes = of[order], hashes[order]
                new = np.ones(len(of), bool)
                new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
                kept, back = np.unique(hashes[new], return_inverse=True)
                marks = toxic[first : first + len(texts)][of[new]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "stem": pa.array(kept.view(np.int64)),
                        "toxic": pa.array(np.bincount(back, marks, len(kept)).astype(np.int64)),
                        "clean": pa.array(np.bincount(back, 1 - marks, len(kept)).astype(np.int64)),
                    }
                )

    chosen = stored(_sample(labels, LEXICON_ROWS), "lexicon-labels")
    totals = chosen.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (int(t or 0) for t in totals)
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = map_texts(labelled, count, "stem bigint, toxic bigint, clean bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    often = counts.where(F.col("toxic") >= max(3, 0.02 * toxic)).withColumn("score", ratio).where("score > 2.3")
    rows = often.orderBy(F.desc("toxic"), "stem").limit(LEXICON_SIZE).select("stem", "score").collect()
    stems = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(stems)
    return stems[order], np.array([r[1] for r in rows])[order]


@dataclass
class ToxicityModel:
    """A word list, trees and a calibration curve; without trees, every score is 0."""

    stems: np.ndarray
    scores: np.ndarray
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None

    def features(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The features of every text in an array column ``features`` instead of the text."""
        stems, scores = self.stems, self.scores
        rows = docs.select("doc_id", F.col(text_col).alias("text"))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, texts in text_blocks(batch["text"]):
                    found = list(text_features(texts, stems, scores))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

        return map_texts(rows, read, f"doc_id {dict(rows.dtypes)['doc_id']}, features array<double>")

    def score(self, features: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, 0 to 1, from the features."""
        if self.trees is None or self.curve is None:
            return features.select("doc_id", F.lit(0.0).alias("score"))
        scored = self.curve.transform(_with_chance(self.trees, features))
        # The curve has flat steps; the trees' own order decides within them.
        return scored.select("doc_id", (0.999 * F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) + 0.001 * F.col("chance")).alias("score"))


def _with_chance(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    scored = trees.transform(features.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("chance", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, for_words: Column) -> tuple[ToxicityModel, DataFrame]:
    """The fitted model, and the features of all ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the rows to learn from;
    where ``for_words`` holds they give the word list and the calibration,
    elsewhere the trees.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("bigint").alias("toxic"), for_words.alias("for_words"))
    model = ToxicityModel(*learn_lexicon(docs, labels.where("for_words").select("doc_id", "toxic")))
    features = stored(model.features(docs), "toxicity-features")
    known = stored(features.join(_sample(labels, TRAINING_ROWS), "doc_id").withColumn("toxic", F.col("toxic").cast("double")), "toxicity-training")
    kinds = {(r["for_words"], r["toxic"]) for r in known.select("for_words", "toxic").distinct().collect()}
    if len(kinds) == 4:
        rows = known.where("not for_words").withColumn("vector", array_to_vector("features"))
        trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
        model.trees = trees.fit(rows)
        curve = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score")
        model.curve = curve.fit(_with_chance(model.trees, known.where("for_words")))
    return model, features


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold, 0 to 2, from the CRC-32 of its id as text."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``held_out``, ``score`` and ``predicted`` for every ``doc_id``; labels of fold 1 are never learned from."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model, features = fit_toxicity(rows, labels.where(fold() != 1), for_words=fold() == 0)
    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    return model.score(features).select("doc_id", held_out, "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
