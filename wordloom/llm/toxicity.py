"""Toxicity scores from two class-conditional Kneser-Ney models.

One word model is built from toxic texts and one from as many ordinary ones.  As
Kneser-Ney smoothing has it, a word counts by the number of contexts it stands in
(here: documents), each count is discounted, and what the discounts free is shared
out by a common distribution: the word's contexts in the whole corpus.  Expressions
too rare to tell are left to that shared part, so they count for neither side.

A text's score compares its log-likelihood per word under the two models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.shingles import flat_lists
from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

#: Labelled texts, at most, that each class model is built from, and that the threshold is fitted on.
CLASS_TEXTS, THRESHOLD_TEXTS = 10_000, 6_000

#: A count c is discounted by this many times its own chance variation, the square root of c.
DISCOUNT = 3.0

# Keeps the threshold finite where the classes part cleanly; the ratios per word are small numbers.
RIDGE = 1e-4


def text_words(text: str = "text") -> Column:
    """64-bit hashes of the runs of letters and digits, A-Z in lower case; null text has one empty word."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(words, lambda w: F.xxhash64(w))


@dataclass
class ToxicityModel:
    """Log-likelihood ratio (toxic over ordinary) of the telling words, and the score's weights."""

    words: np.ndarray
    ratio: np.ndarray
    weights: np.ndarray

    def features(self, words: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Per text: 1, the log-likelihood ratio per word, and that in units of its chance variation."""
        ratio = np.zeros(len(words))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            ratio = np.where(self.words[at] == words, self.ratio[at], 0.0)
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        sizes = np.maximum(np.diff(borders), 1)
        mean = (sums[borders[1:]] - sums[borders[:-1]]) / sizes
        return np.stack([np.ones(len(sizes)), mean, mean * np.sqrt(sizes)], axis=1)

    def score(self, words: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return _probability(self.features(words, borders), self.weights)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = _probability(features, weights)
        slope = features.T @ (labels - p) - RIDGE * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def word_ratios(counts: DataFrame, corpus: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words whose counts differ between the classes beyond chance, sorted, with their log-likelihood ratio.

    ``counts`` has word, toxic and ordinary (documents of each class), ``corpus``
    has word and documents.
    """
    kept = {c: F.greatest(F.col(c) - DISCOUNT * F.sqrt(c), F.lit(0.0)) for c in ("toxic", "ordinary")}
    sums = counts.agg(*(F.sum(c).alias(c) for c in kept), *(F.sum(kept[c]).alias(f"kept_{c}") for c in kept)).first()
    if not sums["toxic"] or not sums["ordinary"]:
        return np.empty(0, np.uint64), np.empty(0)
    # One common weight for the shared part: a word left to it has the same chance in both classes.
    freed = 1 - (sums["kept_toxic"] / sums["toxic"] + sums["kept_ordinary"] / sums["ordinary"]) / 2
    total = corpus.agg(F.sum("documents")).first()[0]
    shared = freed * F.col("documents") / total
    # Common words differ a little between any two samples; over a whole text that would add up.
    telling = F.abs(F.col("toxic") - F.col("ordinary")) > DISCOUNT * F.sqrt(F.col("toxic") + F.col("ordinary"))
    table = counts.where(telling).join(corpus, "word").select("word", (
        F.log(kept["toxic"] / sums["toxic"] + shared) - F.log(kept["ordinary"] / sums["ordinary"] + shared)
    ).alias("ratio")).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["ratio"].to_numpy()[order]


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> ToxicityModel:
    """Fit the models on labelled texts, and count the words' documents over all ``documents``.

    Labels other than 0 and 1 are ignored.  A third of the labelled texts, by a hash
    of the key, is kept for the threshold.  Both parts are samples of bounded size;
    the corpus counts cover every document.  Without texts of both classes no word
    tells them apart, and every text gets the same score.
    """
    by_key = F.xxhash64(key, F.lit("label"))
    known = stored(labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        key, F.col(label).alias("_toxic"), (F.pmod(by_key, F.lit(3)) == 0).alias("_threshold")).distinct(), "labels")
    sizes = {row["_toxic"]: row["count"] for row in known.where(~F.col("_threshold")).groupBy("_toxic").count().collect()}
    each = min(CLASS_TEXTS, sizes.get(0, 0), sizes.get(1, 0))
    chosen = known.where("_threshold").orderBy(by_key).limit(THRESHOLD_TEXTS)
    for value in (0, 1):
        chosen = chosen.union(known.where(~F.col("_threshold") & (F.col("_toxic") == value)).orderBy(by_key).limit(each))
    # The sample's size is bounded, so its keys are sent to the documents.
    texts = stored(documents.join(F.broadcast(chosen), key).select(
        "_toxic", "_threshold", text_words(text).alias("words")), "labelled_texts")

    counts = stored(texts.where(~F.col("_threshold")).select("_toxic", F.explode(F.array_distinct("words")).alias("word"))
                    .groupBy("word").agg(F.sum("_toxic").cast("double").alias("toxic"),
                                         F.sum(1 - F.col("_toxic")).cast("double").alias("ordinary")), "class_words")
    corpus = stored(documents.select(F.array_distinct(text_words(text)).alias("words")).select(
        F.explode_outer("words").alias("word")).groupBy("word").agg(F.count("*").alias("documents")), "corpus_words")
    model = ToxicityModel(*word_ratios(counts, corpus), np.zeros(3))

    held = texts.where("_threshold").select("_toxic", "words").toArrow().combine_chunks()
    if held.num_rows:
        words = pa.concat_arrays(held["words"].chunks)
        model.weights = _logistic(model.features(*flat_lists(words)), held["_toxic"].to_numpy().astype(float))
    return model


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``: 0 to 1, higher for texts more like the toxic ones.

    Null and empty texts are scored like any other, as one empty word.  An existing
    column named ``score`` is replaced.
    """
    # Bounded by the sample that the model was fitted on.
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(words: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(*flat_lists(words)))

    return df.withColumn("score", scored.asNondeterministic()(text_words(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the keys is held out from fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
