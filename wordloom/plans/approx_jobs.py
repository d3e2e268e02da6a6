"""Approximate corpus statistics: heavy hitters, distinct counts, term frequencies, quantiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import clean_term
from wordloom.operators.model import continuations, prefix_words, prune_counts
from wordloom.operators.ngrams import ngram_counts, phrase_length, phrase_occurrences
from wordloom.operators.sketches import (
    count_min_sketch, distinct_estimates, frequent_phrases, sketch_estimates,
)
from wordloom.plans.common import corpus_counts, corpus_lines, requests


def _occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrase_occurrences(corpus_lines(spark, data_dir, keep=()))


def approx_top_phrases(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``phrase, est_count``: the k most frequent phrases from bounded per-task summaries."""
    return frequent_phrases(_occurrences(spark, data_dir), k)


def approx_distinct_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, est_distinct``: distinct phrases per length, and ``n = 0`` for all lengths."""
    occ = _occurrences(spark, data_dir).withColumn("n", phrase_length())
    return distinct_estimates(occ, "n")


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, est_count``: each distinct cleaned request term's phrase count, never underestimated."""
    sketch = count_min_sketch(_occurrences(spark, data_dir))
    terms = requests(spark, data_dir).where(F.col("term").isNotNull()) \
        .select(clean_term("term").alias("term")).where(F.col("term") != "").distinct()
    return sketch_estimates(sketch, terms)


def approx_fanout_quantiles(spark: SparkSession, data_dir: str,
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``prefix_words, q, value``: approximate quantiles of continuations per prefix."""
    cont = continuations(prune_counts(corpus_counts(spark, data_dir, min_n=2)))
    fanout = cont.groupBy("prefix").agg(F.count(F.lit(1)).alias("f"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_len = fanout.groupBy(prefix_words().alias("prefix_words")).agg(
        F.percentile_approx("f", qs, 10_000).alias("v"))
    return per_len.select("prefix_words", F.posexplode("v").alias("i", "value")).select(
        "prefix_words", F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("value").cast("bigint"))


def sampled_phrase_counts(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """``phrase, sample_count, est_count`` from a random sample of the lines, scaled up.

    Lines are sampled whole (phrases never span lines), so a phrase's sampled
    count divided by the fraction estimates its corpus count without bias.
    """
    lines = corpus_lines(spark, data_dir, keep=()).sample(withReplacement=False,
                                                          fraction=fraction, seed=seed)
    counts = ngram_counts(lines, "line")
    return counts.select("phrase", F.col("count").alias("sample_count"),
                         F.round(F.col("count") / F.lit(fraction)).cast("bigint").alias("est_count"))
