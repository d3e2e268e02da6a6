"""Inputs shared by the jobs: distinct corpus lines, phrase counts, the record model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.model import DEFAULT_THRESHOLD, DEFAULT_TOP_N, language_model
from wordloom.operators.ngrams import in_partitions, ngram_counts
from wordloom.sources.corpus import distinct_by_key, distinct_lines, physical_lines
from wordloom.sources.count_records import record_counts
from wordloom.sources.tables import read_table


def source_name(source: str) -> Column:
    """A collection's name without outer white space, in lower case."""
    return F.lower(F.regexp_replace(source, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line_id of ``corpus_lines``, null text included."""
    return distinct_lines(read_table(spark, data_dir, "corpus_lines"))


def corpus_lines_of(rows: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Physical lines (``piece``, ``line``) of distinct corpus rows; null text gives none."""
    return physical_lines(rows.where(F.col("text").isNotNull()), "text", keep)


def corpus_lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Physical lines of the corpus, each line_id once."""
    return corpus_lines_of(corpus_rows(spark, data_dir), keep)


def corpus_counts(spark: SparkSession, data_dir: str, lower_first: bool = False,
                  keep_empty: bool = False, min_n: int = 1, partitions: int | None = None,
                  counted: DataFrame | None = None) -> DataFrame:
    """``phrase, count`` of the corpus, added to those in ``counted``; ``min_n=2`` gives the continuation counts only.

    ``partitions`` deals the lines out to that many tasks first, for a corpus of few files.
    """
    rows = in_partitions(corpus_rows(spark, data_dir).select("text"), partitions,
                         scan=read_table(spark, data_dir, "corpus_lines"))
    return ngram_counts(corpus_lines_of(rows, keep=()), "line",
                        lower_first=lower_first, keep_empty=keep_empty, min_n=min_n, counted=counted)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_records")


def record_model(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                 n: int = DEFAULT_TOP_N) -> DataFrame:
    """The next-word model of the valid count records."""
    return language_model(record_counts(records(spark, data_dir)), threshold, n)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id of ``lookup_requests`` (repeats are exact copies)."""
    return distinct_by_key(read_table(spark, data_dir, "lookup_requests"), "request_id")
