"""Corpus rows: one row per line_id, and physical lines cut at line terminators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import split_lines
from wordloom.sources.tables import materialized


def distinct_by_key(rows: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep one row per ``key`` where repeated rows are exact copies.

    A plain ``dropDuplicates`` shuffles every row, text included.  When the
    rows come straight from a file scan, only the keys are shuffled instead:
    the repeated keys are found with a key-only aggregate, each keeps the copy
    with the smallest hash of (file, row index), and a join with these few keys
    drops the other copies.  They are written first, so Spark sees how many there
    are: while they are few it sends them to the scan, and the text is never shuffled.
    """
    try:
        # One 64-bit id per physical row copy, from its file and row index; a
        # single long keeps the key aggregate a hash aggregate.
        positioned = rows.withColumn("_copy", F.xxhash64(F.col("_metadata.file_path"),
                                                         F.col("_metadata.row_index")))
    except AnalysisException:
        return rows.dropDuplicates([key])
    repeats = materialized(positioned.groupBy(key)
                           .agg(F.count(F.lit(1)).alias("_copies"), F.min("_copy").alias("_keep"))
                           .where(F.col("_copies") > 1)
                           .select(F.col(key).alias("_rkey"), "_keep"), "repeated_keys")
    joined = positioned.join(repeats, positioned[key] == repeats["_rkey"], "left")
    kept = joined.where(F.col("_rkey").isNull() | (F.col("_copy") == F.col("_keep")))
    return kept.select(*rows.columns)


def distinct_lines(corpus_lines: DataFrame) -> DataFrame:
    """One corpus row per line_id (repeated deliveries are exact copies)."""
    return distinct_by_key(corpus_lines, "line_id")


def physical_lines(rows: DataFrame, text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per physical line of each text: ``keep`` columns, ``piece`` and ``line``.

    A text with k line breaks gives k + 1 lines, empty ones included; a null
    text gives none.  ``piece`` is the 0-based position within the text.
    """
    exploded = rows.select(
        *keep, F.posexplode(split_lines(text_col)).alias("piece", "line"))
    return exploded.withColumn("piece", F.col("piece").cast("bigint"))


def corpus_physical_lines(corpus_lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Physical lines of the distinct corpus rows."""
    return physical_lines(distinct_lines(corpus_lines), "text", keep)
