"""Exported count records: validation, quarantine and typed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.records import (
    is_valid_record, lenient_count, record_count_field, record_phrase, rejection_reason,
)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the model build rejects: ``record_id, record, reason``."""
    reason = rejection_reason("record")
    return (records.select("record_id", "record", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records as typed rows: ``record_id, shard, phrase, count``."""
    cols = [c for c in ("record_id", "shard") if c in records.columns]
    return (records.where(is_valid_record("record"))
            .select(*cols, record_phrase("record").alias("phrase"),
                    record_count_field("record").try_cast("bigint").alias("count")))


def record_counts(records: DataFrame) -> DataFrame:
    """Phrase counts of the valid records; equal phrases (case-sensitive) add up."""
    return (valid_records(records).groupBy("phrase")
            .agg(F.sum("count").cast("bigint").alias("count")))


def strict_typed_records(records: DataFrame) -> DataFrame:
    """Every record as ``phrase, count``; the job fails at the first malformed record.

    Well-formed means an in-range integer, with or without a sign, between the first TAB
    and the next one or the end; what follows a second TAB is ignored.  The error
    names the offending record.
    """
    count = F.coalesce(lenient_count("record"), F.raise_error(F.concat(
        F.lit("malformed count record "), F.col("record_id").cast("string"),
        F.lit(": "), F.col("record"))))
    return records.select(record_phrase("record").alias("phrase"), count.alias("count"))


def lenient_typed_records(records: DataFrame) -> DataFrame:
    """Every record as ``record_id, phrase, count`` with a NULL count where it is not an integer."""
    return records.select("record_id", record_phrase("record").alias("phrase"),
                          lenient_count("record").alias("count"))


def register_record_counts(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a record table at ``path`` to SQL as a ``record_id, phrase, count`` view.

    The view is defined over the stored files and parses on read; nothing is copied.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}__records` USING parquet "
              f"OPTIONS (path '{path}')")
    lenient_typed_records(spark.table(f"`{name}__records`")).createOrReplaceTempView(name)
    return spark.table(name)
