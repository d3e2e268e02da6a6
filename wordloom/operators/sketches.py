"""Bounded-memory summaries of phrase streams: heavy hitters, count-min, distinct counts.

These answer size and frequency questions about a corpus without the full
phrase-count shuffle: each summary has a size fixed by its error parameters,
not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_phrases(occurrences: DataFrame, k: int = 100, tracked: int = 100_000) -> DataFrame:
    """``phrase, est_count`` of the k phrases with the highest estimated counts.

    One pass keeps a summary of ``tracked`` phrases per task.  Estimates are off by
    a few parts in ``tracked`` of all occurrences.  Phrases too rare to stand out of
    that error are not reported by the summary; if fewer than k remain, any others
    fill the result, as their counts don't differ by more than the error.
    """
    top = occurrences.agg(F.expr(f"approx_top_k(phrase, {int(k)}, {int(tracked)})").alias("top")).first()["top"]
    found = [(row["item"], row["count"]) for row in top or []]
    if len(found) < k:
        known = [phrase for phrase, _ in found]
        others = occurrences.where(~F.col("phrase").isin(known)) if known else occurrences
        found += [(row["phrase"], 1) for row in others.select("phrase").distinct().limit(k - len(found)).collect()]
    return occurrences.sparkSession.createDataFrame(found, "phrase string, est_count bigint")


def count_min_sketch(occurrences: DataFrame, epsilon: float = 1e-4, delta: float = 0.01,
                     key: str = "phrase") -> DataFrame:
    """A count-min sketch of the keys: ``row, bucket, cells`` with depth x width cells.

    width = ceil(e / epsilon), depth = ceil(ln(1 / delta)); an estimate is the
    minimum of a key's cells, never below its count and at most epsilon * N above
    it with probability 1 - delta.
    """
    width, depth = math.ceil(math.e / epsilon), math.ceil(math.log(1 / delta))
    rows = F.explode(F.array(*[F.struct(
        F.lit(i).alias("row"),
        F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(width)).alias("bucket"))
        for i in range(depth)]))
    return (occurrences.select(rows.alias("h")).select("h.row", "h.bucket")
            .groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("cells"))
            .withColumn("width", F.lit(width)).withColumn("depth", F.lit(depth)))


def sketch_estimates(sketch: DataFrame, keys: DataFrame, epsilon: float = 1e-4, delta: float = 0.01,
                     key: str = "term") -> DataFrame:
    """``key, est_count`` for each key from a :func:`count_min_sketch` built with the same parameters."""
    width, depth = math.ceil(math.e / epsilon), math.ceil(math.log(1 / delta))
    probes = keys.select(key, F.explode(F.array(*[F.struct(
        F.lit(i).alias("row"),
        F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(width)).alias("bucket"))
        for i in range(depth)])).alias("h")).select(key, "h.row", "h.bucket")
    # The sketch holds at most depth * width rows whatever the data size.
    cells = F.broadcast(sketch.select("row", "bucket", "cells"))
    hit = probes.join(cells, ["row", "bucket"], "left")
    return hit.groupBy(key).agg(F.min(F.coalesce("cells", F.lit(0))).cast("bigint").alias("est_count"))


def distinct_estimates(occurrences: DataFrame, group: str = "n", lg_k: int = 16) -> DataFrame:
    """``group, est_distinct`` per group plus ``0`` for all groups together.

    One HLL sketch per group (lg_k 16 gives about 0.4% relative error); the
    total is the union of the group sketches, so the phrases are read once.
    """
    per_group = occurrences.groupBy(group).agg(F.hll_sketch_agg("phrase", lg_k).alias("s"))
    per_group = per_group.cache()
    parts = per_group.select(F.col(group).cast("bigint").alias(group),
                             F.hll_sketch_estimate("s").cast("double").alias("est_distinct"))
    whole = per_group.agg(F.hll_union_agg("s").alias("s")).select(
        F.lit(0).cast("bigint").alias(group), F.hll_sketch_estimate("s").cast("double").alias("est_distinct"))
    return parts.unionByName(whole.where(F.col("est_distinct").isNotNull()))
