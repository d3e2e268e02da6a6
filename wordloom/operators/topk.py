"""Most-frequent reports: a global top k and a top k within each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, k: int = 100, key: str = "phrase", count: str = "count") -> DataFrame:
    """``rank, key, count`` of the k highest counts, ties by key ascending.

    Planned as a take-ordered: each partition keeps its own k best rows and
    only those reach the final merge, so nothing is fully sorted.
    """
    best = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    # At most k rows remain, so numbering them in one task is cheap.
    return best.select(F.row_number().over(order).cast("bigint").alias("rank"), key, count)


def top_phrases(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, phrase, count``: the k most frequent phrases of any length."""
    return top_k(counts, k, "phrase", "count")


def top_k_per_group(counts: DataFrame, group: list[str], k: int = 10, key: str = "phrase",
                    count: str = "count") -> DataFrame:
    """``*group, rank, key, count``: the k highest counts within each group.

    The rank filter lets Spark insert a per-partition group limit before the
    exchange, so a group holding a third of all rows ships only k rows per
    partition.
    """
    order = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", key, count)
