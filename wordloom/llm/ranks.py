"""Gapless row numbers within groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.storage import stored

#: Slices that each group is cut into.  A slice is ranked by one task, so raise this for groups
#: beyond some billions of rows.
SLICES = 1024


def with_running_total(df: DataFrame, groups: list[str], order: list[str], amount: Column,
                       total: str, slices: int = SLICES) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the earlier rows of the same group.

    Rows follow a random but fixed order, that of a hash of the ``order``
    columns.  The hash also cuts a group into slices: each is summed by itself and
    starts from the sum of the slices before it, so a group with a third of all
    rows spreads over the cluster.  Rows that are equal in ``order`` keep any order
    among themselves.
    """
    place = F.xxhash64(*order)
    # Slice numbers follow the hash order: its upper bits.
    cut = df.withColumn("_place", place).withColumn("_amount", amount.cast("bigint")).withColumn(
        "_slice", F.floor((F.col("_place") / 2.0 ** 64 + 0.5) * slices).cast("int"))
    # By slice the table has at most groups x slices rows.
    sums = cut.groupBy(*groups, "_slice").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.select(*groups, "_slice",
                                F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")),
                    "slice_starts")
    inside = Window.partitionBy(*groups, "_slice").orderBy("_place", *order).rowsBetween(
        Window.unboundedPreceding, -1)
    summed = cut.withColumn("_before", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    joined = summed.join(starts.withColumnsRenamed({name: f"_{name}_key" for name in groups}).withColumnRenamed(
        "_slice", "_slice_key"), _same_keys(groups), "left")
    return joined.select(*df.columns, (F.col("_start") + F.col("_before")).alias(total))


def _same_keys(groups: list[str]) -> Column:
    same = F.col("_slice") == F.col("_slice_key")
    for name in groups:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}_key"))
    return same
