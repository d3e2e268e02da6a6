"""The next row of each row within a group, ordered, without one task per group.

A window partitioned by the group puts a whole group in one task, so a group
holding a third of all rows is sorted by one task.  Here each group is cut
into slices by a bucket column that never decreases along the order (such as
the hour of a timestamp), so a large group spreads over as many tasks as it
has buckets.  The next row is taken within each slice, and the last row of a
slice looks up the first row of the group's next slice in a small table of
slice heads (one row per group and bucket).  The buckets are computed from
the rows themselves, so every branch of the plan cuts the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_row(rows: DataFrame, group: str, order: list[str], cols: list[str],
                  bucket: Column) -> DataFrame:
    """Adds ``next_<col>`` for each of ``cols``: the value of the next row of the group.

    Rows are ordered by ``order`` within ``group``; the last row of a group gets
    NULLs.  ``order`` must make rows of a group distinct, and ``bucket`` must not
    decrease along it.
    """
    sliced = rows.withColumn("_bucket", bucket)
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    local = sliced.select(
        "*", *[F.lead(c).over(within).alias(f"next_{c}") for c in cols],
        F.lead(F.lit(True)).over(within).isNull().alias("_last"))
    heads = sliced.groupBy(group, "_bucket").agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_head"))
    # One row per group and bucket: the buckets of a group are few.
    following = heads.select(group, "_bucket", F.lead("_head").over(
        Window.partitionBy(group).orderBy("_bucket")).alias("_next_head"))
    tails = local.where("_last").drop(*[f"next_{c}" for c in cols]) \
        .join(following, [group, "_bucket"], "left") \
        .select(*rows.columns, *[F.col(f"_next_head.{c}").alias(f"next_{c}") for c in cols])
    inner = local.where(~F.col("_last")).select(*rows.columns, *[f"next_{c}" for c in cols])
    return inner.unionByName(tails)
