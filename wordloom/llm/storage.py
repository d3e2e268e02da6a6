"""Intermediate tables kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: an executor lost later costs no recomputation, and
    the planner sees the table's real size, so it broadcasts only what fits its
    own limit.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
