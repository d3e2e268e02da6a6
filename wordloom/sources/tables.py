"""Parquet tables in a data folder, and versioned tables that replace atomically."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from wordloom.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    The planner then knows its real size, so it broadcasts the table only if it is
    small, and an executor lost later costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_version(df: DataFrame, table_dir: str, sort_by: list[str] | None = None,
                  range_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``.

    Versions are folders named by their start time.  A version becomes the
    table only when its write has committed (``_SUCCESS`` exists), so readers
    see the old version until the new one is complete, and a re-run replaces
    the table instead of appending to it.  Old versions are left in place.
    """
    version = f"{table_dir.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = df
    if range_by:
        out = out.repartitionByRange(*range_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(version)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith("v-") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a versioned table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(version)
