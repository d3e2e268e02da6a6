"""Skip-pattern sets: ordered, de-duplicated Java regular expressions per set."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class InvalidPatternSet(ValueError):
    """Raised when a job is given a skip-pattern set that is missing or has a pattern that does not compile."""


def pattern_sets(skip_patterns: DataFrame) -> DataFrame:
    """One row per set: ``set_name, patterns`` in file order, each pattern once.

    A pattern repeated within a set keeps its first (smallest ``pattern_id``)
    position; the empty pattern is kept.
    """
    firsts = (skip_patterns.groupBy("set_name", "pattern")
              .agg(F.min("pattern_id").alias("pattern_id")))
    ordered = F.array_sort(F.collect_list(F.struct("pattern_id", "pattern")))
    return (firsts.groupBy("set_name")
            .agg(F.transform(ordered, lambda x: x["pattern"]).alias("patterns")))


def java_pattern_compiles(spark: SparkSession, pattern: str) -> bool:
    """True when ``pattern`` compiles as a Java regular expression (the dialect Spark uses)."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def load_pattern_sets(spark: SparkSession, skip_patterns: DataFrame) -> DataFrame:
    """``set_name, patterns, valid``: each set and whether every pattern compiles."""
    rows = pattern_sets(skip_patterns).collect()
    checked = [(r["set_name"], list(r["patterns"]),
                all(java_pattern_compiles(spark, p) for p in r["patterns"])) for r in rows]
    return spark.createDataFrame(
        checked, "set_name string, patterns array<string>, valid boolean")


def _checked(spark: SparkSession, patterns: list[str], name: str) -> list[str]:
    """``patterns`` without repeats; raises if one does not compile."""
    bad = [p for p in patterns if not java_pattern_compiles(spark, p)]
    if bad:
        raise InvalidPatternSet(f"{name} has patterns that do not compile: {bad}")
    return list(dict.fromkeys(patterns))


def read_pattern_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The patterns of several files, one on each line, in order; repeats keep their first place.

    Pattern files are small and go into the plan, so they are read whole.  A
    missing file or a pattern that does not compile raises.
    """
    patterns = []
    for path in paths:
        for row in spark.read.text(path, wholetext=True).collect():
            lines = re.split(r"\r\n|\r|\n", row["value"])
            patterns += _checked(spark, lines if lines[-1] else lines[:-1], path)
    return list(dict.fromkeys(patterns))


def load_pattern_set(spark: SparkSession, skip_patterns: DataFrame, set_name: str) -> list[str]:
    """The patterns of one set in order, de-duplicated; raises if one does not compile.

    The set is loaded once, checked on the driver and applied as a plan literal,
    so no task reads the pattern table.
    """
    chosen = pattern_sets(skip_patterns.where(F.col("set_name") == set_name)).limit(2).collect()
    if not chosen:
        raise InvalidPatternSet(f"there is no set {set_name!r}")
    return _checked(spark, list(chosen[0]["patterns"]), f"set {set_name!r}")
