"""Inputs at the edges of what the operators must take: long phrases, many patterns, late lines."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.functions.records import is_valid_record, rejection_reason
from wordloom.operators import ngrams
from wordloom.operators.sketches import frequent_phrases
from wordloom.operators.words import remove_patterns
from wordloom.plans.corpus_jobs import total_lines_job
from wordloom.sources.corpus import physical_lines
from wordloom.sources.patterns import InvalidPatternSet, load_pattern_set


@pytest.mark.parametrize("words", [5_000, 100_000])
def test_long_phrases_are_valid_records(spark, words):
    phrase = " ".join(["word"] * words)
    rows = spark.createDataFrame([(f"{phrase}\t3",), (f"{phrase}  x\t3",)], "record string").coalesce(1)
    got = [tuple(row) for row in rows.select(is_valid_record("record"), rejection_reason("record")).collect()]
    assert got == [(True, None), (False, "double space in phrase")]


def test_two_thousand_patterns_are_removed_in_order(spark):
    lines = spark.createDataFrame([("a17b18c",), (None,)], "line string")
    patterns = [f"x{i}" for i in range(2_000)] + ["17", "b1", "", "8"]
    assert [row.line for row in remove_patterns(lines, patterns).collect()] == ["ac", None]


def test_unknown_pattern_set_is_an_error(spark):
    sets = spark.createDataFrame([(1, "known", "a")], "pattern_id bigint, set_name string, pattern string")
    with pytest.raises(InvalidPatternSet):
        load_pattern_set(spark, sets, "knwon")


def test_unique_phrases_still_fill_the_report(spark):
    phrases = spark.range(300_000).select(F.concat(F.lit("p"), "id").alias("phrase"))
    got = frequent_phrases(phrases, 100).collect()
    assert len({row.phrase for row in got}) == 100
    assert all(abs(row.est_count - 1) <= 300_000 * 1e-4 for row in got)


def test_cutting_lines_keeps_the_scan_partitions(spark, tmp_path):
    spark.range(1_000).select(F.repeat(F.concat("id", F.lit(" words\n")), 200).alias("text")).coalesce(1).write.option(
        "parquet.block.size", 4096).option("compression", "none").parquet(str(tmp_path / "lines"))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = spark.read.parquet(str(tmp_path / "lines"))
        assert physical_lines(rows).rdd.getNumPartitions() >= rows.rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_null_text_has_no_physical_lines_without_ansi_mode(spark, tmp_path):
    spark.createDataFrame([(1, "a\nb"), (2, None)], "line_id bigint, text string").write.parquet(
        str(tmp_path / "corpus_lines.parquet"))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert tuple(total_lines_job(spark, str(tmp_path)).first()) == (2, 2)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_more_text_is_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "TASK_CHARS", 1_000)
    lines = spark.range(1_000).select(F.concat_ws(" ", F.lit("a b c"), F.translate(F.col("id").cast("string"), "0123456789", "defghijklm")).alias("line"))
    chars = sum(len(row.line) for row in lines.collect())
    counts = ngrams.ngram_counts(lines, min_n=3)
    assert counts.rdd.getNumPartitions() == -(-chars // 1_000) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert counts.where("phrase = 'a b c'").first()["count"] == 1_000
    assert counts.count() == 1 + 2 * 1_000


@pytest.mark.parametrize("lengths", [(1, 5), (1, 2), (3, 5)])
def test_counts_are_added_to_earlier_ones_without_another_shuffle(spark, lengths):
    lines = spark.createDataFrame([("a b c d",), ("a b c",), ("",)], "line string")
    earlier = {"a": 4, "a b c": -2, "A b c": 1, "x y z v w u": 7, "": 3}
    counted = spark.createDataFrame(list(earlier.items()), "phrase string, count bigint")
    expected = Counter(earlier)
    for row in ngrams.ngram_counts(lines, min_n=lengths[0], max_n=lengths[1]).collect():
        expected[row.phrase] += row["count"]
    sums = ngrams.ngram_counts(lines, min_n=lengths[0], max_n=lengths[1], counted=counted)
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 2
    assert sorted(map(tuple, sums.collect())) == sorted(expected.items())
