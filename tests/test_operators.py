"""Hand fixtures for the operators: phrases, the model, word counts, lookups, merges, count files."""

import json

import pytest
from pyspark.sql import functions as F

from wordloom.operators import model as lm
from wordloom.operators.ngrams import ngram_counts, normalize_lines, positioned_phrases
from wordloom.operators.topk import top_k
from wordloom.operators.words import input_words, remove_patterns, word_count, word_count_filtered
from wordloom.session import new_run_dir
from wordloom.sources.corpus import distinct_by_key, physical_lines

F1_LINES = ["The cat sat on the mat.", "the cat sat; THE cat ran!", "", "42 -- 7", "It's café-time"]
KELVIN_LINE = "Kelvin İstanbul"


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_ngram_counts_of_f1(spark):
    counts = as_dict(ngram_counts(lines_df(spark, F1_LINES)), "phrase")
    assert len(counts) == 40 and sum(counts.values()) == 50
    for phrase, n in [("the", 4), ("cat", 3), ("the cat", 3), ("cat sat", 2), ("sat", 2), ("the cat sat", 2)]:
        assert counts[phrase] == n
    assert "mat the" not in counts and "" not in counts
    assert {"it s caf time", "it", "caf"} <= set(counts)


def test_keep_empty_adds_one_empty_phrase_per_letterless_line(spark):
    counts = as_dict(ngram_counts(lines_df(spark, F1_LINES), keep_empty=True), "phrase")
    assert counts[""] == 2 and sum(counts.values()) == 52


def test_cleaning_variants_differ_on_letters_that_lower_to_ascii(spark):
    df = lines_df(spark, [KELVIN_LINE])
    assert normalize_lines(df).first()["line"] == "elvin stanbul"
    assert normalize_lines(df, lower_first=True).first()["line"] == "kelvin i stanbul"


def test_a_line_of_l_words_gives_5l_minus_10_phrases(spark):
    for length in (4, 5, 9):
        df = lines_df(spark, [" ".join(chr(97 + i) * 2 for i in range(length))])
        occ = positioned_phrases(df)
        assert occ.count() == 5 * length - 10
        assert occ.agg(F.max(F.col("pos") + F.col("n"))).first()[0] <= length


def test_phrases_never_span_lines(spark):
    rows = spark.createDataFrame([("one two\r\nthree\rfour\nfive",)], "text string")
    lines = physical_lines(rows, "text")
    assert [r["line"] for r in lines.orderBy("piece").collect()] == ["one two", "three", "four", "five"]
    counts = as_dict(ngram_counts(lines), "phrase")
    assert "two three" not in counts and counts["one two"] == 1


def f2_counts(spark):
    return spark.createDataFrame(
        [("this", 1000), ("this is", 500), ("this was", 125), ("this day", 125), ("this thing", 50),
         ("this one", 2), ("this is a", 3), ("", 7)], "phrase string, count bigint")


def test_model_of_f2(spark):
    rows = {(r["prefix"], r["word"]): (r["count"], r["probability"], r["rank"])
            for r in lm.language_model(f2_counts(spark), threshold=2, n=2).collect()}
    assert rows == {("this", "is"): (500, 0.625, 1), ("this", "day"): (125, 0.15625, 2),
                    ("this is", "a"): (3, 1.0, 1)}


def test_model_denominator_counts_every_survivor(spark):
    rows = lm.language_model(f2_counts(spark), threshold=1, n=5).where("prefix = 'this'").collect()
    assert {r["word"]: r["rank"] for r in rows}["one"] == 5
    assert all(abs(r["probability"] - r["count"] / 802) < 1e-12 for r in rows)


def test_model_rejects_non_positive_n(spark):
    with pytest.raises(ValueError):
        lm.language_model(f2_counts(spark), n=0)


def test_uncut_probabilities_sum_to_one(spark):
    probs = lm.next_word_probabilities(lm.continuations(lm.prune_counts(f2_counts(spark), 1)))
    sums = probs.groupBy("prefix").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


def test_model_rows_pack_words(spark):
    packed = lm.model_rows(lm.language_model(f2_counts(spark), 2, 2)).collect()
    assert {r["prefix"]: dict(r["prob"]) for r in packed} == {
        "this": {"is": 0.625, "day": 0.15625}, "this is": {"a": 1.0}}


F3_LINES = ["Hello World, Bye World!", "Hello Hadoop, Goodbye to hadoop.", "tomato"]
F3_PATTERNS = [r"\.", r"\,", r"\!", "to"]


def test_word_counts_of_f3(spark):
    df = lines_df(spark, F3_LINES)
    sensitive = as_dict(word_count_filtered(df, F3_PATTERNS), "word")
    assert sensitive == {"Hello": 2, "World": 2, "Bye": 1, "Goodbye": 1, "Hadoop": 1, "hadoop": 1, "ma": 1}
    folded = as_dict(word_count_filtered(df, F3_PATTERNS, case_sensitive=False), "word")
    assert folded == {"hello": 2, "world": 2, "hadoop": 2, "bye": 1, "goodbye": 1, "ma": 1}
    assert input_words(df, F3_PATTERNS).first()["input_words"] == 9


def test_pattern_order_matters(spark):
    df = lines_df(spark, ["tomato"])
    assert remove_patterns(df, ["to", "o"]).first()["line"] == "ma"
    assert remove_patterns(df, ["o", "to"]).first()["line"] == "tmat"


def test_vertical_tab_and_no_break_space_stay_in_tokens(spark):
    assert as_dict(word_count(lines_df(spark, ["a\x0bb c\xa0d"])), "word") == {"a\x0bb": 1, "c\xa0d": 1}


def test_upsert_of_f5(spark):
    old = spark.createDataFrame([("this", "is", 0.625), ("this", "day", 0.15625)],
                                "prefix string, word string, probability double")
    new = spark.createDataFrame([("this", "is", 1.0)], "prefix string, word string, probability double")
    assert sorted(map(tuple, lm.upsert_model(old, new).collect())) == [
        ("this", "day", 0.15625), ("this", "is", 1.0)]


def test_top_k_breaks_ties_by_phrase(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "phrase string, count bigint")
    assert [tuple(r) for r in top_k(counts, 3).collect()] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_distinct_by_key_keeps_one_copy(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "line_id bigint, text string")
    assert sorted(map(tuple, distinct_by_key(rows, "line_id").collect())) == [(1, "x"), (2, "y")]


def test_long_phrases_are_expanded_after_their_shuffle(spark, capsys):
    counts = ngram_counts(lines_df(spark, ["a b c d e f", "a b c", "a b"]), min_n=3)
    counts.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert {r["phrase"]: r["count"] for r in counts.collect()} == {
        "a b c": 2, "b c d": 1, "c d e": 1, "d e f": 1, "a b c d": 1, "b c d e": 1, "c d e f": 1, "a b c d e": 1, "b c d e f": 1}


def test_counts_do_not_depend_on_partitioning(spark):
    df = lines_df(spark, F1_LINES * 7)
    one = sorted(map(tuple, ngram_counts(df.coalesce(1)).collect()))
    many = sorted(map(tuple, ngram_counts(df.repartition(7)).collect()))
    assert one == many


def test_model_plan_stays_in_the_jvm_and_slices_prefixes_first(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = lm.language_model(f2_counts(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the best words of each slice are gathered by prefix.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and "_slice" not in exchanges[0] and "_slice" in exchanges[1]


def test_total_lines_counts_rows(spark):
    from wordloom.operators.words import total_lines

    assert total_lines(lines_df(spark, F1_LINES)).first()["total_lines"] == 5


def test_next_row_matches_a_window_even_for_one_huge_group(spark):
    from pyspark.sql import Window

    from wordloom.operators.sequence import with_next_row

    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
        ((F.col("id") * 7919) % 3001).alias("t"), F.col("id").alias("v"))
    got = sorted(map(tuple, with_next_row(rows, "g", ["t", "v"], ["v"], F.floor(F.col("t") / 97)).collect()))
    lead = F.lead("v").over(Window.partitionBy("g").orderBy("t", "v"))
    want = sorted(map(tuple, rows.select("*", lead.alias("next_v")).collect()))
    assert got == want


def test_continuation_counts_skip_single_words_only(spark):
    df = lines_df(spark, F1_LINES)
    full = {p: c for p, c in as_dict(ngram_counts(df), "phrase").items() if " " in p}
    assert as_dict(ngram_counts(df, min_n=2), "phrase") == full
    with pytest.raises(ValueError):
        ngram_counts(df, min_n=6)


def _repeated_rows(spark):
    out = new_run_dir(spark, "test_repeats")
    rows = [(i % 40, f"text {i % 40}") for i in range(100)]
    spark.createDataFrame(rows, "line_id bigint, text string").repartition(3).write.parquet(out)
    return spark.read.parquet(out)


@pytest.fixture(params=["10m", "-1"])
def broadcast_limit(spark, request):
    """Small tables are sent to every task, or (-1) never are, so that joins shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_by_key_with_and_without_broadcast(spark, broadcast_limit):
    kept = distinct_by_key(_repeated_rows(spark), "line_id")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (broadcast_limit != "-1")
    assert sorted(map(tuple, kept.collect())) == sorted({(i, f"text {i}") for i in range(40)})


def test_phrases_counted_by_group_are_summarised_without_another_shuffle(spark):
    lines = spark.createDataFrame([(1, "a b c d"), (1, "a b c"), (2, "x a b c"), (2, "a b")], "file int, line string")
    counts = ngram_counts(lines, by=("file",), min_n=2)
    assert {(r["file"], r["phrase"]): r["count"] for r in counts.collect()} == {
        (1, "a b"): 2, (1, "b c"): 2, (1, "c d"): 1, (1, "a b c"): 2, (1, "b c d"): 1, (1, "a b c d"): 1,
        (2, "x a"): 1, (2, "a b"): 2, (2, "b c"): 1, (2, "x a b"): 1, (2, "a b c"): 1, (2, "x a b c"): 1}
    files = ngram_counts(lines, by=("file",), min_n=3, summary=(F.count(F.lit(1)).alias("files"),))
    assert files._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["phrase"]: r["files"] for r in files.collect()} == {
        "a b c": 2, "b c d": 1, "a b c d": 1, "x a b": 1, "x a b c": 1}
