"""Corpus jobs: ingest, line views, phrase and word counts, reports and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import clean_line, raw_tokens, words
from wordloom.functions.time import utc_instant
from wordloom.operators.ngrams import ngram_counts, phrase_length, positioned_phrases
from wordloom.operators.topk import top_k_per_group
from wordloom.operators.words import input_words as count_input_words
from wordloom.operators.words import remove_patterns, word_count, word_count_filtered
from wordloom.plans.common import corpus_counts, corpus_lines, corpus_lines_of, corpus_rows, source_name
from wordloom.session import new_run_dir
from wordloom.sources.patterns import load_pattern_set
from wordloom.sources.tables import read_current, read_table, write_version
from wordloom.sources.text_files import read_counts, register_counts, write_counted_words, write_counts


def ingest_corpus_lines(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean line table: one row per line_id with text; null-text rows go to quarantine.

    Each run writes a new version of the table, so re-running replaces it.
    """
    table_dir = table_dir or new_run_dir(spark, "corpus_lines_clean")
    rows = corpus_rows(spark, data_dir)
    write_version(rows.where(F.col("text").isNull()), f"{table_dir}/_quarantine")
    clean = rows.where(F.col("text").isNotNull()).withColumns(
        {c: utc_instant(c) for c in ("written_at", "loaded_at")})
    write_version(clean, table_dir, range_by=["line_id"], sort_by=["line_id"])
    return read_current(spark, table_dir)


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, piece, line``: the physical lines a line-oriented reader delivers."""
    return corpus_lines(spark, data_dir)


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, piece, line`` with each line reduced to lower-case ASCII words."""
    return corpus_lines(spark, data_dir).withColumn("line", clean_line("line"))


def normalize_lines_lower_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`normalize_lines`, but lower-casing (full Unicode) before stripping."""
    return corpus_lines(spark, data_dir).withColumn("line", clean_line("line", lower_first=True))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, tokens``: whitespace tokens of each whole text, case kept."""
    rows = corpus_rows(spark, data_dir).where(F.col("text").isNotNull())
    return rows.select("line_id", raw_tokens("text").alias("tokens"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null text as ``line_id, line``."""
    return corpus_rows(spark, data_dir).where(F.col("text").isNotNull()) \
        .select("line_id", F.col("text").alias("line"))


def _patterns(spark: SparkSession, data_dir: str, set_name: str) -> list[str]:
    return load_pattern_set(spark, read_table(spark, data_dir, "skip_patterns"), set_name)


def remove_patterns_lines(spark: SparkSession, data_dir: str, set_name: str = "mixed") -> DataFrame:
    """``line_id, line``: each text case-folded with every match of a pattern set deleted."""
    return remove_patterns(_texts(spark, data_dir), _patterns(spark, data_dir, set_name),
                           "line", case_sensitive=False)


def line_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, piece, pos, n, phrase``: every phrase occurrence before counting."""
    return positioned_phrases(corpus_lines(spark, data_dir, keep=("line_id",)), "line",
                              keep=("line_id", "piece"))


def ngram_counts_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase counts where each line without letters adds one empty phrase."""
    return corpus_counts(spark, data_dir, keep_empty=True)


def ngram_counts_lower_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase counts of lines lower-cased before stripping non-letters."""
    return corpus_counts(spark, data_dir, lower_first=True)


def count_ngrams_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Count every corpus phrase, write ``phrase<TAB>count`` files, return them read back."""
    out_dir = out_dir or new_run_dir(spark, "ngram_counts")
    write_counts(corpus_counts(spark, data_dir, partitions=partitions), out_dir)
    return read_counts(spark, out_dir)


def top_phrases_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``rank, phrase, count`` of the k most frequent phrases, via SQL over the count files.

    The counts are written as text files, exposed to SQL in place and queried;
    the report is written as tab-separated text and returned as read back.
    """
    run = new_run_dir(spark, "top_phrases_report")
    write_counts(corpus_counts(spark, data_dir), f"{run}/counts")
    register_counts(spark, "ngram_counts", f"{run}/counts")
    report = spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY count DESC, phrase) AS BIGINT) AS rank, phrase, count
        FROM (SELECT phrase, count FROM ngram_counts ORDER BY count DESC, phrase LIMIT {int(k)})""")
    report.select(F.concat_ws("\t", "rank", "phrase", "count").alias("value")) \
        .coalesce(1).write.mode("errorifexists").text(f"{run}/report")
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(f"{run}/report").select(
        parts[0].cast("bigint").alias("rank"), parts[1].alias("phrase"),
        parts[2].cast("bigint").alias("count"))


def total_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``total_lines`` (distinct line_id) and ``physical_lines`` (after cutting)."""
    rows = corpus_rows(spark, data_dir)
    breaks = F.when(F.col("text").isNotNull(), F.size(F.split(F.col("text"), r"\r\n|\r|\n", -1)))
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"),
                    F.coalesce(F.sum(breaks), F.lit(0)).cast("bigint").alias("physical_lines"))


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw token counts written as ``word<TAB>count`` files, returned as read back."""
    out_dir = out_dir or new_run_dir(spark, "word_counts")
    write_counts(word_count(_texts(spark, data_dir)), out_dir, key="word")
    return read_counts(spark, out_dir, key="word")


def word_count_skip_job(spark: SparkSession, data_dir: str, set_name: str = "punctuation",
                        out_dir: str | None = None) -> DataFrame:
    """Case-folded token counts after deleting a pattern set; reports ``input_words``.

    The counter is taken with an observation on the same pass that writes the
    counts and is stored next to them as ``input_words``.
    """
    out_dir = out_dir or new_run_dir(spark, "word_counts_skip")
    patterns = _patterns(spark, data_dir, set_name)
    counts = word_count_filtered(_texts(spark, data_dir), patterns, "line",
                                 case_sensitive=False)
    write_counted_words(counts, out_dir)
    return read_counts(spark, f"{out_dir}/counts", key="word")


def word_count_case_sensitive_skip(spark: SparkSession, data_dir: str, set_name: str = "mixed") -> DataFrame:
    """Raw token counts, case kept, after deleting a pattern set."""
    return word_count_filtered(_texts(spark, data_dir),
                               _patterns(spark, data_dir, set_name), "line", case_sensitive=True)


def input_words(spark: SparkSession, data_dir: str, set_name: str = "punctuation") -> DataFrame:
    """One row: tokens left after case folding and deleting a pattern set."""
    return count_input_words(_texts(spark, data_dir),
                             _patterns(spark, data_dir, set_name), "line", case_sensitive=False)


def top_phrases_per_length(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``n, rank, phrase, count``: the k most frequent phrases of each length."""
    counts = corpus_counts(spark, data_dir).withColumn("n", phrase_length())
    return top_k_per_group(counts, ["n"], k)


def top_phrases_per_source(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``source, rank, phrase, count``: the k most frequent phrases of each source.

    The file manifest is small next to the lines (one row per file), so the
    join is planned by size; the source name is trimmed and lower-cased.
    """
    files = read_table(spark, data_dir, "corpus_files").select(
        "file_id", source_name("source").alias("source"))
    lines = corpus_lines(spark, data_dir, keep=("file_id",)).join(files, "file_id", "left")
    counts = ngram_counts(lines, by=("source",))
    return top_k_per_group(counts, ["source"], k)


def phrase_collocations(spark: SparkSession, data_dir: str, more_than: int = 2) -> DataFrame:
    """``phrase, count, first_count, second_count, pmi`` of each two-word phrase seen ``more_than`` times.

    ``pmi`` is the pointwise mutual information in bits: how much more often the
    two words stand together than their own frequencies suggest.
    """
    counts = stored_counts(spark, data_dir)
    words = counts.where(~F.col("phrase").contains(" "))
    pairs = counts.where(F.col("phrase").contains(" "))
    n_words, n_pairs = (part.agg(F.sum("count")).first()[0] for part in (words, pairs))
    first = words.select(F.col("phrase").alias("first"), F.col("count").alias("first_count"))
    second = words.select(F.col("phrase").alias("second"), F.col("count").alias("second_count"))
    kept = pairs.where(F.col("count") > more_than).select(
        "phrase", "count", F.substring_index("phrase", " ", 1).alias("first"),
        F.substring_index("phrase", " ", -1).alias("second"))
    chance = (F.col("first_count") / F.lit(n_words)) * (F.col("second_count") / F.lit(n_words))
    return kept.join(first, "first").join(second, "second").select(
        "phrase", "count", "first_count", "second_count",
        F.log2(F.col("count") / F.lit(n_pairs) / chance).alias("pmi"))


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one- and two-word phrases, written to the work folder as several steps read them."""
    path = f"{new_run_dir(spark, 'pair_counts')}/counts"
    ngram_counts(corpus_lines(spark, data_dir, keep=()), "line", max_n=2).write.parquet(path)
    return spark.read.parquet(path)


def ngram_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phrase length: occurrences, distinct phrases, phrases above 2 and singletons."""
    counts = corpus_counts(spark, data_dir).withColumn("n", phrase_length())
    return counts.groupBy("n").agg(
        F.sum("count").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_phrases"),
        F.count_if(F.col("count") > 2).cast("bigint").alias("above_threshold"),
        F.count_if(F.col("count") == 1).cast("bigint").alias("singletons"))


def _phrases_in(line: str) -> Column:
    """How many phrase occurrences a line has, from its number of words."""
    size = F.size(words(clean_line(line)))
    return sum(F.greatest(F.lit(0), size - (n - 1)) for n in range(1, 6))


def file_phrase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file: lines, null lines, tokens, phrases, distinct phrases and share.

    Token and phrase totals come from each line's word count (a line of L words
    has max(0, L - n + 1) phrases of n words), so only the distinct count needs
    the phrases themselves.
    """
    rows = corpus_rows(spark, data_dir)
    line_stats = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("text").isNull()).cast("bigint").alias("null_lines"))
    lines = corpus_lines_of(rows, keep=("file_id",))
    size = F.size(words(clean_line("line")))
    volume = lines.groupBy("file_id").agg(
        F.sum(size).cast("bigint").alias("tokens"),
        F.sum(_phrases_in("line")).cast("bigint").alias("phrases"))
    distinct = (ngram_counts(lines, by=("file_id",))
                .groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_phrases")))
    files = read_table(spark, data_dir, "corpus_files").select("file_id", "path")
    profile = (line_stats.join(volume, "file_id", "left").join(distinct, "file_id", "left")
               .join(files, "file_id", "left")
               .select("file_id", "path", "lines", "null_lines",
                       F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                       F.coalesce("phrases", F.lit(0)).cast("bigint").alias("phrases"),
                       F.coalesce("distinct_phrases", F.lit(0)).cast("bigint").alias("distinct_phrases")))
    profile = profile.cache()
    total = profile.agg(F.sum("phrases")).first()[0] or 0
    share = F.col("phrases") / F.lit(total) if total else F.lit(None).cast("double")
    return profile.withColumn("share", share.cast("double"))


def vocabulary_coverage(spark: SparkSession, data_dir: str,
                        shares: tuple[tuple[int, int], ...] = ((9, 10), (99, 100), (999, 1000))) -> DataFrame:
    """How many of the most frequent words cover each share of all word occurrences.

    Words with the same count are interchangeable for the running total, so the
    total runs over a histogram of count values (at most sqrt(2 T) rows for T
    tokens) instead of over the vocabulary; the crossing is found exactly in
    integers: ``den * covered >= num * T``.
    """
    tokens = corpus_lines(spark, data_dir, keep=()).select(F.explode(words(clean_line("line"))).alias("w"))
    counts = tokens.groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    hist = counts.groupBy("c").agg(F.count(F.lit(1)).alias("m"))
    higher = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    steps = hist.select(
        "c", "m",
        F.coalesce(F.sum(F.col("c") * F.col("m")).over(higher), F.lit(0)).alias("before"),
        F.coalesce(F.sum("m").over(higher), F.lit(0)).alias("words_before"),
        F.sum(F.col("c") * F.col("m")).over(whole).alias("T"),
        F.sum("m").over(whole).alias("vocabulary"))
    targets = F.array(*[F.struct(F.lit(num / den).alias("share"), F.lit(num).cast("bigint").alias("num"),
                                 F.lit(den).cast("bigint").alias("den")) for num, den in shares])
    per_share = steps.select("*", F.explode(targets).alias("s")).select("*", "s.*").drop("s")
    crossing = per_share.where(
        (F.col("den") * F.col("before") < F.col("num") * F.col("T"))
        & (F.col("den") * (F.col("before") + F.col("c") * F.col("m")) >= F.col("num") * F.col("T")))
    need = F.expr("CAST((num * T - den * before + den * c - 1) div (den * c) AS BIGINT)")
    return crossing.select(
        F.col("share").cast("double"),
        (F.col("words_before") + need).cast("bigint").alias("words"),
        (F.col("before") + need * F.col("c")).cast("bigint").alias("covered"),
        F.col("vocabulary").cast("bigint"))


def phrase_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of loading: phrase occurrences, phrases first seen, and the running total.

    ``new_phrases`` counts distinct phrases whose first occurrence was loaded
    that month; ``distinct_to_date`` is their running sum.  The curve shows how
    fast the phrase table (and a stream's counting state) grows as lines keep
    arriving.  Each line_id counts once.
    """
    lines = corpus_lines(spark, data_dir, keep=("loaded_at",)).select(
        F.trunc(F.to_date("loaded_at"), "month").alias("month"), "line")
    per_month = lines.groupBy("month").agg(F.sum(_phrases_in("line")).cast("bigint").alias("occurrences")) \
        .where(F.col("occurrences") > 0)
    first = ngram_counts(lines, by=("month",), summary=(F.min("month").alias("month"),)) \
        .groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("new_phrases"))
    # One row per month: ordering them in one task is cheap.
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.join(first, "month", "left").select(
        "month", "occurrences", F.coalesce("new_phrases", F.lit(0)).cast("bigint").alias("new_phrases"),
        F.sum(F.coalesce("new_phrases", F.lit(0))).over(to_date).cast("bigint").alias("distinct_to_date"))
