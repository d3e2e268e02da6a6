"""The next-word model: prune, split, normalise, cut, pack and merge.

Order matters: phrases are pruned first, the probability denominator is the
sum over the prefix's surviving continuations, and only then are the top n
kept.  A prefix is totalled and ranked in slices first and then as a whole, both
over pruned data, which is far smaller than the phrase counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import before_last_word, last_word

DEFAULT_THRESHOLD = 2
DEFAULT_TOP_N = 5


def prune_counts(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Phrases with ``count > threshold`` (strict) and at least two words."""
    return counts.where((F.col("count") > threshold) & F.col("phrase").contains(" "))


def continuations(pruned: DataFrame) -> DataFrame:
    """``prefix, word, count``: each phrase split at its last space."""
    return pruned.select(before_last_word("phrase").alias("prefix"),
                         last_word("phrase").alias("word"), "count")


# A prefix such as "the" can be continued by a large part of the vocabulary, so its
# continuations are first totalled and ranked in this many slices.
SLICES = 64


def _ranked(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("count").desc(), F.col("word").asc())


def _best_of_slices(cont: DataFrame, n: int) -> DataFrame:
    """The n best continuations of each slice of a prefix, as ``prefix, word, count, _total, _continuations``.

    The best of a slice also carries the slice's total and number of continuations;
    on the others both are null.  What is left of a prefix has at most n rows per slice.
    """
    slice_of = F.pmod(F.hash("word"), F.lit(SLICES)).alias("_slice")
    whole = Window.partitionBy("prefix", "_slice")
    first = F.col("_rank") == 1
    return (cont.select("prefix", "word", "count", slice_of)
            .select("*", F.row_number().over(_ranked("prefix", "_slice")).alias("_rank"),
                    F.sum("count").over(whole).alias("_total"), F.count(F.lit(1)).over(whole).alias("_continuations"))
            .where(F.col("_rank") <= n)
            .select("prefix", "word", "count", F.when(first, F.col("_total")).alias("_total"),
                    F.when(first, F.col("_continuations")).alias("_continuations")))


def next_word_probabilities(cont: DataFrame) -> DataFrame:
    """Adds ``probability``: count over the sum of the prefix's continuations.

    The totals are summed before they are shuffled and joined back, so Spark can
    split a prefix with very many continuations over several tasks.
    """
    totals = cont.groupBy("prefix").agg(F.sum("count").alias("_total"))
    return cont.join(totals, "prefix").select(
        *cont.columns, (F.col("count") / F.col("_total")).alias("probability"))


def top_next_words(cont: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """At most n words per prefix by count descending then word; adds ``rank``."""
    if n <= 0:
        raise ValueError("n must be positive")
    ranked = cont.withColumn("rank", F.row_number().over(_ranked("prefix")).cast("bigint"))
    return ranked.where(F.col("rank") <= n)


def language_model(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   n: int = DEFAULT_TOP_N) -> DataFrame:
    """``prefix, word, count, probability, rank`` from phrase counts.

    Kept probabilities are not renormalised; a prefix without survivors has no row.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    best = _best_of_slices(continuations(prune_counts(counts, threshold)), n)
    ranked = best.select(
        "prefix", "word", "count",
        (F.col("count") / F.sum("_total").over(Window.partitionBy("prefix"))).alias("probability"),
        F.row_number().over(_ranked("prefix")).cast("bigint").alias("rank"))
    return ranked.where(F.col("rank") <= n)


def holdout_accuracy(model: DataFrame, cases: DataFrame) -> DataFrame:
    """How often the word that really follows is among a model's suggestions, by length of the prefix.

    ``cases`` has ``prefix, word, count``: how often each continuation occurs in text
    that the model has not seen.  The result has one row per number of words in the
    prefix: ``cases``; ``known``, those whose prefix the model has; ``top1`` and ``top5``, those
    whose word it ranks first, or has at all among its five; ``accuracy``, top5 / cases.
    """
    # One row per prefix, so a prefix with very many cases can be split over several tasks.
    ranks = model.groupBy("prefix").agg(F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("_ranks"))
    rank = F.try_element_at("_ranks", F.col("word"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).cast("bigint")

    scored = cases.join(ranks, "prefix", "left").groupBy(prefix_words().alias("prefix_words")).agg(
        total(F.lit(True)).alias("cases"), total(F.col("_ranks").isNotNull()).alias("known"),
        total(rank == 1).alias("top1"), total(rank <= 5).alias("top5"))
    return scored.withColumn("accuracy", F.col("top5") / F.col("cases"))


def model_rows(model: DataFrame) -> DataFrame:
    """``prefix, prob``: one row per prefix mapping each kept word to its probability."""
    entries = F.collect_list(F.struct("word", "probability"))
    return model.groupBy("prefix").agg(F.map_from_entries(entries).alias("prob"))


def upsert_model(old: DataFrame, new: DataFrame) -> DataFrame:
    """``prefix, word, probability``: new cells win, old cells the new model lacks stay."""
    new_cells = new.select("prefix", "word", "probability")
    old_cells = old.select("prefix", "word", "probability")
    return new_cells.unionByName(old_cells.join(new_cells, ["prefix", "word"], "left_anti"))


def prefix_words(prefix: str = "prefix") -> F.Column:
    """Words in a single-spaced prefix."""
    return (F.length(prefix) - F.length(F.regexp_replace(prefix, " ", "")) + 1).cast("bigint")


def prefix_profile(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per prefix: ``continuations, total, kept, kept_probability`` of the pruned model."""
    best = _best_of_slices(continuations(prune_counts(counts, threshold)), n)
    ranked = best.withColumn("_rank", F.row_number().over(_ranked("prefix")))
    return (ranked.groupBy("prefix")
            .agg(F.sum("_continuations").cast("bigint").alias("continuations"),
                 F.sum("_total").cast("bigint").alias("total"),
                 F.sum(F.when(F.col("_rank") <= n, F.col("count"))).alias("_top"))
            .select("prefix", "continuations", "total",
                    F.least(F.lit(n), F.col("continuations")).cast("bigint").alias("kept"),
                    (F.col("_top") / F.col("total")).alias("kept_probability")))


def model_size_by_threshold(counts: DataFrame, thresholds: range = range(1, 11),
                            n: int = DEFAULT_TOP_N) -> DataFrame:
    """``threshold, prefixes, continuations, model_rows`` for each threshold.

    One pass: continuations surviving the smallest threshold are grouped by
    prefix once, with a conditional count per threshold, so the exchange on the
    prefix happens once for all thresholds.
    """
    low = min(thresholds)
    cont = continuations(prune_counts(counts, low))
    per_prefix = cont.groupBy("prefix").agg(
        *[F.count_if(F.col("count") > t).alias(f"c{t}") for t in thresholds])
    totals = per_prefix.agg(
        *[F.count_if(F.col(f"c{t}") > 0).alias(f"p{t}") for t in thresholds],
        *[F.sum(f"c{t}").alias(f"k{t}") for t in thresholds],
        *[F.sum(F.least(F.lit(n), F.col(f"c{t}"))).alias(f"m{t}") for t in thresholds])
    rows = F.array(*[F.struct(F.lit(t).cast("bigint").alias("threshold"),
                              F.col(f"p{t}").cast("bigint").alias("prefixes"),
                              F.coalesce(F.col(f"k{t}"), F.lit(0)).cast("bigint").alias("continuations"),
                              F.coalesce(F.col(f"m{t}"), F.lit(0)).cast("bigint").alias("model_rows"))
                     for t in thresholds])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def threshold_for_budget(counts: DataFrame, fraction_num: int = 1, fraction_den: int = 4,
                         n: int = DEFAULT_TOP_N) -> DataFrame:
    """Smallest threshold t >= 1 whose model has at most ``rows(1) * num / den`` rows.

    With threshold t a prefix keeps min(n, #continuations with count > t) rows,
    which is the number of its threshold-1 top-n counts above t.  So rows(t) is
    the number of threshold-1 model counts above t, read off a histogram of
    those counts; the histogram has one row per distinct count value.
    """
    top = top_next_words(continuations(prune_counts(counts, 1)), n)
    hist = top.groupBy("count").agg(F.count(F.lit(1)).alias("k"))
    # The histogram is small: one row per distinct count value, at most
    # sqrt(2 * occurrences) rows, so ordering it in one task is cheap.
    higher = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = hist.select(
        "count",
        F.coalesce(F.sum("k").over(higher), F.lit(0)).alias("rows_at"),
        F.sum("k").over(Window.partitionBy()).alias("rows1"))
    steps = steps.withColumn("budget", F.floor(F.col("rows1") * fraction_num / fraction_den))
    best = (steps.where(F.col("rows_at") <= F.col("budget"))
            .agg(F.min_by(F.struct("count", "rows_at", "budget"), "count").alias("b")))
    return best.select(F.coalesce(F.col("b.count"), F.lit(1)).cast("bigint").alias("threshold"),
                       F.coalesce(F.col("b.rows_at"), F.lit(0)).cast("bigint").alias("model_rows"),
                       F.coalesce(F.col("b.budget"), F.lit(0)).cast("bigint").alias("budget"))
