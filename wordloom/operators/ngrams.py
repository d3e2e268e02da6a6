"""Phrase (n-gram) expansion and counting.

A phrase is a run of 1 to 5 consecutive words of one line; phrases never span
lines.  Regular expressions cut them out, in very long lines piece by piece.  Counts of one- and two-word
phrases are summed before they are shuffled.  Longer phrases seldom repeat within a task, so
each word is shuffled once, with the words after it, and expanded where it is counted.
The text is dealt out to as many tasks as its size asks for, so that the phrases of each fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    MAX_PHRASE_WORDS, SLICE_WORDS, clean_line, slice_ngrams, split_lines, word_slices, words,
)

#: Phrases of at least so many words are mostly distinct, and no few of them make up much of a text.
LONG_PHRASE = 3

#: Characters of text whose phrases one task counts in some hundred MB of memory.
TASK_CHARS = 6_000_000
#: A text is not dealt out in smaller parts than this, however many tasks could run at once.
LEAST_CHARS = 250_000
#: Distinct phrases that one task adds to in as much memory.
TASK_PHRASES = 3_000_000


def normalize_lines(lines: DataFrame, line_col: str = "line", lower_first: bool = False) -> DataFrame:
    """Replace ``line_col`` by its cleaned form: lower-case ASCII words, single spaces."""
    return lines.withColumn(line_col, clean_line(line_col, lower_first))


def _check_lengths(min_n: int, max_n: int) -> None:
    if not 1 <= min_n <= max_n <= MAX_PHRASE_WORDS:
        raise ValueError(f"need 1 <= min_n <= max_n <= {MAX_PHRASE_WORDS}")


def phrase_occurrences(lines: DataFrame, line_col: str = "line", max_n: int = MAX_PHRASE_WORDS,
                       lower_first: bool = False, keep_empty: bool = False,
                       keep: tuple[str, ...] = (), min_n: int = 1) -> DataFrame:
    """One ``phrase`` row per occurrence of every ``min_n``- to ``max_n``-word phrase of each line.

    ``keep_empty`` adds one empty phrase for every line without letters.  Jobs
    that only need continuations (two or more words) pass ``min_n=2`` and skip
    generating the single words, a fifth of all occurrences.
    """
    _check_lengths(min_n, max_n)
    return _phrases_of_pieces(_line_pieces(lines, line_col, lower_first, keep), min_n, max_n, keep_empty, keep)


def _line_pieces(lines: DataFrame, line_col: str, lower_first: bool, keep: tuple[str, ...]) -> DataFrame:
    """The cleaned lines as ``*keep, _piece``: most are one piece, very long ones are several."""
    return (lines.select(*keep, clean_line(line_col, lower_first).alias("_clean"))
            .select(*keep, F.explode(word_slices("_clean")).alias("_piece")))


def _phrases_of_pieces(pieces: DataFrame, min_n: int, max_n: int, keep_empty: bool, keep: tuple[str, ...]) -> DataFrame:
    piece = F.col("_piece")
    phrases = F.concat(*[slice_ngrams(piece, n) for n in range(min_n, max_n + 1)])
    if keep_empty:
        phrases = F.when(piece["head"] == "", F.array(F.lit(""))).otherwise(phrases)
    return pieces.select(*keep, F.explode(phrases).alias("phrase"))


def positioned_phrases(lines: DataFrame, line_col: str = "line", max_n: int = MAX_PHRASE_WORDS,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Phrase occurrences with ``pos`` (0-based first word) and ``n`` (words)."""
    def tagged(n: int) -> Column:
        first = F.col("_number").cast("bigint") * SLICE_WORDS
        return F.transform(slice_ngrams(F.col("_piece"), n),
                           lambda p, i: F.struct((first + i).alias("pos"),
                                                 F.lit(n).cast("bigint").alias("n"),
                                                 p.alias("phrase")))

    per_length = [tagged(n) for n in range(1, max_n + 1)]
    return (lines.select(*keep, clean_line(line_col).alias("_clean"))
            .select(*keep, F.posexplode(word_slices("_clean")).alias("_number", "_piece"))
            .select(*keep, F.explode(F.concat(*per_length)).alias("_o"))
            .select(*keep, "_o.pos", "_o.n", "_o.phrase"))


def count_phrases(occurrences: DataFrame, by: tuple[str, ...] = (), summary: tuple[Column, ...] = (),
                  counted: DataFrame | None = None) -> DataFrame:
    """``*by, phrase, count``: occurrences per distinct phrase, or each phrase's ``summary`` of these rows.

    They are added to the counts in ``counted``.
    """
    total = F.count(F.lit(1))
    if counted is not None:
        occurrences = occurrences.withColumn("count", F.lit(1).cast("bigint")).unionByName(counted)
        total = F.sum("count")
    counts = occurrences.groupBy(*by, "phrase").agg(total.alias("count"))
    return counts.groupBy("phrase").agg(*summary) if summary else counts


def ngram_counts(lines: DataFrame, line_col: str = "line", max_n: int = MAX_PHRASE_WORDS,
                 lower_first: bool = False, keep_empty: bool = False, min_n: int = 1,
                 by: tuple[str, ...] = (), summary: tuple[Column, ...] = (),
                 counted: DataFrame | None = None) -> DataFrame:
    """``*by, phrase, count`` over all lines; all phrase lengths share one table.

    ``counted``, with the columns of the result, holds counts to which those of the lines are added.  They are
    sent to where the phrases are counted, so the new counts need no shuffle of their own.

    With ``summary``, aggregates over a phrase's rows, the result has one row per ``phrase`` with these.
    Long phrases are summarised in the task that counted them, without another shuffle.
    """
    _check_lengths(min_n, max_n)
    tasks = _counting_tasks(lines, line_col)
    pieces = _line_pieces(lines, line_col, lower_first, by)
    if tasks > 1:
        # Short and long phrases both start from this shuffle, so the lines are read and cleaned once.
        pieces = pieces.repartition(tasks)
    short_counted = long_counted = None
    if counted is not None:
        counted = counted.select(*by, "phrase", F.coalesce("count", F.lit(0)).alias("count"))
        tasks = max(tasks, -(-counted.count() // TASK_PHRASES))
        is_long = (_spaces("phrase") >= LONG_PHRASE - 1) & F.lit(max_n >= LONG_PHRASE)
        short_counted, long_counted = counted.where(~is_long), counted.where(is_long)
    parts = []
    if min_n < LONG_PHRASE or keep_empty or counted is not None:
        short = _phrases_of_pieces(pieces, min(min_n, LONG_PHRASE - 1), min(max_n, LONG_PHRASE - 1), keep_empty, by)
        short = short if min_n < LONG_PHRASE else short.where((F.col("phrase") == "") & F.lit(keep_empty))
        parts.append(count_phrases(short, by, summary, short_counted))
    if max_n >= LONG_PHRASE:
        parts.append(_long_phrase_counts(pieces, max(min_n, LONG_PHRASE), max_n, tasks, by, summary, long_counted))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def _counting_tasks(lines: DataFrame, line_col: str) -> int:
    """How many tasks the phrases of these lines are counted in, by the length of the text."""
    chars = lines.agg(F.sum(F.length(line_col))).first()[0] or 0
    at_once = lines.sparkSession.sparkContext.defaultParallelism
    return max(1, min(at_once, chars // LEAST_CHARS), -(-chars // TASK_CHARS))


def _long_phrase_counts(pieces: DataFrame, min_n: int, max_n: int, tasks: int,
                        by: tuple[str, ...] = (), summary: tuple[Column, ...] = (),
                        counted: DataFrame | None = None) -> DataFrame:
    """``*by, phrase, count`` of the phrases of ``min_n`` to ``max_n`` words, ``LONG_PHRASE`` at least.

    The longest phrase at each word is sent to the task of its first words.  All
    phrases that begin with these meet there, so they are counted without another shuffle.
    The phrases of ``counted`` are sent there too, and stay as they are.
    """
    first_words = F.hash(F.substring_index("_longest", " ", LONG_PHRASE))
    longest = pieces.select(*by, F.explode(slice_ngrams(F.col("_piece"), min_n, max_n)).alias("_longest"))
    starts = F.array(*[F.substring_index("_longest", " ", n) for n in range(min_n, max_n + 1)])
    phrases, total, kept = F.slice(starts, 1, _spaces("_longest") + 2 - min_n), F.count(F.lit(1)), ()
    if counted is not None:
        longest = longest.withColumn("_counted", F.lit(None).cast("bigint")).unionByName(
            counted.withColumnsRenamed({"phrase": "_longest", "count": "_counted"}))
        phrases = F.when(F.col("_counted").isNull(), phrases).otherwise(F.array("_longest"))
        total, kept = F.sum(F.coalesce("_counted", F.lit(1))), ("_counted",)
    longest = longest.repartition(tasks, first_words).select(*by, first_words.alias("_first"), "_longest", *kept)
    counts = (longest.select(*by, "_first", *kept, F.explode(phrases).alias("phrase"))
              .groupBy(*by, "_first", "phrase").agg(total.alias("count")))
    return counts.groupBy("_first", "phrase").agg(*summary).drop("_first") if summary else counts.drop("_first")


def _spaces(phrase: str) -> Column:
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit("")))


def text_lines(rows: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut a text column of whole documents into ``line`` rows; null text gives none."""
    return rows.select(*keep, F.explode(split_lines(text_col)).alias("line"))


def in_partitions(rows: DataFrame, partitions: int | None, scan: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out evenly to at least ``partitions`` tasks; as they are if None or already so many.

    Worth its shuffle of the text where a table has few files or row groups, as a task
    reads at least one of these and expanding phrases costs far more than reading.
    ``scan`` is the table that the rows were read from, if they are more than a plain scan.
    """
    if partitions is None or (rows if scan is None else scan).rdd.getNumPartitions() >= partitions:
        return rows
    return rows.repartition(partitions)


def text_ngram_counts(rows: DataFrame, text_col: str = "text", max_n: int = MAX_PHRASE_WORDS,
                      min_n: int = 1, partitions: int | None = None) -> DataFrame:
    """Phrase counts of a column of multi-line texts, each text cut into its lines first."""
    return ngram_counts(text_lines(in_partitions(rows.select(text_col), partitions), text_col), "line", max_n, min_n=min_n)


def line_word_counts(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``tokens``: the number of cleaned words of each line."""
    return lines.select(*keep, F.size(words(clean_line(line_col))).cast("bigint").alias("tokens"))


def phrase_length(phrase: str = "phrase") -> F.Column:
    """Words in a single-spaced phrase."""
    return (_spaces(phrase) + 1).cast("bigint")
