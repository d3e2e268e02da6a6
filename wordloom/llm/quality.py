"""Quality rules for documents, and removal of lines that many documents of a source share.

Lines such as menus and notices stand in many unrelated documents of one source.
Each line's distinct documents are counted per source; lines above the limits
are removed, and a document that keeps little of its text is rejected.

Copies of one text must not make its own lines look shared.  Documents are
therefore told apart by a line of their own, one that few others have in whole or
in part.  Exact copies count once, and copies with some words changed have no such
line, as most of each changed line still stands in the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

MIN_WORDS = 50

#: Highest share (percent) of words inside three-word runs that occur again in the text.
MAX_REPEATED = 50

#: A line is shared when more than this many distinct documents of its source have it.
MIN_SHARED = 20

#: Words in the parts by which a changed copy of a line is known.
PART_WORDS = 8

#: A document is depleted when less than this part of its words is left without shared lines.
MIN_LEFT = 0.2

#: Columns that judging a table adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned")

SYMBOLS = r"[#*$%&|<>]"
_SPACE = r"[\x20\x09-\x0D]+"


def _once(value: Column) -> Column:
    """``value``, computed once per row.

    The planner moves filters below the columns they use by computing those again;
    inside a lambda that would be once per element.  It leaves columns alone that
    are not deterministic, as the (always true) condition is.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; a column used in a lambda is computed per element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word run that the array holds twice or more.

    Most texts repeat no run, which their distinct hashes show at once.  For the
    others the runs are sorted with their positions, so that equal runs are
    neighbours.
    """
    def count(runs: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(runs.alias("run"), F.sequence(F.lit(1), F.size(runs)).alias("at")))
        repeated = _let(placed, lambda rows: F.filter(rows, lambda r, i: (
            (F.get(rows, i + 1)["run"] == r["run"]) | ((i > 0) & (F.get(rows, i - 1)["run"] == r["run"])))))
        # A run covers three words, or fewer if the next repeated run begins inside it.
        return _let(F.array_sort(repeated["at"]), lambda at: F.aggregate(F.transform(at, lambda x, i: F.coalesce(
            F.least(F.lit(3), F.get(at, i + 1) - x), F.lit(3))), F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(hashes, lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(count(runs)))


def plain_line(line: Column) -> Column:
    """A line in lower case, its numbers and white space made alike."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def text_key(text: Column, source: Column) -> Column:
    """Hash of a whole text and its source."""
    return F.xxhash64(source, text)


def _line_table(df: DataFrame, text: str, source: str) -> DataFrame:
    """``doc, lines``: every distinct text of a source with the key, length, words and parts of its lines."""
    def parts(line: Column) -> Column:
        pieces = [F.substring_index(F.substring_index(line, " ", PART_WORDS * i), " ", -PART_WORDS) for i in (1, 2, 3)]
        return F.array(*(F.xxhash64(F.col(source), piece)
                         for piece in (*pieces, F.substring_index(line, " ", -PART_WORDS))))

    plain = F.transform(F.split(text, "\n"), lambda x: F.struct(
        plain_line(x).alias("line"), F.size(words_of(x)).alias("words")))
    lines = F.transform(F.filter(plain, lambda x: x["line"] != ""), lambda x: F.struct(
        F.length(x["line"]).alias("length"), F.xxhash64(F.col(source), x["line"]).alias("key"), x["words"].alias("words"),
        parts(x["line"]).alias("parts")))
    return df.where(F.col(text).isNotNull()).select(
        text_key(F.col(text), F.col(source)).alias("doc"), lines.alias("lines")).groupBy("doc").agg(
        F.first("lines").alias("lines"))


def shared_lines(df: DataFrame, text: str = "text", source: str = "source",
                 min_shared: int = MIN_SHARED) -> DataFrame:
    """``doc, keys, words``: the lines of each text that too many distinct documents of its source have.

    ``doc`` is the text's ``text_key``; texts without such a line have no row.
    ``keys`` are hashes of source and plain line, ``words`` the number of words in
    all those lines.
    """
    texts = stored(_line_table(df, text, source), "document_lines")
    pieces = texts.select("doc", F.explode(F.array_distinct(F.concat(
        F.col("lines.key"), F.flatten("lines.parts")))).alias("piece"))
    common = stored(pieces.groupBy("piece").agg(F.count("*").alias("documents")).where(
        F.col("documents") > min_shared).select("piece"), "common_pieces")
    held = pieces.join(common, "piece").groupBy("doc").agg(F.collect_list("piece").alias("common"))
    own = F.array_max(F.filter("lines", lambda x: ~F.array_contains("common", x["key"])
                               & ~F.arrays_overlap("common", x["parts"])))["key"]
    # Texts without a line of their own are copies of each other or nothing but shared lines: they count once.
    placed = stored(texts.join(held, "doc").select("doc", F.coalesce(own, F.lit(0)).alias("own"), F.filter(
        "lines", lambda x: F.array_contains("common", x["key"])).alias("lines")), "common_lines")
    lines = placed.select("doc", "own", F.explode("lines").alias("x")).select("doc", "own", "x.key", "x.words")
    shared = stored(lines.select("key", "own").distinct().groupBy("key").agg(F.count("*").alias("documents")).where(
        F.col("documents") > min_shared).select("key"), "shared_lines")
    return lines.join(shared, "key").groupBy("doc").agg(
        F.collect_set("key").alias("keys"), F.sum("words").alias("words"))


def judge(df: DataFrame, text: str = "text", source: str = "source", min_words: int = MIN_WORDS,
          max_repeated: int = MAX_REPEATED, min_left: float = MIN_LEFT) -> DataFrame:
    """Add measures, ``base_failed``, ``kept`` and ``cleaned`` to every row.

    Measures: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in repeated three-word runs).  ``base_failed``: too few
    words, or too many of them repeated.  ``cleaned`` is the text without lines
    shared across its source; ``kept`` is false if the row failed, or if too few
    of its words are left in ``cleaned``.  A null text has no words, so it fails,
    and its cleaned text is null.  Rows with a null source are one source.  Existing
    columns with these names are replaced.
    """
    df = df.drop(*MEASURES)
    shared = stored(shared_lines(df, text, source), "shared_by_document").select(
        F.col("doc").alias("_shared_doc"), F.col("keys").alias("_keys"), F.col("words").alias("_shared_words"))
    whole, words = F.col(text), F.col("_words")
    lines = F.filter(F.split(F.coalesce(whole, F.lit("")), "\n"),
                     lambda x: F.regexp_replace(x, _SPACE, "") != "")
    measured = df.withColumn("_words", _once(words_of(whole))).select(
        *df.columns, text_key(whole, F.col(source)).alias("_doc"),
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(F.coalesce(whole, F.lit("")), _SPACE, "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.regexp_count(whole, F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        _once(repeated_words(words)).cast("bigint").alias("n_repeat_words"))
    joined = measured.join(shared, F.col("_doc") == F.col("_shared_doc"), "left")
    cleaned = F.when(F.col("_keys").isNull(), whole).otherwise(F.array_join(F.filter(
        F.split(whole, "\n"), lambda x: ~F.array_contains("_keys", F.xxhash64(F.col(source), plain_line(x)))), "\n"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    # Counted by line before, so that the text itself is not needed where only the verdict is.
    left = F.col("n_words") - F.coalesce("_shared_words", F.lit(0))
    return joined.withColumn("cleaned", cleaned).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (left >= min_left * F.col("n_words"))).drop(
        "_doc", "_shared_doc", "_keys", "_shared_words")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judge(documents).drop("text", "source", "cleaned")
