"""Raw word counts: whitespace tokens with case and punctuation kept, optional skip patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import raw_tokens

NESTED_PATTERNS = 50


def remove_patterns(lines: DataFrame, patterns: Sequence[str], line_col: str = "line",
                    case_sensitive: bool = True) -> DataFrame:
    """Delete every match of each pattern, in the given order, from ``line_col``.

    Without ``case_sensitive`` the line is lower-cased first (full Unicode
    mapping); the patterns are used as given.  Matches inside words are removed
    too, and the empty pattern removes nothing.  Up to ``NESTED_PATTERNS`` become one
    nested expression, whose patterns each task compiles once; longer sets are
    folded over an array, as an expression that deep overflows the stack.
    """
    line = F.col(line_col) if case_sensitive else F.lower(F.col(line_col))
    patterns = [pattern for pattern in patterns if pattern]
    if len(patterns) > NESTED_PATTERNS:
        line = F.aggregate(F.array(*map(F.lit, patterns)), line,
                           lambda text, pattern: F.regexp_replace(text, pattern, F.lit("")))
    else:
        for pattern in patterns:
            line = F.regexp_replace(line, pattern, "")
    return lines.withColumn(line_col, line)


def tokenize(lines: DataFrame, line_col: str = "line", out: str = "tokens") -> DataFrame:
    """Adds ``out``: the whitespace tokens of ``line_col`` (space, tab, LF, CR, FF split)."""
    return lines.withColumn(out, raw_tokens(line_col))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count``: occurrences of each distinct raw token."""
    return (lines.select(F.explode(raw_tokens(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_filtered(lines: DataFrame, patterns: Sequence[str] = (), line_col: str = "line",
                        case_sensitive: bool = True) -> DataFrame:
    """Word count after :func:`remove_patterns`."""
    return word_count(remove_patterns(lines, patterns, line_col, case_sensitive), line_col)


def input_words(lines: DataFrame, patterns: Sequence[str] = (), line_col: str = "line",
                case_sensitive: bool = True) -> DataFrame:
    """One row ``input_words``: tokens left after pattern removal (the job counter)."""
    filtered = remove_patterns(lines, patterns, line_col, case_sensitive)
    return filtered.agg(F.coalesce(F.sum(F.size(raw_tokens(line_col))), F.lit(0))
                        .cast("bigint").alias("input_words"))


def total_lines(rows: DataFrame) -> DataFrame:
    """One row ``total_lines``: the number of rows of a table."""
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"))
