"""Column expressions for cutting, cleaning and tokenising text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, a lone CR or a lone LF; CR LF is one break.
LINE_BREAK = r"\r\n|\r|\n"

# The characters a word-count token never contains: space, tab, LF, CR, form feed.
# Vertical tab and no-break space are ordinary token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Trimmed from both ends of a lookup term: space, tab, LF, CR, NUL, vertical tab.
TERM_TRIM_CHARS = " \t\n\r\x00\x0b"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

MAX_PHRASE_WORDS = 5

# Lines with more letters than this are expanded piece by piece, so many words at a time.
WHOLE_LINE_LETTERS = 20_000
SLICE_WORDS = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: Column | str) -> Column:
    """Array of the physical lines of a text; k breaks give k + 1 pieces."""
    return F.split(_col(text), LINE_BREAK, -1)


def clean_line(line: Column | str, lower_first: bool = False) -> Column:
    """Lower-case ASCII words separated by single spaces.

    Every maximal run of characters outside A-Z and a-z becomes one space, the
    result is trimmed and lower-cased.  With ``lower_first`` the line is
    lower-cased (full Unicode mapping) before stripping, so letters that
    lower-case to ASCII, such as the Kelvin sign, survive.
    """
    line = _col(line)
    if lower_first:
        return F.trim(F.regexp_replace(F.lower(line), "[^a-zA-Z]+", " "))
    return F.lower(F.trim(F.regexp_replace(line, "[^a-zA-Z]+", " ")))


def _ngram_regex(n: int, max_n: int) -> str:
    # A zero-width match at every word start; the lookahead captures the n words
    # that start there, so each match is one n-gram and overlapping n-grams are
    # all found in a single left-to-right scan.
    return "(?<![a-z])(?=([a-z]+" + f"(?: [a-z]+){{{n - 1},{max_n - 1}}}))"


def ngrams_of_length(clean: Column | str, n: int, max_n: int | None = None) -> Column:
    """Array of the n-word phrases of a cleaned line, in order of their first word.

    With ``max_n`` each phrase is the longest of n to ``max_n`` words that starts at its first word.
    """
    return F.regexp_extract_all(_col(clean), F.lit(_ngram_regex(n, max_n or n)), 1)


def word_slices(clean: Column | str, size: int = SLICE_WORDS) -> Column:
    """A cleaned line as pieces of ``size`` words: array of ``head`` and ``tail``, the words just after it.

    The tail has the words that phrases starting in the head run into.  A line short
    enough to be handled at once is a single piece.
    """
    clean = _col(clean)
    # Possessive, so that a failed match leaves nothing to try again.
    pattern = F.lit(f"((?:[a-z]++ ?+){{1,{size}}}+)(?=((?:[a-z]++ ?+){{0,{MAX_PHRASE_WORDS - 1}}}+))")
    heads, tails = (F.regexp_extract_all(clean, pattern, group) for group in (1, 2))
    whole = F.array(F.struct(clean.alias("head"), F.lit("").alias("tail")))
    return F.when(F.length(clean) <= WHOLE_LINE_LETTERS, whole).otherwise(
        F.zip_with(heads, tails, lambda head, tail: F.struct(head.alias("head"), tail.alias("tail"))))


def slice_ngrams(piece: Column, n: int, max_n: int | None = None) -> Column:
    """What :func:`ngrams_of_length` gives for the words in the head of a piece made by :func:`word_slices`."""
    whole = F.concat(piece["head"], piece["tail"])
    return F.when(piece["tail"] == "", ngrams_of_length(piece["head"], n, max_n)).otherwise(
        F.slice(ngrams_of_length(whole, n, max_n), 1, F.size(words(piece["head"]))))


def words(clean: Column | str) -> Column:
    """Array of the words of a cleaned line; empty for a line without letters."""
    return ngrams_of_length(clean, 1)


def raw_tokens(text: Column | str) -> Column:
    """Whitespace tokens as the word-count jobs see them: case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def clean_term(term: Column | str) -> Column:
    """Lookup key of a typed term: trimmed of blanks and control ends, A-Z lower-cased.

    Inner spaces, punctuation and non-ASCII letters are left as typed, so only a
    term that equals a stored prefix exactly finds it.
    """
    trimmed = F.btrim(_col(term), F.lit(TERM_TRIM_CHARS))
    return F.translate(trimmed, UPPER_ASCII, LOWER_ASCII)


def word_count(phrase: Column | str) -> Column:
    """Number of words of a single-spaced phrase."""
    return F.size(F.split(_col(phrase), " "))


def last_word(phrase: Column | str) -> Column:
    """Everything after the last space of a phrase."""
    return F.substring_index(_col(phrase), " ", -1)


def before_last_word(phrase: Column | str) -> Column:
    """Everything before the last space of a phrase (the prefix)."""
    phrase = _col(phrase)
    return F.substring(phrase, F.lit(1), F.length(phrase) - F.length(last_word(phrase)) - 1)


def probability_text(probability: Column | str) -> Column:
    """A probability as the decimal text the suggestion answers carry.

    Spark prints doubles as Java does: fixed point from 0.001 to below 10^7,
    otherwise scientific such as ``1.0E-4``.
    """
    return _col(probability).cast("string")
