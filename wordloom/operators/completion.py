"""Completing half-typed words: an index from the letters typed so far to the most frequent phrases.

A term matches the phrases that begin with it and have no further word.  Comparing
each term with each phrase would grow with both, so every phrase is listed under
each beginning of its last word, and a term finds its list by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import last_word
from wordloom.operators.topk import top_k_per_group

#: Beginnings of a last word that are listed have fewer letters than this.  A longer one looks
#: up its first so many letters and compares the rest, as listing every beginning of a very
#: long word would take the square of its length.
LISTED_LETTERS = 24


def _begun(text: str, letters: int | Column) -> Column:
    """``text`` cut after the given number of letters of its last word."""
    return F.substring(F.col(text), F.lit(1), F.length(text) - F.length(last_word(text)) + letters)


def completion_index(counts: DataFrame, n: int = 5) -> DataFrame:
    """``begun, rank, phrase, count``: the n most frequent phrases for each short beginning of a last word.

    Only n rows per beginning leave each task, so a single letter that begins a large
    share of all phrases loads no task more than others.
    """
    size = F.length(last_word("phrase"))
    listed = F.sequence(F.lit(1), F.least(size, F.lit(LISTED_LETTERS - 1)))
    begun = counts.where(size > 0).select(
        "phrase", "count", F.explode(F.transform(listed, lambda letters: _begun("phrase", letters))).alias("begun"))
    return top_k_per_group(begun, ["begun"], n)


def complete_terms(counts: DataFrame, terms: DataFrame, n: int = 5) -> DataFrame:
    """``term, phrase, count, rank``: the n most frequent phrases that complete each term.

    ``counts`` has ``phrase, count``, no phrase twice; ``terms`` has distinct non-empty terms.
    A phrase completes a term if it begins with exactly the term's characters and has as
    many spaces; it may equal the term.  Ties go to the smaller phrase.  A
    term without completions has no row.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    typed = F.length(last_word("term"))
    short = terms.where((typed > 0) & (typed < LISTED_LETTERS)).select("term")
    index = completion_index(counts, n)
    found = short.join(index, short["term"] == index["begun"]).select("term", "phrase", "count", "rank")

    long = terms.where(typed >= LISTED_LETTERS).select("term", _begun("term", LISTED_LETTERS).alias("begun"))
    phrases = counts.where(F.length(last_word("phrase")) >= LISTED_LETTERS).select(
        "phrase", "count", _begun("phrase", LISTED_LETTERS).alias("begun"))
    rest = long.join(phrases, "begun").where(F.col("phrase").startswith(F.col("term")))
    return found.unionByName(top_k_per_group(rest, ["term"], n))
