"""Completions of half-typed words against comparing every term with every phrase."""

import random

import pytest

from wordloom.operators.completion import LISTED_LETTERS, complete_terms


def plain_completions(counts, terms, n):
    rows = set()
    for term in terms:
        fits = [phrase for phrase in counts if phrase.startswith(term) and phrase.count(" ") == term.count(" ")]
        best = sorted(fits, key=lambda phrase: (-counts[phrase], phrase))[:n]
        rows |= {(term, phrase, counts[phrase], rank) for rank, phrase in enumerate(best, 1)}
    return rows


@pytest.fixture(scope="module")
def counts():
    pick = random.Random(1)
    # Characters with a meaning in LIKE patterns and regular expressions, and words around the listed length.
    words = ["".join(pick.choices("ab%_\\.*é", k=pick.randrange(1, 5))) for _ in range(60)]
    words += ["x" * size + end for size in range(LISTED_LETTERS - 2, LISTED_LETTERS + 3) for end in ("", "a", "b")]
    phrases = {" ".join(pick.choices(words, k=pick.randrange(1, 4))) for _ in range(600)} | set(words)
    return {phrase: pick.randrange(3, 9) for phrase in phrases} | {"": 50, "x" * 5000: 4}


def test_completions_equal_comparing_all(spark, counts):
    terms = {phrase[:end] for phrase in counts for end in (1, 2, len(phrase) - 1, len(phrase))} | {"%", "_", "a  b", "zz"}
    terms = {term for term in terms if term and term == term.strip()}
    rows = spark.createDataFrame(list(counts.items()), "phrase string, count bigint")
    result = complete_terms(rows, spark.createDataFrame([(term,) for term in terms], "term string"), 3)
    got = [tuple(row) for row in result.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_completions(counts, terms, 3)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Python" not in plan


def test_a_term_needs_a_positive_number_of_completions(spark, counts):
    rows = spark.createDataFrame([("a", 3)], "phrase string, count bigint")
    with pytest.raises(ValueError):
        complete_terms(rows, spark.createDataFrame([("a",)], "term string"), 0)
