"""Corrections of unknown terms against measuring the distance to every known phrase."""

import random

from wordloom.operators.correction import LISTED_LETTERS, correct_terms


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def changed(pick, text):
    letters = list(text)
    for _ in range(pick.randrange(4)):
        at = pick.randrange(len(letters) + 1)
        letters[at:at + pick.randrange(2)] = pick.choice(("", "x", "é", " ", "a"))
    return "".join(letters)


def test_corrections_equal_measuring_all_phrases(spark):
    pick = random.Random(1)
    known = {"".join(pick.choices("abé ", k=pick.choice((1, 2, 3, 5, 8, 13)))) for _ in range(150)}
    known |= {"ab " * 20 + end for end in ("", "a", "b")} | {"q" * (LISTED_LETTERS + k) for k in (-1, 0, 1)}
    weights = {phrase: pick.randrange(3, 6) for phrase in known}
    terms = {changed(pick, phrase) for phrase in sorted(known) for _ in range(4)} | {"q" * (LISTED_LETTERS + 3), "zzzz", "ab " * 15}
    terms = sorted(term for term in terms if term)
    expected = set()
    for term in terms:
        if not any(phrase.startswith(term) for phrase in known):
            best = min((distance(term, phrase), -weights[phrase], phrase) for phrase in known)
            if best[0] <= 2:
                expected.add((term, best[2], best[0], -best[1]))
    result = correct_terms(spark.createDataFrame([(term,) for term in terms], "term string"),
                           spark.createDataFrame(list(weights.items()), "phrase string, weight bigint"))
    got = [tuple(row) for row in result.collect()]
    assert len(expected) > 50 and len(got) == len(expected) and set(got) == expected
