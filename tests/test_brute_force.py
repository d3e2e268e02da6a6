"""Queries without SQL, checked against plain Python over the same rows."""

import json
import re
from collections import Counter

import pytest

from tests.compare import duck
from wordloom.plans import corpus_jobs

TRIM = " \t\n\r\x00\x0b"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKEN = re.compile(r"[^ \t\n\r\f]+")


@pytest.fixture(scope="module")
def texts(sf001):
    rows = duck(sf001).execute(
        "SELECT DISTINCT line_id, text FROM corpus_lines WHERE text IS NOT NULL").fetchall()
    return dict(rows)


def _patterns(sf001, set_name):
    rows = duck(sf001).execute(
        "SELECT pattern, min(pattern_id) AS pid FROM skip_patterns WHERE set_name = ? GROUP BY pattern ORDER BY pid",
        [set_name]).fetchall()
    return [re.compile(p) for p, _ in rows if p]


def _remove(text, patterns, fold):
    line = text.lower() if fold else text
    for p in patterns:
        line = p.sub("", line)
    return line


def test_remove_patterns_lines_matches_python(spark, sf001, texts):
    patterns = _patterns(sf001, "mixed")
    expected = {i: _remove(t, patterns, fold=True) for i, t in texts.items()}
    got = {r["line_id"]: r["line"] for r in corpus_jobs.remove_patterns_lines(spark, sf001).collect()}
    assert got == expected


def test_word_count_skip_job_matches_python(spark, sf001, texts):
    patterns = _patterns(sf001, "punctuation")
    expected = Counter(w for t in texts.values() for w in TOKEN.findall(_remove(t, patterns, fold=True)))
    got = {r["word"]: r["count"] for r in corpus_jobs.word_count_skip_job(spark, sf001).collect()}
    assert got == dict(expected)
    assert corpus_jobs.input_words(spark, sf001).first()["input_words"] == sum(expected.values())
