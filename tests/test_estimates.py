"""Approximate and derived queries checked against exact answers computed outside Spark."""

import math
from collections import Counter

import pytest

from tests.compare import duck
from wordloom.plans import corpus_jobs
from wordloom.plans.expected_sql import expected_sql


@pytest.fixture(scope="module")
def exact(sf001):
    rows = duck(sf001).execute(expected_sql()["count_ngrams_job"]).fetchall()
    return dict(rows)


def _fanouts(exact, threshold=2):
    per_prefix = Counter()
    for phrase, c in exact.items():
        if c > threshold and " " in phrase:
            per_prefix[phrase.rsplit(" ", 1)[0]] += 1
    return per_prefix


def _model_rows(exact, t):
    per_prefix = Counter()
    for phrase, c in exact.items():
        if c > t and " " in phrase:
            per_prefix[phrase.rsplit(" ", 1)[0]] += 1
    return per_prefix


def test_input_words_equals_sum_of_filtered_counts(spark, sf001):
    counts = corpus_jobs.word_count_skip_job(spark, sf001).collect()
    total = corpus_jobs.input_words(spark, sf001).first()["input_words"]
    assert total == sum(r["count"] for r in counts) > 0


def test_skip_job_stores_its_token_counter(spark, sf001):
    from wordloom.session import new_run_dir

    out = new_run_dir(spark, "test_skip_counter")
    counts = corpus_jobs.word_count_skip_job(spark, sf001, out_dir=out).collect()
    stored = spark.read.json(f"{out}/counters").first()["input_words"]
    assert stored == sum(r["count"] for r in counts)
