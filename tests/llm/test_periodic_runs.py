"""Periodic runs against their definition, on words made up for the tests."""

import random

import numpy as np
from pyspark.sql import Row

from wordloom.llm import periodic_runs
from wordloom.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths


def longest_lyndon(letters, at):
    """The longest word from ``at`` that is smaller than all its own ends."""
    words = (letters[at:end] for end in range(at + 1, len(letters) + 1))
    return max(len(word) for word in words if all(word < word[k:] for k in range(1, len(word))))


def plain_runs(words, min_repeats, min_words):
    found = []
    for period in range(1, len(words)):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                stretch = words[start:start + length]
                smallest = all(stretch[q:] != stretch[:-q] for q in range(1, period))
                if at > start and smallest and length >= max(min_words, min_repeats * period):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(pick):
    letters = [pick.randrange(pick.choice((1, 2, 3, 5))) for _ in range(pick.randrange(24))]
    return letters + letters[-pick.randrange(1, 4):] * pick.randrange(6)


def test_lyndon_lengths_follow_the_definition():
    pick = random.Random(1)
    for _ in range(300):
        letters = random_words(pick)
        assert lyndon_lengths(letters) == [longest_lyndon(letters, at) for at in range(len(letters))]


def test_runs_follow_the_definition():
    pick = random.Random(2)
    for _ in range(300):
        letters = random_words(pick)
        for least in ((2, 2), (3, 1), (4, 6)):
            assert [tuple(run) for run in find_runs(np.array(letters, int), *least).tolist()] \
                == plain_runs(letters, *least)


def test_runs_are_right_when_hashes_collide(monkeypatch):
    # With so small a modulus, most different stretches have the same hash under some base.
    monkeypatch.setattr(periodic_runs, "HASHES", ((31, 3),))
    pick = random.Random(3)
    for _ in range(30):
        letters = [pick.randrange(2) for _ in range(12)]
        assert [tuple(run) for run in find_runs(np.array(letters), 2, 2).tolist()] == plain_runs(letters, 2, 2)


def test_texts_collapse_to_one_period_of_each_run(spark):
    pick = random.Random(4)
    texts = [" \t".join(f"w{word}" for word in random_words(pick)) for _ in range(60)]
    texts += [None, "", " \n ", "no\xa0break no\xa0break x", "again " * 50_000, "a b\x0bc\x1cd " * 9, "same " * 7, "same " * 7]
    rows = [Row(doc_id=i, text=text, start=1, period="kept", runs="replaced") for i, text in enumerate(texts)]
    result = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, start int, period string, runs string"))
    assert result.columns == ["doc_id", "text", "start", "period", "runs", "collapsed"]
    for row in result.collect():
        words = (row.text or "").encode().split()
        runs = plain_runs(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed.encode() == b" ".join(word for at, word in enumerate(words) if at not in dropped)
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
