"""Spelling variants against comparing all words with each other, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from wordloom.llm import spelling
from wordloom.llm.spelling import frequent_words, group_variants, words_of


def one_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.fixture(scope="module")
def counts():
    pick = random.Random(1)
    words = {"".join(pick.choices("thenaéx", k=pick.randrange(1, 7))) for _ in range(400)}
    # Also words of many equal letters, of other alphabets, and a chain of forms.
    words |= {"h" * 70, "h" * 71, "h" * 69 + "t", "слово", "слова", "слов", "日本語", "日本"}
    return {word: pick.choice((1, 2, 4, 9, 30)) for word in words} | {f"chain{'s' * i}": 3 ** i for i in range(9)}


@pytest.mark.parametrize("leaf, branch", [(1, 20_000), (16_384, 20)])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, counts, leaf, branch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", leaf)
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    rows = [(word, n, "extra", 1) for word, n in counts.items()] + [(None, 5, "extra", 1), ("", 5, "extra", 1)]
    result = group_variants(spark.createDataFrame(rows, "word string, n bigint, form string, branch int"))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(row) for row in result.collect()]
    assert len(got) == len(counts) and set(got) == plain_variants(counts)


def test_no_words_give_no_rows(spark):
    assert group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_frequent_words_of_texts(spark):
    texts = [None, "", "Été École ÉCOLE", "don't x2y STRASSE straße×", "strasse " * 3, "école" * 9000, "12 !"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    words = words_of(spark.createDataFrame(rows, "doc_id int, text string, word string"), keep=("doc_id",))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    plain = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert Counter(row.word for row in words.collect()) == plain
    kept = {(word, n) for word, n in plain.items() if len(word) >= 5 and n >= 3}
    assert {tuple(row) for row in frequent_words(words).collect()} == kept == {("strasse", 4)}
