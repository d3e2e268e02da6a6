"""A prefix with most of all rows, and lines far too long to expand at once, against plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wordloom.functions.text import SLICE_WORDS, WHOLE_LINE_LETTERS
from wordloom.operators import model as lm
from wordloom.operators.ngrams import in_partitions, ngram_counts, positioned_phrases, text_ngram_counts


def test_model_of_a_prefix_with_most_rows(spark):
    counts = {f"the w{i}": 3 + i * 7919 % 500 for i in range(30_000)}
    counts |= {f"p{i} w{j}": 1 + (i + j) % 9 for i in range(40) for j in range(i % 7 + 1)}
    by_prefix = defaultdict(list)
    for phrase, count in counts.items():
        if count > 2:
            prefix, _, word = phrase.rpartition(" ")
            by_prefix[prefix].append((-count, word))
    totals = {prefix: sum(count for count, _ in words) for prefix, words in by_prefix.items()}
    rows = spark.createDataFrame(list(counts.items()), "phrase string, count bigint")

    model = {(p, word, -count, count / totals[p], rank) for p, words in by_prefix.items()
             for rank, (count, word) in enumerate(sorted(words)[:5], 1)}
    assert {(r.prefix, r.word, r["count"], r.probability, r["rank"]) for r in lm.language_model(rows).collect()} == model

    profile = {(p, len(words), -totals[p], min(5, len(words)), sum(c for c, _ in sorted(words)[:5]) / totals[p])
               for p, words in by_prefix.items()}
    assert {tuple(row) for row in lm.prefix_profile(rows).collect()} == profile

    shares = lm.next_word_probabilities(lm.continuations(lm.prune_counts(rows)))
    assert {(r.prefix, r.word): r.probability for r in shares.collect()} == {
        (p, word): count / totals[p] for p, words in by_prefix.items() for count, word in words}


def plain_phrases(words):
    return [(at, n, " ".join(words[at:at + n])) for n in range(1, 6) for at in range(len(words) - n + 1)]


def test_long_lines_give_the_same_phrases_as_short_ones(spark):
    lines = []
    for size in (1, 4, SLICE_WORDS - 1, SLICE_WORDS, SLICE_WORDS + 1, SLICE_WORDS * 2 + 3, SLICE_WORDS * 4):
        words = ["".join(chr(97 + int(digit)) for digit in str(i * 7 % 1000)) for i in range(size)]
        lines.append(words + ["z" * WHOLE_LINE_LETTERS])  # long enough to be cut into pieces
        lines.append(words)
    lines += [["a"] * 200_000, []]
    rows = spark.createDataFrame([(i, ", ".join(words)) for i, words in enumerate(lines)], "id int, line string")
    expected = Counter(phrase for words in lines for _, _, phrase in plain_phrases(words))
    assert {row.phrase: row["count"] for row in ngram_counts(rows).collect()} == expected
    assert {r.phrase: r["count"] for r in ngram_counts(rows, keep_empty=True, min_n=2).collect()} == {
        phrase: n for phrase, n in expected.items() if " " in phrase} | {"": 1}
    placed = positioned_phrases(rows.where("id < 14"), keep=("id",)).collect()
    assert Counter(map(tuple, placed)) == Counter((i, *place) for i, words in enumerate(lines[:14]) for place in plain_phrases(words))


def test_texts_are_dealt_out_only_to_more_partitions(spark):
    rows = spark.range(0, 100, 1, 6).select(F.concat(F.lit("text "), "id").alias("text"))
    assert [in_partitions(rows, n).rdd.getNumPartitions() for n in (None, 3, 6, 9)] == [6, 6, 6, 9]
    assert sorted(text_ngram_counts(rows, partitions=9).collect()) == sorted(text_ngram_counts(rows).collect())
