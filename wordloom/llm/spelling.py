"""Spelling variants: frequent words that are one letter away from a much more frequent word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import LOWER_ASCII, UPPER_ASCII
from wordloom.llm.storage import stored

#: A word is a longest possible run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"

MIN_LETTERS, MIN_COUNT = 5, 3

#: A word is taken for a variant of another that is at least this many times as frequent.
MORE_FREQUENT = 2

#: Groups of letters, one for each level of the trie; a last level holds all other letters.
GROUPS = ("th", "en", "aoc", "irs", "lud", "gf", "bé", "ó", "zm", "wè", "y", "xq", "vp", "ñk", "üç", "êö", "äß", "j")

#: Levels of the trie that are shared out over tasks: as many as it takes for a branch to hold no more words.
FIRST_LEVELS, BRANCH_WORDS = 4, 20_000

#: Branches are gathered into groups of about so many rows.
GROUP_ROWS = 100_000

#: A node is not split further when it has no more pairs than this to compare.
LEAF_PAIRS = 16_384

#: Room, in bits, for the letters of one level in the number that names a branch.  If a word
#: has more, its branch shares its number with another.
WIDTH, MOST_LEVELS = 5, 6


def words_of(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each occurrence of a ``word`` in ``text``, with only A to Z in lower case."""
    lower = F.translate(F.col(text), UPPER_ASCII, LOWER_ASCII)
    return df.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def frequent_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words with enough letters that occur often enough."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _branch(levels: int) -> Column:
    """The branch of the trie that ``word`` lies in: its length and the counts of its first levels in one number."""
    size = F.length("word").cast("bigint")
    counts = [size - F.length(F.translate("word", group, "")) for group in GROUPS[:levels]]
    return sum((n * (1 << WIDTH * at) for at, n in enumerate(counts)), size * (1 << WIDTH * levels))


def _ways(levels: int) -> list[int]:
    """What one changed letter can add to a branch's number, if that number then is no smaller.

    A surplus of one is spent on a level or below the first levels, and a deficit of
    one likewise, unless the other word is one letter longer.  Two words always
    differ by the same amount, so just one of them visits the other's branch.
    """
    steps = [0, *(1 << WIDTH * at for at in range(levels))]
    longer = 1 << WIDTH * levels
    same = {surplus - deficit for surplus in steps for deficit in steps}
    return sorted({way for way in same if way > 0} | {longer + surplus for surplus in steps})


def _replaced(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of equally long words that differ in one letter; ``letters`` has a row per place."""
    apart = np.zeros(len(a), np.uint8)
    for row in letters:
        apart += row[a] != row[b]
        few = apart <= 1
        a, b, apart = a[few], b[few], apart[few]
    return a[apart == 1], b[apart == 1]


def _inserted(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs in which ``b`` is ``a`` with one more letter."""
    passed = np.zeros(len(a), bool)
    for row, following in zip(letters[:-1], letters[1:]):
        passed |= row[a] != row[b]
        fits = ~passed | (row[a] == following[b])
        a, b, passed = a[fits], b[fits], passed[fits]
    return a, b


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letters of each group, and of no group, in every word."""
    level_of = np.full(int(letters.max()) + 1, len(GROUPS))
    for level, group in enumerate(GROUPS):
        known = np.array([ord(letter) for letter in group])
        level_of[known[known < len(level_of)]] = level
    counts = np.zeros((letters.shape[1], len(GROUPS) + 1), np.int32)
    for row in letters:
        there = np.flatnonzero(row)
        counts[there, level_of[row[there]]] += 1
    return counts


def near_words(words: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words`` that are one letter apart, each pair both ways.

    At least one word of a pair is at ``home`` in this branch of the trie.

    The words at home form a trie, whose levels are the numbers of letters of each
    group.  Words as long, and those one letter shorter, go down it together, depth first.
    Each may pass one surplus letter, and if as long one deficit; those that reach a
    leaf are compared with its words.
    """
    text = words.astype(str)
    letters = np.ascontiguousarray(text.view(np.uint32).reshape(len(words), -1).T)
    if letters.max() < 256:
        letters = letters.astype(np.uint8)
    sizes = (letters != 0).sum(0)
    counts = _letter_counts(letters)
    for size in np.unique(sizes[home]):
        trie = np.flatnonzero(home & (sizes == size))
        trie = trie[np.lexsort(counts[trie].T[::-1])]
        for deficit, compare in ((1, _replaced), (0, _inserted)):
            seekers = np.flatnonzero(sizes == size - 1 + deficit)
            budget = np.full(len(seekers), 1, np.int32), np.full(len(seekers), deficit, np.int32)
            for a, b in _descend(trie, counts, seekers, *budget):
                a, b = compare(letters[:size], a, b)
                yield a, b
                # Equally long words at home find each other both ways; others meet only here.
                once = ~home[a] | (sizes[a] < size)
                yield b[once], a[once]


def _descend(trie: np.ndarray, counts: np.ndarray, seekers: np.ndarray, surplus: np.ndarray,
             deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a seeker and a word of the ``trie`` that meet at a leaf, some thousands at a time."""
    nodes = [(0, len(trie), 0, seekers, surplus, deficit)] if len(seekers) else []
    while nodes:
        low, high, level, seekers, surplus, deficit = nodes.pop()
        if level == counts.shape[1] or (high - low) * len(seekers) <= LEAF_PAIRS:
            rows = max(LEAF_PAIRS * 4 // (high - low), 1)
            for at in range(0, len(seekers), rows):
                some = seekers[at:at + rows]
                yield np.repeat(some, high - low), np.tile(trie[low:high], len(some))
            continue
        own, wanted = counts[trie[low:high], level], counts[seekers, level]
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), high - low]
        for start, end in zip(edges, edges[1:]):
            more = own[start] - wanted
            left, short = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            alive = np.flatnonzero((left >= 0) & (short >= 0))
            if len(alive):
                nodes.append((low + start, low + end, level + 1, seekers[alive], left[alive], short[alive]))


def _search(table: pa.Table) -> pa.Table:
    """``word, near, near_n`` for each word and each word near it among the branches in ``table``."""
    table = table.sort_by("branch")
    branch, home, words = (table[name].to_numpy() for name in ("branch", "home", "word"))
    edges = [0, *(np.flatnonzero(np.diff(branch)) + 1).tolist(), len(branch)]
    pairs = [np.zeros((2, 0), np.int64)]
    for start, end in zip(edges, edges[1:]):
        if home[start:end].any():
            pairs += [np.stack(pair) + start for pair in near_words(words[start:end], home[start:end])]
    a, b = np.concatenate(pairs, axis=1)
    return pa.table([table["word"].take(a), table["word"].take(b), table["n"].take(b)],
                    names=["word", "near", "near_n"])


def _near(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form``: the number of near words, and the most frequent of them."""
    levels = FIRST_LEVELS
    while levels < MOST_LEVELS and (words.groupBy(_branch(levels)).count().agg(
            F.max("count")).first()[0] or 0) > BRANCH_WORDS:
        levels += 1
    ways = _ways(levels)
    visits = F.explode(F.array(*(F.lit(way).cast("bigint") for way in [0, *ways])))
    sent = words.select("word", "n", _branch(levels).alias("own"), visits.alias("way")).select(
        "word", "n", (F.col("own") + F.col("way")).alias("branch"), (F.col("way") == 0).alias("home"))
    groups = words.count() * (len(ways) + 1) // GROUP_ROWS + 1
    found = sent.groupBy(F.pmod(F.xxhash64("branch"), F.lit(groups))).applyInArrow(
        _search, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.near").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that following the forms leads to.

    Each round doubles the steps taken.  A form is at least twice as frequent as its
    word, so the number of rounds grows with the logarithm of that of the largest count.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each row of ``words`` (``word, n``, no word twice).

    Two words are near if one inserted, deleted or replaced code point turns one into
    the other.  ``n_near`` counts a word's near words.  ``form`` is the most
    frequent of them (ties: the smallest), if it is at least twice as frequent; else it
    and its count ``form_n`` are null.  ``root`` is the end of the chain of forms, or the
    word itself.  Null and empty words are left out; no words give no rows.
    """
    words = stored(words.where(F.col("word") != "").select("word", "n"), "spelling-words")
    near = stored(_near(words), "spelling-near")
    known = words.join(near, "word", "left")
    is_form = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    known = stored(known.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
