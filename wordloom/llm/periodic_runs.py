"""Periodic runs: stretches of text that repeat the same words several times in a row."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
FOUND = pa.struct({"runs": pa.list_(RUN), "collapsed": pa.string()})

#: A run holds its first words at least this often, and at least so many words in all.
MIN_REPEATS, MIN_WORDS = 4, 6

#: Bytes of text whose words a task holds at a time; a longer text is taken alone.
CHUNK_BYTES = 4 << 20

#: Of the two rolling hashes that compare stretches of words: modulus and base.
HASHES = ((2_147_483_647, 1_000_003), (2_147_483_629, 69_069))


def lyndon_lengths(letters: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    This is the first phase of Baier's suffix sorter.  Suffixes start out grouped by
    their first letter.  Groups are taken from the highest down.  Each place of a
    group looks for the nearest place before it that is still to be taken; its prefix
    grows by the group's own once for each place that points to it, and it moves
    to a new group just above its old one.  When a group is taken, its places share
    their longest Lyndon word, so no sorting within groups is needed.
    """
    n = len(letters)
    by_letter: dict[int, list[int]] = defaultdict(list)
    for at, letter in enumerate(letters):
        by_letter[letter].append(at)
    groups = [by_letter[letter] for letter in sorted(by_letter)]
    group = [0] * n
    for number, places in enumerate(groups):
        for at in places:
            group[at] = number
    lengths = [1] * len(groups)
    lower, upper = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    # Neighbours among the places still to be taken; -1 and n stand for none.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    longest = [0] * n
    current = len(groups) - 1
    while current >= 0:
        size, followers = lengths[current], {}
        for at in groups[current]:
            if group[at] != current:
                continue
            longest[at] = size
            left, right = before[at], after[at]
            after[left], before[right] = right, left
            if left >= 0:
                followers[left] = followers.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in followers.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True):
            new, above = len(groups), upper[old]
            groups.append(moved[times, old])
            lengths.append(lengths[old] + times * size)
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for at in groups[new]:
                group[at] = new
        groups[current] = []
        current = lower[current]
    return longest


class Extensions:
    """How far two stretches of a text agree, by rolling hashes and halving steps."""

    def __init__(self, letters: np.ndarray, shift: int = 0):
        self.n = n = len(letters)
        self.sums = []
        for modulus, base in HASHES:
            powers = np.ones(n + 1, np.uint64)
            known, factor = 1, base + shift
            while known <= n:
                more = min(known, n + 1 - known)
                powers[known:known + more] = powers[:more] * np.uint64(factor) % np.uint64(modulus)
                known, factor = known + more, factor * factor % modulus
            terms = (letters.astype(np.uint64) + np.uint64(1)) % np.uint64(modulus) * powers[:n] % np.uint64(modulus)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
            self.sums.append((np.uint64(modulus), powers, sums))

    def equal(self, i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` letters from ``i`` equal those from ``j``, which is not before ``i``."""
        same = np.ones(len(i), bool)
        for modulus, powers, sums in self.sums:
            first, second = (sums[i + size] - sums[i]) % modulus, (sums[j + size] - sums[j]) % modulus
            same &= first * powers[j - i] % modulus == second
        return same

    def common(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """Letters that agree from ``i`` and ``j`` on (``step`` 1), or that end just before them (-1)."""
        agreed = np.zeros(len(i), np.int64)
        size = 1 << max(self.n, 1).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(j + agreed + size <= self.n if step > 0 else i - agreed - size >= 0)
            skip = agreed[fits] if step > 0 else -agreed[fits] - size
            agreed[fits[self.equal(i[fits] + skip, j[fits] + skip, size)]] += size
        return agreed


def find_runs(letters: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, length and period of every run in ``letters``, by start, then period.

    A run is a longest possible stretch with smallest period p, at least
    ``min_repeats`` (2 or more) periods and ``min_words`` long.  Every run has a place where
    the longest Lyndon word, under the order of the letters or its reverse, is one
    period long; extending it both ways gives the run.
    """
    n, shift = len(letters), 0
    ranks = np.unique(letters, return_inverse=True)[1].astype(np.int64)
    roots = []
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        start = np.arange(n)
        end = start + period
        # Unless a letter next to the root agrees with the one a period away, it extends nowhere.
        grows = (end < n) & (ranks[np.minimum(end, n - 1)] == ranks) if n else np.zeros(0, bool)
        grows |= (start > 0) & (ranks[start - 1] == ranks[end - 1]) if n else False
        roots.append(np.stack([start[grows], period[grows]], 1))
    start, period = np.concatenate(roots).T
    while True:
        extensions = Extensions(ranks, shift)
        back = extensions.common(start, start + period, -1)
        length = back + period + extensions.common(start, start + period, 1)
        kept = length >= np.maximum(min_words, min_repeats * period)
        runs = np.unique(np.stack([start - back, period, length], 1)[kept], axis=0)[:, [0, 2, 1]]
        if all(np.array_equal(ranks[a:a + size - p], ranks[a + p:a + size]) for a, size, p in runs.tolist()):
            return runs
        shift += 1  # two different stretches had the same hashes: compare with other bases


def _may_repeat(text: np.ndarray, words: np.ndarray, min_repeats: int, min_words: int) -> np.ndarray:
    """Places that can lie in a run: each word of a run occurs ``min_repeats`` times in it.

    Rarer words cut their text into pieces, in which words are counted again until
    nothing changes.  ``text`` numbers the texts that the ``words`` belong to.
    """
    places = np.arange(len(words))
    while len(places):
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        first = np.union1d(first, np.flatnonzero(np.diff(text[places], prepend=-1)))
        sizes = np.diff(first, append=len(places))
        piece = np.repeat(np.arange(len(first)), sizes)
        _, which, times = np.unique(piece * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        kept = (times[which] >= min_repeats) & (sizes[piece] >= min_words)
        if kept.all():
            break
        places = places[kept]
    return places


def runs_of_texts(texts: list[list[bytes]], min_repeats: int = MIN_REPEATS,
                  min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs of each text, given as its words."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(text) for text in texts], np.int64)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    text, offset = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    places = _may_repeat(text, words, min_repeats, min_words)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(places):
        return found
    # The pieces follow each other, each after a letter of its own that no run can hold.
    cut = (np.diff(places, prepend=-2) != 1) | (np.diff(text[places], prepend=-1) != 0)
    at = np.arange(len(places)) + np.cumsum(cut)
    letters = np.arange(at[-1] + 1) + len(numbers)
    letters[at] = words[places]
    origin = np.zeros(len(letters), np.int64)
    origin[at] = places
    for start, length, period in find_runs(letters, min_repeats, min_words).tolist():
        place = origin[start]
        found[text[place]].append((int(place - offset[text[place]]), length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The texts as lists of their words, so many at a time as ``CHUNK_BYTES`` allows."""
    chunk, size = [], 0
    for text in texts:
        value = (text.as_py() or "").encode()
        if chunk and size + len(value) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(value.split())  # of bytes, this splits at space and \t to \r only
        size += len(value)
    if chunk:
        yield chunk


def collapse_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Add the periodic ``runs`` of every text and the text ``collapsed`` to one period of each.

    Words are separated by spaces, tabs and line ends.  ``runs`` lists start (word
    number from 0), length and period in words, by start, then period.
    ``collapsed`` has the words that are left, joined by single spaces.  Null, empty and blank texts
    have no runs and collapse to the empty string.  Existing columns with these
    names are replaced.  A task holds the words of one text, or of a few megabytes of short ones.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in _chunks(texts):
            for words, own in zip(chunk, runs_of_texts(chunk, min_repeats, min_words)):
                rows.append({"runs": [dict(zip(RUN.names, run)) for run in own],
                             "collapsed": without_repeats(words, own)})
        return pa.array(rows, FOUND)

    # Not deterministic to the planner, so that it is evaluated once however often it is used.
    one = df.select("*", found.asNondeterministic()(F.col(text)).alias("_found"))
    return one.withColumns({runs: F.col("_found.runs"), collapsed: F.col("_found.collapsed")}).drop("_found")
