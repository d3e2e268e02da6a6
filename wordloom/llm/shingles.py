"""Hashed words of texts, and the rolling n-grams over them as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | Column) -> Column:
    """64-bit hashes of the lower-case words between white space; null text gives none."""
    words = F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))),
                    r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists as one unsigned array, and the n + 1 borders between the lists."""
    borders = np.frombuffer(lists.buffers()[1], "<i4")[lists.offset:lists.offset + len(lists) + 1]
    values = lists.values.to_numpy(zero_copy_only=False)[borders[0]:borders[-1]]
    return values.view(np.uint64), (borders - borders[0]).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order is random."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngram_hashes(words: np.ndarray, borders: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside each list, with their borders.

    A list of 1 to n - 1 words gives one hash of all its words; an empty list none.
    """
    sizes = np.diff(borders)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    out_borders = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(borders[:-1] - out_borders[:-1], counts) + np.arange(out_borders[-1])
    last = np.repeat(borders[1:], counts)
    grams = np.zeros(len(first), np.uint64)
    for k in range(n):
        at = first + k
        word = words[np.minimum(at, len(words) - 1)] if len(words) else grams
        grams = np.where(at < last, mix(grams + word + np.uint64(k + 1)), grams)
    return grams, out_borders
