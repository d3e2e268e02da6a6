"""N-gram Jaccard join: texts whose sets of word n-grams overlap by at least a threshold.

MinHash signatures are cut into bands.  Texts that agree on a whole band are
candidates; their full n-gram sets are then compared.

Copies of one text are compared once.  Candidates are gathered into groups that
share bands, and the sets of a group meet in blocks of bounded size.  A block
pair reports how many links each text has and a spanning tree of its links, so a
group of any size never turns into a table of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.shingles import flat_lists, mix, ngram_hashes, word_hashes
from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
HASHES = 256

#: A block of a group holds about this many texts and this many n-grams at most.
BLOCK_TEXTS = 256
BLOCK_GRAMS = 200_000

# n-grams whose presence is compared at a time when two blocks meet.
_COLUMNS = 4096


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL,
              hashes: int = HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that still find a pair at the threshold.

    A pair of similarity s agrees on some band with probability
    1 - (1 - s^rows)^bands.  Longer bands give fewer false candidates.
    """
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold ** rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at {threshold}")


def _band_keys(grams: np.ndarray, borders: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band; texts without n-grams have none (zeros)."""
    full = np.flatnonzero(np.diff(borders))
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    keys = np.zeros((len(borders) - 1, bands), np.uint64)
    # Texts are taken a few at a time, so that their n-grams stay in the processor's cache.
    cuts = np.searchsorted(borders[full], np.arange(0, len(grams) + 1, 16_384))
    for low, high in zip(cuts, [*cuts[1:], len(full)]):
        if low == high:
            continue
        some = full[low:high]
        own = grams[borders[some[0]]:borders[some[-1] + 1]]
        starts = borders[some] - borders[some[0]]
        for band in range(bands):
            key = np.full(len(some), band + 1, np.uint64)
            for seed in seeds[band * rows:(band + 1) * rows]:
                key = mix(key + np.minimum.reduceat((own ^ seed) * (seed | np.uint64(1)), starts))
            keys[some, band] = key
    return keys


def signatures(df: DataFrame, text: str, ngram: int, bands: int, rows: int) -> DataFrame:
    """Add ``bands`` (keys of the text's bands, empty without words) and ``grams`` (their number)."""

    @F.arrow_udf("struct<bands:array<bigint>,grams:int>")
    def sign(words: pa.Array) -> pa.Array:
        grams, borders = ngram_hashes(*flat_lists(words), ngram)
        keys = _band_keys(grams, borders, bands, rows).view(np.int64)
        counts = np.diff(borders)
        kept = keys[counts > 0].ravel()
        ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.array(kept)),
             pa.array(counts.astype(np.int32))], ["bands", "grams"])

    signed = df.withColumn("_signature", sign.asNondeterministic()(word_hashes(text)))
    return signed.select(*df.columns, "_signature.bands", "_signature.grams")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each left set shares with each right set; sets are arrays without repeats."""
    _, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    # A value that occurs once can't be shared.
    twice = np.bincount(codes)[codes] > 1
    _, codes = np.unique(codes[twice], return_inverse=True)
    rows = rows[twice]
    shared = np.zeros((len(left), len(right)))
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, _COLUMNS):
        some = slice(*np.searchsorted(codes, [low, low + _COLUMNS]))
        present = np.zeros((len(left) + len(right), _COLUMNS), np.float32)
        present[rows[some], codes[some] - low] = 1
        shared += present[:len(left)] @ present[len(left):].T
    return shared


def links_between(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float) -> pd.DataFrame:
    """Compare two blocks, or one with itself: ``node, links, root``.

    ``links`` counts the documents behind linked texts.  ``root`` is a text that
    the node is joined with by links of this block pair.
    """
    same = right is None
    right = left if same else right
    sets = [[np.unique(x) for x in side["grams"]] for side in ((left,) if same else (left, right))]
    shared = _shared_counts(sets[0], sets[-1])
    sizes = [np.array([len(x) for x in side]) for side in sets]
    linked = shared >= threshold * (sizes[0][:, None] + sizes[-1][None, :] - shared) - 1e-9
    if same:
        np.fill_diagonal(linked, False)
    nodes = left["node"].to_numpy() if same else np.concatenate([left["node"], right["node"]])
    links = linked @ right["copies"].to_numpy()
    if not same:
        links = np.concatenate([links, left["copies"].to_numpy() @ linked])
        edge = np.zeros((len(nodes), len(nodes)), bool)
        edge[:len(left), len(left):] = linked
        linked = edge | edge.T
    root = np.full(len(nodes), -1)
    for start in range(len(nodes)):
        if root[start] < 0:
            root[start], todo = start, [start]
            while todo:
                near = np.flatnonzero(linked[todo.pop()] & (root < 0))
                root[near] = start
                todo.extend(near.tolist())
    return pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def _compare(candidates: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """``node, links, root`` from every pair of blocks; see ``links_between``.

    ``candidates`` has node, copies, words, component and blocks: the number of
    blocks that its component is cut into.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meets = (candidates.withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def grams(words: pd.Series) -> list[np.ndarray]:
        flat = flat_lists(pa.array(words, pa.list_(pa.int64())))
        values, borders = ngram_hashes(*flat, ngram)
        return np.split(values, borders[1:-1])

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted, so a group is complete when the next one begins."""
        key, rest = ["component", "low", "high"], None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            last = (rest[key] == rest[key].iloc[-1]).all(axis=1)
            if not last.all():
                yield from (group for _, group in rest[~last].groupby(key, sort=False))
                rest = rest[last]
        if rest is not None and len(rest):
            yield rest

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches):
            group = group.assign(grams=grams(group["words"]))
            if group["low"].iloc[0] == group["high"].iloc[0]:
                yield links_between(group, None, threshold)
            else:
                first = group["block"] == group["low"]
                if first.any() and not first.all():
                    yield links_between(group[first], group[~first], threshold)

    return (meets.select("component", "low", "high", "block", "node", "copies", "words")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInPandas(compare, "node bigint, links bigint, root bigint"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", ngram: int = NGRAM,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``key, class_id, n_links`` for every row of ``df``.

    Two rows are linked when their sets of ``ngram``-word runs, lower case and
    split at white space, have a Jaccard similarity of ``threshold`` or more.
    ``n_links`` counts a row's linked rows, copies included.  ``class_id`` is the
    smallest key among all rows that links join, directly or through others.  A
    text of fewer words counts as one run; a text without words, or null, links
    with nothing.  Keys must be unique integers: rows that repeat a key keep one
    result each, a null key comes back with null class.
    """
    bands, rows = band_plan(threshold, recall)
    texts = df.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))
    signed = stored(signatures(texts, "text", ngram, bands, rows).select(
        "node", "bands", "grams",
        F.md5(F.regexp_replace(F.trim(F.lower("text")), r"\s+", " ")).alias("digest")), "signatures")

    # Copies have equal digests; the one with the smallest key stands for all.
    copies = signed.where((F.col("grams") > 0) & F.col("node").isNotNull()).groupBy("digest").agg(
        F.min_by(F.struct("node", "bands", "grams"), "node").alias("first"),
        F.countDistinct("node").alias("copies"))
    distinct = stored(copies.select("digest", "first.*", "copies"), "distinct_texts")

    keys = distinct.select("node", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("texts")).where(
        F.col("texts") > 1)
    shared = keys.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    groups = stored(connected_components(shared), "candidate_groups")

    sized = distinct.select("node", "copies", "grams").join(groups, "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    # Texts are hashed after the join: they take less room in a shuffle than their hashes.
    candidates = sized.join(blocks, "component").join(texts, "node").withColumn(
        "words", word_hashes("text")).drop("text")
    compared = stored(_compare(candidates, ngram, threshold), "links")

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = distinct.join(links, "node", "left").join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    with_words = F.when(F.col("grams") > 0, F.col("digest"))
    return signed.select("node", with_words.alias("digest")).join(found, "digest", "left").select(
        F.col("node").alias(key), F.coalesce("class_id", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
