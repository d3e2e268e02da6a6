"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; a pair of centroids
is a cell.  A query visits cells in order of summed distance, found with a heap,
until enough vectors are covered, and the vectors in them are ranked by their exact
cosine.  Queries and vectors meet in blocks of bounded size, and a block returns
only the nearest few of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

NEAREST = 5
CENTROIDS = 32

#: Codebooks are fitted on this many vectors at most; the index holds all.
SAMPLE = 20_000

#: A query visits the nearest cells that together hold this part of all vectors.  Directions that
#: are spread evenly, as here, need many cells; clustered ones reach the same recall with fewer.
VISITED = 0.6

BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1_000


def codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means, from a fixed random start."""
    random = np.random.default_rng(0)
    centroids = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        for j in np.unique(nearest):
            centroids[j] = points[nearest == j].mean(axis=0)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own squared length."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Cells by summed distance until they hold ``enough`` vectors.

    With both halves sorted, a cell can only come after its left and upper
    neighbours, so the heap holds just the border of the visited cells.
    """
    by_first, by_second = np.argsort(first), np.argsort(second)
    heap, seen, cells, held = [(0.0, 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, a, b = heapq.heappop(heap)
        cells.append((int(by_first[a]), int(by_second[b])))
        held += counts[cells[-1]]
        for a2, b2 in ((a + 1, b), (a, b + 1)):
            if a2 < len(first) and b2 < len(second) and (a2, b2) not in seen:
                seen.add((a2, b2))
                heapq.heappush(heap, (first[by_first[a2]] + second[by_second[b2]], a2, b2))
    return cells


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query in this block, by exact cosine."""
    found = []
    if len(queries) and len(vectors):
        base, ids = np.stack(vectors["vector"]), vectors["id"].to_numpy()
        lengths, cells = np.sqrt((base * base).sum(axis=1)), vectors["second"].to_numpy()
        for query, vector, visited in zip(queries["id"], queries["vector"], queries["visited"]):
            near = np.flatnonzero(np.isin(cells, visited) & (ids != query))
            rough = base[near] @ vector / lengths[near]
            if len(near) > k:
                # Rounding may differ between rows here, so near ties stay in.
                worst = np.partition(rough, -k)[-k]
                near = near[rough >= worst - 1e-9 * np.sqrt(vector @ vector)]
            score = (base[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[near], -score))[:k]
            found += [(query, ids[near[i]], score[i]) for i in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       k: int = NEAREST, centroids: int = CENTROIDS, visited: float = VISITED) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` nearest rows of ``df`` that were found.

    Both tables hold integer keys and vectors of one length.  A query's own key is
    no neighbour; ties go to the smaller key.  Vectors that are null, all zero, or
    hold null or non-finite numbers take no part, neither do null keys.
    """
    spark = df.sparkSession

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    result = "query_id bigint, vec_id bigint, score double"
    sample = valid(df).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    half = len(sample["vector"].iloc[0]) // 2

    def halves(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        unit = np.stack(vectors)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        return unit[:, :half], unit[:, half:]

    books = [codebook(points, centroids) for points in halves(sample["vector"])]

    def assign(batches):
        for rows in batches:
            if len(rows):
                first, second = (_distances(x, book).argmin(axis=1) for x, book in zip(halves(rows["vector"]), books))
                yield rows.assign(first=first, second=second)

    index = stored(valid(df).mapInPandas(assign, "id bigint, vector array<double>, first int, second int"), "index")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in index.groupBy("first", "second").count().collect():
        counts[row["first"], row["second"]] = row["count"]
    blocks = [int(-(-n // BLOCK_VECTORS)) for n in counts.sum(axis=1)]

    def route(batches):
        """A query goes to every block of each first centroid it visits, with the second ones."""
        for rows in batches:
            routed = []
            if len(rows):
                first, second = (_distances(x, book) for x, book in zip(halves(rows["vector"]), books))
                for i, (query, values) in enumerate(zip(rows["id"], rows["vector"])):
                    by_first: dict[int, list[int]] = {}
                    for a, b in visit(first[i], second[i], counts, visited * counts.sum()):
                        by_first.setdefault(a, []).append(b)
                    routed += [(query, values, a, block, b) for a, b in by_first.items() for block in range(blocks[a])]
            yield pd.DataFrame(routed, columns=["id", "vector", "first", "block", "visited"])

    asked = valid(queries)
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    part = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")
    routed = asked.mapInPandas(
        route, "id bigint, vector array<double>, first int, block int, visited array<int>").select("*", part)
    per_first = F.get(F.array(*map(F.lit, blocks)), F.col("first"))
    held = index.select("*", F.pmod(F.xxhash64("id"), per_first).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1))).alias("part"))
    meet = ["first", "block", "part"]
    found = routed.groupBy(*meet).cogroup(held.groupBy(*meet)).applyInPandas(
        lambda q, v: _nearest(q, v, k), result)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
