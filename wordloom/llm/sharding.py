"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A key belongs to the first point
clockwise from its own hash; if that shard is full, the key goes on clockwise to
the next shard with room.  Shards hold equal numbers of rows, at most one apart,
and a change in the number of shards moves few keys beyond those that must move.

The ring is cut into cells of fixed number.  Only the number of rows per cell is
needed to decide how many of them go where, so the driver handles one small table
whatever the data, and the rows are placed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

SHARDS = 16

#: Points of each shard on the ring.
VIRTUAL_NODES = 64

#: Cells of the ring, a power of two.  A cell's rows are numbered by one task.
CELL_BITS = 12


def ring_points(spark: SparkSession, shards: int, virtual_nodes: int, bits: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise."""
    nodes = spark.range(shards * virtual_nodes).select(
        F.shiftrightunsigned(F.xxhash64(F.lit("shard"), "id"), 64 - bits).alias("cell"),
        F.floor(F.col("id") / virtual_nodes).alias("shard"))
    return sorted((row.cell, row.shard) for row in nodes.collect())


def place_cells(counts: dict[int, int], points: list[tuple[int, int]], shards: int,
                cells: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(cell, first, end, shard, slot)``: rows first to end - 1 of a cell go to ``shard`` from ``slot``.

    Rows try their first shard clockwise, in ring order; those that find it full
    try the next one, until all have a place.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    clockwise: dict[int, list[int]] = {}
    ahead = [shard for _, shard in points]
    at = len(points)
    for cell in range(cells - 1, -1, -1):
        while at and points[at - 1][0] >= cell:
            at -= 1
        if cell in counts:
            clockwise[cell] = list(dict.fromkeys(ahead[at:] + ahead[:at]))
    placed = dict.fromkeys(counts, 0)
    for hop in range(shards):
        for cell in sorted(counts):
            if placed[cell] < counts[cell] and hop < len(clockwise[cell]):
                shard = clockwise[cell][hop]
                rows = min(counts[cell] - placed[cell], room[shard] - filled[shard])
                if rows:
                    yield cell, placed[cell], placed[cell] + rows, shard, filled[shard]
                    placed[cell] += rows
                    filled[shard] += rows


def shard_rows(df: DataFrame, key: str = "doc_id", shards: int = SHARDS,
               virtual_nodes: int = VIRTUAL_NODES, bits: int = CELL_BITS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless place in its shard (from 0).

    Rows with the same key lie in the same cell and are told apart by their other
    columns.  A null key hashes like any other.  Columns named ``shard`` or
    ``slot`` are replaced; an empty table stays empty.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    cell = F.shiftrightunsigned(F.xxhash64(F.lit("key"), key), 64 - bits)
    rows = df.withColumn("_cell", cell)
    counts = {row[0]: row[1] for row in rows.groupBy("_cell").count().collect()}
    points = ring_points(spark, shards, virtual_nodes, bits)
    places = stored(spark.createDataFrame(
        list(place_cells(counts, points, shards, 2 ** bits)),
        "_held bigint, _first bigint, _end bigint, shard int, slot bigint"), "shard_places")
    # Maps have no order.
    orderable = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(key), *orderable)
    numbered = rows.withColumn("_row", F.row_number().over(order) - 1)
    return numbered.join(places, (F.col("_cell") == F.col("_held")) & (F.col("_row") >= F.col("_first"))
                         & (F.col("_row") < F.col("_end"))).select(
        *df.columns, "shard", (F.col("slot") + F.col("_row") - F.col("_first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and place in it."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
