"""Mixing sources to target weights by a fair schedule of their blocks.

Each source is cut into blocks of equal size.  With a target share w, block i of a
source may start at slot floor(i / w) and must be placed before slot
ceil((i + 1) / w).  Filling each slot with the waiting block of the earliest
deadline keeps every source within one block of its share at every point.

The schedule covers the whole run and uses the exact weights, so no rounding adds
up.  It is made from one row per source and has one entry per block, not per
document, and each document finds its block's slot by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.ranks import with_running_total
from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

#: Characters in a block.  One task schedules all blocks, so choose larger ones for a run of more
#: than some million.
BLOCK_CHARS = 100_000

#: Slots that are filled before they are added to the schedule, as each addition copies a list.
STRETCH = 1000

#: A source's share grows with this power of its size: 1 keeps the given mix, 0 makes all equal.
TEMPER = 0.5


def tempered_weights(df: DataFrame, source: str = "source", text: str = "text",
                     power: float = TEMPER) -> DataFrame:
    """``source, weight``: each source's number of characters to a power; one row per source."""
    size = F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)
    return df.groupBy(source).agg(F.pow(size, F.lit(power)).alias("weight"))


def block_schedule(sources: DataFrame, source: str = "source") -> DataFrame:
    """``source, block, slot``: the slot of every block of every source; no slot stays empty.

    ``sources`` is a small table, one row per source, with a positive ``weight`` and the
    number of its ``blocks``.  While all sources last, each has placed its share of the
    slots so far, give or take less than one block.  When one runs out, the others go on in
    their own ratio.
    """
    rows = sources.where(F.col("blocks") > 0).agg(
        F.array_sort(F.collect_list(F.struct(F.col(source).alias("name"), F.col("weight").cast("double").alias("weight"),
                                             F.col("blocks").cast("bigint").alias("blocks")))).alias("given"),
        F.sum(F.col("weight").cast("double")).alias("all"), F.sum("blocks").alias("slots")).where(F.size("given") > 0)
    rows = rows.select("slots", F.transform("given", lambda s: s.withField("weight", s["weight"] / F.col("all"))).alias("sources"))

    def fill(state: Column, _: Column) -> Column:
        def next_block(entry: Column, i: Column) -> Column:
            done = F.get(state["done"], i)
            # A hair's breadth keeps exact shares, such as 3 / 0.1, from being rounded up.
            release = F.floor(done / entry["weight"] * (1 + 1e-12))
            deadline = F.ceil((done + 1) / entry["weight"] * (1 - 1e-12))
            return F.when(done < entry["blocks"], F.struct(
                (release > state["now"]).alias("early"), deadline.alias("deadline"), i.alias("i"), done.alias("block")))

        def place(chosen: Column) -> Column:
            entry = F.get("sources", chosen["i"])
            last = chosen["block"] + 1 == entry["blocks"]
            # Sources that have run out leave their slots to the others, whose time then passes faster.
            return F.struct(
                F.transform(state["done"], lambda n, i: F.when(i == chosen["i"], n + 1).otherwise(n)).alias("done"),
                (state["now"] + 1 / state["rest"]).alias("now"),
                F.when(last, F.greatest(state["rest"] - entry["weight"], F.lit(1e-12))).otherwise(state["rest"]).alias("rest"),
                F.concat(state["placed"], F.array(F.struct(chosen["i"].alias("i"), chosen["block"].alias("block")))).alias("placed"))

        # An array of one, so that the choice is made once and not for each use.
        return F.transform(F.array(F.array_min(F.transform("sources", next_block))), place)[0]

    def stretch(state: Column, number: Column) -> Column:
        nothing = F.expr("cast(array() as array<struct<i: int, block: bigint>>)")
        size = F.least(F.lit(STRETCH), F.col("slots") - number * STRETCH)
        begin = F.struct(state["done"].alias("done"), state["now"].alias("now"), state["rest"].alias("rest"), nothing.alias("placed"))
        filled = F.aggregate(F.sequence(F.lit(1).cast("bigint"), size), begin, fill)
        return F.transform(F.array(filled), lambda s: F.struct(
            s["done"].alias("done"), s["now"].alias("now"), s["rest"].alias("rest"),
            F.concat(state["stretches"], F.array(s["placed"])).alias("stretches")))[0]

    start = F.struct(F.transform("sources", lambda _: F.lit(0).cast("bigint")).alias("done"), F.lit(0.0).alias("now"),
                     F.lit(1.0).alias("rest"), F.expr("cast(array() as array<array<struct<i: int, block: bigint>>>)").alias("stretches"))
    numbers = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / STRETCH))
    stretches = rows.select("sources", F.posexplode(
        F.aggregate(numbers, start, stretch, lambda s: s["stretches"])).alias("number", "placed"))
    return stretches.select("sources", "number", F.posexplode("placed").alias("at", "p")).select(
        F.get("sources", F.col("p.i"))["name"].alias(source), F.col("p.block").alias("block"),
        (F.col("number").cast("bigint") * STRETCH + F.col("at")).alias("slot"))


def mix(df: DataFrame, weights: DataFrame | None = None, source: str = "source",
        text: str = "text", key: str = "doc_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``block``, ``slot`` and ``place``: read by slot, then place, the rows are mixed.

    ``block`` numbers a source's blocks of about ``block_chars`` characters, its
    rows being taken in a random but fixed order; ``slot`` is where the schedule
    puts the block, and ``place`` the characters of the source before the row.  No
    row is dropped: once a source has run out the others go on in their own ratio.
    Without ``weights`` (a row per source) the sources' own sizes are tempered.  A null source is a
    source like any other; rows of a source without a positive weight get null
    slots, which belong after all others.  Existing columns with these names are replaced.
    """
    if weights is None:
        weights = tempered_weights(df, source, text)
    df = df.drop("block", "slot", "place")
    chars = F.coalesce(F.length(text), F.lit(0)) + 1
    # A row longer than a block takes up the blocks that it covers: their slots stay empty.
    sizes = df.groupBy(F.col(source).alias("_sized")).agg(
        (F.floor((F.sum(chars) - 1) / block_chars) + 1).alias("blocks"))
    given = weights.where(F.col("weight") > 0).select(F.col(source).alias("_source"), "weight")
    schedule = stored(block_schedule(given.join(sizes, F.col("_source").eqNullSafe(F.col("_sized"))), "_source"),
                      "mix_schedule").select("_source", F.col("block").alias("_block"), "slot")
    placed = with_running_total(df, [source], [key], chars, "place").withColumn(
        "block", F.floor(F.col("place") / block_chars))
    return placed.join(schedule, F.col(source).eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")),
                       "left").select(*df.columns, "block", "slot", "place")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Lay the rows out so that reading files and rows in order gives the mix."""
    slot = F.coalesce("slot", F.lit(2 ** 62))
    return mixed.repartitionByRange(slot, "place").sortWithinPartitions(slot, "place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's block and the block's slot in the mix."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.length("text").alias("chars"), "text")
    return mix(documents).drop("text")
