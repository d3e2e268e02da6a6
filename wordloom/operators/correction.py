"""'Did you mean': the most similar known phrase for a term that begins none.

If two strings are at most two changed characters apart and one is cut into three
pieces, at least one piece is left whole in the other, at most two places away.
Known phrases are therefore listed under their pieces, and a term looks up its own
pieces, instead of being compared with every phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
PIECES = MAX_DISTANCE + 1

#: Beginnings of known phrases are listed up to this length; longer terms compare the rest.
LISTED_LETTERS = 24


def without_known_beginnings(terms: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``terms`` (``term``) with which no ``phrase`` of ``known`` begins."""
    listed = F.sequence(F.lit(1), F.least(F.length("phrase"), F.lit(LISTED_LETTERS)))
    begun = known.where(F.length("phrase") > 0).select("phrase", F.explode(listed).alias("size")).select(
        F.substring("phrase", F.lit(1), F.col("size")).alias("begun"),
        # Only the longest listed beginning needs the phrase itself, for what comes after it.
        F.when(F.col("size") == LISTED_LETTERS, F.col("phrase")).alias("whole")).distinct()
    asked = terms.withColumn("begun", F.substring("term", 1, LISTED_LETTERS))
    short = F.length(asked["term"]) < LISTED_LETTERS
    return asked.join(begun, (asked["begun"] == begun["begun"]) & (short | begun["whole"].startswith(asked["term"])),
                      "left_anti").drop("begun")


def _piece(size: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces of a string with ``size`` characters."""
    start, end = (F.floor(size * at / PIECES).cast("int") for at in (number, number + 1))
    return start, end - start


def _pieces_of_known(known: DataFrame) -> DataFrame:
    """``phrase, weight, size, number, piece``: every known phrase under each of its pieces."""
    start, length = _piece(F.length("phrase"), F.col("number"))
    return known.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))).select(
        "phrase", "weight", F.length("phrase").alias("size"), "number",
        F.substring("phrase", start + 1, length).alias("piece"))


def _pieces_of_terms(terms: DataFrame) -> DataFrame:
    """``term, size, number, piece``: what a phrase of each possible size would have in common with the term."""
    near = F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))
    sized = terms.select("term", F.explode(near).alias("longer")).select(
        "term", (F.length("term") + F.col("longer")).alias("size")).where("size > 0")
    numbered = sized.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    start, length = _piece(F.col("size"), F.col("number"))
    moved = numbered.withColumns({"start": start, "length": length}).withColumn("moved", F.explode(near)).withColumn(
        "at", F.col("start") + F.col("moved"))
    return moved.where((F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.length("term"))).select(
        "term", "size", "number", F.substring("term", F.col("at") + 1, F.col("length")).alias("piece")).distinct()


def correct_terms(terms: DataFrame, known: DataFrame) -> DataFrame:
    """``term, correction, distance, weight`` of each unknown term with a known phrase nearby.

    ``terms`` has distinct non-empty terms, ``known`` has ``phrase, weight``, no phrase twice.  A term
    with which some phrase begins is not unknown.  ``distance`` counts inserted, deleted and replaced
    characters, at most two.  The nearest phrase wins; ties go to the greater weight, then
    to the smaller phrase.
    """
    unknown = without_known_beginnings(terms.select("term"), known)
    pairs = _pieces_of_terms(unknown).join(_pieces_of_known(known), ["size", "number", "piece"])
    distance = F.levenshtein("term", "phrase", MAX_DISTANCE)
    near = pairs.select("term", distance.alias("distance"), (-F.col("weight")).alias("weight"), "phrase").where("distance >= 0")
    return near.groupBy("term").agg(F.min(F.struct("distance", "weight", "phrase")).alias("best")).select(
        "term", F.col("best.phrase").alias("correction"), F.col("best.distance").cast("bigint").alias("distance"),
        (-F.col("best.weight")).alias("weight"))
