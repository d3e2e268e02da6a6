"""License scans by diagonal voting.

Each rolling run of words in a text is looked up among those of the templates.  A
hit at word i of the text and word j of a template votes for the diagonal i - j: a
quotation of the template votes for one diagonal again and again, and an inserted
or missing word shifts it to a neighbouring one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

#: Words in a run, for phrases and short notices, and for whole license texts, which share shorter
#: runs with any prose.
RUN, TEXT_RUN = 3, 5

#: Phrases that name a license; each place must match word by word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that put a work under a license.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 2": "gpl-2",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

#: Whole license texts, each in a file named by its label.
TEXTS = Path(__file__).parent / "license_texts"

#: Diagonals this close belong to one quotation.
NEAR = 3

#: Runs that a quotation must hold: so many, or this part of a shorter template's.
QUOTED, COVERED = 20, 0.6

#: Part of a quotation's own runs that must be the template's.
DENSE = 0.6

_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, _WORD_BREAK), lambda w: w != "")


def license_texts() -> dict[str, str]:
    """Text and label of every whole license text."""
    return {path.read_text(): path.stem for path in sorted(TEXTS.glob("*.txt"))}


def _runs(words: Column, size: int) -> Column:
    """``at, run``: hash of every run of ``size`` words and its place."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))), lambda w, i: F.struct(
        i.alias("at"), F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))).alias("run")))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
                  texts: dict[str, str]) -> DataFrame:
    """``run, template, label, exact, size, template_at, runs`` for every run of every template.

    ``size`` is the number of words in its runs, ``runs`` their number.  The table's size is fixed by the templates.
    """
    rows = [(text, label, templates is phrases, templates is texts)
            for templates in (phrases, notices, texts) for text, label in templates.items()]
    known = None
    for size in (RUN, TEXT_RUN):
        own = [(text, label, exact) for text, label, exact, long in rows if (size == TEXT_RUN) == long]
        entries = F.array(*(F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                            for text, label, exact in own))
        part = spark.range(1).select(F.explode(entries).alias("t")).select(
            "t.*", license_words(F.col("t.text")).alias("words")).select(
            F.xxhash64("text").alias("template"), "label", "exact", F.lit(size).alias("size"),
            (F.size("words") - size + 1).alias("runs"), F.explode(_runs(F.col("words"), size)).alias("r")).select(
            "r.run", "template", "label", "exact", "size", F.col("r.at").alias("template_at"), "runs")
        known = part if known is None else known.union(part)
    return known


def _best_of_each_place(places: Column) -> Column:
    """``places`` without quotations that lie mostly inside one with more votes, or of a shorter template.

    License texts share sentences, so one quotation votes for several of them.
    """
    def beaten(x: Column) -> Column:
        def better(y: Column) -> Column:
            common = F.least(x["last"], y["last"]) - F.greatest(x["first"], y["first"]) + 1
            ranks = [F.struct(p["votes"], -p["runs"], p["label"], p["first"]) for p in (y, x)]
            return ~y["exact"] & (2 * common > x["last"] - x["first"] + 1) & (ranks[0] > ranks[1])

        return ~x["exact"] & F.exists(places, better)

    return F.filter(places, lambda x: ~beaten(x))


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, texts: dict[str, str] | None = None) -> DataFrame:
    """``key, n_words, found`` for every row: the places where a license is named or quoted.

    ``phrases``, ``notices`` and whole license ``texts`` (by default those of this package) map
    a template to its label.  ``found`` is an array of structs: label, exact (a phrase, word by
    word), first word, last word and score, the part of the place's runs that are the
    template's.  Any part of a template counts that is long enough.  Where several
    templates claim a place, the best one keeps it.  A null text has no words.
    Rows equal in key and text give one result.
    """
    words = df.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"),
                      license_words(F.coalesce(text, F.lit(""))).alias("words"))
    known = template_runs(df.sparkSession, phrases, notices, license_texts() if texts is None else texts)
    # A row of its own keeps texts without any hit: its run is null and joins with nothing.  With it
    # no array is empty; the outer form spares a filter that would compute all runs once more.
    nothing = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("bigint").alias("run")))
    runs = words.select("_key", "_text", F.size("words").alias("n_words"), F.concat(
        nothing, _runs(F.col("words"), RUN), _runs(F.col("words"), TEXT_RUN)).alias("runs")).select(
        "_key", "_text", "n_words", F.inline_outer("runs"))
    # The templates' runs number some ten thousand, so they are sent to every task.
    hits = runs.join(F.broadcast(known), "run", "left").where(F.col("template").isNotNull() | (F.col("at") < 0))
    text_key, template = ["_key", "_text", "n_words"], ["template", "label", "exact", "size", "runs"]
    votes = hits.groupBy(*text_key, *template, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))

    # Exact phrases keep to one diagonal; others merge while the next diagonal is near.
    same = Window.partitionBy(*text_key, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(same) > NEAR), F.lit(True))
    spans = votes.withColumn("span", F.sum(apart.cast("int")).over(same)).groupBy(*text_key, *template, "span").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    score = F.least(F.col("votes") / (F.col("last") - F.col("first") + 1), F.lit(1.0))
    verified = F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(
        (score >= DENSE) & (F.col("votes") >= F.least(F.lit(QUOTED), COVERED * F.col("runs"))))
    kept = spans.where(F.col("template").isNull() | verified).withColumn("score", score).withColumn(
        "last", F.col("last") + F.col("size") - 1)

    # Places that touch are compared with each other; a text may hold very many that don't.
    in_order = Window.partitionBy(*text_key).orderBy("first", "last", "template")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    group = F.sum(F.coalesce((F.col("first") > reached).cast("int"), F.lit(1))).over(in_order)
    place = F.struct("label", "exact", F.col("first").cast("bigint").alias("first"), F.col("last").cast("bigint").alias("last"),
                     "score", "votes", "runs")
    groups = kept.withColumn("group", group).groupBy(
        *text_key, "group").agg(F.collect_list(F.when(F.col("template").isNotNull(), place)).alias("places"))
    return groups.groupBy(*text_key).agg(F.array_sort(F.flatten(F.collect_list(
        _best_of_each_place(F.col("places"))))).alias("found")).select(
        F.col("_key").alias(key), F.col("n_words").cast("bigint").alias("n_words"),
        F.transform("found", lambda x: x.dropFields("votes", "runs")).alias("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: license phrases by place, and all labels found."""
    exact = F.filter("found", lambda x: x["exact"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(F.transform(exact, lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda x: x["first"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))
