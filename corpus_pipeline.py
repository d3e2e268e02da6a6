"""From raw documents to training tokens: quality rules, near-duplicates, secrets, mixing, encoding.

Each stage takes the documents that its predecessor kept and is written before the
next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import byte_bpe, mixing, near_duplicates, quality, secrets
from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table


def _with_text(df: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` with a new text and, where there is one, its length in ``n_chars``."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return df.select(*(changed.get(name, F.col(name)).alias(name) for name in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines shared across a source from the others."""
    return _with_text(quality.judge(docs).where("kept"), "cleaned", docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    first = near_duplicates.near_duplicates(docs).where(F.col("doc_id") == F.col("class_id"))
    return docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random-looking strings in every text."""
    return _with_text(secrets.redact(secrets.scan(docs)), "text", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its ``slot`` and ``place`` in the mix of sources, and lay them out by it."""
    return mixing.in_mixed_order(mixing.mix(docs)).select(*docs.columns, "slot", "place")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed, with their number, in the order of the mix.

    Stored files are not read in the order they were written in, so the rows are laid
    out anew by ``slot`` and ``place``, which the result keeps.
    """
    ordered = mixing.in_mixed_order(docs.select("doc_id", "source", "slot", "place", "text"))
    return byte_bpe.encode(ordered).select(
        "doc_id", "source", "slot", "place", byte_bpe.n_tokens().alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
