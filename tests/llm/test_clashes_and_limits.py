"""Extra columns with names the operators use, long texts in linear time, and bounded memory."""

import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from wordloom.llm import byte_bpe, mixing, quality, secrets, sharding

NAMES = ["first", "cell", "end", "row", "cycle", "turn", "slot", "block", "place", "shard", "n_words", "kept", "weight", "blocks",
         "lines", "doc", "keys", "own"]


@pytest.fixture(scope="module")
def clashing(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text of "), "id").alias("text"), F.when(
        F.col("id") % 3 > 0, F.lit("web")).alias("source"), *(F.lit(7).alias(name) for name in NAMES),
        F.create_map(F.lit("a"), "id").alias("extra"))
    return rows.union(rows.limit(3))


@pytest.mark.parametrize("operator", [sharding.shard_rows, mixing.mix, quality.judge])
def test_clashing_columns(clashing, operator):
    result = operator(clashing)
    assert len(result.columns) == len(set(result.columns)) and set(clashing.columns) <= set(result.columns)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(row.doc_id for row in clashing.select("doc_id").collect())
    assert all(row.extra == {"a": row.doc_id} and row["first"] == 7 for row in rows)


def test_many_checksums_are_scanned_in_linear_time():
    # Made-up checksums; the known spans and the candidates both number a hundred thousand.
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(100_000)]
    allow = re.compile(r"(?!)")
    start = time.process_time()
    small = secrets.find_secrets("\n".join(lines[:10_000]), allow)
    middle = time.process_time()
    large = secrets.find_secrets("\n".join(lines), allow)
    assert (len(small), len(large)) == (10_000, 100_000)
    assert time.process_time() - middle < 40 * (middle - start)


def test_remembered_chunks_stay_within_their_characters():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoder = byte_bpe.ByteBpe(byte_bpe.model_bytes(ranks))
    pick = random.Random(1)
    texts = ["".join(chr(pick.randrange(0x4E00, 0x5000)) for _ in range(2_000)) for _ in range(30)]
    first = [encoder.encode(text) for text in texts]
    limit, byte_bpe.REMEMBERED_CHARS = byte_bpe.REMEMBERED_CHARS, 10_000
    try:
        assert [encoder.encode(text) for text in texts] == first
        assert sum(map(len, encoder._known)) <= 20_000
    finally:
        byte_bpe.REMEMBERED_CHARS = limit
