"""Secret scans: known credential forms, and random-looking strings found by their entropy."""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

SPANS = "array<struct<kind:string,start:int,end:int,entropy:double>>"

#: Order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of hexadecimal digits is taken whole, so only its first digit can start a match.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

#: Candidate strings for the entropy scan.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20

#: Alphabets, smallest first, and the bits per character that the best window of a string must
#: reach, by the string's least length.  99 of 100 random strings of that alphabet and length do.
LENGTHS = (20, 24, 32, 40, 64)
ALPHABETS = (
    (re.compile(r"[0-9]+"), (2.48, 2.63, 2.76, 2.84, 3.00)),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), (2.90, 3.00, 3.18, 3.28, 3.40)),
    (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), (3.34, 3.48, 3.60, 3.68, 3.82)),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), (3.40, 3.54, 3.68, 3.74, 3.88)),
    (re.compile(r"[0-9A-Za-z]+"), (3.64, 3.78, 3.88, 3.98, 4.08)),
    (re.compile(r".+"), (3.68, 3.74, 3.88, 3.98, 4.12)),
)

#: A key inside a longer string, as in name=key or a path.
INNER = re.compile(r"[A-Za-z0-9]{20,}")

#: Random-looking strings that are no secrets: paths and dashed words, identifiers in one case,
#: fixed digests of empty input, and documentation examples.
ALLOWED = (
    r"[A-Za-z]+([-_/=+][A-Za-z]+)*",
    r"[0-9]+([-_/=+][0-9]+)*",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(EXAMPLE|example|sample|placeholder).*",
    r"d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709",
)


def window_entropy(candidate: str, width: int = WINDOW) -> float:
    """The highest Shannon entropy (bits per character) of any window of ``width`` characters.

    Sliding by one character changes two counts, so only their two terms of
    sum(c * log2 c) are updated.
    """
    width = min(width, len(candidate))
    if not width:
        return 0.0
    terms = [0.0] + [c * math.log2(c) for c in range(1, width + 1)]
    counts: dict[str, int] = {}
    total = 0.0
    lowest = math.inf
    for i, char in enumerate(candidate):
        count = counts.get(char, 0)
        total += terms[count + 1] - terms[count]
        counts[char] = count + 1
        if i >= width - 1:
            lowest = min(lowest, total)
            left = candidate[i - width + 1]
            total += terms[counts[left] - 1] - terms[counts[left]]
            counts[left] -= 1
    return math.log2(width) - lowest / width


def looks_random(candidate: str, entropy: float) -> bool:
    """Whether the entropy is one that random strings of this alphabet and length reach."""
    limits = next(limits for alphabet, limits in ALPHABETS if alphabet.fullmatch(candidate))
    return entropy >= limits[max(bisect_right(LENGTHS, len(candidate)) - 1, 0)]


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, entropy)`` of every secret in ``text``, by start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans = [(kind, start, end, window_entropy(text[start:end])) for kind, start, end in found]
    taken, passed, reach = sorted((start, end) for _, start, end in found), 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        # Candidates come in order, so each known span is passed once.
        while passed < len(taken) and taken[passed][0] < end:
            reach = max(reach, taken[passed][1])
            passed += 1
        if start < reach or allowed.fullmatch(m[0]):
            continue
        entropy = window_entropy(m[0])
        if looks_random(m[0], entropy) or any(
                looks_random(inner, window_entropy(inner)) for inner in INNER.findall(m[0])
                if inner != m[0] and not allowed.fullmatch(inner)):
            spans.append(("entropy", start, end, entropy))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan(df: DataFrame, text: str = "text", spans: str = "spans",
         allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and entropy of each secret.

    Kinds are assigned passwords and keys, access-key ids, long hexadecimal runs,
    and ``entropy``: other strings with a random-looking window.  Strings that
    match one of ``allowed`` as a whole are never reported for their entropy
    alone.  A null or empty text has no spans.  An existing column named
    ``spans`` is replaced.
    """
    allow_list = "|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)"

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        allow = re.compile(allow_list)
        rows = [[dict(zip(("kind", "start", "end", "entropy"), span))
                 for span in find_secrets(value or "", allow)] for value in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "entropy": pa.float64()})))

    # Not deterministic to the planner, so that it is evaluated once however often it is used.
    return df.withColumn(spans, found.asNondeterministic()(F.col(text)))


def redact(df: DataFrame, text: str = "text", spans: str = "spans",
           mark: str = "[secret]") -> DataFrame:
    """Replace each reported span of ``text`` by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))
        ).otherwise(F.struct(F.concat(state["done"], between, F.lit(mark)).alias("done"),
                             span["end"].alias("at")))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text)))

    return df.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish))
                         .otherwise(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their places, and all places found."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
