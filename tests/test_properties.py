"""Property checks: phrase counts of random texts equal a plain Python count."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordloom.operators.ngrams import text_lines, text_ngram_counts
from wordloom.operators.words import word_count

# Letters, digits, punctuation, blanks, line terminators and letters whose case
# mapping leaves ASCII (Kelvin sign, dotted capital I); all made up for the test.
ALPHABET = "abcAB z09.,'-\t\x0b\xa0\r\nKİéΣ"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12)


def python_phrase_counts(values):
    counts = Counter()
    for text in values:
        for line in re.split(r"\r\n|\r|\n", text):
            words = re.sub(r"[^a-zA-Z]+", " ", line).strip().lower().split()
            for i in range(len(words)):
                for n in range(1, 6):
                    if i + n <= len(words):
                        counts[" ".join(words[i:i + n])] += 1
    return counts


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_phrase_counts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    got = {r["phrase"]: r["count"] for r in text_ngram_counts(df, "text").collect()}
    assert got == dict(python_phrase_counts(values))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_raw_tokens_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    assert got == dict(Counter(t for v in values for t in re.findall(r"[^ \t\n\r\f]+", v)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_occurrences_per_line_follow_the_length_law(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    lines = [r["line"] for r in text_lines(df, "text").collect()]
    total = sum(python_phrase_counts(values).values())
    lengths = [len(re.sub(r"[^a-zA-Z]+", " ", x).split()) for x in lines]
    assert total == sum(sum(max(0, n_words - n + 1) for n in range(1, 6)) for n_words in lengths)


words = st.sampled_from(["a", "b", "ab", "the", "of", "z"])
phrases = st.lists(words, min_size=1, max_size=4).map(" ".join)
count_tables = st.dictionaries(phrases, st.integers(min_value=-3, max_value=9), min_size=1, max_size=25)


def python_model(counts, threshold, n):
    groups = {}
    for phrase, c in counts.items():
        if c > threshold and " " in phrase:
            prefix, word = phrase.rsplit(" ", 1)
            groups.setdefault(prefix, []).append((word, c))
    rows = set()
    for prefix, conts in groups.items():
        total = sum(c for _, c in conts)
        for rank, (word, c) in enumerate(sorted(conts, key=lambda wc: (-wc[1], wc[0]))[:n], start=1):
            rows.add((prefix, word, c, c / total, rank))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=count_tables, threshold=st.integers(min_value=0, max_value=3), n=st.integers(min_value=1, max_value=3))
def test_model_matches_python(spark, counts, threshold, n):
    from wordloom.operators.model import language_model

    df = spark.createDataFrame(list(counts.items()), "phrase string, count bigint")
    got = {tuple(r) for r in language_model(df, threshold, n).collect()}
    assert got == python_model(counts, threshold, n)


# Made-up export records mixing valid and malformed shapes.
record_text = st.text(alphabet="ab \t-+0129\"A", max_size=14)


def python_valid(record):
    if record.count("\t") != 1:
        return False
    phrase, count = record.split("\t")
    if not re.fullmatch(r"-?[0-9]+", count) or not -2**63 <= int(count) < 2**63:
        return False
    return phrase == "" or re.fullmatch(r"[^ \t]+( [^ \t]+)*", phrase) is not None


def python_lenient(record):
    if "\t" not in record:
        return record, None
    phrase, rest = record.split("\t", 1)
    field = rest.split("\t", 1)[0]
    ok = re.fullmatch(r"[+-]?[0-9]+", field) and -2**63 <= int(field) < 2**63
    return phrase, int(field) if ok else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record_text, min_size=1, max_size=30))
def test_record_rules_match_python(spark, records):
    from wordloom.sources.count_records import lenient_typed_records, rejected_records

    df = spark.createDataFrame([(i, "s", r) for i, r in enumerate(records)],
                               "record_id bigint, shard string, record string")
    rejected = {r["record_id"] for r in rejected_records(df).collect()}
    assert rejected == {i for i, r in enumerate(records) if not python_valid(r)}
    lenient = {r["record_id"]: (r["phrase"], r["count"]) for r in lenient_typed_records(df).collect()}
    assert lenient == {i: python_lenient(r) for i, r in enumerate(records)}


TERM_TRIM = " \t\n\r\x00\x0b"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st.lists(st.one_of(st.none(), st.text(alphabet="Th is\t\n\r\x00\x0b\xa0İ!", max_size=10)),
                      min_size=1, max_size=20))
def test_lookup_keys_match_python(spark, terms):
    from wordloom.functions.text import clean_term

    df = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "id int, term string")
    got = {r["id"]: r["key"] for r in df.select("id", clean_term("term").alias("key")).collect()}
    assert got == {i: None if t is None else t.strip(TERM_TRIM).translate(ASCII_LOWER)
                   for i, t in enumerate(terms)}
