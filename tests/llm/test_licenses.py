"""Whole and partial quotations of licenses each get one label."""

import random

import pytest

from wordloom.llm.licenses import NOTICES, find_licenses, license_texts

TEXTS = {label: text for text, label in license_texts().items()}
WARRANTY = TEXTS["mit"][TEXTS["mit"].index("THE SOFTWARE IS PROVIDED"):]


def labels(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [{place.label for place in row.found} for row in find_licenses(df).orderBy("doc_id").collect()]


def test_each_whole_text_and_notice_has_its_own_label(spark):
    # A license names or quotes others at times, as one for libraries does the one for programs.
    found = labels(spark, list(TEXTS.values()))
    assert all(label in names for label, names in zip(TEXTS, found))
    assert [names for label, names in zip(TEXTS, found) if label in ("mit", "bsd", "cc0")] == [{"bsd"}, {"cc0"}, {"mit"}]
    assert labels(spark, [f"Words before. {notice}. Words after." for notice in NOTICES]) == [
        {label} for label in NOTICES.values()]


def test_parts_of_a_license_are_found(spark):
    conditions = TEXTS["bsd"][TEXTS["bsd"].index("Redistributions in binary"):TEXTS["bsd"].index("THIS SOFTWARE")]
    apache = " ".join(TEXTS["apache-2"].split()[700:800])
    assert labels(spark, [WARRANTY, conditions, apache, f"{WARRANTY}\n{apache}"]) == [
        {"mit"}, {"bsd"}, {"apache-2"}, {"mit", "apache-2"}]


def test_changed_words_and_repeated_quotations(spark):
    words = TEXTS["mit"].split()
    for at in random.Random(1).sample(range(len(words)), 8):
        words[at] = "changed"
    many = "\n".join([WARRANTY, "other words between them"] * 300)
    df = spark.createDataFrame([(1, " ".join(words)), (2, many)], "doc_id int, text string")
    got = {row.doc_id: row.found for row in find_licenses(df).collect()}
    assert {place.label for place in got[1]} == {"mit"} and len(got[2]) == 300
    assert [place.first for place in got[2]] == sorted({place.first for place in got[2]})


@pytest.mark.parametrize("text", [None, "", "the software is provided", " ".join(sorted(TEXTS["gpl-3"].split()))])
def test_other_texts_have_no_label(spark, text):
    assert labels(spark, [text, text]) == [set(), set()]
