"""Verdicts on addresses: site rules, terms with boundaries, and plain counts of terms."""

import random

from wordloom.llm.urls import judge, terms_in, vocabulary

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "a.example.org/es/x"))

# Made up for the test: url, host, path, rule, verdict.
CASES = [
    ("https://www.Example.ORG/es/page?x=1#top", "www.example.org", "/es/page", "example.org/es/", "block"),
    ("https://a.example.org/es/xyz", "a.example.org", "/es/xyz", "a.example.org/es/x", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://casino.example.org/x", "casino.example.org", "/x", "org/", "allow"),
    ("http://casino-24.example.net/", "casino-24.example.net", "/", None, "block"),
    ("http://casinos.example.net/", "casinos.example.net", "/", None, "allow"),
    ("http://essex.example.net/free/free", "essex.example.net", "/free/free", None, "allow"),
    ("http://free-bets.example.net/", "free-bets.example.net", "/", None, "block"),
    ("http://free.example.net/?q=bets#casino", "free.example.net", "/", None, "allow"),
    ("http://example.net/%63asino", "example.net", "/%63asino", None, "block"),
    ("www.example.org/es/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, None, "allow"),
]


def test_rules_and_terms_decide(spark):
    rows = [(i, case[0], "clash", 7) for i, case in enumerate(CASES * 2)]
    result = judge(spark.createDataFrame(rows, "page_id int, url string, host string, extra int"), rules=RULES)
    got = {row.page_id: (row.url, row.host, row.path, row.rule, row.verdict) for row in result.collect()}
    assert got == dict(enumerate(CASES * 2)) and "extra" in result.columns
    assert judge(spark.createDataFrame([], "url string")).collect() == []


def test_terms_equal_looking_for_each_in_turn():
    pick, strict, soft = random.Random(1), ("ab", "abc", "c"), ("a", "bca", "b-c", "ab")
    automaton = vocabulary(strict, soft)

    def plain(address, terms):
        return sorted(term for term in terms if any(
            address.startswith(term, at) and not address[at - 1:at].isalpha()
            and not address[at + len(term):at + len(term) + 1].isalpha() for at in range(len(address))))

    for _ in range(2000):
        address = "".join(pick.choices("abc-/1", k=pick.randrange(12)))
        assert terms_in(address, automaton) == (plain(address, strict), plain(address, set(soft) - set(strict)))
    assert terms_in("casino", vocabulary((), ())) == ([], [])
