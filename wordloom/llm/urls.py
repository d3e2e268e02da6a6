"""URL filters: site rules first, then a weighted vocabulary looked up in the address."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

#: Site rules of the page job: verdict, and the host with the start of the path that it covers.
PAGE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: One of these in an address is enough to block it.
STRICT_TERMS = (
    "camgirls", "casino", "cialis", "hentai", "porn", "porno", "viagra", "warez", "xxx",
)

#: These block an address only together.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "crack", "escort", "farm", "free",
    "jackpot", "loans", "nude", "pharmacy", "pills", "poker", "replica", "sex", "slots", "spam",
    "torrent", "track", "tracker", "win", "x",
)

MIN_SOFT = 2

JUDGED = pa.struct({
    "host": pa.string(), "path": pa.string(), "rule": pa.string(), "verdict": pa.string(),
    "strict_terms": pa.list_(pa.string()), "soft_terms": pa.list_(pa.string())})

UPPER_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _before(text: str, marks: str) -> str:
    """``text`` up to the first of ``marks``."""
    return text[:min((at for mark in marks if (at := text.find(mark)) >= 0), default=len(text))]


def host_and_path(url: str) -> tuple[str, str]:
    """The host in lower case and the path with its leading slash; both empty without ``://``."""
    _, mark, rest = url.partition("://")
    if not mark:
        return "", ""
    host = _before(rest, "/?#")
    return host.translate(UPPER_TO_LOWER), _before(rest[len(host):], "?#")


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton | None:
    """An automaton that finds all terms in one pass; a term in both lists is strict."""
    terms = {**{term.lower(): False for term in soft}, **{term.lower(): True for term in strict}}
    automaton = ahocorasick.Automaton()
    for term, is_strict in terms.items():
        if term:
            automaton.add_word(term, (term, is_strict))
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def terms_in(address: str, automaton: ahocorasick.Automaton | None) -> tuple[list[str], list[str]]:
    """The distinct strict and soft terms in ``address``, sorted.

    A term counts only where no letter stands next to it, so ``sex`` is not found in
    ``essex``.  Percent escapes are decoded first.
    """
    found: tuple[set[str], set[str]] = (set(), set())
    if automaton is not None:
        address = unquote(address).lower()
        for end, (term, is_strict) in automaton.iter(address):
            before, after = address[end - len(term):end - len(term) + 1], address[end + 1:end + 2]
            if not (end >= len(term) and before.isalpha()) and not after.isalpha():
                found[not is_strict].add(term)
    return sorted(found[0]), sorted(found[1])


class SiteRules:
    """Rules by host; a rule covers its host and all hosts below it."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.lower(), []).append((slash + path, rule, verdict))

    def best(self, host: str, path: str) -> tuple[str, str] | None:
        """``(rule, verdict)`` of the longest rule that fits; of equally long ones, the longest host's."""
        best, at = None, 0
        while host and at >= 0:
            for start, rule, verdict in self.by_host.get(host[at:], ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            at = host.find(".", at) + 1 or -1
        return best


def judge(df: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = (),
          strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
          min_soft: int = MIN_SOFT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms`` and ``soft_terms`` to every row.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with the start
    of a path, such as ``example.org/en/``.  The longest that fits decides.  Where
    none does, ``rule`` is null, and an address is blocked if its host or path holds
    one strict term or ``min_soft`` distinct soft ones.  Query strings and fragments are
    not searched, as they name campaigns and places in a page rather than its content.
    A null or empty url has an empty host and path and is allowed.  Existing
    columns with these names are replaced.  Every task holds the rules and terms.
    """

    @F.arrow_udf("host string, path string, rule string, verdict string, "
                 "strict_terms array<string>, soft_terms array<string>")
    def judged(urls: pa.Array) -> pa.Array:
        sites, automaton, rows = SiteRules(rules), vocabulary(strict, soft), []
        for value in urls.to_pylist():
            value = value or ""
            host, path = host_and_path(value)
            strict_found, soft_found = terms_in(_before(value, "?#"), automaton)
            rule, verdict = sites.best(host, path) or (
                None, "block" if strict_found or len(soft_found) >= min_soft else "allow")
            rows.append((host, path, rule, verdict, strict_found, soft_found))
        return pa.array([dict(zip(JUDGED.names, row)) for row in rows], JUDGED)

    # Not deterministic to the planner, so that it is evaluated once however often it is used.
    one = df.select("*", judged.asNondeterministic()(F.col(url)).alias("_judged"))
    return one.withColumns({name: F.col("_judged")[name] for name in JUDGED.names}).drop("_judged")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, rules=PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
