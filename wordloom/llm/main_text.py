"""Main text of web pages, by wrappers inferred from pages of the same host.

A page is read as a stream of block elements and text slots.  Aligning the streams
of a host's pages gives a wrapper: a regular expression without alternatives, in
which mismatches have become optional or repeated groups and text has become slots.
The wrapper shows where a template keeps its article.  Outside an article or main
element, text that stands unchanged on pages of different content belongs to the
template.  A host can have several templates: one for its pages with such an element,
and others told apart by the elements that frame their pages.

Only different streams are aligned, and few templates make few of those; a host's
pages are never gathered in one task.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.storage import stored
from wordloom.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split())

#: Elements that end when another of their kind, or for p any block, begins.
_SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements, and words in class, id or role, that mark text beside the article.
BESIDE_TAGS = frozenset("nav aside footer form header menu button select dialog head".split())
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer "
    "footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split())
ARTICLE = frozenset(("article", "main"))

#: Of these words, the ones that mark such text inside an article too, as part of any name.  The
#: others must be a whole name there: an article can have an article-header or a section related-work.
BESIDE_IN_ARTICLE = frozenset(
    "ad ads advert adverts advertisement comment comments cookie cookies newsletter promo replies share sharing social "
    "sponsor sponsored subscribe".split())

#: The most slots in a repeated group, and what joins them in a wrapper.
GROUP_SLOTS, JOINT = 6, " "

#: The frame of pages that have an article or main element.
MARKED = "article"

#: Text on this part of a template's different pages, and on this many at least, belongs to it.
FIXED_SHARE, FIXED_PAGES = 0.9, 10


def read_page(html: str) -> list[tuple[str, str]]:
    """``(path, text)`` of every text block in page order.

    A path lists the open block elements, each with the names in its class, id and
    role.  Markup inside a block is ignored; a line break counts as white space.
    """
    stack: list[tuple[str, str]] = []
    blocks, parts = [], []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(("/".join(label for _, label in stack), text))
        parts.clear()

    for token in _TOKEN.finditer(html):
        if token["text"]:
            parts.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        names = [open_name for open_name, _ in stack]
        if token["close"]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if names and (names[-1] == "p" or names[-1] in _SELF_ENDING.get(name, ())):
            stack.pop()
        words = " ".join("".join(found) for found in _NAMED.findall(token["rest"])).lower()
        stack.append((name, ".".join([name, *re.findall(r"[a-z0-9_-]+", words)])))
    end_block()
    return blocks


def fold(slots: list[str]) -> list[str]:
    """Slots with repeats of the same one, or of the same few in turn, written once as a repeated group."""
    folded: list[str] = []
    at = 0
    while at < len(slots):
        for size in range(1, GROUP_SLOTS + 1):
            group, end = slots[at:at + size], at + size
            while slots[end:end + size] == group:
                end += size
            if end > at + size:
                folded.append(JOINT.join(group) + "+")
                break
        else:
            folded.append(slots[at])
            end = at + 1
        at = end
    return folded


def _with_groups(wrapper: list[str], groups: set[str]) -> list[str]:
    """The wrapper with single passes of ``groups``, which repeat on the other side, taken as groups too."""
    merged: list[str] = []
    for slot in wrapper:
        merged.append(slot)
        for group in groups:
            size = group.count(JOINT) + 1
            if [each.rstrip("?") for each in merged[-size:]] == group.split(JOINT):
                optional = all(each.endswith("?") for each in merged[-size:])
                merged[-size:] = [group + "?" * optional]
                break
    return merged


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """The wrapper that fits both: slots missing on one side are optional, repeats stay repeats."""
    groups = [{slot.rstrip("+?") for slot in side if JOINT in slot} for side in (page, wrapper)]
    wrapper, page = (_with_groups(side, known) if known else side for side, known in zip((wrapper, page), groups))
    plain = [[slot.rstrip("+?") for slot in side] for side in (wrapper, page)]
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, *plain, autojunk=False).get_opcodes():
        if kind == "equal":
            for old, new in zip(wrapper[a:b], page[c:d]):
                marks = {mark for mark in "+?" if mark in old[-2:] + new[-2:]}
                merged.append(old.rstrip("+?") + "".join(sorted(marks)))
        else:
            merged += [slot.rstrip("?") + "?" for slot in (*wrapper[a:b], *page[c:d])]
    return merged


def _words(names: list[str]) -> set[str]:
    """The words in names such as ``site-header``."""
    return {word for name in names for word in re.split("[_-]", name)}


def _beside(path: list[str], in_article: bool) -> bool:
    heading = path[-1].split(".")[0] in ("h1", "h2", "h3", "h4", "h5", "h6")
    inside = False
    for element in path:
        name, *names = element.split(".")
        if name == "header" and in_article and heading:
            continue
        if name in BESIDE_TAGS:
            return True
        if inside:
            if BESIDE_WORDS.intersection(names) or BESIDE_IN_ARTICLE & _words(names):
                return True
        elif name not in ("html", "body") and BESIDE_WORDS & _words(names):
            return True
        inside = inside or name in ARTICLE
    return False


def _is_marked(path: list[str]) -> bool:
    return any(element.split(".")[0] in ARTICLE or "main" in _words(element.split(".")[1:]) for element in path)


def article_slots(wrapper: list[str]) -> list[str]:
    """The wrapper's slots that hold the article.

    These are the slots inside its article element.  A template without one keeps
    the article in the element with the most repeated slots, such as paragraphs.
    """
    slots: dict[str, bool] = {}
    for group in wrapper:
        for slot in group.rstrip("+?").split(JOINT):
            slots[slot] = slots.get(slot, False) or "+" in group[-2:]
    paths = {slot: slot.split("/") for slot in slots}
    marked = [slot for slot, path in paths.items() if _is_marked(path) and not _beside(path, True)]
    if marked:
        return marked
    free = [slot for slot, path in paths.items() if not _beside(path, False)]
    if not free:
        return free
    homes: dict[str, int] = {}
    for slot in free:
        home = slot.rpartition("/")[0]
        homes[home] = homes.get(home, 0) + (10 if slots[slot] else 1)
    best = max(homes, key=lambda home: (homes[home], home))
    return [slot for slot in free if slot == best or slot.startswith(best + "/")]


def page_frame(page: list[str]) -> str:
    """The outermost elements around a page's text, which its template's pages share.

    All pages whose article has an element of its own have one frame.
    """
    paths = [slot.split("/") for group in page for slot in group.rstrip("+?").split(JOINT)]
    if any(_is_marked(path) and not _beside(path, True) for path in paths):
        return MARKED
    inner = ([element for element in path if element.split(".")[0] not in ("html", "body")]
             for path in paths if not _beside(path, False))
    return " ".join(sorted({path[0] for path in inner if path}))


def _merge_wrappers(pages: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] = []
    for slots in pages["wrapper"].sort_values(key=lambda s: s.map("\n".join)):
        wrapper = align(wrapper, list(slots)) if wrapper else list(slots)
    return pd.DataFrame({"template": [pages["template"].iloc[0]], "wrapper": [wrapper]})


def extract_main_text(df: DataFrame, url: str = "url", html: str = "html",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``text``: the article of each page, its blocks in page order with an empty line between.

    Character references are decoded and white space in a block is one blank.  A
    null or empty page, or one without an article, has an empty text.  Pages with a
    null url, or one without a host, count as one host.  ``keep`` names the
    columns of ``df`` that the result has, all by default; pages are stored on the way,
    so leaving ``html`` out halves the disk space.
    """
    block = "struct<path:string,text:string,own:boolean>"

    @F.arrow_udf(f"struct<blocks:array<{block}>,wrapper:array<string>,frame:string>")
    def read(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages.to_pylist():
            blocks = read_page(page or "")
            wrapper = fold([path for path, _ in blocks])
            own, frame = set(article_slots(wrapper)), page_frame(wrapper)
            if frame == MARKED:  # the wrapper can't choose anything else of the page
                blocks = [block for block in blocks if block[0] in own]
            rows.append({"blocks": [{"path": path, "text": text, "own": path in own} for path, text in blocks],
                         "wrapper": wrapper, "frame": frame})
        return pa.array(rows, pa.struct({
            "blocks": pa.list_(pa.struct({"path": pa.string(), "text": pa.string(), "own": pa.bool_()})),
            "wrapper": pa.list_(pa.string()), "frame": pa.string()}))

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/:?#]*)", 1))
    columns = [name for name in (df.columns if keep is None else keep) if name != "text"]
    pages = stored(df.select(*columns, host.alias("_host"), read.asNondeterministic()(F.col(html)).alias("_page")),
                   "pages").withColumn("_template", F.concat("_host", F.lit(" "), "_page.frame"))

    # Wrappers are merged in two steps, so a template with many different pages spreads over tasks.
    streams = pages.select(
        F.col("_template").alias("template"), F.col("_page.wrapper").alias("wrapper")).distinct()
    partial = streams.groupBy("template", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(
        lambda group: _merge_wrappers(group), "template string, wrapper array<string>")
    wrappers = partial.groupBy("template").applyInPandas(_merge_wrappers, "template string, wrapper array<string>")

    @F.arrow_udf("array<string>")
    def chosen(merged: pa.Array) -> pa.Array:
        return pa.array([article_slots(slots) for slots in merged.to_pylist()], pa.list_(pa.string()))

    slots = stored(wrappers.select(F.col("template").alias("_template"), chosen("wrapper").alias("_slots")), "slots")
    # A page that has nothing where its template keeps the article is read by itself.
    inside = F.filter("_page.blocks", lambda b: F.array_contains("_slots", b["path"]))
    held = pages.join(slots, "_template", "left").withColumn("_held", F.when(F.size(inside) > 0, inside).otherwise(
        F.filter("_page.blocks", lambda b: b["own"])))

    # Copies of a page are one content, so that they do not make its article look fixed.
    contents = held.where(F.col("_page.frame") != MARKED).select("_template", F.transform(
        "_held", lambda b: F.xxhash64(b["path"], b["text"])).alias("keys")).select(
        "_template", F.xxhash64("keys").alias("content"), F.explode(F.array_distinct("keys")).alias("key")).distinct()
    sizes = contents.select("_template", "content").distinct().groupBy("_template").agg(F.count("*").alias("contents"))
    fixed = stored(contents.groupBy("_template", "key").agg(F.count("*").alias("seen")).where(
        F.col("seen") >= FIXED_PAGES).join(sizes, "_template").where(
        F.col("seen") >= FIXED_SHARE * F.col("contents")).groupBy("_template").agg(
        F.collect_list("key").alias("_fixed")), "fixed_texts")

    kept = F.filter("_held", lambda b: ~F.coalesce(
        F.array_contains("_fixed", F.xxhash64(b["path"], b["text"])), F.lit(False)))
    return held.join(fixed, "_template", "left").select(
        *columns, F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n"), F.lit("")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
