"""The main text of web pages, found with wrappers inferred for each host.

A wrapper is a regular expression without unions over tags and text slots.  A
page's own stream of tokens is a wrapper without choices, except that equal
neighbouring groups become one repeated group.  Aligning the streams of a host
one after another turns every mismatch into an optional group.  Text that most of
the host's pages share belongs to the template; what differs between them fills the
wrapper's text slots.  The wrapper's elements and the text of its slots decide which
text of each page to keep.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.work import Batches, map_batches, stored
from marquee.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
TEXT = "#text"

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text goes on in the line around them.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end where the next of their kind begins.
UNCLOSED = set("p li dt dd tr td th option".split())
#: Elements that hold no article text.
SIDE = set("nav footer aside form button dialog menu head object canvas audio video".split())
#: Words in class, id and role of elements that hold no article text.
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words for elements that often hold articles other than the page's own.
OTHERS = set("comment comments disqus related recommended promoted replies respond sponsored widget widgets".split())
#: Side words that count inside an article as well, where the others may be about its subject.
INSIDE = OTHERS | set("ad ads advert adverts advertisement advertising disqus newsletter respond".split())
#: Elements that group blocks of text, and those that hold headlines.
GROUPS, HEADLINES = set("div section td center form main article".split()), set("h1 h2 h3 header hgroup".split())
#: Pages of a host that share a text at least before it can belong to the template.
PAGES = 3
MAIN = set("article main".split())
MAIN_NAMES = set("article content entry main post story".split())


def host(url: str | None) -> str:
    """The host in a URL, in lower case; empty if there is none."""
    found = re.match(r"\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def _label(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role."""
    names = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w} if attributes else set()
    if attributes and HIDDEN.search(attributes):
        names.add("hidden")
    return ".".join([name, *sorted(names)])


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page's tokens as (kind, value): ``open`` and ``close`` with an
    element's label or name, ``text`` with raw text.  Comments, scripts, styles
    and the title are left out, and so are end tags of nothing that is open."""
    stack: list[str] = []
    for found in TOKEN.finditer(page):
        name = found[3]
        if name is None:
            if found[1] is None and not found[0].startswith(("<!", "<?")):
                yield "text", found[0]
            continue
        name = name.lower()
        if name in INLINE:
            yield "inline", name
        elif found[2]:
            if name in stack:
                while (last := stack.pop()) != name:
                    yield "close", last
                yield "close", name
        else:
            if name in UNCLOSED and stack and stack[-1] == name:
                yield "close", stack.pop()
            yield "open", _label(name, found[4])
            if name in VOID or found[0].endswith("/>"):
                yield "close", name
            else:
                stack.append(name)
    while stack:
        yield "close", stack.pop()


def fold(stream: list[str], longest: int = 24) -> list[str]:
    """Turn equal neighbouring groups of tokens into one repeated group."""
    out: list[str] = []
    for token in stream:
        out.append(token)
        for size in range(1, min(longest, len(out) - 1) + 1):
            before = out[-size - 1]
            if before == token:
                if size > 1 and out[-2 * size : -size] == out[-size:]:
                    out[-2 * size :] = [f"({' '.join(out[-size:])})+"]
                    break
            elif before[-1] == "+" and before == f"({' '.join(out[-size:])})+":
                del out[-size:]
                break
    return out


def joined(parts: list[str]) -> str:
    """The text of a block: references decoded, white space as single spaces."""
    return " ".join(html.unescape("".join(parts)).split())


def text_number(block: str) -> int:
    """A number that stands for a block's text."""
    return xxhash.xxh64_intdigest(block.encode("utf-8", "replace")) >> 1


def page_wrapper(page: str, numbers: set[int] | None = None) -> list[str]:
    """A page's own wrapper: its elements and text slots, repeats folded.  The
    numbers of the texts in its slots are added to ``numbers``."""
    stream: list[str] = []
    parts: list[str] = []
    for kind, value in tokens(page):
        if kind == "text":
            parts.append(value)
            if value.strip() and stream[-1:] != [TEXT]:
                stream.append(TEXT)
        elif kind == "inline":
            parts.append(" " if value == "br" else "")
        else:
            stream.append(f"<{value}>" if kind == "open" else f"</{value}>")
            if numbers is not None and (block := joined(parts)):
                numbers.add(text_number(block))
            parts.clear()
    return fold(stream)


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper that matches what either matches: mismatches get optional."""
    bare = [[t[1:-2] if t.startswith("(") and t.endswith(")?") else t for t in w] for w in (wrapper, other)]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *bare, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [x if x == y else f"({z})?" for x, y, z in zip(wrapper[a:b], other[c:d], bare[0][a:b])]
        else:
            out += [f"({t})?" for t in [*bare[0][a:b], *bare[1][c:d]]]
    return out


def _aligned(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    wrapper, *others = sorted(map(tuple, frame["wrapper"]), key=lambda w: (len(w), w))
    for other in others:
        wrapper = align(list(wrapper), list(other))
    return pd.DataFrame({"host": [key[0]], "wrapper": [list(wrapper)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host of ``pages`` (``url``, ``html``): ``host``,
    ``wrapper``, an array of tokens and groups, and ``template``, the numbers of the
    texts that more than half of the host's different pages share.

    Pages with equal wrappers of their own count once.  The others are aligned in
    shares of a host first, then the shares' wrappers, so no task needs all pages
    of a large host.
    """
    kinds = "host string, page long, wrapper array<string>, texts array<long>"
    every = stored(map_batches(pages.select("url", "html"), _own_wrappers, kinds), "own-wrappers")
    different = every.select("host", "page", "texts").dropDuplicates(["host", "page"])
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    shared = different.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n")).where(F.col("n") >= PAGES)
    # So many texts can't exceed twice the number that a page has on average.
    template = shared.join(sizes, "host").where(2 * F.col("n") > F.col("pages")).groupBy("host").agg(F.collect_list("text").alias("template"))
    own = every.groupBy("host", "wrapper").agg(F.lit(1).alias("n")).withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    kinds = "host string, wrapper array<string>"
    wrappers = own.groupBy("host", "share").applyInPandas(_aligned, kinds).groupBy("host").applyInPandas(_aligned, kinds)
    return wrappers.join(template, "host", "left")


def _own_wrappers(batches: Batches) -> Batches:
    for batch in batches:
        urls, pages = batch.column("url"), batch.column("html")
        hosts = [host(u.as_py()) for u in urls]
        found: list[set[int]] = [set() for _ in hosts]
        wrappers = [page_wrapper(p.as_py() or "", numbers) for p, numbers in zip(pages, found)]
        columns = {
            "host": pa.array(hosts, pa.string()),
            "page": pa.array([text_number(p.as_py() or "") for p in pages], pa.int64()),
            "wrapper": pa.array(wrappers, pa.list_(pa.string())),
            "texts": pa.array(map(list, found), pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def is_side(label: str, around: Container[str] = (), inside: bool = False) -> bool:
    """Whether an element holds no article text, by its name and attributes.

    ``around`` has the labels that enclose articles on the host.  For these, a
    side word among others, as in ``has-sidebar``, tells about the layout.
    ``inside`` an article only words for comments and adverts count, since others,
    as in ``form-factor``, may be about its subject.
    """
    name, *names = label.split(".")
    if name in SIDE or "hidden" in names:
        return True
    words = (INSIDE if inside else SIDE_NAMES).intersection(names)
    if name in ("html", "body", *MAIN) or not words:
        return False
    return label not in around or words.issuperset(names) or not OTHERS.isdisjoint(names)


def _slots(wrapper: list[str]) -> Iterator[list[str]]:
    """The labels of the open elements around each text slot."""
    stack: list[str] = []
    for token in re.findall(r"</?[^>]+>|#text", " ".join(wrapper)):
        if token == TEXT:
            yield stack
        elif token[1] != "/":
            stack.append(token[1:-1])
        else:
            while stack and stack.pop().split(".")[0] != token[2:-1]:
                pass


def _is_main(label: str) -> bool:
    return label.split(".")[0] in MAIN


def _is_named_main(label: str) -> bool:
    name, *names = label.split(".")
    return name in ("div", "section") and not MAIN_NAMES.isdisjoint(names)


def enclosing_elements(wrapper: list[str]) -> set[str]:
    """The labels of the elements around a host's articles."""
    found: set[str] = set()
    for stack in _slots(wrapper):
        last = max((i for i, x in enumerate(stack) if _is_main(x) or _is_named_main(x)), default=0)
        found.update(stack[:last])
    return found


def main_elements(wrapper: list[str]) -> set[str]:
    """The labels of the elements that hold a host's articles.

    These are the article elements that hold text outside side elements; without
    any, elements named like one; without these, the whole body.
    """
    found: list[set[str]] = [set(), set()]
    around = enclosing_elements(wrapper)
    for stack in _slots(wrapper):
        if not any(is_side(x, around, any(map(_is_main, stack[:i])) or any(map(_is_named_main, stack[:i]))) for i, x in enumerate(stack)):
            found[0].update(filter(_is_main, stack))
            found[1].update(filter(_is_named_main, stack))
    return found[0] or found[1]


def _largest_group(blocks: list[tuple[tuple[int, ...], bool, str]]) -> list[str]:
    """The blocks of the smallest element with most of the text, and the headlines
    before it.  ``blocks`` has the elements around each block, whether it is a
    headline, and its text."""
    sizes: Counter[int] = Counter()
    for groups, _, text in blocks:
        sizes.update(dict.fromkeys(groups, len(text)))
    most = [group for group, size in sizes.items() if 5 * size > 3 * sum(len(text) for *_, text in blocks)]
    if not most:
        return [text for *_, text in blocks]
    group = max(most)  # elements are numbered as they open, so this is the innermost one
    first = next(i for i, (groups, *_) in enumerate(blocks) if group in groups)
    return [text for i, (groups, headline, text) in enumerate(blocks) if group in groups or (headline and i < first)]


def main_text(page: str, main: set[str], around: Container[str] = (), template: Container[int] = ()) -> str:
    """The text blocks in the elements ``main``, or in the whole page if it has
    none of them, without side elements.

    ``around`` has the labels of the elements that enclose articles, ``template``
    the numbers of texts that outside main elements aren't the page's own.  Without main elements, the
    element with most of the text counts, if there is one.  If a page
    without main elements has no other text, elements that only their names make side
    elements count too.
    """
    inside: list[str] = []
    outside: list[tuple[tuple[int, ...], bool, str]] = []
    groups: list[tuple[str, int]] = []  # open elements, numbered
    opened = 0
    named: list[str] = []
    stack: list[tuple[bool, bool, bool]] = [(False, False, False)]  # whether in a main element, a side element, and one by its kind
    parts: list[str] = []

    def end_block() -> None:
        block = joined(parts)
        parts.clear()
        if block and stack[-1][0] and not stack[-1][1]:
            inside.append(block)
        if not block or stack[-1][0] or text_number(block) in template:
            return
        if not stack[-1][1]:
            outside.append((tuple(n for name, n in groups if name in GROUPS), any(name in HEADLINES for name, _ in groups), block))
        elif not stack[-1][2]:
            named.append(block)

    found = False
    for kind, value in tokens(page):
        if kind == "text":
            parts.append(value)
        elif kind == "inline":
            parts.append(" " if value == "br" else "")
        else:
            end_block()
            if kind == "open":
                in_main, in_side, by_kind = stack[-1]
                is_main = value in main
                found |= is_main
                name, *names = value.split(".")
                groups.append((name, opened := opened + 1))
                by_kind |= name in SIDE or "hidden" in names or (name == "header" and not in_main)
                stack.append((in_main or is_main, in_side or by_kind or is_side(value, around, in_main), by_kind))
            elif len(stack) > 1:
                stack.pop()
                groups.pop()
    end_block()
    return "\n".join(inside if found else _largest_group(outside) or named)


def _deciding(batches: Batches) -> Batches:
    """What each host's wrapper tells about its elements."""
    for batch in batches:
        wrappers = batch.column("wrapper").to_pylist()
        labels = [pa.array([sorted(f(w)) for w in wrappers], pa.list_(pa.string())) for f in (main_elements, enclosing_elements)]
        yield pa.RecordBatch.from_arrays([batch.column("host"), *labels, batch.column("template")], ["_host", "main", "around", "template"])


def _extracting(batches: Batches) -> Batches:
    for batch in batches:
        hosts = batch.select(["main", "around", "template"]).to_pylist()
        texts = [main_text(page.as_py() or "", *(set(own or ()) for own in of_host.values())) for page, of_host in zip(batch.column("html"), hosts)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Blocks are joined by a line
    break; character references are decoded and white space within a block is one
    space.  Outside article elements, text that more than half of a host's pages
    share, at least three, is left out; an article may well hold a passage that
    others hold too.  A null or empty page has an empty text.  Pages without a host share
    one wrapper.  Every row gives one row, repeated ones too.
    """
    kinds = "_host string, main array<string>, around array<string>, template array<long>"
    wrappers = stored(map_batches(infer_wrappers(pages), _deciding, kinds), "wrappers")
    of_host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", of_host.alias("_host")).join(wrappers, "_host", "left")
    return map_batches(rows.select("page_id", "url", "html", "main", "around", "template"), _extracting, "page_id long, url string, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, with its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
