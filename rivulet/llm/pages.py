"""Main text of web pages, by their markup, or else by differencing each page with the nearest pages of its site.

Navigation, adverts, forms and the like never give lines. A page with an
article element gives the lines inside it, whatever other pages hold: articles
of one site quote the same sentences, which belong to each of them.

Pages without one are compared. Pages of one host are lined up by URL path,
each page's lines of text are aligned with those of the page before and after it
(longest common subsequence), and lines that they share are deleted as site
furniture.
"""

from __future__ import annotations

import re
from html import unescape
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sequence import ordered_scan
from rivulet.session import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
# Parts of class names, ids and roles that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# These mark furniture only alone or beside another such word: "related-posts" does, "related-work" does not.
ALSO_IN_TEXTS = {"comment", "form", "header", "notice", "notices", "related", "search", "share", "social"}
CONTAINERS = frozenset(
    "area article articles bar block bottom box button buttons container content icons inner items left link links list "
    "main media news outer page panel post posts right row section site stories top wrap wrapper".split())
MAIN = {"article", "main"}
# End tags may be left out: an element of the key ends open ones of the first set, unless one of the second lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})),
}
SPACE = re.compile(r"\s+")


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE:
        return True
    if tag in MAIN or tag in ("html", "body") or not attributes:
        return False
    return any(_names_furniture(name) for _, a, b, c in ATTRIBUTE.findall(attributes) for name in (a or b or c).lower().split())


def _names_furniture(name: str) -> bool:
    parts = set(re.split(r"[_-]+", name))
    found = parts & FURNITURE_NAMES
    return bool(found - ALSO_IN_TEXTS) or bool(found) and parts <= FURNITURE_NAMES | CONTAINERS


def _still_open(stack: Sequence[tuple], tag: str) -> int:
    """How many elements of the ``stack`` stay open when ``tag`` starts, as HTML lets authors leave out end tags."""
    left = len(stack)
    # A block ends the paragraph that it would otherwise stand in.
    for depth in range(len(stack) - 1, -1, -1):
        if stack[depth][0] == "p":
            left = depth
        if stack[depth][0] not in INLINE:
            break
    ended, borders = ENDS.get(tag, ((), ()))
    for depth in range(len(stack) - 1, -1, -1) if ended else ():
        if stack[depth][0] in borders:
            break
        if stack[depth][0] in ended:
            left = min(left, depth)
    return left


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The blocks of text outside furniture, in page order, each with whether it is inside an article."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, inside furniture, inside an article
    hidden = main = False

    def close_block() -> None:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            lines.append((text, main))

    at, html = 0, html or ""
    while token := TOKEN.match(html, at):
        at = token.end()
        tag = token[2] and token[2].lower()
        if tag is None:
            if not hidden and token[0][:2] not in ("<!", "<?"):
                parts.append(token[0])
            continue
        if tag not in INLINE and tag != "br":
            close_block()
            if not token[1] and tag not in RAW and tag not in VOID:
                del stack[_still_open(stack, tag):]
                hidden, main = stack[-1][1:] if stack else (False, False)
        if token[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    hidden, main = stack[-1][1:] if stack else (False, False)
                    break
        elif tag == "br":
            parts.append(" ")
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not token[3].endswith("/"):
            hidden = hidden or _is_furniture(tag, token[3])
            main = main or tag in MAIN
            stack.append((tag, hidden, main))
    close_block()
    return lines


def shared_lines(a: Sequence, b: Sequence) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Rows of the alignment table are kept as bits of one integer: bit j of a row
    is clear where the best length grows at ``b[j]``.
    """
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        row = rows[-1]
        hit = row & places.get(line, 0)
        rows.append((row + hit | row - hit) & full)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i - 1] >> (j - 1) & 1:
            i, j = i - 1, j - 1
            found.add(i)
        else:
            i -= 1
    return found


def main_text(lines: Sequence[dict], hashes: Sequence[int], neighbours: Sequence[Sequence[int] | None]) -> str:
    """The article's lines; without an article, those that neither neighbour shares.

    A neighbour that leaves the page no line of its own is a copy of it, not
    another page of the same site, and deletes nothing. One that shares more
    than half of the text may be a changed copy or have the same long menus; of
    its lines only those go that the neighbour on the other side has too.
    """
    if any(x["main"] for x in lines):
        return "\n\n".join(x["line"] for x in lines if x["main"])
    found = [shared_lines(hashes, other) for other in neighbours if other is not None]
    others = [common for common in found if len(common) < len(lines)]
    furniture = set.intersection(*others) if others else set()
    half = sum(len(x["line"]) for x in lines) / 2
    shared = furniture.union(*[common for common in others if sum(len(lines[i]["line"]) for i in common) <= half])
    return "\n\n".join(x["line"] for i, x in enumerate(lines) if i not in shared)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page.

    Blocks are joined by an empty line; inside a block all white space is one
    space. Null and empty pages have an empty text. A null URL or host is a
    host of its own; repeated rows are pages next to each other, and equal
    pages keep their text.
    """
    @F.pandas_udf("array<struct<line:string,main:boolean>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: [{"line": line, "main": main} for line, main in page_lines(page)])

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for lines, hashes, before, after in batches:
            yield pd.Series([main_text(ls, list(hs), [None if o is None else list(o) for o in (p, n)])
                             for ls, hs, p, n in zip(lines, hashes, before, after, strict=True)], dtype=object)

    address = F.regexp_replace(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^[a-z]+://(www\.|m\.)?|[?#].*$", "")
    parsed = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.substring_index(address, "/", 1).alias("host"),
        address.alias("path"), F.xxhash64(html).alias("page"), parse(F.coalesce(F.col(html), F.lit(""))).alias("lines"))
    hashed = parsed.withColumn("hashes", F.transform("lines", lambda x: F.xxhash64(x["line"])))
    placed = ordered_scan(hashed, ["host"], ["path", "key", "page"],
                          lags={"before": "hashes"}, leads={"after": "hashes"})
    return placed.select(F.col("key").alias(key), F.col("url").alias(url),
                         extract("lines", "hashes", "before", "after").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
