"""Main text of web pages by comparing each page with its nearest one on the host.

A page becomes lines: its blocks of text, with the part of the page they stand in.
Pages are sorted by host and URL path, and each is compared with the neighbour that
shares the longer start of its path. The lines outside the article are aligned by a
longest common subsequence, and aligned lines go. A menu, header, footer, sidebar,
notice or advert counts as the same line on both pages when it stands in the same
part, for its words often differ; other lines must have the same text. Parts that
their markup names go even where the neighbour lacks them, or where there is none.

Lines inside an ``article`` or ``main`` element are never compared: two articles may
well share paragraphs, or be copies, and such text is content. The text of a page is
these lines and those that the comparison leaves, such as a headline above the article.
Where no line is shared, there is no neighbour or one of another layout: then an article
stands alone, and a page without one keeps all its text, as it does when the neighbour
is a copy.

Null and empty pages give an empty text; a null URL counts as an empty one. Rows that
repeat a page or its id are each extracted, and compared with the same neighbour. An
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import stored
from sparkmining.operators.ordering import with_global_position

# A comment, a tag with its name and attributes, a declaration, or the start of a tag that never ends.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*+>|<[!?/a-zA-Z]""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements whose content is no text of the page, read up to their own end tag.
_RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "select", "object"}
_RAW_ENDS = {name: re.compile(f"</{name}", re.IGNORECASE | re.ASCII) for name in _RAW}
# Elements, and words in the class, id or role of any element, that mark parts beside the article.
_BESIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
_BESIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
    "sponsored", "subscribe", "toolbar", "widget",
}
_ARTICLE = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
}

ARTICLE, BESIDE, FREE = range(3)


def page_lines(page: str) -> list[tuple[int, str, str]]:
    """Blocks of a page in order: what they stand in, the name of that part, and their text."""
    lines: list[tuple[int, str, str]] = []
    parts: list[str] = []
    inside = 0  # open article elements
    part, part_tag, depth = "", "", 0  # the part beside the article that is open, and its nesting
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((BESIDE if part else ARTICLE if inside else FREE, part, text))

    tag = _TAG.search(page)
    while tag and tag.end() - tag.start() > 2:  # from a tag without an end on, everything is text
        parts.append(page[at : tag.start()])
        at = tag.end()
        ends, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if name in _RAW and not ends:
            end = _RAW_ENDS[name].search(page, at)
            end = page.find(">", end.end()) if end else -1
            at = end + 1 or len(page)
        elif name == "br":
            parts.append("\n")
        elif name in _BLOCKS or name in _BESIDE:
            close()
        if name and name not in _VOID and name not in _RAW:
            if part:
                if name == part_tag:
                    depth += -1 if ends else 1
                    if not depth:
                        close()
                        part = ""
                elif name in _ARTICLE and not ends and not inside:
                    part = ""  # the part was never closed
            if not part and not ends:
                named = _part(name, attributes, inside)
                if named:
                    close()
                    part, part_tag, depth = named, name, 1
            if name in _ARTICLE and not part:
                inside = max(0, inside + (-1 if ends else 1))
        tag = _TAG.search(page, at)
    parts.append(page[at:])
    close()
    return lines


def _part(name: str, attributes: str, inside: int) -> str:
    """The name of the part beside the article that an element opens, or nothing."""
    if name in _BESIDE or (name == "header" and not inside):
        return name
    if attributes and name not in _ARTICLE and name not in ("html", "body"):
        for found in _NAMES.finditer(attributes):
            # An article may well have a list of share prices, so there only whole names count.
            words = re.split(r"\s+" if inside else r"[^a-z]+", (found[1] or found[2] or found[3] or "").lower())
            words = _BESIDE_NAMES.intersection(words)
            if words:
                return min(words)
    return ""


def _keys(lines: list[tuple[int, str, str]]) -> list[int]:
    """What the lines outside the article are compared by."""
    named = [f"<{part}>" if where == BESIDE else text for where, part, text in lines if where != ARTICLE]
    return [int.from_bytes(blake2b(n.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) for n in named]


def common_places(a: list[int], b: list[int]) -> set[int]:
    """Places of ``a`` in a longest common subsequence of ``a`` and ``b``."""
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    found = {*range(low), *range(len(a) - high, len(a))}
    a, b = a[low : len(a) - high], b[low : len(b) - high]
    if len(a) > 1 and len(a) * len(b) > 1 << 26:  # halve the longer problems, so memory stays small
        half = len(a) // 2
        ahead, behind = _lengths(a[:half], b), _lengths(a[half:][::-1], b[::-1])[::-1]
        cut = max(range(len(b) + 1), key=lambda j: ahead[j] + behind[j])
        return found | {low + i for i in common_places(a[:half], b[:cut])} | {
            low + half + i for i in common_places(a[half:], b[cut:])
        }
    rows = list(_rows(a, b))
    j = len(b)
    for i in range(len(a) - 1, -1, -1):
        # The last place of b, before j, where the common length grew with line i or earlier.
        grown = ~rows[i] & ((1 << j) - 1)
        if not grown:
            break
        before = ~rows[i - 1] & ((1 << j) - 1) if i else 0
        if grown.bit_count() > before.bit_count():
            place = grown.bit_length() - 1
            while b[place] != a[i]:
                place -= 1
            found.add(low + i)
            j = place
    return found


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each start of ``a``, a bit per place of ``b`` that is 0 where the common length grows."""
    places: dict[int, int] = {}
    for j, key in enumerate(b):
        places[key] = places.get(key, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for key in a:
        match = row & places.get(key, 0)
        row = ((row + match) | (row - match)) & full
        yield row


def _lengths(a: list[int], b: list[int]) -> list[int]:
    """Common length of ``a`` and each start of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    out = [0]
    for j in range(len(b)):
        out.append(out[-1] + (not row >> j & 1))
    return out


def main_text(page: str, near: list[int] | None) -> str:
    """Text of ``page`` without what it shares with a near page, given by its line keys."""
    lines = page_lines(page)
    outside = [i for i, (where, _, _) in enumerate(lines) if where != ARTICLE]
    shared = {outside[i] for i in common_places(_keys(lines), near or [])}
    article = [text for where, _, text in lines if where == ARTICLE]
    kept = [text for i, (where, _, text) in enumerate(lines) if where != BESIDE and i not in shared]
    if article and not shared:
        kept = article
    return "\n\n".join(kept or [text for where, _, text in lines if where == FREE])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [_keys(page_lines(page.as_py() or "")) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], names=["page_id", "url", "keys"]
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", near.as_py()) for page, near in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` and the line keys (``near``) of the page next to it by URL path on its host."""
    url = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z]+://(?:www\.)?|[?#].*$", "")
    keyed = pages.select("page_id", "url", "html").mapInArrow(_line_keys, "page_id long, url string, keys array<long>")
    one = keyed.select("page_id", url.alias("url"), "keys").groupBy("page_id").agg(F.min(F.struct("url", "keys")).alias("p"))
    place = with_global_position(one.select("page_id", "p.*"), [F.col("url"), F.col("page_id")], "place")
    place = stored(place, "page_lines")
    found = place.select("page_id", "url", "place")
    for name, step in (("before", 1), ("after", -1)):
        other = place.select((F.col("place") + step).alias("place"), F.struct("url", "keys").alias(name))
        found = found.join(other, "place", "left")

    def shared(name: str):
        """Path steps in common, the host being the first; 0 on another host."""
        steps = [F.split(u, "/") for u in (F.col("url"), F.col(f"{name}.url"))]
        same = F.zip_with(*steps, lambda a, b: a == b)
        same = F.transform(F.concat(same, F.array(F.lit(False))), lambda s: F.coalesce(s, F.lit(False)))
        return F.coalesce(F.array_position(same, F.lit(False)) - 1, F.lit(0))

    before, after = shared("before"), shared("after")
    near = F.when((before > 0) & (before >= after), F.col("before.keys")).when(after > 0, F.col("after.keys"))
    return found.select("page_id", near.alias("near"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of each row of ``pages`` (``page_id, url, html``)."""
    both = pages.select("page_id", "url", "html").join(nearest_pages(pages), "page_id", "left")
    return both.select("page_id", "url", "html", "near").mapInArrow(_texts, "page_id long, url string, text string")
