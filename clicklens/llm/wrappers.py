"""Main text of web pages, found with wrappers inferred per host.

Pages of one host come from a few templates.  Their token streams (tags and
text slots) are aligned one after another into a wrapper without alternatives:
neighbouring equal runs fold into repeated groups, and what only some pages have
becomes an optional group.  Where pages differ so much that a wrapper gets too large,
the host has several, and all of them count.  The wrapper shows which element holds all text slots
of the host but those of side content and those with the same text on every page,
and that element's text is the page's main text, less menus, forms, adverts,
notices, comments and the like within it.

Each task aligns the pages that it reads; per host only distinct wrappers meet,
so a host with very many pages of few layouts costs no more than others.

Defined cases: a missing page counts as empty and has an empty text; a missing
or broken url is a host of its own; repeated rows are extracted one by one; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html as html_codes
import json
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator, Set
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT = "#"
FIXED_PAGES = 3  # with the same text in an element, and none with another, before it counts as part of the template
#: Elements that never hold main text.
SKIPPED = frozenset("head title script style noscript template nav footer header aside form button select "
                    "textarea option iframe svg object menu dialog".split())
#: Classes, ids and roles that mark side content.
SIDE_MARKS = frozenset("ad ads advert advertisement banner cookie cookies notice menu nav navbar navigation sidebar "
                       "footer header comment comments related share social promo newsletter popup breadcrumb "
                       "breadcrumbs pagination disclaimer consent subscribe contentinfo complementary search "
                       "cookie-banner cookie-notice cookie-consent site-header site-footer site-navigation main-navigation "
                       "main-nav nav-links nav-menu comment-list comments-area related-posts related-articles "
                       "share-buttons social-links social-share ad-container ad-slot".split())
#: Elements whose marks describe the page, as in <body class="sidebar">, not side content.
PAGE_PARTS = frozenset("html body main article".split())
#: Side content that often is made of articles itself.
LISTS = frozenset("comment comments comment-list comments-area related related-posts related-articles".split())
CONTAINERS = frozenset("article main section div td body".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())

#: Elements that start a new block, and so end an open paragraph.
BLOCKS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                   "h6 header hr main menu nav ol p pre section table ul".split())
#: For elements whose end tag may be left out: what ends when they start, and how far out that reaches.
ENDED = {"li": ("li", "ul ol menu"), "td": ("td th", "table tr"), "th": ("td th", "table tr"), "tr": ("tr", "table"),
         "tbody": ("thead tbody", "table"), "tfoot": ("thead tbody", "table"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
         "option": ("option", "select"), **dict.fromkeys(BLOCKS, ("p", "table td th button"))}
_ENDED = {name: (frozenset(ended.split()), frozenset(outer.split())) for name, (ended, outer) in ENDED.items()}

#: Elements of an aligned wrapper at most, which bounds the time of aligning; further pages start another one.
LARGEST = 1000
#: Stands around each wrapper of a host; no tag has this name.
PAGE = "#page"

_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_TAG_END = re.compile(r">|=\s*([\"'])")
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in ("script", "style")}
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


def _tag_end(page: str, at: int, unclosed: set[str]) -> int:
    """The place after the ``>`` that ends a tag, which may stand in quoted values before; -1 if there is none.
    ``unclosed`` remembers quotes that don't occur any more, so that no part of a page is searched twice."""
    while found := _TAG_END.search(page, at):
        at, quote = found.end(), found[1]
        if not quote:
            return at
        if quote not in unclosed:
            end = page.find(quote, at)
            if end < 0:
                unclosed.add(quote)
            else:
                at = end + 1
    return -1


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Tags as ("name.marks" or "/name", "") and texts as ("#", text), without scripts, styles and comments.
    As in browsers, a tag or comment that never ends takes the rest of the page."""
    begin = at = 0
    unclosed: set[str] = set()
    while (start := page.find("<", at)) >= 0:
        tag, name = _NAME.match(page, start), None
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4) + 3
            end = len(page) if end == 2 else end
        elif tag or page[start + 1:start + 2] in ("!", "?"):
            end = _tag_end(page, tag.end(), unclosed) if tag else page.find(">", start) + 1 or -1
            name = tag and end >= 0 and tag[2].lower()
            end = len(page) if end < 0 else end
        else:
            at = start + 1
            continue
        if start > begin:
            yield TEXT, page[begin:start]
        if name in _RAW_END and not tag[1]:
            raw = _RAW_END[name].search(page, end)
            end = raw.end() if raw else len(page)
        elif name:
            marks = "" if tag[1] else " ".join(a or b or c for a, b, c in _MARK.findall(page, tag.end(), end - 1))
            yield tag[1] + name + ("." + marks.lower() if marks else ""), ""
        begin = at = end
    if begin < len(page):
        yield TEXT, page[begin:]


def fold(stream: list, widest: int = 12) -> list:
    """Neighbouring equal runs of up to ``widest`` tokens as one repeated group."""
    out: list = []
    for token in stream:
        out.append(token)
        for width in range(1, min(widest, len(out)) + 1):
            run = out[-width:]
            before = out[-width - 1] if len(out) > width else None
            if before == ["+", run]:
                del out[-width:]
                break
            if out[-2 * width:-width] == run and len(out) >= 2 * width:
                out[-2 * width:] = [["+", run]]
                break
    return out


def align(one: list, two: list) -> list:
    """A wrapper for the pages of both: in order, elements and how many of the aligned streams have them.
    One that only some have is optional."""
    a, b = ([json.dumps(element) for element, _ in w] for w in (one, two))
    merged: list = []
    for same, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if same == "equal":
            merged += [[x[0], x[1] + y[1]] for x, y in zip(one[i:j], two[k:m])]
        else:
            merged += [*one[i:j], *two[k:m]]
    return merged


def add_wrapper(wrappers: list[list], new: list) -> None:
    """Align ``new`` with the last of a host's wrappers or, where that gets too large, put it after them."""
    if wrappers and max(len(wrappers[-1]), len(new)) <= LARGEST:
        merged = align(wrappers[-1], new)
        if len(merged) <= LARGEST:
            wrappers[-1] = merged
            return
    wrappers.append(new)


def side_by_side(wrappers: list[list]) -> list:
    """All wrappers of a host as one, with each in an element of its own."""
    return [element for wrapper in wrappers for element in ([PAGE, 1], *wrapper, ["/" + PAGE, 1])]


def page_wrapper(stream: list[tuple[str, str]]) -> list:
    return [[element, 1] for element in fold([kind for kind, text in stream if kind != TEXT or text.strip()])]


@lru_cache(1 << 14)
def is_side(tag: str) -> bool:
    name, _, marks = tag.partition(".")
    return name in SKIPPED or name not in PAGE_PARTS and not SIDE_MARKS.isdisjoint(marks.split())


class OpenTags(list):
    """Tags of the open elements from the outermost on, after an empty one for the page."""

    def __init__(self):
        super().__init__([""])
        self.names, self.count = [""], Counter()

    def _end(self, ended: frozenset[str], outer: frozenset[str]) -> None:
        """End the outermost of the innermost ``ended`` elements within ``outer`` ones, with all in it."""
        last = None
        for k in range(len(self) - 1, 0, -1):
            if self.names[k] in ended:
                last = k
            elif last is not None or self.names[k] in outer:
                break
        if last is not None:
            self.count.subtract(self.names[last:])
            del self[last:], self.names[last:]

    def follow(self, tag: str) -> int:
        """Open or close an element, and those whose end tags HTML lets authors leave out.
        Returns how many entries stayed open throughout."""
        name = tag.lstrip("/").partition(".")[0]
        if tag[0] == "/":
            if self.count[name] > 0:
                k = len(self) - 1 - self.names[::-1].index(name)
                self.count.subtract(self.names[k:])
                del self[k:], self.names[k:]
            return len(self)
        if name in _ENDED and any(self.count[other] > 0 for other in _ENDED[name][0]):
            self._end(*_ENDED[name])
        stayed = len(self)
        if name not in VOID:
            self.append(tag)
            self.names.append(name)
            self.count[name] += 1
        return stayed


def own_texts(stream: list[tuple[str, str]]) -> dict[str, int]:
    """For each tag a checksum of the text that stands directly in its elements."""
    open_tags, sums = OpenTags(), {}
    for kind, text in stream:
        if kind != TEXT:
            open_tags.follow(kind)
        elif text := text.strip():
            sums[open_tags[-1]] = zlib.crc32(text.encode(errors="replace"), sums.get(open_tags[-1], 0))
    return sums


def unfolded(elements: list, weight: int = 1) -> Iterator[tuple[str, int]]:
    """Tags and text slots in order, with a weight that grows by each repeated group around them."""
    for element in elements:
        if isinstance(element, list):
            yield from unfolded(element[1], 4 * weight)
        else:
            yield element, weight


def layout_tags(wrapper: list) -> set[str]:
    """Tags marked like side content that enclose the page's main or first article element or, where there is
    neither, all of its text."""
    open_tags, around, common = OpenTags(), {}, None
    for element, _ in unfolded([element for element, _ in wrapper]):
        name, counts = element.partition(".")[0], not any(t.partition(".")[0] in SKIPPED for t in open_tags)
        if element == TEXT:
            if counts:
                common = set(open_tags) if common is None else common.intersection(open_tags)
            continue
        if counts and (name == "main" or name == "article" and all(LISTS.isdisjoint(t.partition(".")[2].split()) for t in open_tags)):
            around.setdefault(name, set(open_tags))
        open_tags.follow(element)
    return set(filter(is_side, around.get("main") or around.get("article") or common or ()))


def content_element(wrapper: list, fixed: frozenset[str] = frozenset(), layout: Set[str] = frozenset()) -> str:
    """The innermost container that holds all text slots outside side content, but for those directly in
    ``fixed`` tags, and over half of all; empty where only the whole page does.  ``layout`` tags are no side content."""
    slots: list[tuple[int, set[str], bool]] = []
    open_tags = OpenTags()

    for element, weight in unfolded([element for element, _ in wrapper]):
        if element != TEXT:
            open_tags.follow(element)
        elif not any(is_side(t) and t not in layout for t in open_tags):
            slots.append((weight, {t for t in open_tags if t.partition(".")[0] in CONTAINERS}, open_tags[-1] in fixed))
    held = Counter()
    for weight, tags, _ in slots:
        held.update(dict.fromkeys(tags, weight))
    needed = [tags for _, tags, same in slots if not same] or [tags for _, tags, _ in slots] or [set()]
    wide = [tag for tag in set.intersection(*needed) if 2 * held[tag] > sum(weight for weight, _, _ in slots)]
    return min(wide, key=lambda tag: (held[tag], tag), default="")


def main_text(page: str, container: str, layout: Collection[str] = ()) -> str:
    """Text of the page's elements that match ``container``, or of the whole page where none does, without side
    content, which ``layout`` tags are not."""
    stream = list(tokens(page))
    within = any(kind == container for kind, _ in stream)
    blocks, block, open_tags = [], [], OpenTags()
    inside = side = 0  # the places of the outermost open container and side element
    for kind, text in stream:
        if kind == TEXT:
            if not side and (inside or not within):
                block.append(text)
            continue
        stayed, tag = open_tags.follow(kind), kind.lstrip("/").partition(".")[0]
        side, inside = side if side < stayed else 0, inside if inside < stayed else 0
        if side:
            continue
        if tag not in INLINE:
            blocks.append("".join(block))
            block = []
        elif tag == "br":
            block.append(" ")
        if kind[0] != "/" and tag not in VOID:
            if is_side(kind) and kind not in layout:
                side = stayed
            elif kind == container and not inside:
                inside = stayed
    blocks.append("".join(block))
    clean = (_SPACE.sub(" ", html_codes.unescape(b)).strip() for b in blocks)
    return "\n".join(b for b in clean if b)


def host_containers(pages: DataFrame) -> DataFrame:
    """``host``, ``container``, the tag of the element that holds the main text of its pages, and ``layout``, the
    tags that only look like side content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[list]] = {}
        known: dict[str, set[str]] = {}
        texts: dict[tuple[str, str], list[int]] = {}  # least and greatest checksum, and pages
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                stream = list(tokens(page.as_py()))
                new = page_wrapper(stream)
                if (text := json.dumps(new)) not in known.setdefault(host, set()):
                    known[host].add(text)
                    add_wrapper(wrappers.setdefault(host, []), new)
                for tag, found in own_texts(stream).items():
                    low, high, n = texts.get((host, tag), (found, found, 0))
                    texts[host, tag] = [min(low, found), max(high, found), n + 1]
        rows = [(host, json.dumps(w), None, 0, 0, 0) for host, found in wrappers.items() for w in found]
        rows += [(host, None, tag, *counts) for (host, tag), counts in texts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["host", "wrapper", "tag", "low", "high", "n"])

    def merge(table: pa.Table) -> pa.Table:
        wrappers: list[list] = []
        for wrapper in sorted(filter(None, table["wrapper"].to_pylist())):
            add_wrapper(wrappers, json.loads(wrapper))
        merged = side_by_side(wrappers)
        layout = layout_tags(merged)
        return pa.table({"host": table["host"][:1],
                         "container": [content_element(merged, frozenset(table["tag"].drop_null().to_pylist()), layout)],
                         "layout": pa.array([sorted(layout)], pa.list_(pa.string()))})

    types = [pa.string()] * 3 + [pa.int64()] * 3
    return (pages.select("host", "html").mapInArrow(run, "host string, wrapper string, tag string, low long, high long, n long")
            .groupBy("host", "wrapper", "tag").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
            .where(F.col("wrapper").isNotNull() | (F.col("low") == F.col("high")) & (F.col("n") >= FIXED_PAGES))
            .select("host", "wrapper", "tag").groupBy("host").applyInArrow(merge, "host string, container string, layout array<string>"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(F.regexp_extract("url", r"^[^:/]+://([^/?#]+)", 1), F.lit("")).alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), container or "", layout or ())
                     for container, layout, page in zip(batch["container"].to_pylist(), batch["layout"].to_pylist(), batch["html"])]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.join(host_containers(pages), "host", "left").select("page_id", "url", "html", "container", "layout")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
