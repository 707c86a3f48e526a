"""Main text of web pages, by inferring how each site builds its pages.

Pages of one host come from the same template.  Its wrapper is a regular
expression without alternatives over their elements: the pages are aligned one
after the other, elements that repeat become a repeated group, elements that
some pages lack become optional, and texts that differ become slots.  Wrappers
merge in any order, so every task infers one from the pages it reads, and one
per host is left in the end.

The wrapper tells which elements hold the article: those that say so and whose
text differs from page to page, or else the one with most of such text.  The text of a
page is what it has there, without what stands around an article.  Inside an
article, a class such as "notice" marks such an element only if the site's other
pages bear it out: they have the same text there, or for adverts, comments and
the like, the same kind of element.

Null pages have an empty text.  Pages whose address has no host form one site.
Rows are taken one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.chunks import map_texts
from tabreg.llm.html_text import CHANGING, UNREAD, Element, parse
from tabreg.llm.joins import sent_if_small
from tabreg.session import stored

#: Wrappers of one host that one task merges at first.
SHARES = 64
_LONGEST_GROUP = 3
_TEXT = "#text"
#: Share of a site's pages that have a text which isn't part of their articles.
_MOST = 0.8
#: Pages that differ in a smaller share of their text are copies of one page.
_COPIES = 0.02


def is_around(element: Element, in_article: bool, known: frozenset[str] | None) -> bool:
    """Whether an element stands around an article: a menu, an advert, comments and the like.

    ``known`` has the labels and texts of such elements inside the site's
    articles; without it, no element is one by its class, id or role.
    """
    if element.tag in UNREAD or (element.tag == "header" and not in_article):
        return True
    if not element.around or known is None:
        return False
    return not in_article or element.label in known or _constant(_whole_text(element)) in known


def is_article(tag: str, words: tuple[str, ...] | list[str]) -> bool:
    return tag in ("article", "main") or "main" in words and "content" in words


# A wrapper is a list of items.  An item is a list: label, optional, repeated,
# for an element or a group of elements its own items, for a text its constant
# (null for a slot) and the characters seen there, and last the pages that have it.
# An element whose name may mark it as standing around an article, with "!" in its
# label, has its whole text as one.


def _constant(text: str) -> str:
    """What a wrapper keeps of a text: of a long one, its length and hash."""
    return text if len(text) <= 200 else f"{len(text)}\n{blake2b(text.encode(), digest_size=16).hexdigest()}"


def wrap(element: Element) -> list:
    """The wrapper of a single page."""
    items = []
    for item in element.items:
        if isinstance(item, str):
            items.append([_TEXT, False, False, _constant(item), len(item), 1])
        elif item.around:
            text = _whole_text(item)
            items.append([item.label, False, False, [[_TEXT, False, False, _constant(text), len(text), 1]], 1])
        elif item.tag not in UNREAD:
            items.append([item.label, False, False, wrap(item), 1])
    return _fold(items)


def _merge_item(a: list, b: list, same_pages: bool) -> list:
    flags = [a[0], a[1] or b[1], a[2] or b[2]]
    pages = max(a[-1], b[-1]) if same_pages else a[-1] + b[-1]
    if a[0] == _TEXT:
        return [*flags, a[3] if a[3] == b[3] else None, a[4] + b[4], pages]
    return [*flags, merge(a[3], b[3], same_pages), pages]


def _may_repeat(label: str) -> bool:
    """Not so elements that only their own text can confirm to stand around an article."""
    return "!" not in label or label.split("!")[1] in CHANGING


def _fold(items: list) -> list:
    """Items with runs of the same one to three elements turned into repeated groups."""
    for size in range(1, _LONGEST_GROUP + 1):
        out: list = []
        for item in items:
            out.append(item)
            names = [x[0] for x in out[-2 * size :]]
            if len(names) == 2 * size and names[:size] == names[size:] and (size == 1 or len(set(names)) > 1) and all(map(_may_repeat, names[:size])):
                again = [_merge_item(a, b, same_pages=True) for a, b in zip(out[-2 * size : -size], out[-size:], strict=True)]
                del out[-2 * size :]
                out += [[x[0], x[1], True, *x[3:]] for x in again]
        items = out
    return items


def merge(a: list, b: list, same_pages: bool = False) -> list:
    """The wrapper of all pages that two wrappers describe, or of two parts of the same pages."""
    names_a, names_b = [x[0] for x in a], [x[0] for x in b]
    if names_a == names_b:
        return [_merge_item(x, y, same_pages) for x, y in zip(a, b, strict=True)]
    out = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, names_a, names_b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merge_item(x, y, same_pages) for x, y in zip(a[a1:a2], b[b1:b2], strict=True)]
        else:
            out += [[x[0], True, *x[2:]] for x in (*a[a1:a2], *b[b1:b2])]
    return _fold(out)


def as_expression(wrapper: list) -> str:
    """A wrapper as a regular expression over tags, for people."""
    parts = []
    for label, optional, repeated, *rest in wrapper:
        inner = (rest[0] or "#text") if label == _TEXT else f"<{label}>{as_expression(rest[0])}</{label.split('.')[0]}>"
        parts.append(f"({inner}){'*' if optional and repeated else '+' if repeated else '?'}" if optional or repeated else inner)
    return "".join(parts)


def _differing(items: list, most: float) -> int:
    """Characters of texts that aren't the same on ``most`` pages or more, without those of elements named as around an article."""
    return sum((x[4] if x[3] is None or x[2] or x[5] < most else 0) if x[0] == _TEXT else _differing(x[3], most) for x in items if "!" not in x[0])


def marked_places(wrapper: list, most: float, above: str = "") -> tuple[set[str], bool]:
    """Places of elements marked as articles whose text differs between pages, and whether any are marked."""
    places, marked = set(), False
    for label, _, _, *rest in wrapper:
        if label == _TEXT or "!" in label:
            continue
        tag, *words = label.split(".")
        here = f"{above}/{label}"
        if is_article(tag, words):
            marked = True
            if _differing(rest[0], most):
                places.add(here)
        else:
            inner, inner_marked = marked_places(rest[0], most, here)
            places |= inner
            marked = marked or inner_marked
    return places, marked


def article_path(wrapper: list, most: float) -> list[str]:
    """Labels from the page down to the element with most of the text that differs between pages."""
    path: list[str] = []
    while True:
        total = _differing(wrapper, most)
        best = max((x for x in wrapper if x[0] != _TEXT and not x[2]), key=lambda x: _differing(x[3], most), default=None)
        if best is None or not total or _differing(best[3], most) < 0.7 * total:
            return path
        path.append(best[0])
        wrapper = best[3]


def constants(wrapper: list, most: float) -> set[str]:
    """Texts that ``most`` pages of a site or more have at the same place."""
    found: set[str] = set()
    for label, _, repeated, *rest in wrapper:
        if repeated or "!" in label:
            continue
        if label != _TEXT:
            found |= constants(rest[0], most)
        elif rest[0] is not None and rest[2] >= most:
            found.add(rest[0])
    return found


def confirmed(wrapper: list, pages: int, most: float) -> set[str]:
    """Labels, or else texts, of elements that a site's pages show to stand around its articles."""
    found: set[str] = set()
    for label, _, _, *rest in wrapper:
        if label == _TEXT:
            continue
        if "!" not in label:
            found |= confirmed(rest[0], pages, most)
        elif label.split("!")[1] in CHANGING:
            found |= {label} if rest[1] >= min(2, pages) else set()
        elif rest[0][0][3] is not None and rest[1] >= most:
            found.add(rest[0][0][3])
    return found


def rule(wrapper: list, pages: int) -> str:
    """What extraction needs to know of a site."""
    most: float = max(2, math.ceil(_MOST * pages))
    if _differing(wrapper, most) < _COPIES * _differing(wrapper, math.inf):
        most = math.inf
    places, marked = marked_places(wrapper, most)
    path = [] if marked else article_path(wrapper, most)
    # Headings such as "Summary" are the same in many marked articles, and belong to them.
    fixed = sorted(constants(wrapper, most)) if not marked and pages > 2 else []
    # Where all text stands in elements with such names, they mean something else.
    around = sorted(confirmed(wrapper, pages, most)) if _differing(wrapper, math.inf) else None
    return json.dumps({"places": sorted(places), "path": path, "fixed": fixed, "around": around}, ensure_ascii=False)


@lru_cache(maxsize=4096)
def _read_rule(text: str) -> dict:
    known = json.loads(text)
    return known | {"fixed": frozenset(known["fixed"]), "around": None if known["around"] is None else frozenset(known["around"])}


def _blocks(element: Element, in_article: bool, known: frozenset[str] | None) -> Iterator[str]:
    for item in element.items:
        if isinstance(item, str):
            yield item
        elif not is_around(item, in_article, known):
            yield from _blocks(item, in_article or is_article(item.tag, item.words), known)


def _whole_text(element: Element) -> str:
    return "\n".join(_blocks(element, in_article=True, known=None))


def _articles(element: Element, known: frozenset[str] | None, above: str = "") -> Iterator[tuple[str, Element]]:
    """The elements marked as articles and their places, without those inside others."""
    for item in element.items:
        if isinstance(item, Element) and not is_around(item, in_article=False, known=known):
            here = f"{above}/{item.label}"
            if is_article(item.tag, item.words):
                yield here, item
            else:
                yield from _articles(item, known, here)


def main_text(html: str | None, site: str) -> str:
    """The article's blocks, one a line, by its site's rule.

    A page with nothing at the places that its site's rule names is read from all
    its marked articles, or from the deepest element of the path that it has.
    """
    rule = _read_rule(site)
    known = rule["around"]
    page = parse(html or "")
    if marked := [*_articles(page, known)] or [*_articles(page, None)]:
        found = [e for place, e in marked if place in rule["places"]] or [e for _, e in marked]
        text = "\n".join(line for e in found for line in _blocks(e, True, known))
        return text or "\n".join(filter(None, map(_whole_text, found)))
    in_article = False
    for label in rule["path"]:
        inner = [x for x in page.items if isinstance(x, Element) and x.label == label]
        if len(inner) != 1:
            break
        page = inner[0]
        in_article = page.tag not in ("html", "body")
    return "\n".join(line for line in _blocks(page, in_article, known) if _constant(line) not in rule["fixed"])


def site_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON) and ``n_pages`` of every site, from columns ``host`` and ``html``."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                own = wrap(parse(html or ""))
                if host in known:
                    known[host] = [merge(known[host][0], own), known[host][1] + 1]
                else:
                    known[host] = [own, 1]
        yield _wrapper_rows(known)

    def join(rows: pa.Table) -> pa.Table:
        known: dict[str, list] = {}
        for row in rows.to_pylist():
            own = json.loads(row["wrapper"])
            before = known.get(row["host"])
            known[row["host"]] = [merge(before[0], own) if before else own, row["n_pages"] + (before[1] if before else 0)]
        return pa.Table.from_batches([_wrapper_rows(known)])

    schema = "host string, wrapper string, n_pages bigint, share int"
    found = map_texts(pages.select("host", "html"), infer, schema)
    return found.groupBy("host", "share").applyInArrow(join, schema).groupBy("host").applyInArrow(join, schema).drop("share")


def _wrapper_rows(known: dict[str, list]) -> pa.RecordBatch:
    share = TaskContext.get().partitionId() % SHARES
    rows = [(host, json.dumps(w, ensure_ascii=False), n, share) for host, (w, n) in known.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    types = [pa.string(), pa.string(), pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "wrapper", "n_pages", "share"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rule(json.loads(w), n) for w, n in zip(batch["wrapper"].to_pylist(), batch["n_pages"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.string())], ["host", "rule"])

    sites = stored(site_wrappers(rows).mapInArrow(rules, "host string, rule string"), "site-rules")
    width = sites.agg(F.max(F.octet_length("host") + F.octet_length("rule"))).first()[0] or 0
    joined = rows.join(sent_if_small(sites, width), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, site) for html, site in zip(batch["html"].to_pylist(), batch["rule"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(rows.dtypes)
    return map_texts(joined.select("page_id", "url", "html", "rule"), extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
