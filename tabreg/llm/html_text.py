"""Reading HTML as a tree of blocks, whatever its author left open."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements whose text belongs to the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr nobr "
    "math mi mn mo ms mrow msub msup msubsup mfrac msqrt mroot mtext mspace mstyle mover munder munderover semantics".split()
)
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of an article.
UNREAD = frozenset("head title script style noscript template iframe object svg canvas audio video map button select textarea input form nav footer aside dialog menu".split())
_ADVERTS = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion".split())
#: Classes, ids and roles of what stands around an article with another text on every page.
CHANGING = _ADVERTS | frozenset("comment comments disqus reply replies respond related recommended".split())
#: Classes, ids and roles that often mark what stands around an article.
AROUND = CHANGING | frozenset(
    "banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar sidenav widget widgets "
    "menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar discussion share sharing social pagination pager search skip complementary contentinfo".split()
)
#: Longer names of reader comments, such as "user-comments" or "comments-section", but not "has-comments" or "comments-open".
_COMMENTS = re.compile(r"(?:(?!has|with|no|open|allow)[a-z]+[-_])?comments?[-_](?:section|area|list|wrapper|container|block|box|thread)|(?!has|with|no|open|allow)[a-z]+[-_]comments")
#: Elements that no name marks so: articles and headings.
_NEVER_AROUND = frozenset("article main h1 h2 h3 h4 h5 h6".split())
#: Elements whose id names a part of the page; on others it is a place to link to.
_NAMED_BY_ID = frozenset("div ul ol".split())
#: What an open element of the first kind is closed by.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}

#: Comments, elements that are left out with all they hold without ending a line, tags, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*+(?<=/)>"
    r"|<(script|style|textarea|title|noscript|template|iframe)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(?:svg(?=[\s>])[^>]*+>.*?</svg|button(?=[\s>])[^>]*+>.*?</button|annotation(?=[\s>])[^>]*+>.*?</annotation)\s*>"
    # A quote opens a value only directly after the equals sign.
    r"|<(/?)([a-z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*+>|([^<]++|<)",
    re.I | re.S,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass(slots=True)
class Element:
    """A block element: its name, what marks it, its name from ``AROUND`` if any, and its texts and elements in order."""

    tag: str
    words: tuple[str, ...] = ()
    around: str = ""
    items: list = field(default_factory=list)

    @property
    def label(self) -> str:
        if self.tag in ("article", "main"):
            # Their classes often name a page's topics, not its template.
            return self.tag
        return f"{self.tag}!{self.around}" if self.around else ".".join((self.tag, *self.words))


def _marks(tag: str, attributes: str) -> tuple[tuple[str, ...], str]:
    """The words of an element's class, id and role, and which whole name among these is in ``AROUND``.

    Those of a whole page tell its kind or layout, so they don't count.
    """
    if "=" not in attributes or tag in ("html", "body"):
        return (), ""
    found = [(kind.lower(), "".join(value)) for kind, *value in _NAMED.findall(attributes)]
    text = " ".join(value for _, value in found)
    words = tuple(dict.fromkeys(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", text).lower())))
    if tag in _NEVER_AROUND or "main" in words and "content" in words:
        return words, ""
    names = [n for kind, value in found if kind != "id" or tag in _NAMED_BY_ID for n in value.lower().split()]
    names = ["comments" if _COMMENTS.fullmatch(n) else n for n in names if n in AROUND or _COMMENTS.fullmatch(n)]
    return words, next((n for n in names if n in CHANGING), names[0] if names else "")


def parse(html: str) -> Element:
    """The blocks of a page; character references are decoded and white space is one space.

    An inline element with a name from ``AROUND`` is part of the sentence it
    stands in, unless it is an advert.  A block of nothing else has its name.
    """
    root = Element("page")
    stack, text, named = [root], [], []
    around, plain = "", False

    def end_block() -> None:
        nonlocal around, plain
        if text:
            if line := " ".join(unescape("".join(text)).split()):
                stack[-1].items.append(line if plain or not around else Element("span", (), around, [line]))
            text.clear()
        around, plain = "", False

    for match in _TOKEN.finditer(html):
        raw = match[5]
        if raw is not None:
            if not named:
                plain = plain or not raw.isspace()
            if not named or around not in _ADVERTS:
                text.append(raw)
            continue
        if match[3] is None:
            continue
        tag, closing = match[3].lower(), bool(match[2])
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif named and tag == named[0]:
                named = named[1:] if closing else [tag, *named]
            elif not closing and not named and tag != "img" and (name := _marks(tag, match[4])[1]):
                named, around = [tag], name
            continue
        named = []
        end_block()
        if closing:
            names = [e.tag for e in stack]
            if tag in names[1:]:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if stack[-1].tag == "p":
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in _HOLDS.get(tag, ()):
                break
            if tag in _CLOSED_BY.get(stack[i].tag, ()):
                del stack[i:]
                break
        element = Element(tag, *_marks(tag, match[4]))
        stack[-1].items.append(element)
        if tag not in VOID and not match[4].endswith("/"):
            stack.append(element)
    end_block()
    return root
