"""Extract the main text of web pages by scoring the element tree.

Each block of text earns points for its length and its commas, less the share of it inside
links, and every element holds the points of all that is in it. The lowest element with
nearly all points is the body of the text. The article is the <article> around that body. On
a page without one it is the body with those of its neighbours that read like text, too.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from propledger.llm.arrow_text import add_text_columns

#: An attribute as browsers read it: only a value that starts with a quote ends with one.
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>"'][^\s>]*+|(?=>)))?+"""

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
                    rf"((?:[\s/=]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.S)

#: Elements whose content is code: it ends only at their own closing tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noframes"}

#: Elements that never belong to the article.
_LEFT_OUT = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu",
                    "dialog", "svg", "canvas", "object", "video", "audio", "map", "fieldset"}

_RAW_END = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in _RAW}

_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
          "source", "track", "wbr"}

_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
           "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}

#: An opening tag ends an open element of these kinds in the same list or table.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}

_LISTS = {"ul", "ol", "dl", "table", "select", "menu"}

#: Words in class, id or role that name page furniture, and those that say where it is.
_KINDS = set("""ad ads advert adverts advertisement sponsor sponsored banner promo nav navbar
    navigation menu breadcrumb breadcrumbs header masthead footer sidebar complementary contentinfo
    comment comments commentlist disqus replies respond notice cookie cookies consent gdpr alert
    popup modal overlay newsletter subscribe signup share sharing social related recommended pager
    pagination search login widget toolbar skip""".split())
_PLACES = set("""site main top bottom left right primary secondary global mobile desktop inner list
    link links box bar section area container wrap wrapper block item items form button buttons icon
    icons text post posts article articles page entry user reader side""".split())
_WORDS = re.compile(r"[_-]+|(?<=[a-z])(?=[A-Z])")

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: The body of the text holds at least this share of the page's points.
NEARLY_ALL = 0.9

#: Kinds of blocks that text is made of, and how a line begins that ends the page.
_TEXT = _HEADINGS | {"p", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
_LAST_LINE = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.I)


class _Element:
    __slots__ = ("tag", "parent", "children", "out", "named", "inside", "points", "size", "linked")

    def __init__(self, tag: str, parent: _Element | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.children: list = []  # elements and strings, in page order
        self.named = False  # as page furniture
        self.inside: bool = tag == "article" or parent is not None and parent.inside
        self.points, self.size, self.linked = 0.0, 0, 0


def _attributes(text: str) -> dict[str, str]:
    parts = [x.partition("=") for x in reversed(re.findall(_ATTRIBUTE, text))]  # the first counts
    return {name.strip().lower(): value.strip().strip("\"'") for name, _, value in parts}


def _is_left_out(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element is hidden or of a kind that no article has. ``inside``: of an article."""
    if tag in _LEFT_OUT:
        return not (inside and tag == "header")  # that holds the article's title
    if tag in ("body", "html", "article", "main"):
        return False
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or bool(re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I)))


def _is_named_furniture(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether a name marks page furniture: a kind of it, and at most its place besides.

    Other words make it another name, as in has-sidebar or related-work. In an article, the
    ids of sections and headings name its topics.
    """
    if tag in _HEADINGS or tag in ("body", "html", "article", "main", "header"):
        return False
    kinds = ("class", "role") if inside and tag == "section" else ("class", "role", "id")
    for name in " ".join(attributes.get(kind, "") for kind in kinds).split():
        words = {word.lower() for word in _WORDS.split(name) if word}
        if words & _KINDS and words <= _KINDS | _PLACES:
            return True
    return False


def _parse(page: str) -> _Element:
    """The element tree, without what can't belong to an article, in one pass over any input."""
    root = _Element("html", None, False)
    stack, blocks = [root], [0]  # open elements, and places of those that aren't inline
    lists: list[dict[str, int]] = [{}]  # per open list or table: places of its open items
    opened: Counter = Counter()
    position = 0

    def close(place: int) -> None:
        """Close the element at ``place`` in the stack and all that are in it."""
        while len(stack) > place:
            tag = stack.pop().tag
            opened[tag] -= 1
            if tag in _LISTS:
                lists.pop()
            elif tag in _ENDS:
                lists[-1].pop(tag, None)
        while blocks[-1] >= place:
            blocks.pop()

    while position < len(page):
        found = _TOKEN.search(page, position)
        end = found.start() if found else len(page)
        if end > position and not stack[-1].out:
            stack[-1].children.append(html.unescape(page[position:end]))
        if not found:
            break
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if found[1]:
            if opened[tag] > 0:
                place = len(stack) - 1
                while stack[place].tag != tag:
                    place -= 1
                close(place)
            elif tag == "p" and not stack[-1].out:  # others without an opening tag are ignored
                stack[-1].children.append(_Element("p", stack[-1], False))
            continue
        if tag in _EMPTY:
            if not stack[-1].out:
                stack[-1].children.append(" " if tag == "br" else _Element(tag, stack[-1], False)
                                          if tag == "hr" else "")
            continue
        if tag not in _INLINE and stack[blocks[-1]].tag == "p":
            close(blocks[-1])  # a block ends an open paragraph, with what is inline in it
        ended = [lists[-1][x] for x in _ENDS.get(tag, ()) if x in lists[-1]]
        if ended:
            close(min(ended))
        at, attributes = stack[-1], _attributes(found[3]) if found[3] else {}
        new = _Element(tag, at, at.out or _is_left_out(tag, attributes, at.inside))
        if not new.out:
            new.named = _is_named_furniture(tag, attributes, at.inside)
            at.children.append(new)
        if tag in _RAW:
            ending = _RAW_END[tag].search(page, position)
            position = page.find(">", ending.start()) + 1 or len(page) if ending else len(page)
            continue
        if tag in _LISTS:
            lists.append({})
        elif tag in _ENDS:
            lists[-1][tag] = len(stack)
        if tag not in _INLINE:
            blocks.append(len(stack))
        stack.append(new)
        opened[tag] += 1
    return root


def _elements(root: _Element) -> list[_Element]:
    """All elements, each before its children."""
    out, left = [], [root]
    while left:
        element = left.pop()
        out.append(element)
        left.extend(x for x in reversed(element.children) if isinstance(x, _Element))
    return out


def _own_text(element: _Element) -> str:
    """Text directly in a block: its strings and those of inline elements in it."""
    out, left = [], [*reversed(element.children)]
    while left:
        x = left.pop()
        if isinstance(x, str):
            out.append(x)
        elif x.tag in _INLINE:
            left.extend(reversed(x.children))
    return "".join(out)


def _score(root: _Element) -> None:
    """Set the points, text size and linked text size of each element, all that is in it included."""
    for element in reversed(_elements(root)):  # children first
        inner = [x for x in element.children if isinstance(x, _Element)]
        element.size = (sum(len(x.strip()) for x in element.children if isinstance(x, str))
                        + sum(x.size for x in inner))
        if element.tag == "a":
            element.linked, element.points = element.size, 0.0
            continue
        element.linked = sum(x.linked for x in inner)
        element.points = sum(x.points for x in inner)
        text = "" if element.tag in _INLINE else _own_text(element).strip()
        if text:
            element.points += ((1 + text.count(",") + min(len(text) / 100, 3))
                               * (1 - element.linked / element.size))


def _drop_furniture(root: _Element) -> None:
    """Take out what is named as page furniture, but not what holds most of the page's points.

    Long comments or adverts can hold those, too. So where an <article> or <main> with text
    stands apart from all furniture, only elements in it are spared.
    """
    found, left = [], [root]
    while left:
        element = left.pop()
        found.append(element)
        left.extend(x for x in element.children if isinstance(x, _Element) and not x.named)
    homes = next((x for tag in ("article", "main")
                  if (x := [e for e in found if e.tag == tag and e.size])), [])
    dropped, left = False, [(root, not homes)]
    while left:
        element, spared = left.pop()
        spared = spared or element in homes
        kept = [x for x in element.children if isinstance(x, str) or not x.named
                or spared and 2 * x.points > root.points]
        dropped = dropped or len(kept) < len(element.children)
        element.children = kept
        left.extend((x, spared) for x in kept if isinstance(x, _Element))
    if dropped:
        _score(root)


def _reads_like_text(x: _Element | str) -> bool:
    """Whether a neighbour of the text belongs to it: no menu, no bare line, no last line."""
    if isinstance(x, str) or x.tag in _INLINE:
        return not x if isinstance(x, str) else not x.size  # blanks between blocks
    return x.tag in _TEXT and 2 * x.linked <= x.size and not _LAST_LINE.match(_own_text(x))


def _with_neighbours(children: list, inner: _Element | None) -> list:
    """``children`` from the first to the last with much text (or ``inner``) and their neighbours."""
    children = [x for x in children if not isinstance(x, str) or x.strip()]
    much = [i for i, x in enumerate(children) if x is inner or inner is None and (
        len(x.strip()) > 80 if isinstance(x, str) else x.size > 80 and 2 * x.linked <= x.size)]
    if not much:
        return children
    first, last = much[0], much[-1]
    while first and _reads_like_text(children[first - 1]):
        first -= 1
    while last + 1 < len(children) and _reads_like_text(children[last + 1]):
        last += 1
    return children[first:last + 1]


def _article(root: _Element) -> list[_Element]:
    """The elements that make up the article, in page order."""
    _score(root)
    _drop_furniture(root)
    path = [root]  # down to the body of the text
    while root.points:
        inner = [x for x in path[-1].children if isinstance(x, _Element) and x.tag not in _INLINE
                 and x.points >= NEARLY_ALL * root.points]
        if not inner or inner[0].tag in _TEXT:
            break
        path.append(inner[0])
    article = next((x for x in path if x.tag == "article"), None)
    if article:  # with its title and long paragraphs, should they stand beside it
        return [x for x in article.parent.children if isinstance(x, _Element) and (
            x is article or x.tag in _HEADINGS
            or x.tag == "p" and x.size > 80 and x.linked < 0.25 * x.size)]
    for element, inner in zip(path, [*path[1:], None]):
        element.children = _with_neighbours(element.children, inner)
    return [root]


def main_text(page: str) -> str:
    """The article of an HTML page as plain text, blocks joined by one space.

    Character references are decoded. A page without any scored text gives all text that
    is left; an empty page gives ''.
    """
    blocks: list[list[str]] = [[]]
    left: list = [*reversed(_article(_parse(page)))]
    while left:
        x = left.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif x.tag in _INLINE:
            left.extend(reversed(x.children))
        else:  # a block starts and ends its own text
            left.append(None)
            left.extend(reversed(x.children))
            left.append(None)
    texts = (" ".join("".join(x).split()) for x in blocks)
    return " ".join(x for x in texts if x)


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``name``, the main text of each page, to ``pages`` (or its ``keep`` columns).

    NULL counts as an empty page. A column called ``name`` is replaced. Repeated rows
    get equal results; an empty table stays empty.
    """
    def setup():
        return lambda texts: [pa.array([main_text(x) for x in texts.to_pylist()], pa.string())]

    return add_text_columns(pages, f"`{name}` string", setup, html_col, keep)
