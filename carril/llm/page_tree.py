"""Reading one HTML page: its text blocks, and where each stands in the page's element tree."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never the page's main text.
NEVER_TEXT = frozenset("""head title script style noscript template nav aside footer button select textarea datalist
iframe object svg canvas audio video dialog menu search""".split())
# Names that sites give, as a class, id or role, to elements around their main text.
AROUND_TEXT = frozenset("""ad ads adv advert adverts advertisement advertisements advertising adsense sponsor sponsored
promo promos promotion nav navbar navigation menu menubar breadcrumb breadcrumbs masthead topbar toolbar banner footer
contentinfo sidebar aside complementary widget widgets notice notices cookie cookies consent gdpr alert alertdialog popup
modal dialog overlay comment comments disqus respond reply replies discussion share sharing social related recommended
newsletter subscribe subscription signup login search pagination pager form skip""".split())
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# First parts of names that tell about a page's layout ("has-sidebar") instead of naming an element.
_LAYOUT = frozenset("has with without no is not".split())
# Names of headers that hold an article's title instead of a site's.
_TITLES = frozenset("article post entry content story".split())
_UNFINISHED = re.compile(r"<[A-Za-z/!][^<>]*\Z")
_PASSED_OVER = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th"),
                "tr": ("td", "th", "tr")}


class Block(NamedTuple):
    """A block of text with hashes of its place: its element, the element around that, and how the latter looks."""

    text: str
    node: int
    branch: int
    form: int
    in_article: bool


class _Element:
    __slots__ = ("children", "node", "parent", "scope", "tag")

    def __init__(self, tag: str, parent: _Element | None, label: str, scope: int):
        self.tag, self.parent, self.scope, self.children = tag, parent, scope, []
        self.node = path_hash(parent.node if parent else 0, label)


@lru_cache(1 << 16)
def path_hash(above: int, label: str) -> int:
    """Hash of an element's path, as a signed 64-bit number."""
    return int.from_bytes(blake2b(f"{above}>{label}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 14)
def names_surroundings(names: str, in_main: bool) -> bool:
    """Whether a class, id or role attribute names something around the main text, such as ``site-footer``.

    A header counts only outside the main text (``in_main``) and unless it is an article's own.
    """
    for name in names.split():
        parts = [part.lower() for part in _PART.findall(name)]
        layout = parts and (parts[0] in _LAYOUT or (parts[0] in ("content", "main") and parts[-1] in ("wrap", "wrapper", "layout")))
        if not layout and not AROUND_TEXT.isdisjoint(parts):
            return True
        if "header" in parts and not in_main and _TITLES.isdisjoint(parts):
            return True
    return False


class PageReader(HTMLParser):
    """Collects the blocks of the page's article; without one, of its main element, else of its whole body.

    Left out are elements that hold no prose or stand around it by their tag, class, id or role.
    Missing end tags are read as browsers do in the usual cases.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[_Element, str]] = []
        self.pieces: list[str] = []
        self.top = _Element("", None, "", 0)
        self.open: Counter[str] = Counter()
        self.left_out = ""  # tag of the element that is being left out
        self.inside: Counter[str] = Counter()  # elements open in there

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr") and not self.left_out:
                self.pieces.append(" ")
            return
        if self.left_out:
            ends = tag in BLOCKS if self.left_out == "p" else tag in _PASSED_OVER.get(self.left_out, ())
            if not ends or any(self.inside.values()):
                self.inside[tag] += 1
                return
            self.left_out = ""
        if tag in BLOCKS:
            self._end_block()
            if self.top.tag == "p":
                self._leave("p")
            for name in _PASSED_OVER.get(tag, ()):
                if self.top.tag == name:
                    self._leave(name)
        named = dict(attrs)
        names = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
        scope = self.top.scope
        if tag in NEVER_TEXT or (tag == "header" and scope < 1) or (tag == "form" and scope == 2) or (
                names and tag not in ("html", "body", "main", "form") and names_surroundings(names, scope > 0)):
            self.left_out = tag
            self.inside.clear()
        elif tag in BLOCKS:
            if tag == "article" or named.get("role") == "article":
                scope = 2
            elif tag == "main" or named.get("role") == "main":
                scope = max(scope, 1)
            elif tag == "form":  # some sites put the whole page into a form
                scope = -1
            label = f"{tag}.{re.sub('[0-9]+', '', named.get('class') or '')}"
            self.top.children.append(label)
            self.top = _Element(tag, self.top, label, scope)
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.left_out:
            if self.inside[tag]:
                self.inside[tag] -= 1
                return
            if tag == self.left_out:
                self.left_out = ""
                return
            if not self.open[tag]:
                return
            self.left_out = ""
        if tag in BLOCKS:
            self._end_block()
            if self.open[tag] and (tag != "p" or self.top.tag == "p"):
                self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.pieces.append(data)

    def _leave(self, tag: str) -> None:
        while self.top.tag != tag:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent
        self.open[tag] -= 1
        self.top = self.top.parent

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces = []
            if text and self.top.scope >= 0:
                self.found.append((self.top, text))


def read_page(html: str) -> list[Block]:
    """The blocks of a page that may be main text, in page order; a tag cut off at the end says nothing."""
    reader = PageReader()
    reader.feed(_UNFINISHED.sub("", html))
    reader.close()
    reader._end_block()
    scope = max((element.scope for element, _ in reader.found), default=0)
    forms: dict[int, int] = {}
    blocks = []
    for element, text in reader.found:
        if element.scope == scope:
            branch = element.parent or element
            if id(branch) not in forms:
                forms[id(branch)] = path_hash(0, " ".join(branch.children))
            blocks.append(Block(text, element.node, branch.node, forms[id(branch)], scope == 2))
    return blocks
