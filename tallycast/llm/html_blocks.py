"""Split an HTML page into plain-text blocks and classify each block from its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*/> | .*?(?:</\1[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
SIBLING_TAGS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)

# Keywords in class names, ids and roles that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# A class name with one of these prefixes describes the surrounding layout rather than the element itself.
STATE_NAMES = frozenset("category has no tag with without".split())


class Role(IntEnum):
    """A block's role according to the markup.

    `FURNITURE` is boilerplate. For the other roles, a higher value identifies the article more specifically.
    """

    FURNITURE = 0
    UNDECLARED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    text: str
    tag: str
    role: Role
    is_link: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    role: Role
    is_sealed: bool


def page_blocks(html: str) -> list[Block]:
    """Return the page's visible text blocks in order, with HTML entities decoded and whitespace collapsed.

    Malformed markup is handled roughly as a browser would handle it, in time linear in the page length.
    """
    page, position = _PageState(), 0
    for match in MARKUP.finditer(html):
        if match.start() > position:
            page.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
    page.add_text(html[position:])
    page.end_block()
    return page.blocks


class _PageState:
    """Parser state: the stack of open elements and the blocks extracted so far."""

    def __init__(self):
        self.blocks = []
        self.parts = []
        self.has_plain_text = False
        self.stack = [_Element("", "body", Role.UNDECLARED, False)]
        self.n_open = Counter()

    def add_text(self, text: str) -> None:
        self.parts.append(unescape(text))
        self.has_plain_text = (
            self.has_plain_text
            or not self.n_open["a"]
            and any(map(str.isalnum, self.parts[-1]))
        )

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                is_link = not self.has_plain_text and any(map(str.isalnum, text))
                self.blocks.append(
                    Block(text, self.stack[-1].block_tag, self.stack[-1].role, is_link)
                )
            self.parts, self.has_plain_text = [], False

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag == "a" or tag in SIBLING_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.parts.append(" ")
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self.stack[-1]
        role, is_sealed = _classify_element(tag, attributes, parent)
        if role != parent.role:
            self.end_block()
        self.stack.append(
            _Element(
                tag, tag if tag in BLOCK_TAGS else parent.block_tag, role, is_sealed
            )
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        n_remaining = self.n_open[tag] - 1
        while self.n_open[tag] > n_remaining >= 0:
            if (
                self.stack[-1].role != self.stack[-2].role
                or self.stack[-1].tag in BLOCK_TAGS
            ):
                self.end_block()
            self.n_open[self.stack.pop().tag] -= 1


def _classify_element(tag: str, attributes: str, parent: _Element) -> tuple[Role, bool]:
    """Return an element's role and whether it is sealed, meaning that descendants cannot override the role.

    Boilerplate is sealed unless it might just wrap the whole page, as forms and sidebar layouts often do.
    """
    if parent.is_sealed:
        return Role.FURNITURE, True
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        return Role.FURNITURE, True
    markers = {tag} & BOILERPLATE_TAGS
    if tag not in ("html", "body", "main"):
        for name in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = [part.lower() for part in NAME_PART.findall(name)]
            markers.update(
                ()
                if STATE_NAMES.intersection(parts[:1])
                else BOILERPLATE_NAMES.intersection(parts)
            )
    if parent.role == Role.ARTICLE:
        markers.discard("header")
    if markers:
        return Role.FURNITURE, not markers <= {"form", "sidebar"}
    if tag == "main" or attrs.get("role") == "main":
        return max(Role.MAIN, parent.role), False
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    return Role.ARTICLE if is_article else parent.role, False
