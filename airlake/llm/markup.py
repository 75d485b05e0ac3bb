"""Lenient parsing of HTML into *leaves*: runs of text between block-level tags, with their DOM context."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

# Tag names, grouped by their parsing and rendering rules in the HTML standard.
_RAW_TEXT_TAGS = "script style textarea title iframe noscript noembed noframes".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = (
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul"
).split()
# Start tags that implicitly close an open element in the same group, unless one of `_SCOPE_TAGS` was opened since.
_IMPLIED_END_TAGS = {
    tag: group
    for group in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}
_SCOPE_TAGS = frozenset("body dl menu ol table ul".split())

# Common keywords in class, id and role attributes, grouped by the role they indicate.
ROLE_KEYWORDS = {
    "content": "article articlebody blogpost body content entry main maincontent post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs mainmenu menu menubar nav navbar navigation pager pagination skip toc "
    "toolbar topnav",
    "header": "banner hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adslot adv advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "extras": "byline share sharing social tags",
}

# A tag path is a bitmask: one bit per block tag and role, two for the innermost role, and the rest for hashed names.
PATH_FEATURE_NAMES = (
    *_BLOCK_TAGS,
    *(f".{role}" for role in ROLE_KEYWORDS),
    "inside content",
    "inside chrome",
)
PATH_FLAGS = {name: 1 << index for index, name in enumerate(PATH_FEATURE_NAMES)}
PATH_BITS = 96
CONTENT_MASK = PATH_FLAGS["article"] | PATH_FLAGS["main"] | PATH_FLAGS[".content"]
BOILERPLATE_MASK = sum(
    PATH_FLAGS[name]
    for name in ("aside", "dialog", "footer", "form", "header", "menu", "nav")
) + sum(PATH_FLAGS[f".{role}"] for role in ROLE_KEYWORDS if role != "content")

_INNERMOST_ROLE_MASK = PATH_FLAGS["inside content"] | PATH_FLAGS["inside chrome"]
_ROLE_FLAG_BY_KEYWORD = {
    word: PATH_FLAGS[f".{role}"]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
# Names such as `has-sidebar` or `tag-cookies` are modifiers and do not indicate the element's role.
_MODIFIER_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?![^\s/>])[^>]*>?|\Z))
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
      | [!?/][^>]*>?
    )|(?P<text>[^<]+|<)""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


def tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield tag and text tokens as (end tag `/`, name, attributes, text), skipping comments, scripts and styles."""
    for _, end_slash, name, attributes, text in map(
        re.Match.groups, _TOKEN_PATTERN.finditer(html)
    ):
        if name or text:
            yield end_slash, name and name.lower(), attributes, text


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its tag path and the length of the non-link text in its direct child blocks."""

    tag: str
    parent: "Element | None"
    path: int
    depth: int
    unseen: bool = False
    linked: bool = False
    block: "Element | None" = None
    n_chars: int = 0


@dataclass(slots=True)
class Leaf:
    """A block of text.

    `path` holds the tag path bits shared by all its text fragments. `fork` is the depth of the lowest common
    ancestor of this leaf and the previous one.
    """

    text: str
    block: Element
    path: int
    link_share: float
    fork: int


class LeafParser:
    """Parses pages into leaves in linear time, approximating browser rules for closing elements."""

    def __init__(self):
        self._describe = lru_cache(1 << 14)(_describe)

    def parse(self, html: str | None) -> list[Leaf]:
        """Return the visible leaves in document order, with character references decoded and whitespace collapsed."""
        self._top = Element("body", None, 0, 0)
        self._top.block = self._top
        self._open, self._parts, self._leaves, self._fork = Counter(), [], [], 0
        for end_slash, tag, attributes, text in tokens(html or ""):
            if text:
                if not self._top.unseen:
                    self._parts.append((text, self._top))
                continue
            if self._parts and tag in PATH_FLAGS and not self._top.unseen:
                self._end_leaf()
            if tag in _VOID_TAGS or tag in ("html", "head", "body"):
                continue
            if end_slash:
                self._close(tag)
            elif tag in PATH_FLAGS or not attributes.endswith("/") or tag == "a":
                self._start(tag, attributes)
        self._end_leaf()
        return self._leaves

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in PATH_FLAGS
        if (
            is_block
            and self._top.block.tag == "p"
            and (self._top.block.unseen or not self._top.unseen)
        ):
            self._close("p")
        if tags_to_close := _IMPLIED_END_TAGS.get(tag):
            block = self._top.block
            for _ in range(3):
                if block.tag in tags_to_close:
                    self._close(block.tag)
                if block.tag in tags_to_close or block.tag in _SCOPE_TAGS:
                    break
                block = block.parent.block
        parent, (flags, is_hidden) = self._top, self._describe(tag, attributes)
        path = (
            parent.path & ~_INNERMOST_ROLE_MASK
            if flags & _INNERMOST_ROLE_MASK
            else parent.path
        ) | flags
        in_link = parent.linked or tag == "a" and "href" in attributes.lower()
        self._top = Element(
            tag,
            parent,
            path,
            parent.depth + is_block,
            parent.unseen or is_hidden,
            in_link,
        )
        self._top.block = self._top if is_block else parent.block
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element matching `tag`. An inline end tag cannot close a block."""
        if (
            not self._open[tag]
            or tag not in PATH_FLAGS
            and tag not in _IGNORED_TAGS
            and not self._open_in_block(tag)
        ):
            return
        while True:
            closed, self._top = self._top, self._top.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break
        self._fork = min(self._fork, self._top.depth)

    def _open_in_block(self, tag: str, max_steps: int = 16) -> bool:
        element = self._top
        while max_steps and element.tag != tag and element is not element.block:
            element, max_steps = element.parent, max_steps - 1
        return element.tag == tag

    def _end_leaf(self) -> None:
        parts, self._parts = self._parts, []
        text = " ".join("".join([unescape(part) for part, _ in parts]).split())
        if not text:
            return
        path, n_link_chars, n_chars = -1, 0, 0
        for part, element in parts:
            if not part.isspace():
                path &= element.path
                n_link_chars = n_link_chars + len(part) * element.linked
                n_chars = n_chars + len(part)
        block = parts[-1][1].block
        get_parent_block(block).n_chars += n_chars - n_link_chars
        self._leaves.append(Leaf(text, block, path, n_link_chars / n_chars, self._fork))
        self._fork = block.depth


def get_parent_block(block: Element) -> Element:
    """Return the enclosing block element, or `block` itself if it is the root."""
    return block.parent.block if block.parent else block


def _describe(tag: str, attribute_text: str) -> tuple[int, bool]:
    """Return the flags an element adds to the tag path and whether its text is hidden."""
    attributes = parse_attributes(attribute_text)
    flags = PATH_FLAGS.get(tag, 0)
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        if not _MODIFIER_PATTERN.match(name):
            for part in map(str.lower, _NAME_PART_PATTERN.findall(name)):
                flags |= _ROLE_FLAG_BY_KEYWORD.get(part) or 1 << len(
                    PATH_FEATURE_NAMES
                ) + crc32(part.encode()) % (PATH_BITS - len(PATH_FEATURE_NAMES))
    if tag == "main":
        flags &= ~BOILERPLATE_MASK
    if flags & (BOILERPLATE_MASK | CONTENT_MASK):
        flags |= (
            PATH_FLAGS["inside chrome"]
            if flags & BOILERPLATE_MASK
            else PATH_FLAGS["inside content"]
        )
    return flags, tag in _IGNORED_TAGS or "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
