"""Parse HTML into a tree of block elements with subtree hashes.

The parser tolerates missing and unmatched end tags, runs in linear time and does not recurse.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset("p pre blockquote li dt dd".split())
# Elements whose content is not treated as visible text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body caption center details dialog div dl fieldset figcaption figure footer "
    "form header hgroup legend main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | NON_TEXT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """A block element whose ``key`` is a hash of its tag, text and child keys in document order."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.unseen = (
            tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (parent is not None and parent.unseen)
        )
        self.has_landmark = tag in ("h1", "main")
        self.chars = 0
        self.key = 0
        self.parts = [tag]


class Block(NamedTuple):
    """A run of visible text between block boundaries, with whitespace collapsed."""

    owner: Element
    text: str
    link_chars: int


class Page:
    """A parsed page, with ``elements`` in pre-order and text ``blocks`` in document order.

    Hashes are seeded with the host, so identical subtrees on different hosts have different keys.
    """

    def __init__(self, html: str, host: str = ""):
        self.host_key = _hash(host, 0)
        self.elements = [Element("html", {}, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._link_owner: Element | None = None
        self._pieces: list[str] = []
        self._link_chars = 0

        leading_text, *parts = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
        self._add_text(leading_text.removeprefix("\ufeff"))
        for slash, tag, raw_attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._current.unseen:
            self._pieces.append(unescape(text))
            if self._link_owner:
                self._link_chars += len(self._pieces[-1].strip())

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag == "a" and "href" in raw_attributes.lower():
            self._link_owner = self._current
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while tag not in NON_TEXT_TAGS and (
                self._current.tag == "p" or self._current.tag in tags_to_close
            ):
                self._close()
        elif not self._open_tags[tag] and not _has_hiding_attributes(raw_attributes):
            return
        self._end_block()
        self._current = Element(tag, _parse_attributes(raw_attributes), self._current)
        self._open_tags[tag] += 1
        self.elements.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._current, text, self._link_chars))
            self._current.parts.append(text)
            self._current.chars += len(text)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost open element and return its tag."""
        self._end_block()
        element = self._current
        parent = self._current.parent
        if element.chars:
            element.key = _hash("\n".join(element.parts), self.host_key)
            if parent:
                parent.parts.append(f"\t{element.key}")
                parent.chars += element.chars
                parent.has_landmark |= element.has_landmark
        if element is self._link_owner:
            self._link_owner = None
        self._open_tags[element.tag] -= 1
        self._current = parent
        return element.tag


def _hash(text: str, seed: int) -> int:
    """Hash text to 63 bits so that the result fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))


def _has_hiding_attributes(raw_attributes: str) -> bool:
    return ("hidden" in raw_attributes or "none" in raw_attributes) and _is_hidden(
        _parse_attributes(raw_attributes)
    )
