"""Parse a web page into text blocks, each linked to its position in the element tree. Tolerates malformed HTML."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their effect on text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)
             .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: int
    box: int  # index of the nearest block-level element, which may be this one
    depth: int
    in_link: bool
    unseen: bool


class Block(NamedTuple):
    text: str
    link_share: float
    tag: str  # tag of the enclosing block-level element
    element: int  # index of the innermost element that contains all of the text


class Page:
    """A parsed page: its ``elements`` (root first, parents before children) and visible ``blocks`` in page order."""

    def __init__(self, markup: str):
        self.elements = [Element("", {}, 0, 0, 0, False, False)]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._holder = None
        self._shallowest = 0
        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(markup[position:])
        self._finish_block()

    def _text(self, raw_text: str) -> None:
        current = self.elements[self._open[-1]]
        if current.unseen:
            return
        text = _decode_entities(raw_text)
        self._pieces.append(text)
        if visible_length := len(text.strip()):
            self._linked += visible_length * current.in_link
            if self._holder is None:
                self._shallowest = current.depth
            self._holder = self._open[self._shallowest]

    def _finish_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            tag = self.elements[self.elements[self._holder].box].tag
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), tag, self._holder)
            )
        self._pieces, self._linked, self._holder = [], 0, None

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while tag != "br" and (
                (open_tag := self._box().tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(open_tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self.elements[self._open[-1]]
        idx = len(self.elements)
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        self.elements.append(
            Element(
                tag,
                attributes,
                parent=self._open[-1],
                box=idx if tag in _BLOCK_TAGS else parent.box,
                depth=len(self._open),
                in_link=parent.in_link or tag == "a" and "href" in attributes,
                unseen=parent.unseen or hidden or tag in _NON_TEXT_TAGS,
            )
        )
        self._open.append(idx)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
        self._shallowest = min(self._shallowest, len(self._open) - 1)

    def _box(self) -> Element:
        return self.elements[self.elements[self._open[-1]].box]


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities. Numeric references too long for Python to parse become the replacement character."""
    try:
        return html.unescape(raw_text)
    except ValueError:
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))
