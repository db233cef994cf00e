"""Single-pass parsing of HTML into elements and text nodes, tolerant of malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _tag_set("article body center div form main section td")
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _tag_set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure"
    )
    | _tag_set(
        "footer header hgroup hr legend li menu nav ol p pre summary table th tr ul"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style template textarea title"
)
_FORMATTING_TAGS = _tag_set("b big code em font i s small strike strong tt u")
_IMPLIED_TAGS = _tag_set("body head html tbody tfoot thead")
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_AUTO_CLOSE_TAGS = {
    "li": _tag_set("p li"),
    "dd": _tag_set("p dd dt"),
    "dt": _tag_set("p dd dt"),
    "td": _tag_set("p td th"),
    "th": _tag_set("p td th"),
    "tr": _tag_set("p td th tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = _tag_set(
    "aside button dialog footer form header menu nav select svg"
)
_BOILERPLATE_KEYWORDS = (
    _tag_set(
        "ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    )
    | _tag_set(
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination search toolbar"
    )
    | _tag_set(
        "complementary contentinfo footer header masthead related sidebar widget aside"
    )
    | _tag_set(
        "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe"
    )
    | _tag_set(
        "comment comments discussion replies reply respond share sharing social signup"
    )
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as `has-sidebar` or `tag-social` do not indicate an element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|tag|category)[-_].*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"\d[A-Za-z]")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")


class ElementFeatures(NamedTuple):
    """An element's class, id and role names, path segment, and boilerplate and hidden flags."""

    names: tuple[str, ...]
    step: str
    is_furniture: bool
    is_hidden: bool


@lru_cache(maxsize=1024)
def _extract_element_features(tag: str, attributes: str) -> ElementFeatures:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = tuple(
        sorted(" ".join(attrs.get(key, "") for key in ("class", "id", "role")).split())
    )
    cleaned = (
        _MODIFIER_CLASS_PATTERN.sub("", name)
        for name in names
        if not _GENERATED_NAME_PATTERN.search(name)
    )
    words = {word.lower() for name in cleaned for word in _WORD_PATTERN.findall(name)}
    has_boilerplate_name = tag not in HEADING_TAGS and not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    segment = ".".join(
        [tag, *sorted({_SERIAL_NUMBER_PATTERN.sub("*", name) for name in names})]
    )
    return ElementFeatures(
        names, segment, tag in _BOILERPLATE_TAGS or has_boilerplate_name, is_hidden
    )


@dataclass(slots=True)
class Element:
    """An HTML element, with its parent's index and the range of text nodes it contains."""

    tag: str
    traits: ElementFeatures
    parent: int
    first_piece: int
    end_piece: int = 0


class TextNode(NamedTuple):
    """Decoded text between two tags, with the indices of its parent element and block."""

    text: str
    element: int
    block: int


class Markup:
    """A parsed page: its elements in document order, starting with the body, and its text nodes."""

    def __init__(self, source: str):
        self.elements = [Element("body", _extract_element_features("body", ""), 0, 0)]
        self.pieces: list[TextNode] = []
        self._open = [0]
        self._open_blocks = ["body"]
        self._open_tags = Counter()
        self._block = 0
        # A single <br> is treated as whitespace; a second consecutive one ends the block.
        self._is_after_break = False

        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            tag = (match[2] or "html").lower()
            if tag in _IMPLIED_TAGS:
                continue
            if match[1]:
                self._close(tag)
            elif tag not in _NON_TEXT_TAGS:
                self._start(tag, match[3])
            elif not match[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    source, position
                )
                position = end_tag.start() if end_tag else len(source)
        self._add_text(source[position:])
        for index in self._open:
            self.elements[index].end_piece = len(self.pieces)

    def _add_text(self, text: str) -> None:
        if text:
            self._is_after_break &= text.isspace()
            self.pieces.append(
                TextNode(_decode_entities(text), self._open[-1], self._block)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            while self._open_blocks[-1] in _AUTO_CLOSE_TAGS.get(tag, ("p",)):
                self._close(self._open_blocks[-1])
        elif tag == "br":
            self._block += self._is_after_break
            self._add_text(" ")
            self._is_after_break = True
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        features = _extract_element_features(tag, attributes)
        if tag in _FORMATTING_TAGS and not (
            features.is_furniture or features.is_hidden
        ):
            return
        self.elements.append(Element(tag, features, self._open[-1], len(self.pieces)))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        self._block += tag in BLOCK_TAGS
        while self._open_tags[tag]:
            element = self.elements[self._open.pop()]
            element.end_piece = len(self.pieces)
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if element.tag == tag:
                break


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric references with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
