"""Parse possibly malformed HTML into a tree of layout elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Standard HTML elements, grouped by their effect on layout.
_LAYOUT_TAGS = frozenset(
    "article aside button details dialog div fieldset figure footer form h1 header hgroup main menu nav object ol "
    "section select svg table td template th tr ul video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption center dd dl dt figcaption h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role names that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
# Words that only describe an element's position or form, such as "area" in comments-area or "site" in site-footer.
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container content entry global header icons inner item left links list "
    "main outer page panel post posts primary right secondary section side site slot top unit widget wrap "
    "wrapper".split()
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d++$")


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the number of its characters that are inside links."""

    text: str
    link_chars: int


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A layout element labelled with its tag and first class, or a text node of ``blocks`` labelled ``TEXT``."""

    label: str
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    def walk(self) -> Iterator["Element"]:
        """Yield this element and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.children)


def parse_html(html: str) -> Element:
    """Parse a page into an element tree in linear time, skipping scripts, styles and comments."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body")
        # Stack of open tags, each paired with the element its content is appended to.
        self._open = [("", self.root)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        try:
            text = unescape(raw_text)
        except ValueError:
            # Raised for a numeric character reference with thousands of digits.
            text = raw_text
        self._parts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            siblings = self._open[-1][1].children
            if not siblings or siblings[-1].label != TEXT:
                siblings.append(Element(TEXT))
            siblings[-1].blocks.append(
                TextBlock(text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._parts.append(" ")
        if (
            tag in _BREAK_TAGS
            or tag in _IGNORED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        name, is_boilerplate = _classify_element(tag, attributes)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        is_block = tag in _LAYOUT_TAGS or tag in _PARAGRAPH_TAGS
        if is_block and self._open_tags["p"]:
            self.end("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(self._open[-1][0])
        if is_block or is_boilerplate:
            self.end_block()
        elif not self._open_tags[tag]:
            return
        container = self._open[-1][1]
        if tag in _LAYOUT_TAGS or is_boilerplate or (is_block and name):
            container.children.append(
                Element(f"{tag}.{name}" if name else tag, is_boilerplate)
            )
            container = container.children[-1]
        self._open.append((tag, container))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        is_block = tag in _LAYOUT_TAGS or tag in _PARAGRAPH_TAGS
        if is_block or tag == "a":
            self._in_link = False
        if is_block or self._open_tags[tag]:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role, and whether its markup indicates boilerplate."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids, roles = (
        attrs.get(key, "").split() for key in ("class", "id", "role")
    )
    # An id can be generated from any heading text (e.g. market-share), so match ids in full and ignore them on headings.
    exact_match_names = roles if tag in HEADING_TAGS else ids + roles
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or any(name.lower() in _BOILERPLATE_WORDS for name in exact_match_names)
        or any(map(_is_boilerplate_class, classes))
    )
    return (
        _NUMERIC_SUFFIX.sub("", next(iter(classes + ids + roles), "")),
        is_boilerplate,
    )


def _is_boilerplate_class(class_name: str) -> bool:
    """Check whether the whole class name indicates boilerplate: cookie-notice, but not comments-open or has-sidebar."""
    words = {word.lower() for word in _NAME_WORD.findall(class_name)} - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS
