"""Parse an HTML page into an element tree and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, declaration or tag. Each may be truncated by the end of the input, so the
# pattern never needs to backtrack.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories: void elements have no content, raw text elements have content that is
# neither markup nor rendered as page text, and block elements start a new text block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
BLOCK_TAGS = set(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}

_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# As in browsers, text nested beyond this depth is attached to the deepest allowed element.
_MAX_DEPTH = 512


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``number`` is its index in document order, so parents have lower numbers."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)

    def closest(self, tags: set[str]) -> "Element | None":
        """Return the nearest ancestor whose tag is in ``tags``, or None."""
        ancestor = self.parent
        while ancestor and ancestor.tag not in tags:
            ancestor = ancestor.parent
        return ancestor


# A text run paired with the element that directly contains it. A block is a list of runs.
Run = tuple[Element, str]


class Outline:
    """A page's ``elements`` (starting with ``body``) and text ``blocks``, in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(0, "body", {}, None)]
        self.blocks: list[list[Run]] = [[]]
        self._open = self.elements.copy()
        self._open_tags = Counter()

        pos = 1 if html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}") else 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, raw_attrs = markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if is_end_tag:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if raw_attrs.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                )
            else:
                self._start(tag, raw_attrs)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        try:
            text = unescape(text)
        except ValueError:
            # Python refuses to parse integers with thousands of digits; none is a valid code point.
            text = unescape(re.sub(r"&#\d{99,};?", "\N{REPLACEMENT CHARACTER}", text))
        self.blocks[-1].append((self._open[-1], text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for element in reversed(self._open):
                if element.tag in tags_to_close:
                    self._close(element.tag)
                if element.tag in tags_to_close or element.tag in scope_tags:
                    break
        is_self_closing = (
            raw_attrs.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if tag in _VOID_TAGS or is_self_closing or len(self._open) >= _MAX_DEPTH:
            return
        attr_matches = _ATTRIBUTE_PATTERN.findall(raw_attrs) if raw_attrs else ()
        attributes = {
            name.lower(): double + single + unquoted
            for name, double, single, unquoted in attr_matches
        }
        self.elements.append(
            Element(len(self.elements), tag, attributes, self._open[-1])
        )
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and everything nested inside it.

        An inline end tag never closes a block element other than ``p``.
        """
        while self._open_tags[tag]:
            innermost_tag = self._open[-1].tag
            if (
                innermost_tag in BLOCK_TAGS
                and innermost_tag != "p"
                and tag not in BLOCK_TAGS
            ):
                return
            self._open_tags[self._open.pop().tag] -= 1
            if innermost_tag == tag:
                return
