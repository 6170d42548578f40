"""Classify HTML elements as content or boilerplate based on their tags and attributes."""

import re
from enum import IntEnum

from quadrangle.llm.html_outline import BLOCK_TAGS, Element

# Tags that can contain an article, and tags that may be link lists.
CONTAINER_TAGS = {"body", "main", "article", "section", "div", "td", "center"}
LIST_TAGS = {"div", "section", "td", "ul", "ol", "dl", "table"}

# Tags and ARIA roles that never contain the article.
_BOILERPLATE_TAGS = set(
    "aside button canvas dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)

# Class and id keywords that suggest boilerplate (as whole words or substrings) or the article.
_BOILERPLATE_WORDS = set(
    """ad adbox ads adsbygoogle adslot adv aside copyright discussion disqus feedback foot gdpr
    header login masthead modal nav navbar overlay pager pagination popup promo rail recommended
    related replies reply respond responses share sharing side signup social subnav subscribe
    toolbar topbar topnav trending widget widgets""".split()
)
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|navigation|newsletter"
    "|notice|sidebar|sponsor"
)
_ARTICLE_WORDS = {
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
}

# State classes such as "has-sidebar" or "comments-open" do not describe the element's own role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
    r"|(?<![a-z])[a-z]+[-_](?:open|closed|enabled|disabled|free)\b"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMBER_PATTERN = re.compile(r"\d+")


class Role(IntEnum):
    """An element's classification.

    ``FURNITURE`` is boilerplate. ``SUSPECT`` is treated as boilerplate unless it wraps the article,
    as some forms do.
    """

    CONTENT = 0
    SUSPECT = 1
    FURNITURE = 2


def classify_element(element: Element) -> Role:
    """Classify an element by its tag and attributes. Ancestors matter only for headers and code."""
    tag, attributes = element.tag, element.attributes
    if tag in _BOILERPLATE_TAGS or (
        attributes and _has_boilerplate_attributes(attributes)
    ):
        return Role.FURNITURE
    hints = {
        w
        for w in _extract_name_words(element)
        if w in _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(w)
    }
    if tag == "header" or hints == {"header"}:
        is_article_header = tag in ("h1", "h2", "h3") or element.closest({"article"})
        if is_article_header and hints <= {"header"}:
            return Role.CONTENT
        return Role.FURNITURE if tag == "header" else Role.SUSPECT
    if hints and tag not in BLOCK_TAGS and element.closest({"pre", "code"}):
        return Role.CONTENT
    return Role.SUSPECT if tag == "form" or (hints and tag != "main") else Role.CONTENT


def has_article_hint(element: Element) -> bool:
    """Return whether the element's class, id or ARIA role suggests that it holds the article."""
    return element.attributes.get("role") == "main" or bool(
        _extract_name_words(element) & _ARTICLE_WORDS
    )


def build_path_segment(element: Element) -> str:
    """Build a path segment from the element's tag and classes, falling back to its id.

    State classes are removed and numbers are masked, because they vary from page to page.
    """
    names = element.attributes.get("class") or element.attributes.get("id")
    if not names:
        return element.tag
    normalized = _NUMBER_PATTERN.sub(
        "#", _STATE_CLASS_PATTERN.sub("", names.lower().replace(">", " "))
    )
    return ".".join([element.tag, *sorted(set(normalized.split()))])


def _extract_name_words(element: Element) -> set[str]:
    attributes = element.attributes
    if "class" not in attributes and "id" not in attributes:
        return set()
    # Ignore the ids of non-layout elements: a heading or paragraph id is just a slug of its text.
    is_layout = element.tag in CONTAINER_TAGS or element.tag in LIST_TAGS
    names = (
        f"{attributes.get('class', '')} {attributes.get('id', '') if is_layout else ''}"
    )
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )
