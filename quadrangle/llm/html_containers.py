"""Score the container elements of an HTML page by how likely they are to hold its main content."""

from collections.abc import Sequence
from dataclasses import dataclass

from quadrangle.llm.html_outline import Element, Outline
from quadrangle.llm.html_roles import (
    CONTAINER_TAGS,
    LIST_TAGS,
    Role,
    has_article_hint,
    build_path_segment,
    classify_element,
)

# A container propagates only this fraction of its text score, so wrappers rank below their content.
_SCORE_PROPAGATION_FACTOR = 0.5
_LINK_TEXT_WEIGHT = 0.01
_TAG_BONUS = {"article": 3.0, "main": 1.5}
_NAME_BONUS = 1.25
_HEADLINE_BONUS = 2.0
_SUSPECT_ANCESTOR_PENALTY = 0.05
# A container that scores below this fraction of the page's top score is probably a teaser.
MIN_SCORE_RATIO = 0.2


@dataclass(slots=True)
class _ElementStats:
    """Text and link statistics for an element, excluding boilerplate.

    ``own`` covers only the text outside nested containers.
    """

    role: Role
    own: float = 0.0
    passed_on: float = 0.0
    plain: int = 0
    linked: int = 0
    links: int = 0
    has_headline: bool = False


class ParsedPage:
    """A parsed HTML page with the ``scores`` and ``paths`` of its candidate containers.

    A path lists the tags and classes from ``body`` down, without positions or numbers, so it is
    stable across pages that use the same template.
    """

    def __init__(self, html: str | None) -> None:
        outline = Outline(html or "")
        self._elements = outline.elements
        self._blocks = outline.blocks
        self._tallies = {
            element: _ElementStats(classify_element(element))
            for element in self._elements
        }
        self.scores: dict[Element, float] = {}
        self.paths: dict[Element, str] = {}
        self._add_up()
        self._score()

    def candidates(self) -> dict[str, float]:
        """Map each path with text to its top score, highest first, with ties in document order."""
        path_scores: dict[str, float] = {}
        for element in sorted(self.scores, key=self.scores.get, reverse=True):
            if self.scores[element] > 0:
                path_scores.setdefault(self.paths[element], self.scores[element])
        return path_scores

    def best_path(self) -> tuple[str | None, float]:
        """Return the path and score of the top container, or ``(None, 0.0)`` if none has text.

        Ties are broken by document order.
        """
        best = max(self.scores, key=self.scores.get)
        return (
            (self.paths[best], self.scores[best])
            if self.scores[best] > 0
            else (None, 0.0)
        )

    def extract(
        self, preferred_paths: Sequence[str], min_share: float = MIN_SCORE_RATIO
    ) -> tuple[str | None, str]:
        """Return the path and text of the page's main content.

        Uses the first of ``preferred_paths`` that scores at least ``min_share`` of the top score,
        falling back to the top-scoring path.
        """
        top_path, top_score = self.best_path()
        eligible_paths = {
            path
            for path, score in self.candidates().items()
            if score >= min_share * top_score
        }
        path = next(
            (path for path in preferred_paths if path in eligible_paths), top_path
        )
        if path is None:
            return None, ""
        matches = [element for element in self.paths if self.paths[element] == path]
        best = max(matches, key=self.scores.get)
        # Treat sections, and containers with an identical class attribute, as parts of one article.
        css_class = best.attributes.get("class")
        is_multipart = css_class or best.tag == "section"
        parts = (
            [e for e in matches if e.attributes.get("class") == css_class]
            if is_multipart
            else [best]
        )
        return path, self._text({*parts, *self._headline_before(parts[0])})

    def _add_up(self) -> None:
        """Aggregate text statistics bottom-up, flagging link-heavy lists as suspected menus."""
        for block in self._blocks:
            for element, text in block:
                stats = self._tallies[element]
                stats.own = stats.plain = stats.plain + len(text.strip())
        for element in reversed(self._elements[1:]):
            stats = self._tallies[element]
            parent_stats = self._tallies[element.parent]
            if element.tag == "a" and "href" in element.attributes:
                stats.linked, stats.plain, stats.links = (
                    stats.linked + stats.plain,
                    0,
                    1,
                )
                stats.own *= _LINK_TEXT_WEIGHT
            elif (
                element.tag in LIST_TAGS
                and stats.links >= 3
                and stats.linked > 4 * stats.plain
            ):
                stats.role = max(stats.role, Role.SUSPECT)
            if stats.role is not Role.CONTENT:
                continue
            parent_stats.plain += stats.plain
            parent_stats.linked += stats.linked
            parent_stats.links += stats.links
            if element.tag in CONTAINER_TAGS:
                parent_stats.passed_on += _SCORE_PROPAGATION_FACTOR * (
                    stats.own + stats.passed_on
                )
            else:
                parent_stats.own += stats.own
                parent_stats.passed_on += stats.passed_on
                parent_stats.has_headline |= stats.has_headline or element.tag == "h1"

    def _score(self) -> None:
        """Compute the score and path of each candidate container.

        Inside a suspect element, such as a form wrapping the page, a container is scored only if
        it has a headline or its tag or attributes suggest an article.
        """
        paths = {None: ""}
        effective_roles = {None: Role.CONTENT}
        for element, stats in self._tallies.items():
            effective_roles[element] = effective_role = max(
                stats.role, effective_roles[element.parent]
            )
            paths[element] = paths[element.parent]
            if element.tag not in CONTAINER_TAGS:
                continue
            paths[element] += f">{build_path_segment(element)}"
            name_bonus = _NAME_BONUS if has_article_hint(element) else 1.0
            weight = _TAG_BONUS.get(element.tag, name_bonus)
            if stats.role is not Role.CONTENT or effective_role is Role.FURNITURE:
                continue
            if effective_role is Role.SUSPECT and not stats.has_headline:
                if weight == 1:
                    continue
                weight *= _SUSPECT_ANCESTOR_PENALTY
            own_score = stats.own * (_HEADLINE_BONUS if stats.has_headline else 1)
            self.scores[element] = weight * (own_score + stats.passed_on)
            self.paths[element] = paths[element][1:]

    def _headline_before(self, container: Element) -> list[Element]:
        """Return the container's preceding ``h1`` siblings if its parent looks like an article."""
        parent = container.parent
        if not parent or not (parent.tag in _TAG_BONUS or has_article_hint(parent)):
            return []
        preceding = self._elements[parent.number : container.number]
        return [
            element
            for element in preceding
            if element.tag == "h1" and element.parent is parent
        ]

    def _text(self, included: set[Element]) -> str:
        for element, stats in self._tallies.items():
            if stats.role is Role.CONTENT and element.parent in included:
                included.add(element)
        texts = (
            "".join(t for element, t in block if element in included)
            for block in self._blocks
        )
        return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))
