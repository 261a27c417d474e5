"""Separation of a page's main content from its template and boilerplate. Runs on executors.

Template matching runs first. It removes subtrees whose text recurs on the host, and subtrees
outside the body text whose structure recurs, such as menus or footers with varying text. Markup
rules then remove the boilerplate that template matching misses. They never remove the container
with the largest share of the remaining text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field

from foldwise.llm.html_labels import UNMARKED

# How many times likelier an article is to be the main content than other text, without and with a
# title respectively.
_ARTICLE_ODDS, _TITLED_ODDS = 2, 8
# A subtree with at least this many characters and this share of the page's text is never removed
# by a structural match.
_HEAVY_CHARS, _HEAVY_SHARE = 300, 0.25


@dataclass(eq=False)
class Element:
    """An HTML element with its markup classification and, once closed, its subtree hashes."""

    tag: str
    parent: Element | None
    # Document-order indexes of this element and of its last descendant.
    number: int = 0
    last: int = 0
    mark: float = UNMARKED
    is_container: bool = True
    is_article: bool = False
    is_content_area: bool = False
    in_article: bool = False
    in_link: bool = False
    # Inside inline boilerplate, which is removed only if its line has no other text.
    in_remark: bool = False
    # Character count of the element's direct text, excluding its children.
    chars: int = 0
    # Hashes of its tag and label path, of that path plus its nested blocks, and of its text.
    path: int = 0
    shape: int = 0
    subtree_hash: int | None = None
    signature: list[str] = field(default_factory=list)
    inner_shapes: set[int] = field(default_factory=set)

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


class PageLayout:
    """Classifies a page's ``elements``, in document order, using its host's template hashes."""

    def __init__(
        self,
        elements: Sequence[Element],
        templates: Container[int] = (),
        article_templates: Container[int] = (),
    ):
        self._elements = elements
        self.counted = self._with_descendants(
            el
            for el in elements
            if el.subtree_hash in (article_templates if el.in_article else templates)
        )
        self._weigh()
        self._titles = [el for el in elements if el.tag == "h1" and self._total[el]]
        self._story = self._find_story()
        non_empty = [el for el in elements if el.is_container and self._running[el]]
        path_matches = [el for el in non_empty if el.path in templates]
        self._body = self._story or max(
            path_matches or non_empty or elements[:1], key=self._running.get
        )
        candidate_titles = [el for el in self._titles if el.number <= self._body.last]
        self._title = candidate_titles[-1] if candidate_titles else self._body
        shape_matches = (el for el in self._sides() if el.shape in templates)
        self.counted |= self._with_descendants(shape_matches)

    def structure_hashes(self) -> set[int]:
        """Return the body container's path hash and the shape hashes of the subtrees around it."""
        return {self._body.path, *(el.shape for el in self._sides())}

    def marked(self) -> set[Element]:
        """Return elements excluded by markup: boilerplate, other articles and surrounding text."""
        elements = self._elements
        body = self._body
        title = self._title
        # If the page's declared content area is empty, do not fall back to a DOUBTFUL element.
        content_areas = (el for el in elements if el.is_article or el.tag == "main")
        has_empty_area = any(
            self._factor[el] and not self._total[el] for el in content_areas
        )
        protected = elements[0] if has_empty_area and not self._story else body
        candidates = (el for el in elements if el.mark < UNMARKED or el.is_article)
        excluded = self._with_descendants(
            el for el in candidates if not el.holds(protected)
        )
        if not self._story:
            return excluded
        # If the title and main content share a wrapper, keep what is between them, such as a lead.
        shares_wrapper = title.parent.holds(body) and title.parent.tag not in (
            "",
            "html",
            "body",
        )
        intro = elements[
            title.number : body.number if shares_wrapper else title.last + 1
        ]
        outside_body = {*elements[: body.number], *elements[body.last + 1 :]}
        return excluded | outside_body.difference(intro)

    def _with_descendants(self, roots: Iterator[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants. ``roots`` must be in document order."""
        result: set[Element] = set()
        for root in roots:
            if root not in result:
                result.update(self._elements[root.number : root.last + 1])
        return result

    def _weigh(self) -> None:
        """Compute weighted text lengths: ``_total`` with nested containers, ``_running`` without.

        Link text is weighted by 1/4 and marked elements by their ``mark``. An article's total is
        not added to its ancestors.
        """
        self._factor = {None: 1.0}
        for el in self._elements:
            self._factor[el] = (
                self._factor[el.parent] * el.mark * (el not in self.counted)
            )
        self._total = {
            el: el.chars * self._factor[el] / (4 if el.in_link else 1)
            for el in self._elements
        }
        self._running = self._total.copy()
        for el in reversed(self._elements[1:]):
            if not el.is_article:
                self._total[el.parent] += self._total[el]
            if not el.is_container:
                self._running[el.parent] += self._running[el]

    def _find_story(self) -> Element | None:
        """Return the article or area marked up as the main content, if it has enough text."""
        total = self._total
        non_article_total = self._total[self._elements[0]]
        areas = [el for el in self._elements if el.is_content_area and total[el]]
        # An area that shares its path with another contains only part of the text.
        path_counts = Counter(el.path for el in areas)
        areas = [el for el in areas if el.tag == "main"] or [
            el
            for el in areas
            if 2 * total[el] > non_article_total and path_counts[el.path] == 1
        ]
        area = areas[0] if areas else None

        def has_title(article: Element) -> bool:
            return any(map(article.holds, self._titles[:2]))

        def score(article: Element) -> float:
            return total[article] * (
                _TITLED_ODDS if has_title(article) else _ARTICLE_ODDS
            )

        articles = [el for el in self._elements if el.is_article and total[el]]
        if (best := max(articles, key=score, default=None)) is None:
            return area
        is_titled_content = has_title(best) and (area is None or area.holds(best))
        return best if is_titled_content or score(best) >= non_article_total else area

    def _sides(self) -> Iterator[Element]:
        """Return small containers before the title or after the body, except body continuations."""
        body = self._body
        content_start = min(self._title.number, self._body.number)
        body_paths = {el.path for el in self._elements if el.holds(body)}
        size_limit = max(_HEAVY_CHARS, _HEAVY_SHARE * self._total[self._elements[0]])
        outside = [
            el
            for el in self._elements
            if el.last < content_start or el.number > body.last
        ]
        containers = [
            el for el in outside if el.is_container and el.subtree_hash is not None
        ]
        continuations = self._with_descendants(
            el for el in containers if el.path in body_paths
        )
        return (
            el
            for el in containers
            if el not in continuations and self._total[el] < size_limit
        )
