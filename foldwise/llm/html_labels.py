"""Classification of HTML elements by tag and attributes. Runs on executors."""

from __future__ import annotations

import re
from typing import NamedTuple

# Weights applied to an element's text when locating the main content. A DOUBTFUL element is removed
# like boilerplate (FURNITURE), unless it contains the main content.
UNMARKED, DOUBTFUL, FURNITURE = 1.0, 1 / 16, 0.0

# Tags, and words in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar sponsor sponsored
    subscribe""".split()
)
# Words that do not affect classification: "comment-list" is as strong a signal as "comment".
_NEUTRAL_WORDS = set(
    """area articles bar block body bottom box buttons item items links list main page posts reader
    section site stories text top user widget""".split()
)
# Words that identify the main content area.
_CONTENT_WORDS = set("article content entry main post story".split())
# Labels that describe an element's state or topic rather than its role, such as "comments-open".
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-", "overflow-", "hidden-")
_STATE_SUFFIXES = ("-open", "-closed", "-enabled")
# Tags that only group other elements. On other tags, a label like "share-price" describes the text.
_GROUPING_TAGS = set(
    "article div dl figure form header li ol section table tr ul".split()
)

_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class ElementLabels(NamedTuple):
    """The ``words`` in an element's class, id, role and itemprop, and their weight as ``mark``.

    ``is_furniture`` flags definite boilerplate: a boilerplate tag or a hidden element.
    """

    words: frozenset[str]
    mark: float
    is_furniture: bool

    @property
    def name_the_content(self) -> bool:
        return (
            bool(self.words & _CONTENT_WORDS)
            and self.words <= _CONTENT_WORDS | _NEUTRAL_WORDS
        )


def extract_labels(tag: str, attributes: str) -> ElementLabels:
    words = set()
    has_boilerplate_label = False
    is_hidden = False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            for label in value.strip("\"'").split():
                if label.startswith(_STATE_PREFIXES) or label.endswith(_STATE_SUFFIXES):
                    continue
                words |= (label_words := set(re.findall("[a-z]+", label)))
                # A section's id is often derived from its heading, such as "related-work".
                is_group = tag in _GROUPING_TAGS and (tag, name) != ("section", "id")
                has_boilerplate_label |= bool(label_words & _BOILERPLATE_WORDS) and (
                    is_group or _has_only_generic_words(label_words)
                )
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            is_hidden = True
    weight = UNMARKED
    # Classes on top-level elements describe the page layout, so they do not indicate boilerplate.
    if has_boilerplate_label and tag not in ("html", "body", "main"):
        weight = FURNITURE if _has_only_generic_words(words) else DOUBTFUL
    return ElementLabels(
        frozenset(words),
        weight,
        is_hidden or "hidden" in words or tag in _BOILERPLATE_TAGS,
    )


def _has_only_generic_words(words: set[str]) -> bool:
    return not words - _BOILERPLATE_WORDS - _NEUTRAL_WORDS
