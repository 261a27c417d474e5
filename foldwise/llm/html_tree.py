"""A lenient HTML parser that produces elements with subtree hashes. Runs on executors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape

from xxhash import xxh3_64_intdigest

from foldwise.llm.html_labels import FURNITURE, UNMARKED, ElementLabels, extract_labels
from foldwise.llm.html_layout import Element, PageLayout

# HTML tag names grouped by nesting rules and content model.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    li ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
          (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and ``int`` rejects several thousand digits.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page:
    """A parsed page: its elements in document order, and its text nodes with their parents.

    Missing end tags are inferred and unmatched ones ignored, in time linear in the page length.
    If ``use_markup`` is false, tags and labels do not classify anything as content or boilerplate.
    """

    def __init__(self, html: str, use_markup: bool = True):
        self._use_markup = use_markup
        self.elements = [Element("", None)]
        # A text of None marks a block boundary.
        self.texts: list[tuple[Element, str | None]] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._unlabelled_form: Element | None = None
        self._has_content, position = False, 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["closes"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])
        while self._open:
            self._close_innermost()

    def _add_text(self, text: str) -> None:
        if text:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self.texts.append((self._open[-1], text))
            if not text.isspace():
                self._open[-1].signature.append(trimmed := text.strip())
                self._open[-1].chars += len(trimmed)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br":
                self._close("p")
            self.texts.append((self._open[-1], None))
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_innermost()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag not in _BLOCK_TAGS:
            return
        parent = self._open[-1]
        labels = extract_labels(tag, attributes)
        element = Element(
            tag, parent, len(self.elements), is_container=tag in _CONTAINER_TAGS
        )
        element.in_link, element.path = parent.in_link or tag == "a", parent.path
        if tag in _BLOCK_TAGS:
            element.path = _hash(" ".join([tag, *sorted(labels.words)]), parent.path)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if self._use_markup:
            self._mark(element, labels)

    def _mark(self, element: Element, labels: ElementLabels) -> None:
        tag, parent = element.tag, element.parent
        is_article_body = "articlebody" in labels.words and not parent.in_article
        element.is_article = tag == "article" or is_article_body
        element.in_article = parent.in_article or element.is_article
        element.is_content_area = (
            tag == "main" or element.is_container and labels.name_the_content
        )
        element.is_content_area &= not element.in_article
        is_header = tag == "header" or labels.words == {"header"}
        if (
            labels.is_furniture
            or is_header
            and not (parent.in_article or self._open_tags["main"])
        ):
            element.mark = FURNITURE
        elif tag in _BLOCK_TAGS:
            element.mark = labels.mark
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        is_inline_prose = tag not in _BLOCK_TAGS and not (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        element.in_remark = (
            parent.in_remark or is_inline_prose and labels.mark < UNMARKED
        )
        # Ancestors of the main area or article title are layout wrappers, regardless of markup.
        if not self._has_content and (
            tag == "h1" and parent.in_article or tag == "main"
        ):
            self._has_content = True
            for open_element in self._open:
                open_element.mark, open_element.in_remark = UNMARKED, False
        # The same applies to a form around a nav or article: some servers wrap the page in a form.
        if tag == "form":
            self._unlabelled_form = element if labels.mark == UNMARKED else None
        elif tag in ("nav", "article") and self._unlabelled_form:
            self._unlabelled_form.mark = UNMARKED

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass

    def _close_innermost(self) -> Element:
        """Close the innermost element and hash its tag, text and children.

        Attributes vary too much to be included in the subtree hash.
        """
        element = self._open.pop()
        element.last = len(self.elements) - 1
        self._open_tags[element.tag] -= 1
        if element is self._unlabelled_form:
            self._unlabelled_form = None
        if element.tag in _BLOCK_TAGS:
            self.texts.append((element.parent, None))
            # Child shapes are deduplicated, so a list's shape does not depend on its length.
            element.shape = _hash(str(sum(element.inner_shapes)), element.path)
            element.parent.inner_shapes.add(element.shape)
        if element.signature:
            element.subtree_hash = _hash("\0".join([element.tag, *element.signature]))
            if element.parent:
                element.parent.signature.append(str(element.subtree_hash))
        return element

    def hashes(self) -> tuple[int, set[int]]:
        """Return the hash of the main text, and the text and structure hashes of the subtrees."""
        layout = PageLayout(self.elements)
        text_hashes = {
            el.subtree_hash for el in self.elements if el.tag in _BLOCK_TAGS
        } - {None}
        return _hash(self.text_in(layout)), text_hashes | layout.structure_hashes()

    def main_text(
        self, templates: Container[int] = (), article_templates: Container[int] = ()
    ) -> str:
        """Return the main text without ``templates`` (``article_templates`` inside articles)."""
        return self.text_in(PageLayout(self.elements, templates, article_templates))

    def text_in(self, layout: PageLayout) -> str:
        """Return the text blocks not removed by template matching or markup rules, one per line."""
        removed = layout.counted | layout.marked()
        blocks: list[list[tuple[Element, str]]] = [[]]
        for element, text in self.texts:
            if text is not None and element not in removed:
                blocks[-1].append((element, text))
            elif text is None and blocks[-1]:
                blocks.append([])
        return "\n".join(
            " ".join("".join(text for _, text in block).split())
            for block in blocks
            if any(text.strip() and not element.in_remark for element, text in block)
        )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
