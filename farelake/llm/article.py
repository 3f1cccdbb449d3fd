"""Article extraction from a page that has been matched against its site's wrapper.

Each block is scored by the average text length of its slot across the site's pages, excluding links
and template text, so a short article still outscores a long sidebar. User comments are detected as
repeated containers in the wrapper that always have a short slot (a name or date) next to the text.
"""

import re
from collections.abc import Iterator

from farelake.llm.markup import HEADINGS, PROSE_TAGS, TEXT, Node
from farelake.llm.wrappers import Term, match_children

_ARTICLE_WEIGHT = 5
_PROSE_RATIO = 0.25
_MENU_LINK_DENSITY = 0.8
_BYLINE_CHARS = 40
_RECORD_TAGS = ("article", "div", "li", "section")
_TITLE_CONTAINER_PATTERN = re.compile("^(aside|footer|nav)|banner|header|masthead")


class _ScoredNode:
    """A page node scored with the statistics of its matching wrapper term.

    Both sizes are averaged across pages: `weight` excludes links, and `body_chars` excludes
    headings.
    """

    def __init__(self, term: Term, node: Node):
        self.term, self.node = term, node
        self.parts = (
            [_ScoredNode(*pair) for pair in match_children(term, node)]
            if node.children
            else []
        )
        self.has_title = (
            node.tag == "h1" and not self.opens_with_template_text()
        ) or any(child.has_title and not child.furniture for child in self.parts)
        # Markup can make content look like boilerplate, e.g. when a form wraps the whole page.
        # Use the page title to detect these false positives.
        is_misclassified = self.has_title and (
            node.tag == "h1" or not _TITLE_CONTAINER_PATTERN.search(node.label)
        )
        self.furniture = node.furniture and not is_misclassified
        if self.has_title:
            self._set_comments_aside()
        self.weight = self.body_chars = 0
        if node.tag == TEXT and not term.is_template_text:
            self.weight = (term.chars - term.linked_chars) / term.seen
            self.body_chars = term.chars / term.seen
        elif not self.furniture:
            self.weight = sum(child.weight for child in self.parts)
            if node.tag not in HEADINGS:
                self.body_chars = sum(child.body_chars for child in self.parts)

    def claim(self) -> float:
        """Score how likely this node is to contain the article."""
        has_article_hint = (
            self.node.tag in ("article", "main")
            or self.has_title
            and len(self.parts) > 1
        )
        return self.weight * (_ARTICLE_WEIGHT if has_article_hint else 1)

    def is_thread(self) -> bool:
        """Return whether this node is a user comment, or contains only comments and headings."""
        fields = [child for child in self.parts if child.body_chars]
        if self.term.repeats and self.node.tag in _RECORD_TAGS and len(fields) > 1:
            short_terms = [
                child.term for child in fields if child.body_chars <= _BYLINE_CHARS
            ]
            has_byline = any(
                not term.optional and not term.repeats for term in short_terms
            )
            if has_byline and len(short_terms) < len(fields):
                return self.parts[0].node.tag not in HEADINGS
        return bool(fields) and all(child.is_thread() for child in fields)

    def _set_comments_aside(self) -> None:
        """Mark comment threads as boilerplate, but only if they follow a title and body text."""
        seen_title = seen_body = False
        for child in self.parts:
            if seen_body and not child.has_title and child.is_thread():
                child.furniture, child.weight, child.body_chars = True, 0, 0
            seen_title |= child.has_title
            seen_body |= (
                seen_title and child.weight > 0 and child.body_chars > 2 * _BYLINE_CHARS
            )

    def opens_with_template_text(self) -> bool:
        if self.parts:
            return self.parts[0].opens_with_template_text()
        return self.term.is_template_text


def extract_article_blocks(wrapper: Term, page: Node) -> list[str]:
    """Return the article's text blocks in document order."""
    region = _ScoredNode(wrapper, page)
    titles: list[_ScoredNode] = []
    in_article = False
    while body := _find_article_child(region):
        if body.has_title:
            titles = []
        else:
            preceding = region.parts[: region.parts.index(body)]
            titles = [
                title
                for child in preceding
                for title in _iter_titles(child, in_article)
            ][-1:] or titles
        region = body
        in_article |= region.node.tag in ("article", "main")
    return [
        text
        for block in titles + region.parts
        for text in _iter_text_blocks(block, in_article)
    ]


def _find_article_child(region: _ScoredNode) -> _ScoredNode | None:
    """Return the child that contains the article, or None if the article spans the region."""
    if not region.weight:
        return None
    body = max(region.parts, key=_ScoredNode.claim)
    if body.node.tag in PROSE_TAGS:
        return None
    if body.has_title and body.node.tag in ("article", "main"):
        return body
    if region.node.tag == "article":
        return None
    prose_weight = sum(
        child.weight for child in region.parts if child.node.tag in PROSE_TAGS - {"h1"}
    )
    has_similar_siblings = (
        body.term.repeats
        or sum(child.node.label == body.node.label for child in region.parts) > 1
    )
    if (
        prose_weight > _PROSE_RATIO * region.weight
        or has_similar_siblings
        and not body.has_title
    ):
        return None
    return body


def _iter_titles(block: _ScoredNode, in_article: bool) -> Iterator[_ScoredNode]:
    """Yield a block's h1 titles, skipping boilerplate except headers in <article> or <main>."""
    if block.node.tag == "h1" and block.has_title:
        yield block
    elif not block.furniture or in_article and "header" in block.node.label:
        for child in block.parts:
            yield from _iter_titles(child, in_article)


def _iter_text_blocks(
    block: _ScoredNode, in_article: bool, in_heading: bool = False
) -> Iterator[str]:
    node, term = block.node, block.term
    if node.tag == TEXT:
        is_menu = (
            not in_heading and term.linked_chars >= _MENU_LINK_DENSITY * term.chars
        )
        if not is_menu and not term.is_template_text:
            yield node.text
    elif block.furniture:
        for title in _iter_titles(block, in_article):
            yield from _iter_text_blocks(title, in_article)
    # A container that starts with template text, e.g. "Comments" or "Advertisement", is boilerplate.
    elif node.tag not in ("div", "section") or not block.opens_with_template_text():
        for child in block.parts:
            yield from _iter_text_blocks(child, in_article, node.tag in HEADINGS)
