"""Parse HTML into a balanced tree of block elements and text blocks."""

import html
import re
from dataclasses import dataclass, field

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags used for prose content rather than page layout.
PROSE_TAGS = HEADINGS | {
    TEXT,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}

_BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside caption center details dialog div fieldset footer form header hgroup
    iframe main menu nav noscript section summary table tbody td template tfoot th thead
    tr""".split()
)
_BOUNDARY_TAGS = frozenset("body head hr html".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button dialog footer form header iframe label menu nav noscript select svg
    template video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Comment section headings in English, French, German and Spanish, with an optional count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(reader )?(comments?|replies|commentaires?|kommentare?|comentarios?)[\W\d]*+",
    re.I,
)
# As in browsers, tags beyond this depth still separate blocks but are not nested further.
_MAX_DEPTH = 64

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
# Modifier classes such as has-sidebar or tag-ads describe an element's context, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]++|[0-9]{3,}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element with its children, or a text block.

    Two nodes can be aligned only if their `label` matches. `furniture` is true when the markup
    identifies the element as boilerplate, such as a menu or advert.
    """

    tag: str
    label: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0


def parse(page: str) -> Node:
    """Parse a page and return its root, flattening inline tags and dropping empty elements."""
    builder, pos = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > pos:
            builder.text(page[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes.lower())
    builder.text(page[pos:])
    return builder.finish()


def _build_node(tag: str, attribute_text: str) -> Node:
    if not attribute_text:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    names = _MODIFIER_CLASS_PATTERN.sub("", names)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or not _BOILERPLATE_WORDS.isdisjoint(re.findall("[a-z0-9]+", names))
    )
    return Node(
        tag,
        ".".join([tag, *_SERIAL_NUMBER_PATTERN.sub("", names).split()[:1]]),
        is_boilerplate,
    )


class _TreeBuilder:
    """Tracks open elements and buffers text until the next block tag or double line break."""

    def __init__(self):
        self._open = [Node("html", "html")]
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._after_break = False
        self._muting: list[str] = []

    def text(self, raw: str) -> None:
        if not self._muting:
            # Truncate overlong character references, which can exceed Python's int digit limit.
            fragment = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(fragment)
            self._after_break &= fragment.isspace()
            self._linked_chars += len(fragment.strip()) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if len(self._open) < _MAX_DEPTH:
                self._open.append(_build_node(tag, attributes))
        elif tag in _BOUNDARY_TAGS or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            suppress_text = (
                tag in self._muting or _build_node(tag, attributes).furniture
            )
            if suppress_text and not attributes.endswith("/"):
                self._muting.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BOUNDARY_TAGS:
            self._end_block()
            if any(node.tag == tag for node in self._open[:0:-1]):
                while self._close().tag != tag:
                    pass
        else:
            self._in_link &= tag != "a"
            if tag in self._muting:
                self._muting.remove(tag)

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Node(
                TEXT, TEXT, text=text, linked_chars=min(self._linked_chars, len(text))
            )
            self._open[-1].children.append(block)
        self._pieces, self._muting, self._linked_chars = [], [], 0

    def _close(self) -> Node:
        node = self._open.pop()
        if node.children:
            first_child = node.children[0]
            if node.tag in ("div", "section") and first_child.tag in HEADINGS:
                node.furniture |= bool(
                    _COMMENTS_HEADING_PATTERN.fullmatch(first_child.children[0].text)
                )
            # Unnamed containers can only be distinguished by their first child.
            if node.label in ("div", "td"):
                node.label += f":{first_child.tag}"
            self._open[-1].children.append(node)
        return node
