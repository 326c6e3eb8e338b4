"""Parse an HTML page into an outline: a tree of layout nodes and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no end tag), non-content (never rendered as text), layout and
# text block. All other elements are treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section"
    " table".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary tbody"
    " td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)

OUTSIDE_ARTICLE_WEIGHT = 0.25
"""Content weight of text outside the page's declared ``<article>`` or ``<main>`` element."""

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A group of page elements that share a name and a parent node.

    ``style`` lists the names of their child elements. ``credit`` is a content weight from 0 to 1:
    how strongly the markup suggests that their text belongs to the article.
    """

    parent: int
    name: str
    furniture: bool = False
    credit: float = 1.0
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text block with its node index and the number of characters inside links."""

    node: int
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool
    block: int


def parse_outline(html: bytes) -> tuple[list[Node], list[Block]]:
    """Parse HTML into nodes (parents first) and blocks (page order). Accepts arbitrary bytes."""
    parser = _OutlineParser()
    # HTMLParser rejects unknown marked sections (comments to browsers) and huge numeric references.
    text = html.decode("utf-8-sig", errors="replace").replace("<![", "<!-[")
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", text))
    parser.close()
    parser.end_block()
    parser.give_credit()
    return parser.nodes, parser.blocks


class _OutlineParser(HTMLParser):
    """Outline builder. Plain paragraphs, lists and headings belong to their container's node."""

    def __init__(self):
        super().__init__()
        self.nodes, self.blocks = [Node(-1, "body")], []
        self._numbers, self._siblings = {}, Counter()
        self._stack = [_OpenElement("body", 0, False, 0)]
        self._depths = Counter()
        self._pieces, self._linked = [], 0
        self._landmarks = {"article": [], "main": [], "h1": []}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        while is_block and self._innermost_block().tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._stack[-1].unseen and not self._innermost_block().unseen:
                break
            self._close_down_to(self._stack[-1].block)
        _, node, hidden, block = self._stack[-1]
        words, hidden_by_attrs = _read_attributes(attrs)
        hidden = hidden or hidden_by_attrs or tag in NON_CONTENT_TAGS
        if not hidden:
            node = self._place(tag, words, node, is_block)
        self._stack.append(
            _OpenElement(tag, node, hidden, len(self._stack) if is_block else block)
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS
        if is_block:
            self.end_block()
        if self._depths[tag]:
            boundary = (
                0
                if is_block or tag in NON_CONTENT_TAGS or tag == "a"
                else self._stack[-1].block
            )
            for depth in range(len(self._stack) - 1, 0, -1):
                if self._stack[depth].tag == tag:
                    inner = self._stack[depth]
                    outer = self._stack[depth - 1]
                    if depth > boundary or (inner.node, inner.unseen) != (
                        outer.node,
                        outer.unseen,
                    ):
                        self._close_down_to(depth)
                    else:
                        self._stack[depth] = inner._replace(tag="")
                        self._depths[tag] -= 1
                    return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        """Flush buffered text into a block on the current node."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._stack[-1].node, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def give_credit(self) -> None:
        """Assign each node a content weight.

        Boilerplate gets weight 0, unless it wraps the article and most of the page's text.
        """
        text_lengths = [0] * len(self.nodes)
        for block in self.blocks:
            text_lengths[block.node] += len(block.text)
        for node_id in range(len(self.nodes) - 1, 0, -1):
            text_lengths[self.nodes[node_id].parent] += text_lengths[node_id]
        articles, mains, titles = self._landmarks.values()
        title_ancestors = self._with_ancestors(titles)
        fallback = articles if len(articles) == 1 else []
        content_roots = (
            [i for i in articles if i in title_ancestors] or mains or fallback
        )
        wrappers = title_ancestors | self._with_ancestors(content_roots)
        for node_id, node in enumerate(self.nodes[1:], 1):
            is_wrapper = (
                node_id in wrappers and 2 * text_lengths[node_id] > text_lengths[0]
            )
            node.furniture = self.nodes[node.parent].furniture or (
                node.furniture and not is_wrapper
            )
        content_ids = {
            node_id for node_id in content_roots if not self.nodes[node_id].furniture
        }
        for node_id, node in enumerate(self.nodes):
            if node.parent in content_ids:
                content_ids.add(node_id)
        full_weight_ids = content_ids.union(titles)
        for node_id, node in enumerate(self.nodes):
            if node.furniture:
                node.credit = 0.0
            elif content_ids and node_id not in full_weight_ids:
                node.credit = OUTSIDE_ARTICLE_WEIGHT

    def _place(self, tag: str, words: list[str], parent: int, is_block: bool) -> int:
        """Return the node index for a visible element, creating the node if needed."""
        markers = BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {tag})
        if markers and (
            self._depths["article"] or self._depths["main"] or tag in HEADING_TAGS
        ):
            markers -= {"header"}
        is_boilerplate = bool(markers) and not (
            self._depths["pre"] or self._depths["code"]
        )
        name, node_id = ".".join([tag, *words]), parent
        if is_block:
            self.nodes[parent].style.append(name)
        if (
            is_boilerplate
            or tag in LAYOUT_TAGS
            or (is_block and words and tag not in HEADING_TAGS)
        ):
            self.end_block()
            if not words:
                name += self._ordinal(parent, tag)
            node_id = self._numbers.setdefault((parent, name), len(self.nodes))
            if node_id == len(self.nodes):
                self.nodes.append(Node(parent, name, is_boilerplate))
        if tag in self._landmarks and not (is_boilerplate and tag == "article"):
            self._landmarks[tag].append(node_id)
        return node_id

    def _ordinal(self, parent: int, tag: str) -> str:
        """Return the next positional suffix, used to distinguish unnamed siblings."""
        self._siblings[parent, tag] += 1
        return f"[{self._siblings[parent, tag]}]"

    def _innermost_block(self) -> _OpenElement:
        return self._stack[self._stack[-1].block]

    def _close_down_to(self, depth: int) -> None:
        if self._stack[depth - 1].node != self._stack[-1].node:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag] -= 1

    def _with_ancestors(self, node_ids: list[int]) -> set[int]:
        visited = set()
        for node_id in node_ids:
            while node_id >= 0 and node_id not in visited:
                visited.add(node_id)
                node_id = self.nodes[node_id].parent
        return visited


def _read_attributes(attrs: list) -> tuple[list[str], bool]:
    """Return an element's class, id and role words (without digits) and whether it is hidden."""
    words, hidden = set(), False
    for name, value in attrs:
        if name in ("class", "id", "role"):
            words.update(map(str.lower, _NAME_WORD.findall(value or "")))
        elif name == "hidden" or (name == "style" and _HIDDEN.search(value or "")):
            hidden = True
    return sorted(words), hidden
