"""Parse the block structure of a batch of web pages into shared flat arrays.

A node is either a block element or a *run*: the text between two block boundaries, with inline
markup removed. Runs are leaf nodes. Nodes are indexed in document order, so a subtree is a
contiguous index range. Like a browser, the parser tolerates unclosed tags, unmatched end tags and
truncated pages. It runs in linear time without recursion, regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

import numpy as np

PAGE, RUN = "#page", "#run"

# In labelled pages, this attribute marks an element as main content ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main"

# Element categories, based on the HTML standard. Any element that is not inline is a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time "
    "tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset(("button", "input", "select", "textarea"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# For elements with optional end tags: the open elements that the start tag implicitly closes, and
# the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figure footer "
    "form header hr li main menu nav ol p pre section table ul".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
           | !-- (?:-?> | .*? (?:--!?> | \Z))
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I) for name in _RAW_TEXT_TAGS
}
# Attributes that identify an element's role. Sites with generated classes often keep data-* ones.
_IDENTIFYING_ATTRIBUTES = "class id role itemprop aria-label rel data-component data-module data-role data-testid".split()
_AD_ATTRIBUTES = frozenset(
    ("data-ad", "data-ad-client", "data-ad-slot", "data-ad-unit")
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Forest:
    """A batch of parsed pages, with one list or array entry per node. Every page has a root node.

    `link_chars`, `markup` and `controls` count only a node's direct content. `tokens` come from an
    element's identifying attributes; a run takes those of inline elements enclosing all its text.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[_Node] = []
        for page in pages:
            _Parser(nodes).read(page or "")
        self.tags = [node.tag for node in nodes]
        self.tokens = [node.tokens for node in nodes]
        self.texts = [node.text for node in nodes]
        numeric_rows = [
            (n.parent, n.end, n.depth, n.link_chars, n.markup, n.controls, n.is_main)
            for n in nodes
        ]
        columns = np.array(numeric_rows, np.int64).reshape(-1, 7).T.copy()
        (
            self.parent,
            self.end,
            self.depth,
            self.link_chars,
            self.markup,
            self.controls,
        ) = columns[:6]
        self._is_main = columns[6]

    def __len__(self) -> int:
        return len(self.tags)

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each page's root node. A root is its own parent."""
        return np.flatnonzero(self.depth == 0)

    @cached_property
    def page(self) -> np.ndarray:
        """The zero-based page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def along_path(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Return the minimum or maximum along each root-to-node path, using pointer jumping."""
        ancestors = self.parent
        for _ in range(int(self.depth.max(initial=0)).bit_length()):
            values = combine(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return values

    def is_wrapper(self) -> np.ndarray:
        """Return whether each node has no siblings and contains only one non-empty element."""
        child_counts = np.bincount(self.parent, self.depth > 0, len(self))
        first_child_has_children = np.append(child_counts[1:] > 0, False)
        return (
            (child_counts[self.parent] == 1)
            & (child_counts == 1)
            & first_child_has_children
        )

    def labels(self) -> np.ndarray:
        """Return whether each node contains text marked as main content by `LABEL_ATTRIBUTE`."""
        return self.subtree_sums(self._is_main) > 0


class _Node:
    text = ""
    link_chars = markup = controls = 0
    is_main = False

    def __init__(
        self, tag: str, tokens: tuple[str, ...], parent: int, depth: int, end: int
    ):
        self.tag = tag
        self.tokens = tokens
        self.parent = parent
        self.depth = depth
        self.end = end


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by its text."""

    tag: str
    block: int
    is_block: bool
    is_link: bool = False
    is_hidden: bool = False
    is_main: bool = False
    inline_tokens: tuple[str, ...] = ()


class _Parser:
    """Parse one page and append its nodes to a shared list."""

    def __init__(self, nodes: list[_Node]):
        self._nodes = nodes
        self._open = [_OpenElement(PAGE, len(nodes), True)]
        self._places: dict[str, list[int]] = defaultdict(list, {PAGE: [0]})
        self._pieces: list[tuple[str, _OpenElement]] = []
        nodes.append(_Node(PAGE, (), len(nodes), 0, 0))

    def read(self, page: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(page, pos):
            self._add_text(page[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _END_TAG_PATTERNS[tag].search(page, pos).end()
                )
            else:
                self._start(tag, attributes)
        self._add_text(page[pos:])
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            if "&" in text:
                # Truncate long character references: Python rejects integers with thousands of
                # digits, and eight digits already exceed the Unicode range.
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pieces.append((text, self._open[-1]))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS and self._places["p"]:
            self._close_nearest(("p",), _NON_CONTENT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        parent_block = self._nodes[parent.block]
        parent_block.markup += 1
        parent_block.controls += tag in _CONTROL_TAGS
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and (parent.is_hidden or tag == "svg")
        ):
            if tag == "hr":
                self._end_run()
            return

        tokens, is_hidden, label = _parse_attributes(tag, raw_attributes)
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_CONTENT_TAGS
        is_main = parent.is_main if label is None else label == "1"
        state = (parent.is_link or tag == "a", is_hidden, is_main)
        if tag in _INLINE_TAGS or parent.is_hidden:
            element = _OpenElement(
                tag, parent.block, False, *state, parent.inline_tokens or tokens
            )
        else:
            self._end_run()
            element = _OpenElement(tag, len(self._nodes), True, *state)
            self._nodes.append(
                _Node(tag, tokens, parent.block, parent_block.depth + 1, 0)
            )
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS:
            self._close_nearest(_HEADING_TAGS, ())
        elif self._places[tag] and tag not in ("html", "body"):
            self._close_from(self._places[tag][-1])
        elif tag == "p":
            self._end_run()

    def _close_nearest(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        if (stack_index := self._nearest(tags)) and stack_index > self._nearest(
            boundary_tags
        ):
            self._close_from(stack_index)

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(
            [indices[-1] for indices in map(self._places.get, tags) if indices],
            default=0,
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].is_block:
                self._end_run()
                self._nodes[self._open[-1].block].end = len(self._nodes)
            self._places[self._open.pop().tag].pop()

    def _end_run(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            block = self._open[-1].block
            enclosing = [element for fragment, element in fragments if fragment.strip()]
            tokens = min([element.inline_tokens for element in enclosing], key=len)
            run = _Node(
                RUN, tokens, block, self._nodes[block].depth + 1, len(self._nodes) + 1
            )
            link_chars = sum(
                [len(fragment) for fragment, element in fragments if element.is_link]
            )
            run.text, run.link_chars, run.is_main = (
                text,
                min(link_chars, len(text)),
                enclosing[0].is_main,
            )
            self._nodes.append(run)


def _parse_attributes(
    tag: str, raw_attributes: str
) -> tuple[tuple[str, ...], bool, str | None]:
    """Return an element's tokens (full names and their component words), hidden flag and label.

    Custom elements also use their tag as a name, and elements with ad attributes get the name "ad".
    Hidden `html` and `body` elements count as visible, since a script is expected to reveal them.
    """
    is_custom = "-" in tag
    if not raw_attributes and not is_custom:
        return (), False, None
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    implied_names = [tag] * is_custom + ["ad"] * (not _AD_ATTRIBUTES.isdisjoint(attrs))
    names = " ".join(
        [attrs[name] for name in _IDENTIFYING_ATTRIBUTES if name in attrs]
        + implied_names
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_hidden = is_hidden and tag not in ("html", "body")
    tokens = _NAME_TOKEN_PATTERN.findall(names) + [f".{name}" for name in names.split()]
    return tuple(map(str.lower, tokens)), is_hidden, attrs.get(LABEL_ATTRIBUTE)
