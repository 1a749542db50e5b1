"""Parsing a batch of HTML pages into block-level DOM trees stored as flat arrays.

Like a browser, the parser tolerates missing, unmatched and misnested end tags. It does not use
recursion, so time and memory are linear regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

from tablecast.llm.extraction.markup import (
    CONTROL_TAGS,
    INLINE_TAGS,
    NODE_KINDS,
    VOID_TAGS,
    Element,
    parse_element,
)

# Matches a comment, a raw text element, a tag or a declaration. The capture groups are the raw text
# element's name, followed by a tag's closing slash, name and attributes.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])(?![^>]*/>)
             .*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Tags that never affect the tree structure, regardless of nesting. Emphasis tags can still hide text.
_IGNORED_TAGS = frozenset("body head html".split())
_EMPHASIS_TAGS = frozenset("b em font i s strong sub sup u".split())

# The open blocks that each start tag implicitly closes. Any block closes a paragraph.
_HEADING_TAGS = frozenset(f"{NODE_KINDS['headline']} {NODE_KINDS['heading']}".split())
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "p": {"p", *_HEADING_TAGS},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of a batch of pages, in document order. Only leaf nodes have text.

    ``ends`` holds the exclusive end index of each node's subtree, and a page's root is its own
    parent. ``link_chars``, ``tags`` and ``controls`` are per-node counts that exclude descendants.
    """

    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    marked: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse ``pages`` into one tree per page, including empty pages."""
        nodes: list[_Node] = []
        element_cache: dict[tuple[str, str], Element] = {}
        for page in pages:
            _PageParser(nodes, element_cache).read(page)
        numeric_fields = [
            (
                n.parent,
                n.end,
                n.kind,
                n.hints,
                n.marked,
                n.link_chars,
                n.tags,
                n.controls,
            )
            for n in nodes
        ]
        return cls([node.text for node in nodes], *np.array(numeric_fields).T.copy())

    def __len__(self) -> int:
        return len(self.texts)

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.parents == np.arange(len(self)))

    @property
    def chars(self) -> np.ndarray:
        """The length of each node's own text."""
        return np.fromiter(map(len, self.texts), np.int64, len(self))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def among_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(
            self.parents, values * (self.parents < np.arange(len(self))), len(self)
        )

    def per_page(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` per page with ``reducer`` and broadcast the result to its nodes."""
        roots = self.roots
        return reducer.reduceat(values, roots).repeat(self.ends[roots] - roots)


@dataclass(slots=True)
class _Node:
    number: int
    parent: int
    tag: str = ""
    kind: int = 0
    hints: int = 0
    marked: bool = False
    end: int = 0
    text: str = ""
    link_chars: int = 0
    tags: int = 1
    controls: int = 0


class _PageParser:
    """Parses one page and appends to ``nodes``. ``element_cache`` caches parsed start tags."""

    def __init__(
        self, nodes: list[_Node], element_cache: dict[tuple[str, str], Element]
    ) -> None:
        self._nodes, self._elements = nodes, element_cache
        self._block = _Node(len(nodes), parent=len(nodes))
        nodes.append(self._block)
        self._stack: list[tuple[str, bool, bool]] = []
        self._open: Counter[str] = Counter()
        self._unread = 0
        self._run: list[str] = []
        self._link_chars = 0

    def read(self, page: str) -> None:
        parts = _MARKUP_PATTERN.split(page.removeprefix("\N{BYTE ORDER MARK}"))
        self._run.append(unescape(parts[0]))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text and not self._unread:
                self._run.append(unescape(text))
                if self._open["a"]:
                    self._link_chars += len(text)
        while self._stack:
            self._pop()
        self._close_block()

    def _start(self, tag: str, attributes: str) -> None:
        element = self._elements.get((tag, attributes))
        if element is None:
            element = self._elements[tag, attributes] = parse_element(tag, attributes)
        if tag in _EMPHASIS_TAGS and not element.unread and not self._open[tag]:
            return
        if (
            element.kind is not None
            and (tag in INLINE_TAGS or tag in VOID_TAGS)
            and self._is_in_text()
        ):
            element = element._replace(kind=None)
        if element.kind is not None:
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._block.tag)
        elif tag == "a":
            self._end(tag)
        self._block.tags += element.kind is None
        self._block.controls += tag in CONTROL_TAGS

        if tag in VOID_TAGS or element.unread and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        if element.kind is not None:
            self._flush(as_child=True)
            kind, hints, _, marked = element
            self._block = _Node(
                len(self._nodes), self._block.number, tag, kind, hints, marked
            )
            self._nodes.append(self._block)
        self._stack.append((tag, element.kind is not None, element.unread))
        self._open[tag] += 1
        self._unread += element.unread

    def _is_in_text(self) -> bool:
        return self._block.tag in _IMPLIED_END_TAGS or any(
            map(str.strip, reversed(self._run))
        )

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._run.append(" ")

    def _pop(self) -> str:
        tag, is_block, is_hidden = self._stack.pop()
        self._open[tag] -= 1
        self._unread -= is_hidden
        if is_block:
            self._close_block()
        return tag

    def _close_block(self) -> None:
        self._flush(as_child=self._nodes[-1] is not self._block)
        self._block.end = len(self._nodes)
        self._block = self._nodes[self._block.parent]

    def _flush(self, as_child: bool) -> None:
        """Flush the text buffered since the last block boundary to the open block or a new child."""
        if not self._run:
            return
        text = " ".join("".join(self._run).split())
        if text:
            node = self._block
            if as_child:
                node = _Node(len(self._nodes), node.number, end=len(self._nodes) + 1)
                self._nodes.append(node)
            node.text, node.link_chars = text, min(self._link_chars, len(text))
        self._run, self._link_chars = [], 0
