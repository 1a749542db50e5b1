"""Classify HTML elements by their tag and attributes."""

from __future__ import annotations

import re
from typing import NamedTuple

# Maps each node kind to the tags that start it. "text" is a run of text between two blocks.
NODE_KINDS = {
    "text": "",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu dir",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
    "container": (
        "address article aside center details dialog div fieldset footer form header hgroup legend "
        "main nav search section summary"
    ),
}

# Maps each hint to the tags and ARIA roles, or the class and id keywords, that trigger it.
LANDMARK_HINTS = {
    "content_landmark": "article main",
    "header_landmark": "header banner",
    "furniture_landmark": (
        "alert alertdialog aside complementary contentinfo dialog footer form menu menubar nav "
        "navigation search"
    ),
}
WORD_HINTS = {
    "content_word": "article blog body content entry main post primary prose story text",
    "header_word": "brand branding head header logo masthead top topbar",
    "comment_word": (
        "comment commentlist comments discussion disqus feedback replies reply respond responses "
        "thread"
    ),
    "furniture_word": (
        "ad adbox ads adsbygoogle adsense adslot adv advert advertisement advertising adverts "
        "alert aside banner bottom breadcrumb breadcrumbs colophon consent cookie cookies "
        "copyright crumbs cta disclaimer foot footer form gdpr legal login menu modal more nav "
        "navbar navigation newsletter notice notification overlay pager pagination paywall popular "
        "popup promo promoted promotion rail recommended related search secondary share sharing "
        "side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topnav "
        "trending widget widgets"
    ),
}
HINTS = (*LANDMARK_HINTS, *WORD_HINTS)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("button input label select".split())

# Inline elements. Within running text they never start a block, regardless of their class.
INLINE_TAGS = frozenset(
    "abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
    "sub sup time u var".split()
)

# Elements that never contain page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Attribute that labels the main content elements of a training page.
MAIN_CONTENT_ATTRIBUTE = "data-main"

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_LANDMARK_BITS, _WORD_BITS = (
    {
        word: 1 << HINTS.index(hint)
        for hint, words in hints.items()
        for word in words.split()
    }
    for hints in (LANDMARK_HINTS, WORD_HINTS)
)
BOILERPLATE_MASK = sum(
    1 << HINTS.index(hint)
    for hint in ("furniture_landmark", "furniture_word", "comment_word")
)
CONTENT_MASK = sum(
    1 << HINTS.index(hint) for hint in ("content_landmark", "content_word")
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A parsed start tag. ``kind`` indexes :data:`NODE_KINDS`, or is None for inline elements."""

    kind: int | None
    hints: int
    unread: bool
    marked: bool


def parse_element(tag: str, attribute_text: str) -> Element:
    """Parse a lowercase ``tag`` and its raw attribute text into an :class:`Element`."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    hints = _LANDMARK_BITS.get(tag, 0) | _LANDMARK_BITS.get(
        attributes.get("role", "").lower(), 0
    )
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop", "aria-label")
    )
    for word in _NAME_WORD_PATTERN.findall(f"{names} {tag}" if "-" in tag else names):
        hints |= _WORD_BITS.get(word.lower(), 0)

    kind = _KIND_BY_TAG.get(tag)
    if kind is None and tag != "a" and hints & BOILERPLATE_MASK:
        kind = _KIND_BY_TAG["div"]
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return Element(
        kind,
        hints,
        tag in _SKIPPED_TAGS or bool(hidden),
        MAIN_CONTENT_ATTRIBUTE in attributes,
    )
