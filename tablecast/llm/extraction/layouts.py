"""Synthetic training pages with labelled main content and randomized layouts.

Crawled pages are unlabelled, and labels inferred from landmarks only cover layouts that use them.
These pages cover the other cases: class names instead of landmarks, missing or misleading hints,
inline adverts, comments longer than the article, nested sections and multiple articles. The text
is placeholder content, because the features depend only on its length.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tablecast.llm.extraction.markup import MAIN_CONTENT_ATTRIBUTE

# Maps each page section to its candidate semantic tags and its common class names.
_PAGE_SECTIONS = {
    "page": ("div", "page wrapper container site-content"),
    "main": ("main div", "main content main-content column"),
    "article": ("article article div", "post entry story article-body post-content"),
    "body": ("div section", "entry-content text body section"),
    "title": ("header div", "entry-header post-header title"),
    "header": ("header", "header masthead site-header top"),
    "menu": ("nav", "nav menu main-menu breadcrumb pagination"),
    "sidebar": ("aside", "sidebar side widget related related-posts"),
    "footer": ("footer", "footer site-footer bottom legal post-footer"),
    "notice": ("div div dialog p", "cookie-notice consent alert banner cookie-text"),
    "advert": ("div div aside p", "ad advert sponsored promo article-ad"),
    "share": ("div footer", "share social tags post-tags"),
    "form": ("form", "newsletter subscribe search"),
    "comments": ("section div", "comments discussion responses post-comments"),
    "comment": ("article div", "comment comment-body item"),
    "teaser": ("article div", "teaser card post"),
}
_MISLEADING_WRAPPERS = (
    'form id="page"',
    'div class="has-sidebar"',
    'div class="with-ads"',
)


def compose(seed: int) -> str:
    """Generate a page whose main content is marked with :data:`MAIN_CONTENT_ATTRIBUTE`."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0, 0, 0.6, 1, 1))
        self._named = self._random.choice((0, 0.6, 1, 1))

    def page(self) -> str:
        if self._chance(0.1):
            return self._random.choice((self._article_text, self._articles))()
        if self._chance(0.05) and max(self._semantic, self._named) == 1:
            return self._menu() + self._maybe(0.4, self._sidebar) + self._footer()
        column = self._maybe(0.2, self._menu) + self._maybe(0.3, self._advert)
        column += self._articles()
        column += self._maybe(0.25, self._sidebar) + self._maybe(0.45, self._comments)
        columns = [self._part("main", column) if self._chance(0.6) else column]
        columns.insert(self._random.randint(0, 1), self._maybe(0.6, self._sidebar))
        body = (
            self._part("page", "".join(columns))
            if self._chance(0.5)
            else "".join(columns)
        )
        if self._chance(0.08):
            body = f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"

        parts = [self._maybe(0.7, self._header), self._maybe(0.7, self._menu), body]
        parts += [self._maybe(0.2, self._form), self._maybe(0.85, self._footer)]
        parts.insert(self._random.choice((0, 2, 5)), self._maybe(0.4, self._notice))
        page = "".join(parts)
        if self._chance(0.12):
            return f"<{self._random.choice(_MISLEADING_WRAPPERS)}>{page}"
        return self._part("page", page) if self._chance(0.4) else page

    def _articles(self) -> str:
        if self._chance(0.88):
            return self._part(
                "article", self._article_text() + self._maybe(0.15, self._comments)
            )
        tag = self._pick("h1 h2")
        length = self._random.choice((120, 300))
        articles = (
            self._titled(tag, length) for _ in range(self._random.randint(2, 4))
        )
        return "".join(f"<article>{article}</article>" for article in articles)

    def _titled(self, tag: str, length: int) -> str:
        title = self._main(tag, self._words(25))
        extra_blocks = self._maybe(
            0.5, lambda: self._some(3, lambda: self._block(length))
        )
        return title + self._paragraph(length) + extra_blocks

    def _section(self, length: int) -> str:
        content = (
            self._titled("h2", length) if self._chance(0.8) else self._paragraph(length)
        )
        content += self._maybe(0.15, lambda: self._section(length))
        tag = self._pick("section section div")
        return f"<{tag}>{content}</{tag}>"

    def _article_text(self) -> str:
        title = self._maybe(
            0.85, lambda: self._main(self._pick("h1 h1 h1 h1 h2"), self._words(50))
        )
        if title and self._chance(0.25):
            title = self._part("title", title)
        length = self._random.choice((30, 120, 300, 600))
        blocks, section_prob = [self._paragraph(length)], self._random.choice(
            (0, 0, 0, 0.3, 1)
        )
        for _ in range(self._random.choice((0, 1, 2, 4, 6, 10, 25))):
            generate = self._section if self._chance(section_prob) else self._block
            blocks.append(self._maybe(0.08, self._intrusion) + generate(length))
        if self._chance(0.2):
            sections = ("".join(blocks[i : i + 3]) for i in range(0, len(blocks), 3))
            blocks = [self._part("body", section) for section in sections]
        body = (
            self._part("body", "".join(blocks))
            if self._chance(0.35)
            else "".join(blocks)
        )
        return (
            title
            + body
            + self._maybe(0.25, lambda: self._part("share", self._links("span")))
        )

    def _block(self, length: int) -> str:
        def build_items(tag: str) -> str:
            return self._some(5, lambda: f"<{tag}>{self._words(length // 4)}</{tag}>")

        builders = (
            lambda: self._main(self._pick("h2 h3"), self._words(30)),
            lambda: self._main("p", self._link(80)),
            lambda: self._main(self._pick("ul ol"), build_items("li")),
            lambda: self._main(
                "table", self._some(3, lambda: f"<tr>{build_items('td')}</tr>")
            ),
            lambda: self._main("blockquote", f"<p>{self._words(length)}</p>"),
            lambda: self._main(
                "figure", f"<img><figcaption>{self._words(40)}</figcaption>"
            ),
        )
        return (
            self._random.choice(builders)()
            if self._chance(0.25)
            else self._paragraph(length)
        )

    def _paragraph(self, length: int) -> str:
        text = self._words(6 if self._chance(0.1) else length)
        text += self._maybe(
            0.25, lambda: self._some(3, lambda: self._link(15) + self._words(30))
        )
        return self._main("div" if self._chance(0.12) else "p", text)

    def _intrusion(self) -> str:
        return self._random.choice(
            (self._advert, self._advert, self._form, self._related)
        )()

    def _related(self) -> str:
        return self._part(
            "sidebar", self._maybe(0.7, self._heading) + self._links("li", 40)
        )

    def _header(self) -> str:
        tag = self._pick("h1 div div")
        site_name = self._link(15) if self._chance(0.6) else self._words(15)
        extras = self._maybe(0.4, lambda: self._aside_text(50)) + self._maybe(
            0.5, self._menu
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._part("menu", self._links(self._pick("li li span div")))

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "teaser", f"<h3>{self._link(40)}</h3>{self._aside_text(120)}"
            )

        widgets = (
            lambda: self._links("li", 35),
            lambda: self._some(4, build_teaser),
            lambda: self._some(2, lambda: self._aside_text(200)),
            self._advert,
        )
        choose = self._random.choice
        content = self._some(
            2, lambda: self._maybe(0.7, self._heading) + choose(widgets)()
        )
        return self._part("sidebar", content)

    def _comments(self) -> str:
        length = self._random.choice((60, 200, 500))
        link_prob = self._random.choice((0, 1, 1))

        def build_comment() -> str:
            author = f"<div>{self._maybe(link_prob, lambda: self._link(10))}{self._words(15)}</div>"
            reply = self._maybe(link_prob, lambda: self._link(6))
            return self._part("comment", author + self._aside_text(length) + reply)

        content = self._maybe(0.8, self._heading) + self._some(7, build_comment)
        return self._part("comments", content + self._maybe(0.4, self._form))

    def _footer(self) -> str:
        text = self._maybe(0.6, lambda: self._some(2, lambda: self._aside_text(120)))
        links = self._maybe(0.6, lambda: self._links(self._pick("li span")))
        return self._part("footer", (text or self._words(80)) + links)

    def _notice(self) -> str:
        action = self._random.choice(("", self._link(12), "<button>x</button>"))
        return self._part(
            "notice", self._words(150) + action, always_named=self._chance(0.6)
        )

    def _advert(self) -> str:
        if self._chance(0.3):
            return self._part("advert", self._link(50))
        return self._part(
            "advert", self._words(self._random.choice((30, 300))), always_named=True
        )

    def _form(self) -> str:
        fields = f"{self._aside_text(80)}<label>{self._words(10)}</label><input><button>x</button>"
        return self._part(
            "form", fields if self._semantic == 1 else f"<form>{fields}</form>"
        )

    def _part(self, section: str, content: str, always_named: bool = False) -> str:
        tags, class_names = _PAGE_SECTIONS[section]
        tag = self._pick(tags) if self._chance(self._semantic) else "div"
        class_name = (
            self._pick(class_names)
            if always_named or self._chance(self._named)
            else "x"
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _main(self, tag: str, content: str) -> str:
        return f"<{tag} {MAIN_CONTENT_ATTRIBUTE}>{content}</{tag}>"

    def _heading(self) -> str:
        return f"<h3>{self._words(15)}</h3>"

    def _aside_text(self, length: int) -> str:
        return f"<p>{self._words(length)}</p>"

    def _links(self, tag: str, length: int = 10) -> str:
        links = self._some(6, lambda: f"<{tag}>{self._link(length)}</{tag}> ")
        return f"<ul>{links}</ul>" if tag == "li" else links

    def _link(self, length: int) -> str:
        return f'<a href="/">{self._words(length)}</a>'

    def _words(self, typical_length: int) -> str:
        return "x" * (1 + int(typical_length * self._random.lognormvariate(-0.2, 0.8)))

    def _some(self, most: int, generate: Callable[[], str]) -> str:
        return "".join(generate() for _ in range(self._random.randint(1, most)))

    def _maybe(self, chance: float, generate: Callable[[], str]) -> str:
        return generate() if self._chance(chance) else ""

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split())

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance
