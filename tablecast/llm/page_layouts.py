"""Synthetic labelled pages in common web layouts, used to augment the extractor's training data.

A corpus only provides labels for pages that mark up their article, so a model trained on those alone would not
generalize to other pages. The generated pages identify their sections by semantic tags, by class names or not at all.
Their words are random filler, which the features ignore.
"""

import random
from collections.abc import Iterator

from tablecast.runtime import SEED

# Maps each page section to its semantic HTML tag (if any) and a typical class name.
PAGE_SECTIONS = {
    "menu": ("nav", "menu"),
    "header": ("header", "masthead"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "related": (None, "related"),
    "comments": (None, "comments"),
    "main": ("main", "main"),
    "article": ("article", "post"),
    "body": (None, "entry-content"),
}


def generate_synthetic_pages(count: int) -> Iterator[tuple[str, str]]:
    """Yield ``count`` deterministic ``(html, main_text)`` pairs."""
    for index in range(count):
        generator = _LayoutGenerator(random.Random(SEED + index))
        yield generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, draws: random.Random):
        self._draws = draws
        self._naming = draws.choice(("tags", "tags", "classes", "classes", "none"))
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        content = (
            self._some(self._advert)
            + self._article()
            + self._some(self._related, self._comments, self._form)
        )
        if self._chance(0.4):
            content = self._part("main", content)
        columns = self._draws.sample((content, self._some(self._sidebar)), 2)
        body = (
            top
            + "".join(columns)
            + self._some(self._advert, self._footer, self._notice)
        )
        return f"<html><body>{f'<div>{body}</div>' if self._chance(0.4) else body}</body></html>"

    def _article(self) -> str:
        title = self._main("h1", self._words(2, 12)) if self._chance(0.8) else ""
        body = "".join(
            self._passage() for _ in range(self._draws.choice((1, 2, 4, 8, 16)))
        )
        if self._chance(0.3):
            body = self._part("body", body)
        boilerplate = (
            ""
            if self._naming == "none"
            else self._some(self._related, self._footer, self._comments)
        )
        return self._part("article", title + body + boilerplate)

    def _passage(self) -> str:
        kind = self._draws.randrange(16)
        lead = (
            self._main(
                self._draws.choice(("h2", "h3", "pre", "blockquote")), self._words(1, 8)
            )
            if kind < 2
            else ""
        )
        tag = self._draws.choice(("p",) * 9 + ("div",))
        passage = lead + self._main(
            tag, self._sentence(1, self._draws.choice((8, 120, 120)))
        )
        if kind == 0:
            return f"<section>{passage}</section>"
        if kind == 2:
            return (
                passage
                + f"<ul>{''.join(self._main('li', self._words(1, 12)) for _ in range(3))}</ul>"
            )
        if kind == 3:
            return (
                passage
                + f"<table><tr>{''.join(self._main('td', self._words(1, 4)) for _ in range(3))}</tr></table>"
            )
        if kind == 4:
            return (
                passage
                + f"<blockquote>{self._main('p', self._sentence(4, 40))}</blockquote>"
            )
        if kind in (5, 6) and self._naming != "none":
            return (
                passage
                + self._draws.choice(
                    (self._advert, self._sidebar, self._form, self._notice)
                )()
            )
        return passage

    def _header(self) -> str:
        tag = self._draws.choice(("h1", "div", "div", "p"))
        return self._part(
            "header", f"<{tag}>{self._words(1, 4)}</{tag}>{self._some(self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}")

    def _sidebar(self) -> str:
        return self._part(
            "sidebar", self._some(self._paragraph, lambda: self._links(6), self._advert)
        )

    def _notice(self) -> str:
        return self._part("notice", self._paragraph())

    def _advert(self) -> str:
        return self._part("advert", self._paragraph())

    def _form(self) -> str:
        return self._part(
            "form", f"{self._paragraph()}<label>{self._words(1, 3)}</label><input>"
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._draws.choice(("&copy; ", ""))
            + self._paragraph()
            + self._some(self._menu),
        )

    def _comments(self) -> str:
        tag = self._draws.choice(
            ("div", "li", "div" if self._naming == "none" else "article")
        )
        entries = (
            f"<{tag}><div>{self._words(1, 3)}</div><p>{self._sentence(3, 60)}</p></{tag}>"
            for _ in range(self._draws.randint(1, 5))
        )
        return self._part("comments", f"<h3>{self._words(1, 2)}</h3>{''.join(entries)}")

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_name = PAGE_SECTIONS[section]
        if self._naming == "tags" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._draws.choice(("div", "div", "div", "section"))
        return f'<{tag} class="{"box" if self._naming == "none" else class_name}">{inner_html}</{tag}>'

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        first, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="#">{first}</a> {rest}' if space and self._chance(0.2) else text
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self._words(1, max_words)}</a>'
            for _ in range(self._draws.randint(2, 7))
        ]
        return (
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _paragraph(self) -> str:
        return self._draws.choice(("<p>{}</p>", "{}")).format(
            self._sentence(3, self._draws.choice((12, 12, 50)))
        )

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(0.55))

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.9)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._draws.getrandbits(20):x}"
            for _ in range(self._draws.randint(min_words, max_words))
        )

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
