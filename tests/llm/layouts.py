"""Synthetic web pages generated at random from common page components."""

import random

from tests.llm.support import prose

# Markup styles: semantic HTML elements, descriptive class names or opaque class names.
STYLES = ("semantic", "named", "unnamed")


class RandomPage:
    """A random page's ``html`` and its expected article text ``blocks``, in document order."""

    def __init__(self, seed: int, style: str):
        self._chance = random.Random(seed)
        self._style = style
        self._classes: dict[str, str] = {}
        self.blocks: list[str] = []
        header = self._part(
            "header", "masthead", f'<a href="/">{self._words(1, 3)}</a>{self._menu()}'
        )
        banners = self._some(self._notice, self._advert)
        columns = [
            self._article() + self._some(self._comments),
            self._some(self._sidebar),
        ]
        self._chance.shuffle(columns)
        content = self._part("div", "page", "".join(columns))
        footer = self._part(
            "footer", "footer", f"<p>{self._words(5, 25)}</p>{self._menu()}"
        )
        self.html = f"<html><title>x</title><body>{header}{banners}{content}{footer}</body></html>"

    def _article(self) -> str:
        headline = self._block("h1", 3, 9)
        if self._chance.random() < 0.3:
            headline += self._part("div", "summary", self._block("p", 15, 40))
        sections = [self._section() for _ in range(self._chance.randint(1, 4))]
        layout = self._chance.choice(["flat", "body", "sections"])
        if layout == "sections":
            sections = [
                self._part("section", "chapter", section) for section in sections
            ]
        body = "".join(section + self._some(self._advert) for section in sections[:-1])
        body += sections[-1]
        body = self._part("div", "entry", body) if layout == "body" else body
        comments = self._comments() if self._chance.random() < 0.2 else ""
        return self._part("article", "story", headline + body + comments)

    def _section(self) -> str:
        def build_paragraph() -> str:
            return self._block("p", 15, 120)

        def build_list() -> str:
            return f"<ul>{''.join(self._block('li', 2, 12) for _ in range(4))}</ul>"

        def build_table() -> str:
            rows = (
                f"<tr>{self._block('td', 1, 2)}{self._block('td', 1, 3)}"
                for _ in range(3)
            )
            return f"<table>{''.join(rows)}</table>"

        def build_quote() -> str:
            return f"<blockquote>{self._block('p', 5, 40)}</blockquote>"

        def build_short_paragraph() -> str:
            return self._block("p", 1, 4)

        heading = self._block("h2", 2, 6) if self._chance.random() < 0.4 else ""
        builders = [build_paragraph] * 5 + [
            build_list,
            build_table,
            build_quote,
            build_short_paragraph,
        ]
        selected_builders = [
            build_paragraph,
            *self._chance.choices(builders, k=self._chance.randint(0, 4)),
        ]
        return heading + "".join(builder() for builder in selected_builders)

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self.blocks.append(" ".join(words))
        for index in self._chance.sample(range(len(words)), len(words) // 12):
            inline_tag = self._chance.choice(["a", "b", "em", "span"])
            words[index] = f"<{inline_tag}>{words[index]}</{inline_tag}>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _menu(self) -> str:
        links = (f'<li><a href="/{n}">{self._words(1, 6)}</a></li>' for n in range(5))
        return self._part("nav", "menu", f"<ul>{''.join(links)}</ul>")

    def _notice(self) -> str:
        return self._part(
            "dialog", "cookie", f"<p>{self._words(15, 50)}</p><button>OK</button>"
        )

    def _advert(self) -> str:
        return self._part(
            "aside", "ad", f'{self._words(4, 14)} <a href="/buy">Buy now</a>'
        )

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 3)}</h3><p>{self._words(10, 60)}</p>"
        return self._part("aside", "sidebar", about + self._menu())

    def _comments(self) -> str:
        def build_comment() -> str:
            author = (
                f'<div><a href="/u">{self._words(1, 2)}</a> <time>today</time></div>'
            )
            return self._part("div", "comment", f"{author}<p>{self._words(5, 90)}</p>")

        thread = "".join(build_comment() for _ in range(self._chance.randint(1, 30)))
        form = "<form><label>Your name</label><input><textarea></textarea></form>"
        return self._part(
            "section", "comments", f"<h3>{self._words(1, 2)}</h3>{thread}{form}"
        )

    def _part(self, tag: str, class_name: str, content: str) -> str:
        if self._style != "named":
            class_name = self._classes.setdefault(
                class_name, f"x{self._chance.randrange(10_000)}"
            )
        tag = tag if self._style == "semantic" else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance.random() < 0.6)

    def _words(self, min_words: int, max_words: int) -> str:
        return prose(
            self._chance.getrandbits(32), self._chance.randint(min_words, max_words)
        )
