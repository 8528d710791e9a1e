"""Synthetic labelled pages for training the block classifier when no labelled data is available.

Pages are assembled from common site components in four markup styles. The features depend on word
counts rather than vocabulary, so the words are numbered placeholders.
"""

from itertools import count
from random import Random

SEMANTIC, NAMED, NESTED, FLAT = STYLES = (
    "semantic tags",
    "named divs",
    "anonymous divs",
    "no containers",
)


def generate_example_pages(
    num_pages: int = 600, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic ``(html, main_text)`` training pairs."""
    rng = Random(seed)
    return [
        _PageBuilder(rng, STYLES[index % len(STYLES)]).labelled()
        for index in range(num_pages)
    ]


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._is_marked = style in (SEMANTIC, NAMED)
        self._numbers = count()
        self._main_text: list[str] = []

    def labelled(self) -> tuple[str, str]:
        before = (
            self._some_of(self._masthead, self._notice)
            + self._menu()
            + self._some_of(self._advert)
        )
        article = self._article()
        after = (
            self._some_of(self._sidebar, self._comments, self._form, self._advert)
            + self._footer()
        )
        return f"<html><body>{before}{article}{after}</body></html>", "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        builders = [self._paragraph] * 6 + [
            self._short_line,
            self._subheading,
            self._list,
        ]
        if self._is_marked:
            builders += [
                self._short_line,
                self._linked_line,
                self._table,
                self._advert,
                self._plug,
                self._links,
            ]
        html = self._title() if self._random.random() < 0.9 else ""
        # Without markup hints, an article can only be detected if it contains some prose.
        html += "" if self._is_marked else self._paragraph()
        html += "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(0, 9))
        )
        html += self._short_line() if self._is_marked else self._paragraph()
        return self._region("article", "post-content", html)

    def _title(self) -> str:
        self._main_text.append(title := self._words(1, 14))
        return f"<h1>{self._link(title) if self._is_marked and self._random.random() < 0.2 else title}</h1>"

    def _paragraph(self) -> str:
        prefix = self._words(10, 70)
        link_text = self._words(1, 5)
        suffix = self._words(8, 70)
        self._main_text.append(f"{prefix} {link_text} {suffix}")
        return f"<p>{prefix} {self._random.choice([link_text, link_text, self._link(link_text)])} {suffix}</p>"

    def _linked_line(self) -> str:
        link_text = self._words(1, 12)
        prefix = self._random.choice(["", f"{self._words(1, 4)} "])
        self._main_text.append(prefix + link_text)
        tag = self._random.choice(["p", "p", "h2"])
        return f"<{tag}>{prefix}{self._link(link_text)}</{tag}>"

    def _short_line(self) -> str:
        return self._main(self._random.choice(["p", "p", "blockquote"]), 1, 15)

    def _subheading(self) -> str:
        return self._main("h2", 1, 8) + self._paragraph()

    def _list(self) -> str:
        return "<ul>" + "".join(self._main("li", 1, 20) for _ in range(3)) + "</ul>"

    def _table(self) -> str:
        cells = "".join(self._main("td", 1, 4) for _ in range(3))
        return f"<table><tr>{cells}</tr></table>" + self._main("div", 3, 90)

    def _masthead(self) -> str:
        return self._region(
            "header",
            "site-header",
            f"<h1>{self._link(self._words(1, 3))}</h1>" + self._aside(2, 8),
        )

    def _notice(self) -> str:
        return self._region("div", "cookie-notice", self._aside(8, 35) + self._links())

    def _menu(self) -> str:
        return self._region("nav", "menu", self._links())

    def _advert(self) -> str:
        return self._region("div", "advert", self._aside(2, 25))

    def _plug(self) -> str:
        return f'<p class="sponsored">{self._words(2, 40)}</p>'

    def _sidebar(self) -> str:
        return self._region(
            "aside",
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{self._links()}{self._aside(4, 40)}",
        )

    def _comments(self) -> str:
        posts = "".join(
            self._region(
                "div",
                "comment",
                f"<h4>{self._link(self._words(1, 2))}</h4>{self._aside(3, 90)}",
            )
            for _ in range(self._random.randint(1, 4))
        )
        return self._region(
            "section", "comments", f"<h3>{self._words(1, 2)}</h3>{posts}"
        )

    def _form(self) -> str:
        return f"<form>{self._aside(2, 20)}<input></form>"

    def _footer(self) -> str:
        unmarked_html = f"<div>{self._aside(2, 60)}</div>" if self._is_marked else ""
        return unmarked_html + self._region(
            "footer", "footer", self._links() + self._aside(3, 20)
        )

    def _links(self) -> str:
        items = [
            f"<li>{self._link(self._words(1, 14))}</li>"
            for _ in range(self._random.randint(2, 5))
        ]
        return f"<ul>{''.join(items)}</ul>"

    def _region(self, tag: str, css_class: str, html: str) -> str:
        if self._style == SEMANTIC:
            return f'<{tag} class="{css_class}">{html}</{tag}>'
        return {
            NAMED: f'<div class="{css_class}">{html}</div>',
            NESTED: f"<div>{html}</div>",
            FLAT: html,
        }[self._style]

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self._main_text.append(self._words(min_words, max_words))
        return f"<{tag}>{self._main_text[-1]}</{tag}>"

    def _aside(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "div"])
        return f"<{tag}>{self._words(min_words, max_words if self._is_marked else min(max_words, 18))}</{tag}>"

    def _some_of(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._random.random() < 0.6)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'
