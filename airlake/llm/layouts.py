"""Synthetic training pages for the block labeller, generated by filling random layouts with sampled text.

Crawled pages are unlabelled. In a synthetic page every block's label is known, because article blocks are prefixed
with `MAIN_TEXT_MARKER`. Each section's role is indicated by a semantic tag, a class name, or not at all, and all
sections share one vocabulary, so the labeller must also learn from structure and context.
"""

import random
import string
from collections.abc import Sequence
from html import escape

from airlake.llm.markup import ROLE_KEYWORDS

MAIN_TEXT_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"

# How a page marks up section roles: by semantic tag, by class name, not at all, or only by table cell position.
_STYLES = (*["tag", "tag name", "name", "name", "none", "tag name none"] * 2, "cell")
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}
_GENERIC_CLASS_NAMES = "block box col column container grid holder inner item layout outer page panel row wrap wrapper".split()
_BOILERPLATE_PHRASES = {
    "footer": (
        "© 2024",
        "All rights reserved.",
        "Copyright ©",
        "© ·",
        "Privacy | Terms | Contact",
    ),
    "notice": (
        "We use cookies.",
        "This site uses cookies. Accept",
        "By continuing you agree to our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored:", "Buy now!", "Ad"),
    "form": ("Subscribe to our newsletter", "Sign up", "Search", "Your email"),
    "comments": ("Comments", "3 comments", "Leave a reply", "Reader comments"),
    "sidebar": ("Related", "Read more", "Most popular", "See also"),
    "extras": ("Share this:", "Tags:", "Posted by"),
}
# Non-paragraph article blocks, as (wrapper template, item template, max items, mean words per item).
_ARTICLE_BLOCKS = (
    *(("{}", f"<h{level}>{{}}</h{level}>", 1, 5) for level in (2, 2, 2, 3, 3, 4, 5, 6)),
    ("<ul>{}</ul>", "<li>{}</li>", 5, 10),
    ("<ul>{}</ul>", "<li>{}</li>", 3, 30),
    ("<ol>{}</ol>", "<li>{}</li>", 5, 10),
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 25),
    ("{}", "<blockquote>{}</blockquote>", 1, 25),
    ("{}", "<pre>{}</pre>", 1, 20),
    ("<dl>{}</dl>", "<dt>{0}</dt><dd>{0}</dd>", 2, 6),
    ("<table><tbody>{}</tbody></table>", "<tr><td>{0}</td><td>{0}</td></tr>", 3, 4),
    (
        "<table>{}</table>",
        "<caption>{0}</caption><thead><tr><th>{0}</th></tr></thead><tr><td>{0}</td></tr>",
        1,
        4,
    ),
    ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 8),
    ("<details>{}</details>", "<summary>{0}</summary><p>{0}</p>", 1, 8),
)


class SyntheticPageGenerator:
    """Generates random HTML pages from a list of words in reading order."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [escape(word.replace(MAIN_TEXT_MARKER, "")) for word in words]
        self._random = random.Random(seed)
        self._styles: Sequence[str] = ()
        self._announced = False

    def page(self) -> str:
        """Generate the HTML for one random page."""
        choose, maybe = self._random.choice, self._maybe
        self._styles = choose(_STYLES).split()
        self._announced = set(self._styles) <= {"tag", "name"}
        main_column = (
            maybe(0.1, self._menu)
            + maybe(0.15, self._box, "advert")
            + maybe(0.96, self._article)
        )
        main_column += self._shuffled(
            self._plain(maybe(0.2, self._sidebar)), maybe(0.2, self._box, "advert")
        )
        main_column += maybe(0.5, self._comments) + maybe(0.2, self._form)
        if self._chance(0.4):
            main_column = self._part("content", main_column, "main")
        columns = [maybe(0.25, self._sidebar), main_column, maybe(0.4, self._sidebar)]
        top = self._shuffled(
            maybe(0.6, self._header),
            maybe(0.7, self._menu),
            maybe(0.3, self._box, "notice"),
        )
        bottom = self._shuffled(
            maybe(0.85, self._footer), maybe(0.2, self._box, "notice")
        )
        if "cell" in self._styles or self._chance(0.08):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top], columns, [bottom])
            )
            page = "<table>{}</table>".format(
                "".join(f"<tr>{row}</tr>" for row in rows)
            )
        else:
            page = (
                top
                + maybe(0.3, self._box, "advert")
                + self._wrapped("".join(columns))
                + bottom
            )
        if self._announced and self._chance(0.06):
            return choose(
                [
                    f"<form>{page}</form>",
                    f'<div class="page-sidebar-layout">{page}</div>',
                ]
            )
        return (
            self._part("content", page, "div")
            if self._chance(0.08)
            else self._wrapped(page)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, build, *args) -> str:
        return build(*args) if self._chance(probability) else ""

    def _some(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _shuffled(self, *parts: str) -> str:
        return "".join(self._random.sample(parts, len(parts)))

    def _text(self, mean_words: float) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[
                start : start + 1 + int(self._random.expovariate(1 / mean_words))
            ]
        )

    def _stock(self, role: str, mean_words: float) -> str:
        phrase = self._random.choice(_BOILERPLATE_PHRASES[role])
        return self._random.choice(
            [
                phrase,
                f"{phrase} {self._text(mean_words)}",
                *[self._text(mean_words)] * 2,
            ]
        )

    def _plain(self, html: str, tag: str = "div") -> str:
        random_name = "".join(self._random.choices(string.ascii_lowercase, k=5))
        class_name = self._random.choice(
            ["", random_name, self._random.choice(_GENERIC_CLASS_NAMES)]
        )
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def _wrapped(self, html: str) -> str:
        while self._chance(0.3):
            html = self._plain(
                html, self._random.choice(["div", "div", "div", "section", "center"])
            )
        return html

    def _part(self, role: str, html: str, tag: str | None = None) -> str:
        """Render `html` as a section with a role from `ROLE_KEYWORDS`, using one of the page's markup styles."""
        style = self._random.choice(self._styles)
        tag = tag or _SEMANTIC_TAGS.get(role)
        if style == "cell" and role in ("header", "footer", "sidebar", "content"):
            return html
        if style in ("none", "cell"):
            return self._plain(self._wrapped(html))
        class_name = self._random.choice(
            ["{}", "{}", "{} " + self._random.choice(_GENERIC_CLASS_NAMES), "site-{}"]
        )
        class_name = class_name.format(self._random.choice(ROLE_KEYWORDS[role].split()))
        if role != "content" and self._chance(0.2):
            class_name += "-" + self._random.choice(
                ROLE_KEYWORDS[self._random.choice(list(ROLE_KEYWORDS))].split()
            )
        if style == "tag" and tag:
            return f'<{tag} class="{self._maybe(0.3, str, class_name)}">{self._wrapped(html)}</{tag}>'
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{class_name}">{self._wrapped(html)}</{tag}>'

    def _link(self, mean_words: float) -> str:
        return f'<a href="/">{self._text(mean_words)}</a>'

    def _links(self, mean_words: float) -> str:
        templates = [("<ul>{}</ul>", "<li>{}</li>")] * 3 + [
            ("{}", "{} | "),
            ("{}", "<p>{}</p>"),
        ]
        wrapper, item = self._random.choice(templates)
        return wrapper.format(
            self._some(1, 7, lambda: item.format(self._link(mean_words)))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(0.7))

    def _header(self) -> str:
        site_name = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<h2>{}</h2>", "{}"]
        )
        site_name = site_name.format(self._random.choice([self._text, self._link])(2))
        return self._part(
            "header",
            site_name + self._maybe(0.4, self._line, 8) + self._maybe(0.5, self._menu),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._shuffled(self._line(12, "footer"), self._maybe(0.4, self._links, 1)),
        )

    def _line(self, mean_words: float, role: str | None = None) -> str:
        text = self._stock(role, mean_words) if role else self._text(mean_words)
        return self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>", "{}<br>"]
        ).format(text)

    def _box(self, role: str) -> str:
        inner_html = (
            self._line(15, role)
            + self._maybe(0.15, self._line, 20)
            + self._maybe(0.3, self._link, 2)
        )
        return self._part(
            role, inner_html, self._random.choice([None, None, None, "aside", "dialog"])
        )

    def _form(self) -> str:
        return self._plain(
            self._some(1, 2, lambda: self._line(8, "form"))
            + "<input><button>Go</button>",
            "form",
        )

    def _heading(self, role: str) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 5), self._stock(role, 2)
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            body = (
                self._links(4)
                if self._chance(0.6)
                else self._some(1, 2, lambda: self._line(25))
            )
            return self._wrapped(self._maybe(0.6, self._heading, "sidebar") + body)

        return self._part("sidebar", self._some(1, 2, build_widget))

    def _comments(self) -> str:
        choose = self._random.choice
        author = choose(
            [
                "<b>{}</b>",
                '<div><a href="/">{}</a></div>',
                "<h4>{}</h4>",
                "<p>{} wrote:</p>",
            ]
        )
        item_templates = ["<div>{}</div>", "<li>{}</li>"]
        body = "<p>{}</p>"
        if self._announced:
            author = choose([author, ""])
            item_templates += [
                '<div class="comment">{}</div>',
                "<article>{}</article>",
                "<blockquote>{}</blockquote>",
                "{}",
            ]
            body = choose(
                [body, body, "<div>{}</div>", '<div class="content"><p>{}</p></div>']
            )
        item = choose(item_templates)
        thread = self._some(
            1,
            6,
            lambda: item.format(
                author.format(self._text(1)) + body.format(self._text(30))
            ),
        )
        return self._part(
            "comments",
            self._maybe(0.6, self._heading, "comments") + self._wrapped(thread),
        )

    def _main(self, mean_words: float) -> str:
        text = MAIN_TEXT_MARKER + self._text(mean_words)
        return (
            f"{text} {self._link(2)} {self._maybe(0.8, self._text, mean_words)}"
            if self._chance(0.12)
            else text
        )

    def _intrusion(self) -> str:
        if self._chance(0.6):
            return self._box(self._random.choice(["advert", "extras", "notice"]))
        return self._random.choice([self._form, self._sidebar, self._menu])()

    def _article(self) -> str:
        choose, maybe = self._random.choice, self._maybe
        paragraph_variants = [
            "<div>{}</div>",
            "{}<br>",
            '<p class="text">{}</p>',
            self._plain("{}", "p"),
        ]
        paragraph = choose(paragraph_variants) if self._chance(0.33) else "<p>{}</p>"
        mean_words = choose([8, 25, 40, 40, 80])
        non_paragraph_rate = choose([0, 0.15, 0.4])

        def build_block() -> str:
            if not self._chance(non_paragraph_rate):
                return paragraph.format(self._main(mean_words))
            if self._chance(0.3):
                return (
                    self._intrusion()
                    if self._announced
                    else self._plain(self._link(12))
                )
            wrapper, item, max_items, mean_item_words = choose(_ARTICLE_BLOCKS)
            return wrapper.format(
                self._some(
                    1, max_items, lambda: item.format(self._main(mean_item_words))
                )
            )

        def build_section() -> str:
            return "".join(
                build_block()
                for _ in range(1 + int(self._random.lognormvariate(1.3, 1.1)))
            )

        body = (
            self._some(2, 3, lambda: self._plain(build_section(), "section"))
            if self._chance(0.12)
            else build_section()
        )
        body = (
            self._part("content", body, "div")
            if self._chance(0.25)
            else self._wrapped(body)
        )
        title = maybe(
            0.85,
            "<{0}>{1}</{0}>".format,
            choose(["h1"] * 5 + ["h2"]),
            MAIN_TEXT_MARKER + self._text(7),
        )
        if self._announced and self._chance(0.2):
            title = self._part("header", title + maybe(0.5, self._line, 3, "extras"))
        if self._announced:
            body += (
                maybe(0.15, self._box, "extras")
                + maybe(0.1, self._footer)
                + maybe(0.15, self._comments)
            )
        return (
            title + body if self._chance(0.08) else self._part("content", title + body)
        )
