"""Synthetic training pages for the extractor: input text in random layouts with labelled content.

Crawled pages are unlabelled, and those with good markup are not representative of those with poor
markup. These pages combine common site components in three styles: semantic tags, descriptive class
names and opaque class names.
"""

import html
import random
from collections.abc import Callable, Sequence

from tickloom.llm.dom import LABEL_ATTRIBUTE
from tickloom.llm.dom_features import NAME_WORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}


def generate_synthetic_page(words: Sequence[str], seed: int) -> str:
    """Generate an HTML page with text sampled from ``words`` and a layout chosen by ``seed``."""
    return _LayoutGenerator(words, seed).page()


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._random = random.Random(seed)
        self._style = self._pick("semantic", "named", "opaque", "opaque")
        self._is_bare = self._maybe(0.1 if self._style == "opaque" else 0.3)
        self._naming_chance = 0.98

    def page(self) -> str:
        """Render the full HTML page."""
        headline = self._prose(1, 12)
        site_name = self._prose(1, 3)
        article = self._article(headline)
        # If the article has its own container, boilerplate is detectable even without class names.
        if not self._is_bare:
            self._naming_chance = 0.7
        before = self._some(0.3, self._menu, self._advert, self._notice)
        after = self._some(0.35, self._advert, self._teasers, self._form, self._byline)
        main = before + article + after + self._some(0.5, self._comments)
        if self._maybe(0.5):
            main = (
                f"<main>{main}</main>" if self._style == "semantic" else self._box(main)
            )
        columns = [
            self._some(0.25, self._sidebar),
            main,
            self._some(0.45, self._sidebar),
        ]
        if self._style != "semantic" and self._maybe(0.2):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = self._nested("".join(columns))
        top = self._some(0.7, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.2, self._advert, self._comments) + self._some(
            0.9, self._footer
        )
        body = self._nested(top + middle + bottom + self._some(0.2, self._notice))
        if self._maybe(0.05):
            body = article
        elif self._maybe(0.05):
            body = self._pick(
                f"<form>{body}</form>", f'<div class="has-sidebar">{body}</div>'
            )
        title = self._pick(headline, f"{headline} | {site_name}", site_name)
        return f'<html><title>{title}</title><body {LABEL_ATTRIBUTE}="keep">{body}</body></html>'

    def _article(self, headline: str) -> str:
        title = self._pick(*["<h1>{}</h1>"] * 6, "<h2>{}</h2>", self._box("{}")).format(
            headline
        )
        header = title * self._maybe(0.9) + self._some(0.2, self._byline)
        if self._maybe(0.2):
            header = (
                f"<header>{header}</header>"
                if self._style == "semantic"
                else self._box(header)
            )
        template = self._pick(
            *["<p>{}</p>"] * 6, "{}<br><br>", "<div>{}</div>", self._box("{}")
        )
        if self._maybe(0.35):
            section = self._pick("<section>{}</section>", self._box("{}"))
            heading_prob = self._pick(0, 0.3, 1)
            body = "".join(
                section.format(
                    self._some(heading_prob, self._heading) + self._passage(template, 5)
                )
                + self._some(0.15, self._advert)
                for _ in range(self._count(2, 5))
            )
        else:
            body = self._passage(template, 25)
        if self._maybe(0.3):
            body = self._box(body, self._name("content"))
        footer = self._some(0.1, self._byline, self._teasers, self._comments)
        article = header + body + footer
        return article if self._is_bare else self._part("content", article, "keep")

    def _passage(self, template: str, max_paragraphs: int) -> str:
        boilerplate = (
            self._advert,
            self._teasers,
            self._form,
            self._notice,
            self._sidebar,
        )
        blocks = []
        for _ in range(self._count(1, max_paragraphs)):
            text = self._prose(1, 15) if self._maybe(0.2) else self._prose(12, 150)
            if self._maybe(0.25):
                text += f" {self._link()} {self._prose(1, 30)}"
            elif self._maybe(0.04):
                text = f"{self._prose(1, 4)} {self._link(25)}"
            for block in (template.format(text), self._some(0.2, self._insert)):
                blocks.append(self._box(block) if self._maybe(0.06) else block)
            blocks.append(self._some(0.02, *boilerplate))
        return "".join(blocks)

    def _insert(self) -> str:
        """Render a non-paragraph content block, such as a heading, list or table."""
        lines = [self._prose(1, 25) for _ in range(self._count(2, 6))]
        rows = "".join(
            f"<tr><td>{self._prose(1, 4)}<td>{self._prose(1, 8)}" for _ in lines
        )
        return self._pick(
            self._heading(),
            self._heading(),
            f"<ul><li>{'<li>'.join(lines)}</ul>",
            f"<table>{rows}</table>",
            f"<pre>{lines[0]}</pre>",
            f"<blockquote>{self._pick('', '<p>')}{self._prose(5, 80)}</blockquote>",
            f"<figure><img><figcaption>{lines[0]}</figcaption></figure>",
        )

    def _header(self) -> str:
        site_name = self._pick(self._link(), self._prose(1, 3))
        logo = self._pick(site_name, f"<h1>{site_name}</h1>", self._box(site_name))
        return self._part(
            "header", logo + self._some(0.4, self._line, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _footer(self) -> str:
        copyright_notice = self._pick("&copy; ", "&copy; ", "") + self._prose(2, 60)
        copyright_notice = self._pick(copyright_notice, f"<p>{copyright_notice}</p>")
        return self._part(
            "footer", self._links(3) * self._maybe(0.5) + copyright_notice
        )

    def _sidebar(self) -> str:
        about = self._heading() + self._line(90)
        widgets = self._some(
            0.4, lambda: about, self._teasers, self._advert, self._form
        )
        return self._part("sidebar", widgets + self._links(8) * self._maybe(0.6))

    def _teasers(self) -> str:
        template = self._pick("<article>{}</article>", self._box("{}"))
        teasers = (
            f"<h3>{self._link()}</h3>{self._line(40)}" for _ in range(self._count(2, 5))
        )
        listing = self._pick(self._links(10), "".join(map(template.format, teasers)))
        return self._part("sidebar", self._some(0.7, self._heading) + listing)

    def _notice(self) -> str:
        action = self._pick("", "<button></button>", self._link())
        return self._part(
            "notice", self._pick(self._prose(5, 70), self._line(70)) + action
        )

    def _advert(self) -> str:
        inline_ad = f'<span class="{self._name("advert")}">{self._prose(1, 30)}</span>'
        ad_body = self._pick(
            self._prose(1, 50), self._link(15), self._line(40), inline_ad
        )
        return self._part("advert", ad_body)

    def _form(self) -> str:
        fields = f"{self._some(0.5, self._heading, self._line)}<input><button></button>"
        form = f'<form {LABEL_ATTRIBUTE}="drop">{fields}</form>'
        return self._pick(form, self._part("form", self._some(0.5, self._line) + form))

    def _byline(self) -> str:
        credit = self._pick(self._links(2), f"{self._prose(1, 3)} {self._link()}")
        return self._part("byline", credit)

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article")
        class_name = self._pick("", self._name("comments"))
        author_template = self._pick(
            "<b>{}</b>", "<h4>{}</h4>", "<p>{}</p>", self._box("{}"), ""
        )
        body_template = self._pick(
            "<p>{}</p>", "<p>{}</p>", " {}", self._box("{}", self._name("content"))
        )
        reply_link = self._link(1) * self._maybe(0.4)
        items = "".join(
            f'<{tag} class="{class_name}">{author_template.format(self._prose(1, 5))}'
            f"{body_template.format(self._prose(4, 150))}{reply_link}</{tag}>"
            for _ in range(self._count(1, 10))
        )
        items = f"<ol>{items}</ol>" if tag == "li" else items
        thread = self._some(0.7, self._heading) + items + self._some(0.3, self._form)
        return self._part("comments", thread)

    def _part(self, role: str, inner_html: str, label: str = "drop") -> str:
        tag, class_name = "div", self._name(role)
        if self._style == "semantic" and role in _SEMANTIC_TAGS and self._maybe(0.9):
            tag = _SEMANTIC_TAGS[role]
            class_name = self._pick("", class_name)
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def _name(self, role: str | None = None) -> str:
        if role and self._style != "opaque" and self._maybe(self._naming_chance):
            return self._pick(*NAME_WORDS[role].split())
        return f"x{self._random.randrange(1000)}" * self._maybe(0.8)

    def _box(self, inner_html: str, class_name: str | None = None) -> str:
        return f'<div class="{class_name or self._name()}">{inner_html}</div>'

    def _nested(self, inner_html: str) -> str:
        while self._maybe(0.35):
            inner_html = self._box(
                inner_html, self._name(self._pick(None, None, "content"))
            )
        return inner_html

    def _heading(self) -> str:
        return f"<h2>{self._prose(1, 8)}</h2>"

    def _line(self, max_words: int = 20) -> str:
        return f"<p>{self._prose(3, max_words)}</p>"

    def _link(self, max_words: int = 5) -> str:
        return f'<a href="/">{self._prose(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 8))]
        return self._pick(f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links))

    def _prose(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        words = self._words
        indices = range(start, start + self._count(min_words, max_words))
        return html.escape(" ".join(words[index % len(words)] for index in indices))

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Call each renderer with the given probability, in random order, and join the output."""
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self._maybe(probability))

    def _count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from the inclusive range, favouring smaller values."""
        return int(low * ((high + 1) / low) ** self._random.random())

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick[T](self, *options: T) -> T:
        return self._random.choice(options)
