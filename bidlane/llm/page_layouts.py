"""Generate labelled training pages by rendering text from a crawl in common website layouts.

Training only on pages that mark up their article would overfit the extractor to that markup. These layouts also cover
sites that identify page regions by class, by id or not at all, and article sections whose ids resemble boilerplate.
"""

import html
from random import Random

from bidlane.llm.block_features import BOILERPLATE_NAMES

# Maps each page region to its semantic HTML tag and the class names that other sites use for it.
PARTS = {
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": ("nav", ("nav", "menu", "navbar", "main-menu", "breadcrumbs")),
    "notice": ("div", ("cookie-banner", "notice", "consent", "alert")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts", "rail")),
    "sharing": ("div", ("share", "social-links", "tags")),
    "byline": ("div", ("byline", "post-meta")),
    "comments": ("section", ("comments", "comment-list", "discussion", "responses")),
    "comment": ("article", ("comment", "reply", "item")),
    "footer": ("footer", ("footer", "site-footer", "legal", "bottom")),
    "main": ("main", ("main", "content", "container", "page")),
    "article": ("article", ("article", "post", "story", "entry")),
    "title": ("header", ("entry-header", "headline")),
    "body": ("div", ("entry-content", "article-body", "text")),
}
NOTICES = (
    "We use cookies to improve your experience.",
    "Subscribe to our newsletter.",
    "By continuing you accept our privacy policy and terms of use.",
    "Log in or sign up to continue.",
)
DISCUSSION_HEADINGS = ("Comments", "12 comments", "Discussion", "Responses")


class SyntheticPage:
    """A random page generated from `words`, with its `html` and the ground-truth `main_text` to extract from it."""

    def __init__(self, words: list[str], seed: int):
        self._random = Random(seed)
        self._words = words
        self._main = []
        self._style = self._random.choice(
            ["tags", "tags and names", "names", "mixed", "bare", "bare"]
        )
        self._has_codes = self._random.random() < 0.6
        self._attribute = self._random.choice(["class", "class", "id"])
        headline = self._phrase(2, 10)
        content = [
            self._article(headline),
            self._maybe(0.3, self._form),
            self._maybe(0.5, self._comments),
        ]
        content.insert(self._random.choice([0, 1, 3]), self._maybe(0.6, self._sidebar))
        content = "".join(content)
        top = [
            self._maybe(0.4, self._notice),
            self._maybe(0.7, self._header),
            self._maybe(0.8, self._menu),
        ]
        bottom = [
            self._maybe(0.3, self._advert),
            self._maybe(0.9, self._footer),
            self._maybe(0.2, self._notice),
        ]
        if self._random.random() < 0.5:
            content = self._part("main", content)
        title = self._random.choice(
            [headline, f"{headline} | {self._phrase(1, 2)}", self._phrase(2, 4), ""]
        )
        body = "".join([*top, self._maybe(0.4, self._advert), content, *bottom])
        self.html = f"<html><head><title>{html.escape(title)}</title></head><body>{body}</body></html>"
        self.main_text = "\n".join(self._main)

    def _phrase(self, min_words: int, max_words: int) -> str:
        return (
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            ).rstrip(".")
            or "-"
        )

    def _sentence(self, max_words: int) -> str:
        return self._phrase(
            1, self._random.choice([8, max_words, max_words])
        ) + self._random.choice([".", ".", ".", "?", ""])

    def _maybe(self, probability: float, render) -> str:
        return render() if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _part(self, region: str, inner_html: str) -> str:
        tag, names = PARTS[region]
        style = (
            self._random.choice(["tags", "names", "bare"])
            if self._style == "mixed"
            else self._style
        )
        is_named = "names" in style or style == "tags" and tag == "div"
        tag = tag if "tags" in style else "div"
        # Some sites use generated class names, which carry no meaning but still distinguish the regions.
        name = (
            self._random.choice(names)
            if is_named
            else f"x{list(PARTS).index(region)}" * self._has_codes
        )
        return (
            f'<{tag} {self._attribute}="{name}">{inner_html}</{tag}>'
            if name
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _kept(self, tag: str, text: str) -> str:
        """Record `text` as main content and render it as an element, occasionally with an inline link."""
        self._main.append(text)
        words = html.escape(text).split(" ")
        if self._random.random() < 0.2:
            start = self._random.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="#">{" ".join(words[start : start + 3])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _aside(self, tag: str, text: str) -> str:
        return f"<{tag}>{html.escape(text)}</{tag}>"

    def _remark(self, text: str) -> str:
        return self._aside(self._random.choice(["p", "span"]), text)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="#">{html.escape(self._phrase(1, max_words))}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._random.random() < 0.3:
            return self._several(2, 6, lambda: self._link(max_words))
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _article(self, headline: str) -> str:
        title = self._maybe(
            0.8,
            lambda: self._kept(self._random.choice(["h1", "h1", "h1", "h2"]), headline),
        )
        title += self._maybe(0.2, lambda: self._part("byline", self._link()))
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        body = self._kept(paragraph_tag, self._sentence(90))
        body += self._several(
            0, self._random.choice([2, 12]), lambda: self._passage(paragraph_tag)
        )
        body += self._maybe(0.3, lambda: self._several(1, 3, self._anchored_section))
        if self._random.random() < 0.4:
            title = self._random.choice([title, self._part("title", title)])
            body = self._part("body", body)
            body += self._maybe(
                0.2, lambda: self._advert() + self._part("body", self._paragraphs(2, 4))
            )
        footer = self._maybe(
            0.3, lambda: self._part("sharing", self._links())
        ) + self._maybe(0.1, self._comments)
        return (
            title + body
            if self._random.random() < 0.1
            else self._part("article", title + body + footer)
        )

    def _paragraphs(self, min_count: int, max_count: int) -> str:
        return self._several(
            min_count, max_count, lambda: self._kept("p", self._sentence(90))
        )

    def _anchored_section(self) -> str:
        """Render an article section whose topic-based id contains a word that other sites use for boilerplate."""
        topic = [
            self._random.choice(sorted(BOILERPLATE_NAMES)),
            *["topic"] * self._random.choice([0, 1, 1, 2]),
        ]
        self._random.shuffle(topic)
        anchor = f' id="{self._random.choice("-_").join(topic)}"'
        title = (
            self._phrase(1, 6)
            if len(topic) > 1 and self._random.random() < 0.4
            else " ".join(topic).capitalize()
        )
        self._main.append(title)
        heading_tag, title, body = (
            self._random.choice(["h2", "h3"]),
            html.escape(title),
            self._paragraphs(1, 3),
        )
        if self._random.random() < 0.3:
            body += f"<ul>{self._several(2, 4, lambda: self._kept('li', self._sentence(15)))}</ul>"
        return self._random.choice(
            [
                *(
                    f"<{tag}{anchor}><{heading_tag}>{title}</{heading_tag}>{body}</{tag}>"
                    for tag in ("section", "section", "div")
                ),
                f"<{heading_tag}{anchor}>{title}</{heading_tag}>{body}",
                f"<{heading_tag}><span{anchor}>{title}</span></{heading_tag}>{body}",
                f"<{heading_tag}>{title}</{heading_tag}>{body.replace('<p>', f'<p{anchor}>', 1)}",
            ]
        )

    def _passage(self, paragraph_tag: str) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._kept('td', self._phrase(1, 4)))}</tr>"

        def render_section() -> str:
            return f"<section>{self._kept('h2', self._phrase(1, 6))}{self._paragraphs(1, 3)}</section>"

        renderers = [
            lambda: self._kept(
                self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 7)
            ),
            lambda: f"<ul>{self._several(2, 5, lambda: self._kept('li', self._sentence(15)))}</ul>",
            lambda: f"<ol>{self._several(2, 5, lambda: self._kept('li', self._phrase(1, 6)))}</ol>",
            lambda: f"<blockquote>{self._kept('p', self._sentence(40))}</blockquote>",
            lambda: f"<figure><img src=x>{self._kept('figcaption', self._sentence(12))}</figure>",
            lambda: self._kept(
                self._random.choice(["pre", "blockquote", "dd", "dt", "th"]),
                self._phrase(2, 30),
            ),
            lambda: f"<table>{self._several(1, 3, render_row)}</table>",
            lambda: self._kept(
                "p",
                f"{self._phrase(3, 20)} {self._random.choice(['cookies', 'terms of'])}.",
            ),
            render_section,
            self._advert,
            self._random.choice([self._sidebar, self._form]),
        ]
        return self._maybe(0.4, self._random.choice(renderers)) + self._maybe(
            0.9, lambda: self._kept(paragraph_tag, self._sentence(90))
        )

    def _header(self) -> str:
        site_name = self._random.choice(
            [
                self._link(),
                f"<h1>{self._link()}</h1>",
                self._aside("div", self._phrase(1, 3)),
            ]
        )
        return self._part(
            "header",
            site_name + self._maybe(0.5, lambda: self._aside("p", self._sentence(12))),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        text = f"{self._maybe(0.7, lambda: self._random.choice(NOTICES))} {self._sentence(25)}"
        return self._part("notice", self._remark(text) + self._maybe(0.5, self._link))

    def _advert(self) -> str:
        label = self._maybe(
            0.3,
            lambda: self._aside(
                "div", self._random.choice(["Advertisement", "Sponsored"])
            ),
        )
        body = self._random.choice([self._link(10), self._remark(self._sentence(25))])
        return self._part("advert", label + body)

    def _sidebar(self) -> str:
        description = self._maybe(0.5, lambda: self._aside("p", self._sentence(50)))
        links = self._maybe(0.8, lambda: self._links(8))
        return self._part(
            "sidebar", self._aside("h3", self._phrase(1, 3)) + description + links
        )

    def _form(self) -> str:
        return f"<form>{self._aside('p', self._sentence(15))}{self._aside('label', self._phrase(1, 2))}<input></form>"

    def _comments(self) -> str:
        author = self._random.choice(
            [self._link(), self._aside("b", self._phrase(1, 2)), ""]
        )

        def render_comment() -> str:
            return self._part("comment", author + self._aside("p", self._sentence(70)))

        heading = self._random.choice([*DISCUSSION_HEADINGS, self._phrase(1, 2), ""])
        heading = self._aside(self._random.choice(["h2", "h3"]), heading)
        return self._part("comments", heading + self._several(1, 6, render_comment))

    def _footer(self) -> str:
        text = self._random.choice(
            ["© ", "All rights reserved. ", ""]
        ) + self._sentence(25)
        inner_html = self._maybe(0.5, self._links) + self._remark(text)
        return (
            inner_html
            if text.startswith("©") and self._random.random() < 0.5
            else self._part("footer", inner_html)
        )
