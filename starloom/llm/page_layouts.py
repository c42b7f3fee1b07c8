"""Invented page layouts with known main text, on which the page model is trained.

A layout puts one article among menus, notices, adverts, reader comments and the like, in the
element names, class names and order that web pages use for them. All words are random letters,
so the model can only learn from structure.
"""

from __future__ import annotations

import random

_HEAD = "<title>{}</title><style>p{{margin:0}}</style><script>var a='</p>';</script>"


class Layout:
    """One page: ``html`` and the texts of the article's blocks, ``main``."""

    def __init__(self, draw: random.Random):
        self.draw, self.main = draw, []
        d = draw
        article = self._article()
        before = [self._site_header, self._menu, self._notice, self._advert, self._form, self._crumbs]
        after = [self._comments, self._related, self._sidebar, self._advert, self._footer, self._notice, self._share]
        parts = [f() for f in d.sample(before, d.randint(1, 4))]
        tail = [f() for f in d.sample(after, d.randint(1, 5))]
        if d.random() < 0.3:
            article += self._comments()
        if d.random() < 0.4:
            article = self._wrap(article, d.choice(["main", "div", "section"]),
                                 ["content", "main", "page", "wrapper", "container", "site-content", ""])
        body = "".join([*parts, article, *tail])
        if d.random() < 0.3:
            body = self._wrap(body, "div", ["page", "wrapper", "container", "site", "root", ""])
        if d.random() < 0.15:
            body = f"<form>{body}</form>"
        self.html = f"<!DOCTYPE html><html><head>{_HEAD.format(self._words(4))}</head><body>{body}"

    def _words(self, count: int) -> str:
        d = self.draw
        words = ["".join(d.choices("abcdefghilmnoprstu", k=d.randint(1, 9))) for _ in range(count)]
        for i in range(0, count, d.randint(5, 14)):
            words[i] = words[i].capitalize()
            words[i - 1] += d.choice([".", ",", "."])
        return " ".join(words)

    def _wrap(self, inner: str, tag: str, names: list[str]) -> str:
        plain = tag in ("nav", "header", "footer", "aside", "article", "main") and self.draw.random() < 0.5
        name = "" if plain else self.draw.choice(names)
        kind = self.draw.choice(["class", "id", "class"])
        return f'<{tag} {kind}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def _said(self, tag: str, low: int, high: int) -> str:
        """A block of the article."""
        text = self._words(self.draw.randint(low, high))
        self.main.append(" ".join(text.split()))
        return f"<{tag}>{text}</{tag}>"

    def _article(self) -> str:
        d, parts = self.draw, []
        if d.random() < 0.85:
            parts.append(self._said(d.choice(["h1", "h1", "h2"]), 2, 14))
        for _ in range(d.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = d.random()
            if kind < 0.75:
                parts.append(self._said("p", 3, d.choice([12, 60, 160])))
            elif kind < 0.83:
                parts.append(self._said(d.choice(["h2", "h3"]), 1, 8))
            elif kind < 0.9:
                items = "".join(self._said("li", 2, 20) for _ in range(d.randint(2, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.94:
                parts.append(f"<blockquote>{self._said('p', 5, 40)}</blockquote>")
            elif kind < 0.97:
                cells = "".join(f"<tr>{self._said('td', 1, 4)}{self._said('td', 1, 4)}</tr>" for _ in range(3))
                parts.append(f"<table>{cells}</table>")
            else:
                parts.append(self._advert())
        return self._wrap("".join(parts), d.choice(["article", "article", "article", "div", "main", "section"]),
                          ["post", "entry-content", "article-body", "story", "post-content", "text", "", "", "content"])

    def _links(self, tag: str, low: int = 3, high: int = 12) -> str:
        return "".join(f'<{tag}><a href="/{i}">{self._words(self.draw.randint(1, 4))}</a></{tag}>'
                       for i in range(self.draw.randint(low, high)))

    def _menu(self) -> str:
        return self._wrap(f"<ul>{self._links('li')}</ul>", self.draw.choice(["nav", "nav", "div"]),
                          ["menu", "navbar", "nav-main", "navigation"])

    def _crumbs(self) -> str:
        return self._wrap(self._links("span", 2, 4), self.draw.choice(["div", "nav", "ol"]), ["breadcrumbs", "breadcrumb"])

    def _site_header(self) -> str:
        inner = f"<{self.draw.choice(['div', 'p', 'h1'])}>{self._words(self.draw.randint(1, 8))}"
        return self._wrap(inner, self.draw.choice(["header", "header", "div"]), ["header", "masthead", "site-header", "branding"])

    def _paragraphs(self, low: int = 4, high: int = 60) -> str:
        return "".join(f"<p>{self._words(self.draw.randint(low, high))}</p>" for _ in range(self.draw.randint(1, 3)))

    def _notice(self) -> str:
        return self._wrap(self._paragraphs(), self.draw.choice(["div", "section"]),
                          ["cookie-notice", "consent", "newsletter", "alert", "gdpr-banner", "notice", "subscribe"])

    def _advert(self) -> str:
        inner = self._paragraphs() if self.draw.random() < 0.4 else self._words(self.draw.randint(2, 50))
        return self._wrap(inner, self.draw.choice(["div", "div", "aside", "section"]),
                          ["ad", "ads", "advert", "sponsored", "ad-slot", "promo", "advertisement", "banner-ad"])

    def _form(self) -> str:
        return f"<form><p>{self._words(6)}</p><label>{self._words(2)}</label><button>{self._words(1)}</button></form>"

    def _comments(self) -> str:
        tag = self.draw.choice(["li", "div", "article"])
        inner = "".join(f'<{tag} class="comment"><p>{self._words(3)}</p>{self._paragraphs(3, 90)}</{tag}>'
                        for _ in range(self.draw.randint(1, 6)))
        return self._wrap(f"<h3>{self._words(2)}</h3>{inner}", self.draw.choice(["div", "section", "ol"]),
                          ["comments", "discussion", "replies", "comment-list", "respond"])

    def _related(self) -> str:
        return self._wrap(f"<h3>{self._words(3)}</h3><ul>{self._links('li')}</ul>", self.draw.choice(["div", "section", "aside"]),
                          ["related", "recommended", "popular", "more-stories", "trending"])

    def _sidebar(self) -> str:
        return self._wrap(f"<h3>{self._words(2)}</h3>{self._paragraphs()}<ul>{self._links('li')}</ul>",
                          self.draw.choice(["aside", "aside", "div"]), ["sidebar", "widget", "side", "rail"])

    def _share(self) -> str:
        return self._wrap(self._links("span", 2, 5), "div", ["share", "social", "follow", "tags"])

    def _footer(self) -> str:
        inner = self._paragraphs() if self.draw.random() < 0.5 else "&copy; " + self._words(self.draw.randint(3, 40))
        return self._wrap(inner, self.draw.choice(["footer", "footer", "div"]), ["footer", "site-footer", "copyright"])


def layouts(count: int, seed: int) -> list[Layout]:
    draw = random.Random(seed)
    return [Layout(draw) for _ in range(count)]
