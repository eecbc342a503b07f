"""Labelled web pages for training: layouts in common use, filled with invented words.

Every page is a list of ``(html, is_article)`` fragments. The layouts vary in the
elements and class names around the same kinds of content, so that a model learns
several signs of each and not one template.
"""

from __future__ import annotations

import random

#: Class names that pages give to what is not part of the article, by kind.
ASIDE_NAMES = {
    "nav": ["nav", "navbar", "menu", "main-menu", "breadcrumb", "breadcrumbs", "toc", "pagination", "topbar", "navigation"],
    "header": ["header", "site-header", "masthead", "banner", "logo", "site-title", "page-header"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
    "side": ["sidebar", "side", "widget", "related", "related-posts", "recommended", "popular", "trending", "tags", "more"],
    "notice": ["notice", "cookie", "cookie-banner", "consent", "gdpr", "alert", "popup", "modal", "disclaimer", "privacy"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "banner-ad", "adsbygoogle"],
    "form": ["form", "newsletter", "subscribe", "search", "login", "signup", "contact-form"],
    "comments": ["comments", "comment", "comment-list", "discussion", "replies", "reply", "reader-comments", "disqus"],
    "share": ["share", "social", "social-links", "toolbar", "byline-share", "print"],
}

#: Elements that carry the same kinds when the page uses them.
ASIDE_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "side": "aside", "notice": "aside",
              "advert": "aside", "form": "form", "comments": "section", "share": "div"}

#: Elements and class names around an article.
ARTICLE_SHELLS = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article"), ("div", "content"),
    ("div", "entry-content"), ("div", "post-content"), ("div", "article-body"), ("section", "story"), ("div", "main text"),
]


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int, stop: str = ".") -> str:
        make = lambda: "".join(self.random.choice("bcdfglmnprstv") + self.random.choice("aeiou")
                               for _ in range(self.random.randint(1, 4)))
        return " ".join(make() for _ in range(self.random.randint(least, most))).capitalize() + stop

    def prose(self) -> str:
        """A paragraph of any length; very short ones occur in articles too."""
        return " ".join(self.words(1, 16) for _ in range(self.random.choice([1, 1, 2, 3, 5, 8])))

    def link(self) -> str:
        return f'<a href="/{self.words(1, 1, "").lower()}">{self.words(1, 3, "")}</a>'

    def aside(self, kind: str) -> str:
        name = self.random.choice(ASIDE_NAMES[kind])
        tag = self.random.choice([ASIDE_TAGS[kind], "div", "div"])
        attribute = self.random.choice([f' class="{name}"', f' id="{name}"']) if tag == "div" or self.random.random() < 0.5 else ""
        links = "<ul>" + "".join(f"<li>{self.link()}</li>" for _ in range(self.random.randint(2, 7))) + "</ul>"
        body = {
            "nav": lambda: self.random.choice([links, " ".join(self.link() for _ in range(4))]),
            "header": lambda: self.random.choice([self.link(), f"<h1>{self.words(1, 3, '')}</h1>", self.words(2, 6)]),
            "footer": lambda: self.random.choice([f"&copy; {self.words(1, 3, '')} &middot; {self.prose()}", f"<p>{self.prose()}</p>", links]),
            "side": lambda: f"<h3>{self.words(1, 3, '')}</h3>" + self.random.choice([links, f"<p>{self.prose()}</p>"]),
            "notice": lambda: self.random.choice([self.prose(), f"<p>{self.prose()}</p><button>{self.words(1, 1, '')}</button>"]),
            "advert": lambda: self.random.choice([self.prose(), f"<p>{self.prose()}</p>", self.link()]),
            "form": lambda: f"<label>{self.words(1, 4, '')}</label><input name=q><button>{self.words(1, 2, '')}</button>",
            "comments": lambda: "".join(self.random.choice([f"<p>{self.prose()}</p>", f"<div>{self.prose()}</div>",
                                                            f"<li><b>{self.words(1, 2, '')}</b><p>{self.prose()}</p></li>"])
                                        for _ in range(self.random.randint(1, 5))),
            "share": lambda: " ".join(self.link() for _ in range(3)),
        }[kind]()
        return f"<{tag}{attribute}>{body}</{tag}>"

    def article_part(self) -> str:
        return self.random.choice([
            lambda: f"<p>{self.prose()}</p>", lambda: f"<p>{self.prose()}</p>", lambda: f"<p>{self.prose()}</p>",
            lambda: f"<p>{self.prose()} {self.link()} {self.prose()}</p>", lambda: f"<p><b>{self.prose()}<br>",
            lambda: f"<h2>{self.words(1, 7, '')}</h2>", lambda: f"<blockquote>{self.prose()}</blockquote>",
            lambda: f"<ul><li>{self.prose()}</li><li>{self.words(1, 6, '')}</li></ul>", lambda: f"<div>{self.prose()}</div>",
            lambda: f"<table><tr><td>{self.words(1, 3, '')}</td><td>{self.words(1, 3, '')}</td></tr></table>",
            lambda: f"<pre>{self.words(2, 9, '')}</pre>", lambda: f"<figure><img src=x><figcaption>{self.words(3, 9)}</figcaption></figure>",
        ])()

    def page(self) -> list[tuple[str, bool]]:
        some = lambda kinds, share: [(self.aside(k), False) for k in kinds if self.random.random() < share]
        tag, name = self.random.choice(ARTICLE_SHELLS)
        page = [("<!DOCTYPE html><html><head><title>t</title></head><body>", False)]
        page += some(["notice", "header", "nav", "advert", "form"], 0.6)
        page.append((f'<{tag} class="{name}">' if name else f"<{tag}>", True))
        page.append((f"<h1>{self.words(2, 9, self.random.choice(['', '.']))}</h1>", True))
        for _ in range(self.random.randint(1, 14)):
            page.append((self.article_part(), True))
            page += some(["advert", "share", "form", "side", "notice"], 0.03)
        page += some(["share", "comments"], 0.15)
        page.append((f"</{tag}>", True))
        return page + some(["comments", "side", "advert", "share", "nav", "form"], 0.45) + some(["footer"], 0.95)


def labelled_pages(n: int, seed: int = 0) -> list[list[tuple[str, bool]]]:
    """``n`` pages, the same ones for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(n)]
