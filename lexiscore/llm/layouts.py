"""Labelled training pages, composed from common ways to lay out an article.

Which elements belong to the article is known, because the page is made here.
The wording is random; only lengths, punctuation and markup carry meaning.
"""

from __future__ import annotations

import random

MAIN, REST = "\ue000", "\ue001"  # private characters that begin a text: part of the article, or not


class Layout:
    """Composes one page after another from a seeded source of randomness."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, stop: str = "") -> str:
        letters = "eeeaaatinoshrdlucmfwygpbv"
        count = self.rng.randint(low, high)
        words = ["".join(self.rng.choices(letters, k=self.rng.randint(1, 9))) for _ in range(count)]
        for k in range(7, count, 11):
            words[k] += self.rng.choice(",.,;") if stop else ""
        return " ".join(words).capitalize() + stop

    def attributes(self, *names: str) -> str:
        """A class or id with one of the names, often dressed up, sometimes absent."""
        if self.rng.random() < 0.2 or not names:
            return self.rng.choice(["", "", ' class="row"', ' class="box col-8"', ' id="x7"'])
        name = self.rng.choice(names)
        name = self.rng.choice([name, name, f"{name}-inner", f"site-{name}", f"{name} wide", f"js_{name}", f"main {name}"])
        return self.rng.choice([f' class="{name}"', f' id="{name}"', f' class="{name}" id="b{self.rng.randint(1, 99)}"'])

    def box(self, tags: str, names: str, inside: str) -> str:
        tag = self.rng.choice(tags.split())
        plain = tag in ("nav", "footer", "header", "aside", "article", "main", "form") and self.rng.random() < 0.6
        return f"<{tag}{'' if plain else self.attributes(*names.split())}>{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/">{REST}{self.words(1, 5)}</a>' for _ in range(self.rng.randint(low, high))]
        return self.rng.choice([f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>", " | ".join(items), "".join(f"<div>{x}</div>" for x in items), f"<h3>{REST}{self.words(1, 3)}</h3><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>"])

    def prose(self, mark: str, low: int, high: int, tag: str = "p") -> str:
        return "".join(f"<{tag}>{mark}{self.words(1, self.rng.choice([6, 20, 60, 150]), '.')}</{tag}>" for _ in range(self.rng.randint(low, high)))

    def aside(self) -> str:
        """Something that isn't part of the article."""
        few = lambda a, b: self.rng.choice([f"{REST}{self.words(a, b, '.')}", self.prose(REST, 1, 2)])
        remarks = "".join(self.box("div li article section", "comment reply comment-body", f"<b>{REST}{self.words(1, 2)}</b>{self.prose(REST, 1, 3)}") for _ in range(self.rng.randint(1, 6)))
        kinds = [
            lambda: self.box("nav div ul", "nav menu breadcrumb navbar pagination", self.links(2, 9)),
            lambda: self.box("div aside section", "ad ads advert banner sponsored promo", few(3, 30)),
            lambda: self.box("aside div section", "sidebar widget related popular recommended", self.rng.choice([self.links(2, 8), f"<h3>{REST}{self.words(1, 4)}</h3>{few(5, 40)}"])),
            lambda: self.box("div section dialog", "cookie-notice consent popup alert notice newsletter", few(5, 40) + self.rng.choice(["", f"<button>{REST}{self.words(1, 2)}</button>"])),
            lambda: self.box("section div ol", "comments comment-list discussion replies", f"<h2>{REST}{self.words(1, 3)}</h2>{remarks}"),
            lambda: self.box("form", "search login subscribe", f"<p>{REST}{self.words(2, 12)}</p><input><button>{REST}{self.words(1, 2)}</button>"),
            lambda: self.box("div ul", "share social follow", self.links(2, 5)),
        ]
        return self.rng.choice(kinds)()

    def article(self) -> str:
        extra = lambda: self.rng.choice([
            lambda: f"<ul>{self.prose(MAIN, 2, 6, 'li')}</ul>",
            lambda: f"<h2>{MAIN}{self.words(1, 7)}</h2>",
            lambda: f"<blockquote>{self.prose(MAIN, 1, 2)}</blockquote>",
            lambda: f"<table>{''.join(f'<tr><td>{MAIN}{self.words(1, 4)}</td><td>{MAIN}{self.words(1, 4)}</td></tr>' for _ in range(self.rng.randint(2, 5)))}</table>",
            lambda: f"<pre>{MAIN}{self.words(4, 40)}</pre>",
            lambda: f"<figure><img><figcaption>{MAIN}{self.words(3, 15)}</figcaption></figure>",
            lambda: f'<p>{MAIN}{self.words(4, 20)} <a href="/">{self.words(1, 5)}</a> {self.words(2, 20, ".")}</p>',
        ])()
        paragraph = self.rng.choice(["p", "p", "p", "p", "div"])
        parts = [self.prose(MAIN, 1, self.rng.choice([1, 3, 9]), paragraph)]
        for _ in range(self.rng.choice([0, 0, 1, 3])):
            parts.append(self.aside() if self.rng.random() < 0.3 else extra())
            parts.append(self.prose(MAIN, 1, 3, paragraph))
        title = f"<h1>{MAIN}{self.words(1, 14)}</h1>"
        title = self.rng.choice([title, title, f"<header>{title}</header>", ""])
        body = title + "".join(parts)
        if self.rng.random() < 0.05:
            body = MAIN + self.words(10, 200, ".")
        body = self.rng.choice([body, body, f"<div{self.attributes('content', 'entry-content', 'text')}>{body}</div>"])
        body += self.aside() if self.rng.random() < 0.25 else ""
        return self.box("article article main div section", "article content post entry story main-content post-body", body)

    def page(self) -> str:
        head = self.box("header div", "header masthead topbar", self.rng.choice([f"<a href='/'>{REST}{self.words(1, 3)}</a>", f"<p>{REST}{self.words(1, 8)}</p>", ""]) + self.rng.choice(["", self.box("nav div", "nav menu", self.links(3, 9))]))
        foot = self.box("footer footer div", "footer copyright legal", self.rng.choice([f"{REST}© {self.words(2, 25, '.')}", self.links(2, 9), self.prose(REST, 1, 2)]))
        before = [self.aside() for _ in range(self.rng.choice([0, 0, 1, 2, 3]))]
        after = [self.aside() for _ in range(self.rng.choice([0, 0, 1, 2, 3]))]
        inside = "".join([*before, self.article(), *after])
        inside = self.rng.choice([inside, f"<div{self.attributes('page', 'wrapper', 'container')}>{inside}</div>"])
        return "<html><body>" + self.rng.choice([head, head, ""]) + inside + self.rng.choice([foot, foot, foot, ""]) + "</body></html>"
