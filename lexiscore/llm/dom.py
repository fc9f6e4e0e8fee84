"""A small reader of HTML: the block elements of a page with their texts."""

from __future__ import annotations

import re
from html import unescape

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop|aria-label|style|hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PLAIN_TEXT = frozenset("script style title textarea".split())  # no tag counts in these but their own end, or the page's
UNSEEN = frozenset("noscript template svg iframe object canvas annotation annotation-xml select".split())
UNSEEN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(UNSEEN))})(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CLOSES_ITS_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS_ITEMS = frozenset("ul ol dl table tbody thead tfoot menu".split())

# words of class, id and role attributes, by what they say about an element
HINTS = {
    "ad": "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promoted promotion dfp",
    "nav": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip toc",
    "head": "header masthead topbar logo branding",
    "foot": "footer copyright legal colophon contentinfo imprint",
    "side": "sidebar aside widget related recommended recommendations popular trending rail complementary more",
    "social": "share sharing social follow subscribe newsletter signup login",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay paywall dialog",
    "comment": "comment comments reply replies disqus respond discussion thread reader",
    "form": "form search searchbox input button",
    "hidden": "hidden none invisible",
    "content": "article content post entry story main body text prose markdown blog page",
}
HINT_OF = {word: 1 << i for i, words in enumerate(HINTS.values()) for word in words.split()}
BIT = {name: 1 << i for i, name in enumerate(HINTS)}
HINT_OF_TAG = {"nav": BIT["nav"], "menu": BIT["nav"], "header": BIT["head"], "footer": BIT["foot"], "aside": BIT["side"], "form": BIT["form"], "button": BIT["form"], "dialog": BIT["notice"], "article": BIT["content"], "main": BIT["content"]}


def unseen_ends(html: str) -> dict[int, int]:
    """Where each closed element of ``UNSEEN`` ends, by where it starts."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {name: [] for name in UNSEEN}
    for tag in UNSEEN_TAG.finditer(html):
        starts = begun[tag[2].lower()]
        if not tag[1]:
            if not tag[3].endswith("/"):
                starts.append(tag.start())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


class Page:
    """Block elements in page order: parent, tag, depth, hints, text pieces and the end of each subtree.

    ``pieces`` lists ``(element, block, text)``; pieces of one block belong on one line.
    """

    def __init__(self, html: str) -> None:
        self.parent, self.tags, self.depth, self.hints, self.linked, self.end = [-1], ["#page"], [0], [0], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self._read(html)
        for i in range(len(self.parent) - 1, -1, -1):
            self.end[i] = max(self.end[i], i + 1)
            if i:
                self.end[self.parent[i]] = max(self.end[self.parent[i]], self.end[i])

    def _read(self, html: str) -> None:
        stack, block, links, at = [0], 0, 0, 0
        end, ends = len(html), None
        while at < end:
            tag = TAG.search(html, at)
            text = html[at : tag.start() if tag else end]
            if text:
                text = unescape(text)
                self.pieces.append((stack[-1], block, text))
                if links:
                    self.linked[stack[-1]] += len(text)
            if not tag:
                return
            at = tag.end()
            name = tag[2]
            if name is None:
                continue
            name = name.lower()
            if name == "br":
                self.pieces.append((stack[-1], block, " "))
            elif name in INLINE:
                if name == "a":
                    links = 0 if tag[1] else 1
            elif tag[1]:
                block += 1
                for k in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[k]] == name:
                        del stack[k:]
                        break
            elif name in PLAIN_TEXT:
                if not tag[3].endswith("/"):
                    close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
                    at = close.end() if close else end
            elif name in UNSEEN:
                ends = unseen_ends(html) if ends is None else ends
                at = ends.get(tag.start(), at)  # what follows an unclosed one belongs to the page
            elif name not in VOID and name != "head":  # all that may stand in a head is unseen by itself
                block, links = block + 1, 0
                if name in CLOSES_PARAGRAPH and self.tags[stack[-1]] == "p":
                    stack.pop()
                for k in range(len(stack) - 1, 0, -1) if name in CLOSES_ITS_KIND else ():
                    if self.tags[stack[k]] in HOLDS_ITEMS and not (name == "tr" and self.tags[stack[k]] == "tr"):
                        break
                    if self.tags[stack[k]] in CLOSES_ITS_KIND[name]:
                        del stack[k:]
                hints = HINT_OF_TAG.get(name, 0)
                for key, value in ATTRIBUTE.findall(tag[3]) if tag[3] else ():
                    if key.lower() == "hidden":
                        hints |= BIT["hidden"]
                    for word in WORDS.findall(value):
                        hints |= HINT_OF.get(word.lower(), 0)
                self.parent.append(stack[-1])
                self.tags.append(name)
                self.depth.append(len(stack))
                self.hints.append(hints)
                self.linked.append(0)
                self.end.append(0)
                stack.append(len(self.tags) - 1)
            else:
                block += 1
