"""Extract the article text of web pages.

Boosted trees judge every block element of a page from the size and density of
its text and links, the words of its attributes and of those around it, its
depth, and how it compares with its siblings.  The judgements of nested elements
can contradict each other, so a page is decoded as a whole: an element may stay
only if everything around it stays, and the most probable such choice is taken.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexiscore.llm.arrow_text import with_text_results
from lexiscore.llm.boosting import Trees, fit_trees
from lexiscore.llm.dom import HINTS, Page
from lexiscore.llm.layouts import MAIN, Layout

TRAINING_PAGES = 1_200
PAGES_AT_ONCE = 100
SPACE = re.compile(r"\s+")
SENTENCE_END = re.compile(r"[.!?,;:。]")
KINDS = ["#page body html", "div", "p", "article main", "section", "h1", "h2 h3 h4 h5 h6", "li dt dd", "ul ol dl", "nav menu", "header", "footer", "aside", "form button fieldset", "table tbody thead tr", "td th", "blockquote figure figcaption pre details", "dialog"]
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags.split()}


def describe(pages: list[Page]) -> np.ndarray:
    """Binned features of all elements of the pages, in order."""
    sizes = np.array([len(p.tags) for p in pages])
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat = lambda name: np.array([x for p in pages for x in getattr(p, name)], dtype=np.int64)
    n = len(base)
    top = np.arange(n) == base
    parent = np.where(top, np.arange(n), flat("parent") + base)
    end, depth, hints = flat("end") + base, flat("depth"), flat("hints")
    kind = np.array([KIND.get(t, len(KINDS)) for p in pages for t in p.tags])
    chars, marks = np.zeros(n), np.zeros(n)
    first = 0
    for page in pages:
        for element, _, text in page.pieces:
            chars[first + element] += len(text.strip())
            marks[first + element] += len(SENTENCE_END.findall(text))
        first += len(page.tags)

    def whole(x: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(x)])
        return sums[end] - sums[np.arange(n)]

    around = hints.copy()  # of the element and everything around it
    for level in range(1, int(depth.max()) + 1):
        here = np.flatnonzero(depth == level)
        around[here] |= around[parent[here]]
    text, links, elements, dots = whole(chars), whole(flat("linked")), end - np.arange(n), whole(marks)
    page_text = text[base]
    before = np.concatenate([[0], np.cumsum(chars)])[:-1]
    before -= before[base]
    order = np.lexsort((np.arange(n), parent))
    order = order[~top[order]]
    siblings = np.bincount(parent[order], minlength=n)
    place = np.zeros(n)
    place[order] = np.arange(len(order)) - np.searchsorted(parent[order], parent[order])
    alike = np.unique(parent * 32 + kind, return_inverse=True, return_counts=True)
    share = lambda a, b: (16 * a / np.maximum(b, 1)).clip(0, 16)
    log = lambda x: (2 * np.log2(1 + np.maximum(x, 0))).clip(0, 31)
    columns = [
        kind, kind[parent], depth.clip(0, 15), log(text), log(text / elements), log(chars), share(links, text), log(elements), log(16 * dots / np.maximum(text / 64, 1)),
        share(text, text[parent]), share(text, page_text), share(before, page_text), share(place, siblings[parent]), siblings[parent].clip(0, 31), alike[2][alike[1].ravel()].clip(0, 31),
        log(text[parent]), share(links[parent], text[parent]), log(siblings),
    ]
    columns += [mask >> i & 1 for mask in (hints, around) for i in range(len(HINTS))]
    return np.stack(columns, axis=1).astype(np.int64)


def texts_of(page: Page, odds: np.ndarray) -> str:
    """The text of the elements in the most probable choice without contradictions."""
    n = len(page.tags)
    full = np.zeros(n + 1)
    for element, _, text in page.pieces:
        full[element + 1] += bool(text.strip())
    full = np.cumsum(full)
    counted = full[np.array(page.end)] > full[:-1]  # elements with text
    odds = np.where(counted, odds, 0)
    gain = odds.tolist()  # of keeping an element and the best choice below it, over dropping all of it
    for i in range(n - 1, 0, -1):
        if gain[i] > 0:
            gain[page.parent[i]] += gain[i]
    kept = [False] * n
    kept[0] = gain[0] > 0
    for i in range(1, n):
        kept[i] = kept[page.parent[i]] and gain[i] > 0
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    lines = (SPACE.sub(" ", "".join(x)).strip() for x in blocks.values())
    return "\n".join(x for x in lines if x)


@cache
def article_model(pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted to ``pages`` composed training pages."""
    layout = Layout(seed=4)
    read = [Page(layout.page()) for _ in range(pages)]
    x = describe(read)
    yes, filled = [], []
    for page in read:
        main, some = np.zeros(len(page.tags), dtype=bool), np.zeros(len(page.tags), dtype=bool)
        for element, _, text in page.pieces:
            some[element] |= bool(text.strip())
            main[element] |= MAIN in text
        for i in range(len(page.tags) - 1, 0, -1):
            main[page.parent[i]] |= main[i]
            some[page.parent[i]] |= some[i]
        yes.append(main)
        filled.append(some)
    use = np.concatenate(filled)
    return fit_trees(x[use], np.concatenate(yes)[use])


def extract(htmls: list[str], model: Trees) -> list[str]:
    """The article text of each page."""
    out = []
    for k in range(0, len(htmls), PAGES_AT_ONCE):
        pages = [Page(h) for h in htmls[k : k + PAGES_AT_ONCE]]
        odds = model.log_odds(describe(pages))
        ends = np.cumsum([len(p.tags) for p in pages])
        out += [texts_of(p, odds[e - len(p.tags) : e]) for p, e in zip(pages, ends, strict=True)]
    return out


def extract_articles(pages: DataFrame, html: str = "html", training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Append ``text``: the article of each page, one block a line; empty if there is none or the page is null.

    Character references are decoded and white space within a block becomes one
    space.  An input column named ``text`` is replaced.
    """
    model = article_model(training_pages)
    work = lambda column: [pa.array(extract([h or "" for h in column.to_pylist()], model), pa.string())]
    return with_text_results(pages, html, "text string", work)
