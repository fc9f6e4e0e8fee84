"""Article extraction on composed pages it wasn't fitted to, and on odd markup."""

from lexiscore.llm.html_text import article_model, extract, extract_articles
from lexiscore.llm.layouts import MAIN, REST, Layout

PROSE = "Some words of a made-up article, long enough to look like one. " * 4


def test_unseen_layouts():
    layout = Layout(seed=77)
    pages = [layout.page() for _ in range(300)]
    found = extract(pages, article_model())
    right = sum(t.count(MAIN) == p.count(MAIN) and REST not in t for p, t in zip(pages, found, strict=True))
    assert right >= 0.8 * len(pages)


def test_text_is_cleaned():
    page = f"""<html><head><title>x</title><style>p {{}}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav>
    <article><h1>A &amp;  B</h1><p>{PROSE}<b>Bold</b><br>next &lt;line&gt;<p>Unclosed&nbsp;one.<script>var p = "</p>";</script></article>
    <footer>&copy; someone</footer></body></html>"""
    assert extract([page], article_model()) == [f"A & B\n{PROSE}Bold next <line>\nUnclosed one."]


def test_formulas_stay():
    formula = "<math><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow><annotation>a=b^2</annotation></math>"
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PROSE}Here {formula} holds.</p></article></body>"
    assert extract([page], article_model()) == [f"Title\n{PROSE}Here a=b2 holds."]


def test_unclosed_elements_hide_no_text():
    article = f"<article><h1>Title</h1><p>{PROSE}</p>%s<p>{PROSE}</p></article>"
    whole = f"Title\n{PROSE.strip()}\n{PROSE.strip()}"
    pages = [f"<html><head><title>x</title><meta charset=utf-8>{article % ''}"]
    pages += [f"<body>{article % f'<{name}>'}<footer><{name}>unseen</{name}></footer>" for name in ("svg", "object", "canvas")]
    pages += [f"<body>{article % '<svg><svg>unseen</svg>unseen</svg>'}", f"<body>{article % ''}<script>never closed <p>{PROSE}"]
    assert extract(pages, article_model()) == [whole] * len(pages)


def test_odd_pages(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "<", 1), (4, "<html><body><article><p>" + PROSE * 2000, 1), (5, "<script>never closed", 1)]
    found = {r["page_id"]: r["text"] for r in extract_articles(spark.createDataFrame(rows, "page_id long, html string, TEXT int")).collect()}
    assert [found[i] for i in (1, 2, 5)] == ["", "", ""] and found[4] == (PROSE * 2000).strip()
    assert len(found) == 5
