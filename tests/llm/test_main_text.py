"""Article texts of made-up pages whose right text is known by construction."""

import math
import random

import pytest

from starlayer.llm import main_text as m


def _text(html):
    return " ".join(text for _, mark, text in m.read_page(html)[0] if mark != m.ASIDE)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>A&amp;B</h1><p>One<b>two</b>\n three&nbsp;&#8212;<br>four</article>", "A&B Onetwo three — four"),
        ("<nav>Home</nav><p>Text<footer>Us</footer>", "Text"),
        ("<body class='has-sidebar'><div class='sidebar'>Side</div><div>Text</div>", "Text"),
        ("<div>Teaser</div><main><header><h1>Title</h1></header><p>Text</p><section id=comments><article>Nice</article></section></main>", "Title Text"),
        ("<header>Site</header><p>Text<p class=ad>Buy<p>more<form>Mail <input><button>Go</button></form>", "Text more"),
        ('<script>var t="</p>";</script><style>p{}</style><!-- <p>old</p> --><p title="a > b">a < b &lt;i&gt;</p>', "a < b <i>"),
        ("<div role=dialog>We use cookies</div><div hidden>x</div><DIV CLASS='cookieNotice'>Accept</DIV>Text", "Text"),
        ("<p>Text<!-- never closed <p>x", "Text"),
        ("&#" + "9" * 9000 + ";&#" + "0" * 9000 + "65;", "�A"),
        ("<main></main><p>Text", "Text"),
        ("", ""),
        (None, ""),
    ],
)
def test_pages_that_say_what_is_what(html, text):
    assert _text(html) == text


def test_broken_pages_take_linear_time():
    for piece in ("<!-- ", "<a", '<a b="', "<div><b>x", "<p>a</i>", "<li>a", "</", "<script></scrip"):
        m.read_page(piece * 50_000)


def _site(pages, copies=()):
    """Pages of one template without telling names: a menu, a notice, the text, links below it."""
    draw = random.Random(5)
    found = []
    for n in range(pages):
        paragraphs = ["".join(draw.choices("abcdef ", k=40)) + "." for _ in range(draw.choice([1, 2, 4, 5]))]
        if n in copies:
            paragraphs = ["The same story.", "Told again."]
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        html = f"<div class=x1><a>Home</a><a>News</a></div><div class=x2>All rights kept.</div><div class=x3 id=post-{n}>{body}<div class=x4>Tell a friend</div></div>"
        found.append((f"http://Site.example/{n}", html, " ".join(" ".join(paragraphs).split())))
    return found


def test_a_site_tree_removes_what_all_pages_share(spark):
    site = _site(12, copies=(3, 4, 5, 6))
    alone = ("http://alone.example/", "<div class=x2>All rights kept.</div><p>Text</p>", "All rights kept. Text")
    same = [(f"http://same.example/{n}", "<div class=x1>Same</div><div class=x3>text</div>", "Same text") for n in range(5)]
    odd = [("no url", None, ""), (None, "", ""), (None, "<p>a</p>", "a"), (None, "<nav>a</nav>", ""), ("http://[x/", "<p>" + "long " * 400_000, ("long " * 400_000).strip())]
    rows = [*site, site[0], alone, *same, *odd, odd[0]]
    table = spark.createDataFrame([(n // 2, *row[:2], "x", 1) for n, row in enumerate(rows)], "page_id long, url string, html string, host string, row int")
    found = m.main_text(table.repartition(3))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    expected = [(n // 2, url, text, len(text)) for n, (url, _, text) in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert m.main_text(table.where("false")).count() == 0


def test_importance_follows_from_entropies(spark):
    # Node 1: laid out in two ways (3 and 1 of 4 pages); one block on all pages, another on two.
    seen = [[(1, 0, 0, 0), (1, 0, 1, 7 if n else 8), (1, 0, 2, 5), *([(1, 0, 2, 6)] if n < 2 else [])] for n in range(4)]
    table = spark.createDataFrame([("h", s) for s in seen], "host string, seen array<struct<node:bigint,mark:int,kind:int,value:bigint>>")
    row = m.style_tree(table).first()
    presentation = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    content = 1 - (math.log(4, 4) + math.log(2, 4)) / 2
    assert (row.presentation, row.content) == (pytest.approx(presentation), pytest.approx(content))
    assert row.importance == pytest.approx((1 - 0.81) * presentation + 0.81 * content)


def test_only_pages_with_open_text_are_joined_with_the_tree(spark):
    pages = [(1, "http://a.pl/1", "<nav>Home</nav><article>Marked</article>"), (2, "http://a.pl/2", "<nav>Home</nav><p>Open"), (3, "http://a.pl/3", None)]
    found = m.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "Marked", 2: "Open", 3: ""}
    joined = found._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[-1]
    assert "exists(blocks" in joined
