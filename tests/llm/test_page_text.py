"""Main text of made-up pages, with and without markup that names the article."""

from __future__ import annotations

import random

from stratus.llm import page_text
from stratus.llm.page_lines import ARTICLE, DROPPED, MAIN, OPEN, read_lines


def longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_is_as_long_as_any(monkeypatch):
    rng = random.Random(3)
    for bits in (1 << 28, 40):
        monkeypatch.setattr(page_text, "TABLE_BITS", bits)
        for _ in range(300):
            a, b = ([rng.randrange(5) for _ in range(rng.randrange(25))] for _ in range(2))
            at = page_text.common_positions(a, b)
            rest = iter(b)
            assert at == sorted(set(at)) and len(at) == longest(a, b)
            assert all(any(a[i] == y for y in rest) for i in at)


def test_levels_of_lines():
    page = """<!DOCTYPE html><html class="no-ad menu"><head><title>T</title><style>p{}</style><script>var t="</p><p>x";</script></head>
    <body><header><p>Site</header><nav><ul><li>A<li>B</ul></nav><div class="left-sidebar"><div>S</div>s</div><p>open <!-- hm --> line
    <main><h2>M</h2><article class="post"><header><h1>Head &amp; tail&eacute;</h1></header><p>one<br>two <b>th</b>ree<p>four &lt;b&gt;&nbsp;five
    <aside>no</aside><form><p>no</form><ul><li>i<li>j</ul><footer>no</footer><div hidden><p>never</div>
    <section id="userComments"><article>no</article></section>end</article></main><div>after</div><footer>&copy; F</footer>"""
    lines = read_lines(page)
    by = {level: [text for text, at in lines if at == level] for level in (ARTICLE, MAIN, OPEN, DROPPED)}
    assert by[ARTICLE] == ["Head & tailé", "one two three", "four <b> five", "i", "j", "end"]
    assert by[MAIN] == ["M"] and by[OPEN] == ["open line", "after"]
    assert by[DROPPED] == ["Site", "A", "B", "S", "s", "no", "no", "no", "no", "© F"]


def texts(spark, rows, parts=3):
    table = spark.createDataFrame([(*r, "old") for r in rows], "url string, html string, TEXT string").repartition(parts)
    return sorted(((r.url or "", r.text) for r in page_text.extract_text(table).collect()))


def test_marked_article_stays_whole(spark):
    page = "<nav>menu</nav><article><p>same</p><p>{}</p></article><footer>f</footer>"
    rows = [(f"http://h/{i}", page.format(i)) for i in range(4)] + [(None, None), ("x", ""), ("y", "<p>tail &am"), ("z", "plain  text")]
    assert texts(spark, rows) == [
        ("", ""), *[(f"http://h/{i}", f"same\n{i}") for i in range(4)], ("x", ""), ("y", "tail &am"), ("z", "plain text"),
    ]


def test_template_of_a_host_is_deleted(spark):
    """Twelve ranges for 60 pages: neighbours meet across ranges, and copies never meet each other."""
    page = "<div>Top {k}</div><p>text {i} a</p><div>Middle {k}</div><p>text {i} b</p><div>End {k}</div>"
    rows = [(f"https://big/{k}/{i:03d}", page.format(k=k, i=i)) for k in "ab" for i in range(30)]
    rows += [(f"https://BIG/a/005?copy={i}", rows[5][1]) for i in range(20)]
    rows += [("http://alone/", "<p>x</p><p>y</p>"), ("http://two/a", "<p>t</p>"), ("http://two/b", "<p>t</p><p>u</p>")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = dict(texts(spark, rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for url, _ in rows[:80]:
        i = int(url.split("/")[4][:3])
        assert got[url] == f"text {i} a\ntext {i} b"
    assert (got["http://alone/"], got["http://two/a"], got["http://two/b"]) == ("x\ny", "t", "u")


def test_article_on_every_page_is_template(spark):
    """A teaser in an article element of its own goes; an article that shares some lines stays whole."""
    page = "<article><p>Offer</p><p>of the week</p></article><article><p>By the editors</p><p>story {}</p></article>"
    rows = [(f"http://h/{i}", page.format(i)) for i in range(5)] + [("http://one/", page.format(9))]
    assert texts(spark, rows) == [
        *[(f"http://h/{i}", f"By the editors\nstory {i}") for i in range(5)],
        ("http://one/", "Offer\nof the week\nBy the editors\nstory 9"),
    ]


def test_empty_table(spark):
    assert texts(spark, []) == []
