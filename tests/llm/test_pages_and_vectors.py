"""Main text of made-up pages, and nearest vectors against an exact search."""

from __future__ import annotations

import math
import random

import numpy as np

from orderlens.llm.html_text import extract_main_text, main_text
from orderlens.llm.nearest_vectors import nearest_vectors, usable_vectors

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy this now.</div>
<aside class="sidebar"><p>Most read today in our town.</p></aside>
<article><h1>Fish &amp; chips</h1><p><b>First&nbsp;words
 of it.<br>Second line.<p>Tom &lt;3 <a href="/c">Ann</a> and they lived by the sea for many years.</p><form><p>Your name</p></form></article>
<section class="comments"><p>I liked this article very much and so did all my friends at home.</p></section>
<footer>&copy; nobody</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Fish & chips\n\nFirst words of it. Second line.\n\nTom <3 Ann and they lived by the sea for many years."


def test_unclosed_and_self_closed_icons_keep_the_article():
    article = "<article><p>They lived by the sea for many years.</p></article>"
    for before in ('<svg class="i"/>', "<svg>", "<button>", "<select>", "<template>", "<svg><path/></svg>", "<button>Menu</button>"):
        for after in ("", "<svg><text>x</text></svg><button>y</button><select></select><template></template>"):
            assert "They lived by the sea for many years." in main_text(before + article + after), (before, after)
    assert main_text("<title>" + article) == main_text("<script>" + article) == ""


def test_names_of_wrappers_do_not_hide_the_article():
    text = "They lived by the sea for many years and were happy there."
    article = f"<article><p>{text}</p><div class='share'><p>Tell all your friends about it today.</p></div></article>"
    comments = "<section class='comments'><article><p>I liked this very much and so did all my friends.</p></article></section>"
    for before, after in (
        ('<body class="single-post has-sidebar">', comments),
        ('<html class="widget"><body>', comments),
        ('<div id="share-page"><div class="has-sidebar">', "</div></div>"),
        ('<main><div class="has-sidebar">', "</div></main>"),
        ('<div class="no-comments"><main>', "</main></div>"),
    ):
        assert main_text(before + article + after) == text, before
    assert main_text(f'<article class="post tag-social"><p>{text}</p></article>') == text


def test_link_bars_and_short_paragraphs_in_plain_containers():
    """Link density tells a menu without a name from the article, whose shortest paragraphs stay."""
    links = " ".join(f'<a href="/{i}">Some other page</a>' for i in range(8))
    paragraphs = ["They lived by the sea for many years " * 5, "He said yes.", "The boats came back to the old harbour at night " * 5]
    article = "".join(f"<p>{p}</p>" for p in paragraphs)
    expected = "\n\n".join(p.strip() for p in ["How it all began by the sea", *paragraphs])
    assert main_text(f"<div>{links}</div><h1>How it all began by the sea</h1>{article}<div>{links}</div>") == expected


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<script>never closed", "<article>" + "<div>" * 3000 + "words here", "<article><p a=\"x>y</p>" * 200, "<article><p>a</p></article>" * 2]
    rows = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert len(found) == len(pages)
    assert found[0] == found[1] == found[4] == ("", 0)
    assert found[5] == ("words here", 10)
    assert found[7] == ("a\n\na", 4)


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((1500, 32)) * draw.uniform(0.5, 1.5, (1500, 1))
    table = usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 20):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        scores = vectors @ vectors[q]
        scores[q] = -math.inf
        hits += len({r.vec_id for r in rows} & set(np.argsort(-scores)[:20].tolist()))
        assert [r.rank for r in rows] == list(range(1, 21))
        assert all(math.isclose(r.score, scores[r.vec_id], rel_tol=1e-9) for r in rows)
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
    assert hits >= 0.9 * 75 * 20


def test_unusable_vectors_and_ties(spark):
    rng = random.Random(1)
    good = [(i, [1.0, 2.0]) for i in range(40)] + [(100 + i, [rng.random(), -1.0]) for i in range(5)]
    bad = [(200, None), (201, [0.0, 0.0]), (202, [1.0, None]), (203, [float("nan"), 1.0]), (204, [float("inf"), 1.0]), (None, [1.0, 2.0])]
    table = usable_vectors(spark.createDataFrame(good + bad, "vec_id long, embedding array<double>"))
    assert table.count() == len(good)
    found = sorted(nearest_vectors(table, table.where("vec_id = 0")).collect(), key=lambda r: r.rank)
    assert [r.vec_id for r in found] == list(range(1, 21))
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_one_very_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 16))
    vectors[1] *= 1e6
    table = usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -math.inf
        rows = {r.vec_id for r in found if r.query_id == q}
        assert len(rows) == 20
        hits += len(rows & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 30 * 20


def test_query_far_from_all_others_still_finds_the_nearest(spark):
    rows = [(0, [1.0] + [0.0] * 7)] + [(i, [-1.0, i / 1000] + [0.0] * 6) for i in range(1, 60)] + [(60, [-0.9] + [0.0] * 7)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(nearest_vectors(table, table.where("vec_id = 0"), probes=1).collect(), key=lambda r: r.rank)
    assert [r.vec_id for r in found] == [60, *range(1, 20)]


def test_repeated_rows_take_no_places(spark):
    vectors = np.random.default_rng(3).standard_normal((200, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    schema = "vec_id long, embedding array<double>"
    once, twice = (usable_vectors(spark.createDataFrame(r, schema)) for r in (rows, rows + rows[::-1]))
    expected, found = (sorted(nearest_vectors(t, t.where("vec_id % 20 = 0")).collect()) for t in (once, twice))
    key = lambda rows: [(r.query_id, r.rank, r.vec_id) for r in rows]
    assert len(found) == 10 * 20 and key(found) == key(expected)
