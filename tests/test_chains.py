"""Chains against plain-Python walks: long ones, circles, ends outside the table."""

from __future__ import annotations

import random
from collections import defaultdict

from textweave.operators import chains
from textweave.operators.chains import chain_roots, follow_chains
from textweave.plans import pages, posts


def walk(start, after):
    """Nodes from start on, and whether the last one leads back into them."""
    way = [start]
    while after.get(way[-1]) in after:
        if after[way[-1]] in way:
            return way, True
        way.append(after[way[-1]])
    return way, False


def made_up_pointers():
    rng = random.Random(7)
    after = {i: i + 1 for i in range(300)} | {300: None, 400: 401, 401: 402, 402: 401, 403: 403, 404: 999}
    return after | {i: rng.choice([None, 7, 401, *range(500, i)]) for i in range(501, 600)}


def test_chains(spark, monkeypatch):
    after, cuts = made_up_pointers(), []
    monkeypatch.setattr(chains, "cut_lineage", lambda df, cut=chains.cut_lineage: cuts.append(1) or cut(df))
    table = spark.createDataFrame(list(after.items()), "node long, next long").repartition(3)
    walks = {i: walk(i, after) for i in after}
    got = {tuple(r) for r in chain_roots(table).collect()}
    assert got == {(i, way[-1], len(way) - 1) for i, (way, circle) in walks.items() if not circle}
    # 300 steps take 9 rounds; one more sees that the rest are circles.
    assert len(cuts) <= 11
    starts = [0, 250, 400, 402, 403, 404, 599, 12345]
    found = follow_chains(spark.createDataFrame([(i,) for i in starts], "start long"), table, 290)
    assert {tuple(r) for r in found.collect()} == {(i, k, node) for i in starts if i in after for k, node in enumerate(walks[i][0][:290], 1)}
    assert chain_roots(table.limit(0)).count() == follow_chains(table.limit(0).selectExpr("node as start"), table, 5).count() == 0


def test_repost_cascades(spark, root):
    rows = {r.post_id: r for r in spark.read.parquet(f"{root}/social_posts.parquet").collect()}
    after, spread = {i: r.repost_of for i, r in rows.items()}, defaultdict(list)
    for i in rows:
        way, circle = walk(i, after)
        if len(way) > 1 and not circle:
            spread[way[-1]].append((rows[i].user_name, len(way) - 1))
    want = {(i, rows[i].user_name, len(own), len({u for u, _ in own}), max(d for _, d in own)) for i, own in spread.items()}
    assert {tuple(r) for r in posts.repost_cascades(spark, root).collect()} == want and want


def test_pagination_chain(spark, tmp_path):
    """Invented pages: a circle, a quote page without a next link, a seed without records and a missing page."""
    card, quote = '<article class="product_pod"><h3><a href="b">b</a></h3></article>', "<blockquote><p>q</p></blockquote>"
    link = lambda to: f'<ul><li class="next"><a href="{to}">next</a></li></ul>'
    html = {"http://a/page-1.html": card * 2 + link("page-2.html"), "http://a/page-2.html": card + link("page-3.html"),
            "http://a/page-3.html": link("page-4.html"), "http://b/page/1/": quote, "http://c/page-1.html": link("page-2.html"),
            "http://d/page-1.html": card + link("page-2.html"), "http://d/page-2.html": card + link("page-1.html")}
    rows = [(i, url, 200, text) for i, (url, text) in enumerate(html.items())]
    (spark.createDataFrame(rows, "page_id long, url string, status int, html string")
     .selectExpr("*", "timestamp_ntz'2024-01-01' as fetched_at").write.parquet(str(tmp_path / "web_pages.parquet")))
    got = sorted((r.seed_url, r.page_no, r.url, r.n_records) for r in pages.pagination_chain(spark, str(tmp_path)).collect())
    assert got == [("http://a/page-1.html", 1, "http://a/page-1.html", 2), ("http://a/page-1.html", 2, "http://a/page-2.html", 1),
                   ("http://a/page-1.html", 3, "http://a/page-3.html", 0), ("http://b/page/1/", 1, "http://b/page/1/", 1),
                   ("http://d/page-1.html", 1, "http://d/page-1.html", 1), ("http://d/page-1.html", 2, "http://d/page-2.html", 1)]
