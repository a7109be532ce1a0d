"""Web-page jobs: the parser and cleaners on small hand-made pages, and record counts
on the stored pages checked against plain pattern counts."""

import re

import pyarrow as pa
import pytest

from textweave.functions.clean import clean_amount, clean_long_date, clean_number, dms_pair
from textweave.plans import pages
from textweave.sources import web

# A made-up article with the awkward markup the parser must handle: an unclosed <p>,
# a nested table, a script holding '</p>', entities and footnote marks.
PAGE = """<html><head><title>Testland - Atlas</title>
<script>var conf={"wgTitle":"Testland"}; if (a < b) { x = "</p>"; }</script></head>
<body><h1>Testland</h1><p>Coordenadas: <span class="geo-dms">10°30′0″S 20°15′36″O</span>
<p>Second paragraph
<table class="infobox geography"><tr><th colspan="2">Testland</th></tr>
<tr><td colspan="2"><b>Superficie</b></td></tr>
<tr><th>&#160;• Total</th><td>1.234,5 km²<sup>[3]</sup></td></tr>
<tr><th>&#160;• Agua (%)</th><td>2,5</td></tr>
<tr><td colspan="2"><b>Población</b></td></tr>
<tr><th>• Censo</th><td>1.234.567 hab.</td></tr>
<tr><th>• Densidad</th><td>12 hab./km²</td></tr>
<tr><td colspan="2"><b>PIB (nominal)</b></td></tr>
<tr><th>• Total</th><td>1.5 billones US$</td></tr>
<tr><th>Fundación</th><td>3 de marzo de 1991<br>4 de brumario de 1800[n 1]</td></tr>
<tr><th>Otra</th><td><table><tr><td>a</td><td>b</td></tr></table></td></tr>
</table></body></html>"""


def test_parser_handles_broken_markup():
    rows = web.parse_html(PAGE)
    tags = [r[6] for r in rows]
    assert tags.count("p") == 2 and tags.count("table") == 2 and tags.count("tr") == 12
    p_rows = [r for r in rows if r[6] == "p"]
    # The first paragraph is closed by the second; the second by the table.
    assert "Second" not in p_rows[0][9] and "Testland" not in p_rows[1][9]
    script_text = [r for r in rows if r[6] == "script"][0][9]
    assert script_text == ""
    for r in rows:
        assert r[0] <= r[2]


@pytest.fixture(scope="module")
def one_page(spark):
    df = spark.createDataFrame([(7, "https://atlas.example/wiki/Testland", PAGE)], "page_id long, url string, html string")
    return df, web.html_nodes(df)


def test_infobox_rows_on_made_up_page(spark, one_page):
    _, nodes = one_page
    rows = [tuple(r) for r in pages.infobox_rows_from(nodes).orderBy("row_no").collect()]
    assert len(rows) == 12  # 11 rows of the box plus the nested one
    assert rows[2][3:] == ("• total", "1.234,5 km²[3]")
    assert rows[1][3] is None and rows[1][2] == "superficie"
    assert rows[10][3:] == ("otra", "ab")
    assert rows[11][3:] == ("a", "b")


def test_cleaners(spark):
    df = spark.createDataFrame([(v,) for v in [
        "1.234,5 km²", "1,234", "1.234", "1.234.567 hab.", "505 990 km²", "-3", "sin datos", "12", None]], "v string")
    got = [r[0] for r in df.select(clean_number("v")).collect()]
    assert got == [1234.5, 1.234, 1.234, None, 505990.0, None, None, 12.0, None]
    df = spark.createDataFrame([(v,) for v in [
        "61 593 millones us$", "1,5 billones", "2 trillones", "mil millones 3", "aprox. 5", "7"]], "v string")
    got = [r[0] for r in df.select(clean_amount("v")).collect()]
    assert got == [61593e6, 1.5e12, 2e18, None, 5.0, 7.0]
    df = spark.createDataFrame([(v,) for v in [
        "3 de marzo de 1991 y 4 de julio de 1776", "9 de brumario de 1800", "1 de enero de 2000[5 de mayo de 2001]",
        "nada"]], "v string")
    got = [r[0] for r in df.select(clean_long_date("v")).collect()]
    assert [str(x) if x else None for x in got] == ["1776-07-04", None, "2000-01-01", None]
    df = spark.createDataFrame([("10°30′0″S 20°15′36″O",), ("41°28′26″N",)], "v string")
    got = [tuple(r[0]) for r in df.select(dms_pair("v")).collect()]
    assert got == [(-10.5, -20.26), (None, None)]


def test_country_facts_on_made_up_page(spark, one_page, monkeypatch):
    df, nodes = one_page
    facts = pages.infobox_facts(pages.infobox_rows_from(nodes)).collect()[0]
    assert facts["area_km2"] == 1234.5 and facts["water_pct"] == 2.5
    assert facts["population"] == 1234567.0
    assert facts["density"] == 12.0 and facts["gdp_usd"] == 15e12
    # The only dated row ends with an unknown month, so no event date is taken.
    assert facts["last_event_date"] is None
    coords = pages.country_coordinates_from(nodes).collect()[0]
    assert (coords["latitude"], coords["longitude"]) == (-10.5, -20.26)


def _raw_pages(spark, root):
    return [r for r in spark.read.parquet(f"{root}/web_pages.parquet").collect()
            if r["status"] == 200 and r["html"] is not None]


def test_record_counts_match_markup(spark, root):
    raw = _raw_pages(spark, root)
    cards = sum(len(re.findall(r'<article class="product_pod"', r["html"])) for r in raw)
    quotes = sum(len(re.findall(r"<blockquote", r["html"])) for r in raw)
    assert pages.product_cards(spark, root).count() == cards > 0
    assert pages.quote_records(spark, root).count() == quotes > 0
    details = pages.product_details(spark, root).collect()
    assert len(details) == sum(1 for r in raw if 'class="product"' in r["html"])
    for d in details:
        if d["error"] is None:
            assert None not in (d["name"], d["image_url"], d["description"], d["price"], d["stock"])


def test_latest_page_per_url(spark, root):
    raw = _raw_pages(spark, root)
    best = {}
    for r in raw:
        k = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or k > best[r["url"]]:
            best[r["url"]] = k
    got = {r["url"]: r["page_id"] for r in pages.latest_page_per_url(spark, root).collect()}
    assert got == {u: k[1] for u, k in best.items()}


def test_pagination_chains_are_consistent(spark, root):
    rows = pages.pagination_chain(spark, root).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r["seed_url"], []).append(r)
    assert by_seed
    for seed, chain in by_seed.items():
        nos = sorted(r["page_no"] for r in chain)
        assert nos == list(range(1, len(nos) + 1))
        assert len({r["url"] for r in chain}) == len(chain)
        assert [r for r in chain if r["page_no"] == 1][0]["url"] == seed


def test_facts_follow_section_headings(spark):
    """Made-up infobox rows: totals count only in their own section, and the first one wins."""
    rows = [("Superficie", None, None), ("x", "total", "1.200,5 km²"), ("x", "agua (%)", "3,5"), ("Población", None, None),
            ("x", "total", "9 km"), ("x", "censo", "40"), ("x", "estimación", "50"), ("x", "densidad", "7"),
            ("PIB (nominal)", None, None), ("x", "total", "10"), ("x", "total", "20")]
    table = spark.createDataFrame([(1, i, t.lower(), a, v) for i, (t, a, v) in enumerate(rows)],
                                  "page_id long, row_no int, row_text string, label string, value string")
    got = pages.infobox_facts(table).first()
    assert (got["area_km2"], got["water_pct"], got["population"], got["density"]) == (1200.5, 3.5, 50.0, 7.0)
    assert got["gdp_usd"] == 10.0 and got["last_event_date"] is None


def test_unclosed_cells_and_nested_tables(spark):
    """Invented table: a new row ends the open cell and its row; the cells of a nested table count for the row around it."""
    html = ('<table class="infobox"><tr><th>Area<tr><td>total<td>5 km<tr><td><table><tr><td>in<td>ner</table><td>out</table>')
    nodes = web.html_nodes(spark.createDataFrame([(1, html)], "page_id long, html string"))
    got = [(r.row_text, r.label, r.value) for r in pages.infobox_rows_from(nodes).orderBy("row_no").collect()]
    assert got == [("area", None, None), ("total5 km", "total", "5 km"), ("innerout", "inner", "in"), ("inner", "in", "ner")]


def test_population_is_a_whole_number(spark):
    """Made-up infobox rows with grouped digits."""
    for text, want in (("2.472.531 hab.", 2472531.0), ("12.345", 12345.0), ("9 876 543", 9876543.0), ("1,5", 1.5)):
        rows = [(1, 0, "población", None, None), (1, 1, "censo", "censo", text)]
        table = spark.createDataFrame(rows, "page_id long, row_no int, row_text string, label string, value string")
        assert pages.infobox_facts(table).first()["population"] == want


def test_nodes_leave_in_small_batches():
    """Many pages that arrive at once are not held as nodes at once."""
    pages = pa.record_batch({"page_id": list(range(300)), "html": ["<ul>" + "<li>x</li>" * 10 + "</ul>"] * 299 + [None]})
    sizes = [b.num_rows for b in web.node_batches(iter([pages]), max_rows=500)]
    assert sum(sizes) == 299 * 21 and max(sizes) <= 500
    assert max(b.num_rows for b in web.node_batches(iter([pages]), max_chars=100)) < 100
