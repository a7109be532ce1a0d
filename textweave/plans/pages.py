"""Web-page jobs over the crawl store ``web_pages``: node tables, infobox rows and
the country facts read from them, product and quote records, links, outlines,
tables and pagination chains.

Pages are parsed once per job into the node table; every later step is a join or
aggregate keyed by ``page_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.functions.clean import clean_amount, clean_long_date, clean_number, dms_pair, has_long_date
from textweave.operators import html as H
from textweave.operators.chains import follow_chains
from textweave.session import cut_lineage
from textweave.sources import web
from textweave.sources.tables import read_table


def ok_pages(spark: SparkSession, root: str) -> DataFrame:
    return web.ok_pages(read_table(spark, root, "web_pages"))


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The latest successful fetch of each URL."""
    return web.latest_per_url(read_table(spark, root, "web_pages"))


def html_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node table of every successfully fetched page."""
    return web.html_nodes(ok_pages(spark, root))


def _nodes(spark, root) -> DataFrame:
    return cut_lineage(html_nodes(spark, root))


# ---------------------------------------------------------------- infobox and country facts

def infobox_rows_from(nodes: DataFrame) -> DataFrame:
    """Rows of each page's first infobox table, nested rows included, with the row
    text and the first two cells, nested cells included, as lower-case label and value."""
    box = H.first_per(H.elements(nodes, "table", "infobox").select("page_id", "node_id"), ["page_id"])
    rows = H.within(box.select("page_id", F.col("node_id").alias("anc_id")),
                    H.elements(nodes, "tr").select("page_id", "node_id", "path", "text"))
    rows = H.numbered(rows, ["page_id"], "row_no")
    cells = H.elements(nodes).filter(F.col("tag").isin("th", "td")).select("page_id", "node_id", "path", "text")
    owners = rows.select("page_id", F.col("node_id").alias("anc_id"), F.col("node_id").alias("tr_id"))
    cells = H.numbered(H.within(owners, cells, ["tr_id"]), ["page_id", "tr_id"], "cell_no")
    first_two = (cells.filter(F.col("cell_no") < 2).groupBy("page_id", "tr_id")
                 .agg(F.count("*").alias("n"),
                      F.max(F.when(F.col("cell_no") == 0, F.col("text"))).alias("c0"),
                      F.max(F.when(F.col("cell_no") == 1, F.col("text"))).alias("c1")))
    out = rows.join(first_two, (rows["page_id"] == first_two["page_id"]) & (rows["node_id"] == first_two["tr_id"]),
                    "left").drop(first_two["page_id"])
    two = F.coalesce(F.col("n"), F.lit(0)) >= 2
    return out.select(
        "page_id", "row_no", F.lower(H.clean_text("text")).alias("row_text"),
        F.when(two, F.lower(H.clean_text("c0"))).alias("label"),
        F.when(two, F.lower(H.clean_text("c1"))).alias("value"))


def infobox_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first infobox table of each page."""
    return infobox_rows_from(_nodes(spark, root))


def infobox_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers read from infobox values with Spanish separators."""
    rows = infobox_rows(spark, root).filter(F.col("value").isNotNull())
    return rows.select("page_id", "row_no", clean_number("value").alias("number"))


def infobox_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money amounts from infobox values with Spanish long-scale words."""
    rows = infobox_rows(spark, root).filter(F.col("value").isNotNull())
    return rows.select("page_id", "row_no", clean_amount("value").alias("amount"))


def infobox_last_date(spark: SparkSession, root: str) -> DataFrame:
    """The date of the last infobox row (page order) holding a long-form date; NULL
    when that row's last date names an unknown month."""
    rows = infobox_rows(spark, root).filter(F.col("value").isNotNull() & has_long_date("value"))
    last = rows.groupBy("page_id").agg(F.max_by("value", "row_no").alias("v"))
    return last.select("page_id", clean_long_date("v").alias("last_event_date"))


def country_coordinates_from(nodes: DataFrame) -> DataFrame:
    geo = H.first_per(H.elements(nodes, cls="geo-dms").select("page_id", "node_id", "text"), ["page_id"])
    ll = geo.select("page_id", dms_pair(H.clean_text("text")).alias("ll"))
    return ll.filter(F.col("ll.latitude").isNotNull()).select("page_id", "ll.latitude", "ll.longitude")


def country_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Decimal latitude and longitude from each page's first degree-minute-second
    coordinate element."""
    return country_coordinates_from(_nodes(spark, root))


#: People are counted in whole numbers, so a dot or comma before three digits only groups them.
GROUP_MARK = r"[.,](?=[0-9]{3}(?![0-9]))"
#: Words that all stand in the heading row of an infobox section.
SECTIONS = {"area": ("superficie",), "population": ("población",), "gdp": ("pib", "nominal")}


def infobox_facts(rows: DataFrame) -> DataFrame:
    """Typed facts of each page's infobox rows.

    A row belongs to the section whose heading came last.  Total area and GDP are the first
    totals of their sections, population is the last census or estimate of its section; the
    water share and the density have labels of their own in any section.  The last event is
    the last row with a valid long-form date."""
    heading = F.coalesce(*[F.when(reduce(Column.__and__, [F.col("row_text").contains(w) for w in words]), F.lit(name))
                           for name, words in SECTIONS.items()])
    so_far = Window.partitionBy("page_id").orderBy("row_no")
    placed = rows.withColumn("section", F.last(heading, ignorenulls=True).over(so_far))
    section, label, value = F.col("section"), F.col("label"), F.col("value")

    def row_where(rule: Column) -> Column:
        return F.when(rule, F.col("row_no"))

    total = label.contains("total")
    found = placed.groupBy("page_id").agg(
        F.min_by(value, row_where((section == "area") & total & value.contains("km"))).alias("area"),
        F.max_by(value, row_where(label.contains("agua"))).alias("water"),
        F.max_by(value, row_where((section == "population") & label.rlike("censo|estimación"))).alias("population"),
        F.max_by(value, row_where(label.contains("densidad"))).alias("density"),
        F.min_by(value, row_where((section == "gdp") & total)).alias("gdp"),
        F.max_by(value, row_where(has_long_date(value) & clean_long_date(value).isNotNull())).alias("dated"))
    return found.select(
        "page_id", clean_number("area").alias("area_km2"), clean_number("water").alias("water_pct"),
        clean_number(F.regexp_replace("population", GROUP_MARK, "")).alias("population"), clean_number("density").alias("density"),
        clean_amount("gdp").alias("gdp_usd"), clean_long_date("dated").alias("last_event_date"))


def country_facts(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of country facts per article with an infobox: name (from the
    page's wgTitle), area, water share, population, density, GDP, last event date
    and coordinates."""
    pages = ok_pages(spark, root)
    nodes = _nodes(spark, root)
    names = pages.select("page_id", "url", F.regexp_extract("html", r'"wgTitle":"([^"]+)"', 1).alias("country_name"))
    facts = infobox_facts(infobox_rows_from(nodes))
    coords = country_coordinates_from(nodes)
    return (facts.join(names, "page_id").join(coords, "page_id", "left")
            .select("page_id", "url", F.when(F.col("country_name") != "", F.col("country_name")).alias("country_name"),
                    "area_km2", "water_pct", "population", "density", "gdp_usd", "last_event_date",
                    "latitude", "longitude"))


# ---------------------------------------------------------------- records

def product_cards_from(nodes: DataFrame) -> DataFrame:
    cards = H.numbered(H.elements(nodes, "article", "product_pod").select("page_id", "node_id"), ["page_id"], "card_no")
    anc = cards.select("page_id", F.col("node_id").alias("anc_id"), "card_no")
    h3 = H.within(anc, H.elements(nodes, "h3").select("page_id", "node_id", "path"), ["card_no"])
    links = H.within(h3.select("page_id", F.col("node_id").alias("anc_id"), "card_no"),
                     H.elements(nodes, "a").select("page_id", "node_id", "path", "attrs"), ["card_no"])
    title = H.first_per(links.select("page_id", "card_no", "node_id", F.col("attrs")["title"].alias("title")),
                        ["page_id", "card_no"]).drop("node_id")
    price = H.first_per(H.within(anc, H.elements(nodes, cls="price_color").select("page_id", "node_id", "path", "text"),
                                 ["card_no"]).select("page_id", "card_no", "node_id", H.clean_text("text").alias("price_text")),
                        ["page_id", "card_no"]).drop("node_id")
    stars = H.first_per(H.within(anc, H.elements(nodes, cls="star-rating").select("page_id", "node_id", "path", "classes"),
                                 ["card_no"]).select("page_id", "card_no", "node_id",
                                                     F.try_element_at("classes", F.lit(2)).alias("rating")),
                        ["page_id", "card_no"]).drop("node_id")
    keys = ["page_id", "card_no"]
    return (cards.select(*keys).join(title, keys, "left").join(price, keys, "left").join(stars, keys, "left")
            .select("page_id", "card_no", "title", "price_text", "rating"))


def product_cards(spark: SparkSession, root: str) -> DataFrame:
    """One record per product card on listing pages: title, price text, rating."""
    return product_cards_from(_nodes(spark, root))


def _first_text(nodes: DataFrame, tag: str | None, cls: str | None, name: str) -> DataFrame:
    el = H.elements(nodes, tag, cls).select("page_id", "node_id", H.clean_text("text").alias(name))
    return H.first_per(el, ["page_id"]).drop("node_id")


def product_details(spark: SparkSession, root: str) -> DataFrame:
    """Typed product record per detail page, with the missing fields named in
    ``error``."""
    nodes = _nodes(spark, root)
    pages = H.elements(nodes, "div", "product").select("page_id").distinct()
    name = _first_text(nodes, "h1", "product_title", "name")
    img = H.first_per(H.elements(nodes, "img", "wp-post-image").select(
        "page_id", "node_id", F.col("attrs")["src"].alias("image_url")), ["page_id"]).drop("node_id")
    desc = _first_text(nodes, "div", "description", "description")
    price_box = H.elements(nodes, cls="price").select("page_id", F.col("node_id").alias("anc_id"))
    amount = H.first_per(H.within(price_box, H.elements(nodes, cls="amount").select("page_id", "node_id", "path", "text"))
                         .select("page_id", "node_id", H.clean_text("text").alias("amount")), ["page_id"]).drop("node_id")
    stock = _first_text(nodes, None, "stock", "stock_text")
    t = (pages.join(name, "page_id", "left").join(img, "page_id", "left").join(desc, "page_id", "left")
         .join(amount, "page_id", "left").join(stock, "page_id", "left"))
    price = F.trim(F.substring("amount", 2, 1 << 20)).try_cast("double")
    stock_n = F.regexp_extract("stock_text", r"^\s*(\d+)", 1)
    t = t.select("page_id", "name", "image_url", "description", price.alias("price"),
                 F.when(F.length("amount") > 0, F.substring("amount", 1, 1)).alias("currency"),
                 F.when(stock_n != "", stock_n.try_cast("int")).alias("stock"))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                        for c in ("name", "image_url", "description", "price", "stock")]))
    return t.withColumn("error", F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ","))))


def quote_records_from(nodes: DataFrame) -> DataFrame:
    quotes = H.numbered(H.elements(nodes, "blockquote").select("page_id", "node_id", "attrs"), ["page_id"], "quote_no")
    anc = quotes.select("page_id", F.col("node_id").alias("anc_id"), "quote_no")
    text = H.first_per(H.within(anc, H.elements(nodes, "p", "text").select("page_id", "node_id", "path", "text"), ["quote_no"])
                       .select("page_id", "quote_no", "node_id",
                               F.regexp_replace(H.clean_text("text"), r"^[“”]+|[“”]+$", "").alias("quote")),
                       ["page_id", "quote_no"]).drop("node_id")
    author = H.first_per(H.within(anc, H.elements(nodes, "cite", "author").select("page_id", "node_id", "path", "text"),
                                  ["quote_no"]).select("page_id", "quote_no", "node_id", H.clean_text("text").alias("author")),
                         ["page_id", "quote_no"]).drop("node_id")
    keys = ["page_id", "quote_no"]
    return (quotes.select(*keys, F.col("attrs")["data-category"].alias("category"))
            .join(text, keys, "left").join(author, keys, "left")
            .select("page_id", "quote_no", "quote", "category", "author"))


def quote_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per quotation block: quote, category and author."""
    return quote_records_from(_nodes(spark, root))


# ---------------------------------------------------------------- links

def listing_links_from(nodes: DataFrame, pages: DataFrame) -> DataFrame:
    listing = (H.elements(nodes, "article", "product_pod").select("page_id")
               .union(H.elements(nodes, "blockquote").select("page_id")).distinct())
    cards = H.elements(nodes, "article", "product_pod").select("page_id", F.col("node_id").alias("anc_id"))
    h3 = H.within(cards, H.elements(nodes, "h3").select("page_id", "node_id", "path"))
    items = H.within(h3.select("page_id", F.col("node_id").alias("anc_id")),
                     H.elements(nodes, "a", attr="href").select("page_id", "node_id", "path",
                                                                F.col("attrs")["href"].alias("href")))
    items = H.numbered(items.select("page_id", "node_id", "href").distinct(), ["page_id"], "link_no") \
        .select("page_id", F.lit("item").alias("kind"), "link_no", "href")
    nxt_li = H.elements(nodes, "li", "next").select("page_id", F.col("node_id").alias("anc_id"))
    nxt = H.first_per(H.within(nxt_li, H.elements(nodes, "a", attr="href").select("page_id", "node_id", "path", "attrs"))
                      .select("page_id", "node_id", F.col("attrs")["href"].alias("href")), ["page_id"]) \
        .select("page_id", F.lit("next").alias("kind"), F.lit(0).alias("link_no"), "href")
    links = items.unionByName(nxt).join(listing, "page_id", "left_semi")
    return (links.join(pages.select("page_id", "url"), "page_id")
            .select("page_id", "kind", "link_no", H.resolve_url(F.col("url"), F.col("href")).alias("url")))


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Item links and the next-page link of each listing page, resolved."""
    return listing_links_from(_nodes(spark, root), ok_pages(spark, root))


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every a[href] and img[src] of each page in document order, resolved, with
    whether the target host differs from the page host."""
    nodes = _nodes(spark, root)
    refs = (H.elements(nodes, "a", attr="href").select("page_id", "node_id", F.lit("link").alias("kind"),
                                                       F.col("attrs")["href"].alias("ref"))
            .union(H.elements(nodes, "img", attr="src").select("page_id", "node_id", F.lit("image").alias("kind"),
                                                               F.col("attrs")["src"].alias("ref"))))
    refs = H.numbered(refs, ["page_id"], "link_no")
    pages = ok_pages(spark, root).select("page_id", "url")
    j = refs.join(pages, "page_id").withColumn("resolved", H.resolve_url(F.col("url"), F.col("ref")))
    host = H.url_host(F.col("resolved"))
    ok = F.col("resolved").isNotNull() & host.isNotNull()
    return j.select("page_id", "link_no", "kind", F.when(ok, F.col("resolved")).alias("url"),
                    F.when(ok, host != H.url_host(F.col("url"))).alias("external"))


def page_outline(spark: SparkSession, root: str) -> DataFrame:
    """Headings h1 to h6 in document order with level and text, plus each page's
    title and first paragraph."""
    nodes = _nodes(spark, root)
    heads = H.elements(nodes).filter(F.col("tag").rlike("^h[1-6]$")).select(
        "page_id", "node_id", F.substring("tag", 2, 1).cast("int").alias("level"), H.clean_text("text").alias("heading"))
    heads = H.numbered(heads, ["page_id"], "heading_no")
    title = _first_text(nodes, "title", None, "title")
    para = _first_text(nodes, "p", None, "first_paragraph")
    return (heads.join(title, "page_id", "left").join(para, "page_id", "left")
            .select("page_id", "heading_no", "level", "heading", "title", "first_paragraph"))


def page_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table cell as (page, table, row, column, header flag, text); rows belong
    to their nearest enclosing table."""
    nodes = _nodes(spark, root)
    tables = H.numbered(H.elements(nodes, "table").select("page_id", "node_id"), ["page_id"], "table_no")
    trs = H.elements(nodes, "tr").select("page_id", "node_id", "path")
    owner = (H.within(tables.select("page_id", F.col("node_id").alias("anc_id"), F.col("node_id").alias("table_id")),
                      trs, ["table_id"])
             .groupBy("page_id", "node_id").agg(F.max("table_id").alias("table_id")))
    rows = H.numbered(owner, ["page_id", "table_id"], "row_no")
    cells = H.elements(nodes).filter(F.col("tag").isin("th", "td")).select(
        "page_id", F.col("parent_id").alias("tr_id"), "node_id", (F.col("tag") == "th").alias("is_header"),
        H.clean_text("text").alias("text"))
    cells = H.numbered(cells, ["page_id", "tr_id"], "col_no")
    out = (cells.join(rows.select("page_id", F.col("node_id").alias("tr_id"), "table_id", "row_no"), ["page_id", "tr_id"])
           .join(tables.select("page_id", F.col("node_id").alias("table_id"), "table_no"), ["page_id", "table_id"]))
    return out.select("page_id", "table_no", "row_no", "col_no", "is_header", "text")


def pagination_chain(spark: SparkSession, root: str, max_pages: int = 1000) -> DataFrame:
    """Follow next-page links from every first listing page through the stored pages.

    Listing pages are those with book cards or quotes.  A chain stops at a url with no stored page,
    without a next link, at a page it has visited, or after ``max_pages``."""
    latest = cut_lineage(latest_page_per_url(spark, root))
    nodes = cut_lineage(web.html_nodes(latest.select("page_id", "html")))
    nexts = (listing_links_from(nodes, latest.select("page_id", "url")).filter(F.col("kind") == "next")
             .groupBy("page_id").agg(F.min("url").alias("next")))
    counts = (product_cards_from(nodes).select("page_id").union(quote_records_from(nodes).select("page_id"))
              .groupBy("page_id").agg(F.count("*").alias("n_records")))
    pages = cut_lineage(latest.select("page_id", F.col("url").alias("node")).join(nexts, "page_id", "left").join(counts, "page_id", "left"))
    seeds = pages.where(F.col("n_records").isNotNull() & (F.col("node").endswith("page-1.html") | F.col("node").endswith("/page/1/")))
    way = follow_chains(seeds.select(F.col("node").alias("start")), pages.select("node", "next"), max_pages)
    return way.join(pages, "node").select(F.col("start").alias("seed_url"), F.col("step").cast("int").alias("page_no"), F.col("node").alias("url"),
                                          F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"))


LATEST_PAGE_PER_URL_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, page_id)) AS html
FROM web_pages WHERE status = 200 AND html IS NOT NULL GROUP BY url
"""
