"""Fare jobs over scraped flight offers: typed fares, per-destination scorecard,
price trend, coverage audit, table profile and rule checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.functions.clean import clean_price, duration_minutes
from textweave.operators import table as TB
from textweave.sources.tables import read_table

WINDOW_START = dt.date(2024, 3, 23)
WINDOW_END = dt.date(2024, 3, 30)


def clean_offers(raw: DataFrame, *more: str) -> DataFrame:
    """One typed row per offer_id: price (EUR) from the price text, duration in
    minutes from the duration text, stops as given, and any ``more`` columns unchanged."""
    one = raw.dropDuplicates(["offer_id"])
    price = clean_price("price_text")
    return one.select(
        "offer_id", "flight_date", "destination", "airline", price.alias("price"),
        F.when(price.isNotNull(), F.lit("EUR")).alias("currency"),
        duration_minutes("duration_text").alias("duration_minutes"),
        F.col("stops").cast("int").alias("stops"), *more)


def flight_offers_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed fares, one row per offer."""
    return clean_offers(read_table(spark, root, "flight_offers"))


def offer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per destination over complete offers: mean, sample deviation and minimum price,
    mean duration, share of direct flights, and final_score = 0.5 avg_price +
    0.3 avg_duration + 0.2 std_price; rank 1 is the lowest score (dense, nulls last)."""
    f = flight_offers_clean(spark, root).na.drop(subset=["price", "duration_minutes", "stops"])
    s = f.groupBy("destination").agg(
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("std_price"),
        F.min("price").alias("min_price"), F.avg("duration_minutes").alias("avg_duration"),
        F.avg(F.when(F.col("stops") == 0, 1.0).otherwise(0.0)).alias("direct_ratio"))
    s = s.withColumn("final_score", 0.5 * F.col("avg_price") + 0.3 * F.col("avg_duration")
                     + 0.2 * F.col("std_price"))
    # One row per destination: the ranking window sees a small summary table.
    w = Window.orderBy(F.col("final_score").asc_nulls_last())
    return s.withColumn("rank", F.dense_rank().over(w).cast("int"))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Offer count, mean and minimum price per destination and flight day."""
    f = flight_offers_clean(spark, root).filter(F.col("price").isNotNull())
    return f.groupBy("destination", "flight_date").agg(
        F.count("*").cast("bigint").alias("n_offers"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"))


def coverage_audit(spark: SparkSession, root: str, start: dt.date = WINDOW_START,
                   end: dt.date = WINDOW_END, min_complete: int = 5) -> DataFrame:
    """Cells of the day-by-destination grid with fewer than ``min_complete`` complete
    offers or with any incomplete one; empty cells count with zeros.  The grid is
    the day range times the distinct destinations (both small); counts come from one
    aggregation over the offers."""
    f = flight_offers_clean(spark, root)
    counts = f.groupBy("flight_date", "destination").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_if(F.col("price").isNotNull() & F.col("duration_minutes").isNotNull()
                   & F.col("stops").isNotNull()).cast("bigint").alias("n_complete"))
    days = f.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("flight_date"))
    dests = f.select("destination").distinct()
    grid = dests.join(F.broadcast(days), how="cross")
    cells = grid.join(counts, ["flight_date", "destination"], "left").na.fill({"n_rows": 0, "n_complete": 0})
    return cells.filter((F.col("n_complete") < min_complete) | (F.col("n_rows") > F.col("n_complete"))) \
        .select("flight_date", "destination", "n_rows", "n_complete")


def null_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count and type of every column of the raw fare table, with its row count."""
    return TB.null_report(read_table(spark, root, "flight_offers"))


def fare_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of price,
    duration_minutes and stops."""
    return TB.describe_numeric(flight_offers_clean(spark, root), ["price", "duration_minutes", "stops"])


def fare_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per destination (one streaming sketch per group,
    merged map-side) with the exact offer count."""
    f = flight_offers_clean(spark, root).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return f.groupBy("destination").agg(F.count("*").cast("bigint").alias("n_offers"), q.alias("q")) \
        .select("destination", "n_offers", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"))


def fare_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each table rule; a null value violates its rule."""
    f = flight_offers_clean(spark, root)
    rules = {
        "price_positive": F.col("price") > 0,
        "duration_positive": F.col("duration_minutes") > 0,
        "stops_range": F.col("stops").between(0, 3),
        "date_in_window": F.col("flight_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END)),
        "no_invisible": ~F.col("destination").rlike(r"[\p{Cc}\p{Cf}\x{00A0}\x{2007}\x{202F}\x{200B}-\x{200D}\x{2060}\x{FEFF}]"),
    }
    return TB.check_constraints(f, rules)


def cheapest_offer_per_destination(spark: SparkSession, root: str) -> DataFrame:
    """The offer with the lowest price per destination; smaller offer_id on a tie."""
    f = flight_offers_clean(spark, root).filter(F.col("price").isNotNull())
    best = f.groupBy("destination").agg(F.min_by(F.struct("offer_id", "flight_date", "price"),
                                                  F.struct("price", "offer_id")).alias("b"))
    return best.select("destination", "b.offer_id", "b.flight_date", "b.price")


def fare_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Price alerts: each offer that is cheaper than all offers scraped before it for the same
    destination and flight day, with the lowest price until then and the difference."""
    f = clean_offers(read_table(spark, root, "flight_offers"), "scraped_at").filter(F.col("price").isNotNull())
    seen = TB.best_earlier(f, ["destination", "flight_date"], F.to_date("scraped_at"), ["scraped_at", "offer_id"],
                           "price", "previous_low", smallest=True)
    return seen.filter(F.col("price") < F.col("previous_low")).select(
        "offer_id", "destination", "flight_date", "scraped_at", "price", "previous_low",
        (F.col("previous_low") - F.col("price")).alias("drop"))


FLIGHT_OFFERS_CLEAN_SQL = r"""
WITH one AS (SELECT DISTINCT ON (offer_id) * FROM flight_offers ORDER BY offer_id),
t AS (SELECT *, regexp_replace(regexp_replace(price_text, '€|EUR', '', 'g'), '\s|\x{00A0}', '', 'g') AS pt,
             lower(duration_text) AS d FROM one),
p AS (SELECT *, CASE WHEN contains(pt, '.') AND contains(pt, ',') THEN replace(replace(pt, '.', ''), ',', '.')
                     ELSE replace(pt, ',', '.') END AS num FROM t)
SELECT offer_id, flight_date, destination, airline,
       CASE WHEN regexp_full_match(num, '[0-9]+(\.[0-9]+)?') THEN num::DOUBLE END AS price,
       CASE WHEN regexp_full_match(num, '[0-9]+(\.[0-9]+)?') THEN 'EUR' END AS currency,
       CASE WHEN d IS NULL THEN NULL WHEN regexp_extract(d, '(\d+)\s*h', 1) = '' AND regexp_extract(d, '(\d+)\s*m(?:in)?\b', 1) = '' THEN NULL
            ELSE (coalesce(nullif(regexp_extract(d, '(\d+)\s*h', 1), '')::INT, 0) * 60
                  + coalesce(nullif(regexp_extract(d, '(\d+)\s*m(?:in)?\b', 1), '')::INT, 0))::INT END
         AS duration_minutes,
       stops::INT AS stops
FROM p
"""

CHEAPEST_OFFER_SQL = """
WITH f AS ({clean})
SELECT destination, arg_min(offer_id, (price, offer_id)) AS offer_id,
       arg_min(flight_date, (price, offer_id)) AS flight_date, min(price) AS price
FROM f WHERE price IS NOT NULL GROUP BY destination
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

FARE_PRICE_DROPS_SQL = """
WITH f AS ({clean}),
s AS (SELECT offer_id, any_value(scraped_at) AS scraped_at FROM flight_offers GROUP BY offer_id),
w AS (SELECT offer_id, destination, flight_date, scraped_at, price,
             min(price) OVER (PARTITION BY destination, flight_date ORDER BY scraped_at, offer_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
      FROM f JOIN s USING (offer_id) WHERE price IS NOT NULL)
SELECT *, previous_low - price AS "drop" FROM w WHERE price < previous_low
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

PRICE_TREND_SQL = """
WITH f AS ({clean})
SELECT destination, flight_date, count(*)::BIGINT AS n_offers, avg(price) AS avg_price, min(price) AS min_price
FROM f WHERE price IS NOT NULL GROUP BY 1, 2
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

OFFER_SCORECARD_SQL = """
WITH f AS (SELECT * FROM ({clean}) WHERE price IS NOT NULL AND duration_minutes IS NOT NULL AND stops IS NOT NULL),
s AS (SELECT destination, avg(price) AS avg_price, stddev_samp(price) AS std_price, min(price) AS min_price,
             avg(duration_minutes) AS avg_duration, avg(CASE WHEN stops = 0 THEN 1.0 ELSE 0.0 END) AS direct_ratio
      FROM f GROUP BY destination)
SELECT *, 0.5 * avg_price + 0.3 * avg_duration + 0.2 * std_price AS final_score,
       dense_rank() OVER (ORDER BY 0.5 * avg_price + 0.3 * avg_duration + 0.2 * std_price ASC NULLS LAST)::INT AS rank
FROM s
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

COVERAGE_AUDIT_SQL = """
WITH f AS ({clean}),
days AS (SELECT unnest(generate_series(DATE '2024-03-23', DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS flight_date),
dests AS (SELECT DISTINCT destination FROM f),
c AS (SELECT flight_date, destination, count(*) AS n_rows,
             count(*) FILTER (WHERE price IS NOT NULL AND duration_minutes IS NOT NULL AND stops IS NOT NULL) AS n_complete
      FROM f GROUP BY 1, 2)
SELECT d.flight_date, x.destination, coalesce(c.n_rows, 0)::BIGINT AS n_rows, coalesce(c.n_complete, 0)::BIGINT AS n_complete
FROM days d CROSS JOIN dests x LEFT JOIN c ON c.flight_date = d.flight_date AND c.destination = x.destination
WHERE coalesce(c.n_complete, 0) < 5 OR coalesce(c.n_rows, 0) > coalesce(c.n_complete, 0)
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

FARE_DESCRIBE_SQL = """
WITH f AS ({clean}),
l AS (SELECT 'price' AS "column", price::DOUBLE AS v FROM f UNION ALL
      SELECT 'duration_minutes', duration_minutes::DOUBLE FROM f UNION ALL SELECT 'stops', stops::DOUBLE FROM f)
SELECT "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

FARE_CONSTRAINTS_SQL = r"""
WITH f AS ({clean})
SELECT 'price_positive' AS rule, count(*) FILTER (WHERE NOT coalesce(price > 0, false))::BIGINT AS n_violations FROM f
UNION ALL
SELECT 'duration_positive', count(*) FILTER (WHERE NOT coalesce(duration_minutes > 0, false)) FROM f
UNION ALL
SELECT 'stops_range', count(*) FILTER (WHERE NOT coalesce(stops BETWEEN 0 AND 3, false)) FROM f
UNION ALL
SELECT 'date_in_window',
       count(*) FILTER (WHERE NOT coalesce(flight_date BETWEEN DATE '2024-03-23' AND DATE '2024-03-30', false)) FROM f
UNION ALL
SELECT 'no_invisible', count(*) FILTER (WHERE NOT coalesce(NOT regexp_matches(destination,
         '[\p{Cc}\p{Cf}\x{00A0}\x{2007}\x{202F}\x{200B}-\x{200D}\x{2060}\x{FEFF}]'), false)) FROM f
""".replace("{clean}", FLIGHT_OFFERS_CLEAN_SQL)

NULL_REPORT_SQL = """
WITH c AS (
  SELECT column_name AS "column", ordinal_position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        ELSE lower(data_type) END AS type
  FROM information_schema.columns WHERE table_name = 'flight_offers'),
n AS (
  UNPIVOT (SELECT count(*) - count(offer_id) AS offer_id, count(*) - count(scraped_at) AS scraped_at,
                  count(*) - count(flight_date) AS flight_date, count(*) - count(origin) AS origin,
                  count(*) - count(destination) AS destination, count(*) - count(airline) AS airline,
                  count(*) - count(price_text) AS price_text, count(*) - count(duration_text) AS duration_text,
                  count(*) - count(stops) AS stops
           FROM flight_offers)
  ON COLUMNS(*) INTO NAME "column" VALUE n_null),
r AS (SELECT count(*) AS n_rows FROM flight_offers)
SELECT c."column", c.type, n.n_null::BIGINT AS n_null, r.n_rows::BIGINT AS n_rows
FROM c JOIN n USING ("column") CROSS JOIN r
"""
