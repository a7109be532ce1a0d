from tests.conftest import assert_same
from textweave.plans import fares


def test_clean_matches_sql(spark, root):
    assert_same(fares.flight_offers_clean(spark, root), fares.FLIGHT_OFFERS_CLEAN_SQL, root, ["flight_offers"])


def test_cheapest_matches_sql(spark, root):
    assert_same(fares.cheapest_offer_per_destination(spark, root), fares.CHEAPEST_OFFER_SQL, root, ["flight_offers"])


def test_price_trend_matches_sql(spark, root):
    assert_same(fares.price_trend(spark, root), fares.PRICE_TREND_SQL, root, ["flight_offers"])


def test_scorecard_matches_sql(spark, root):
    assert_same(fares.offer_scorecard(spark, root), fares.OFFER_SCORECARD_SQL, root, ["flight_offers"])


def test_coverage_matches_sql(spark, root):
    assert_same(fares.coverage_audit(spark, root), fares.COVERAGE_AUDIT_SQL, root, ["flight_offers"])


def test_describe_matches_sql(spark, root):
    assert_same(fares.fare_describe(spark, root), fares.FARE_DESCRIBE_SQL, root, ["flight_offers"])


def test_null_report_counts_every_row(spark, root):
    rows = {r["column"]: r for r in fares.null_report(spark, root).collect()}
    raw = spark.read.parquet(f"{root}/flight_offers.parquet")
    assert rows["price_text"]["n_rows"] == raw.count()
    assert rows["price_text"]["n_null"] == raw.filter("price_text is null").count()
    assert rows["offer_id"]["type"] == "bigint" and rows["flight_date"]["type"] == "date"


def test_quartiles_close_to_exact(spark, root):
    approx = {r["destination"]: r for r in fares.fare_quartiles_approx(spark, root).collect()}
    exact = {r["column"]: r for r in fares.fare_describe(spark, root).collect()}
    assert approx and all(r["q25"] <= r["q50"] <= r["q75"] for r in approx.values())
    assert exact["price"]["count"] == sum(r["n_offers"] for r in approx.values())


def test_constraints_have_every_rule(spark, root):
    rules = {r["rule"]: r["n_violations"] for r in fares.fare_constraints(spark, root).collect()}
    assert set(rules) == {"price_positive", "duration_positive", "stops_range", "date_in_window", "no_invisible"}
    assert rules["price_positive"] > 0
