"""Pattern helpers against Python's re on made-up lines."""

import re

from textweave.functions import patterns as P

# Made-up texts for the test, with numbers, units, odd spacing and an empty line.
TEXTS = [
    "Pay 12,50 or 3.75 today; ref A12 and 7x. Total 100!",
    "5km then 10 km, 2kg and 3 kg; abc5km",
    "Ana ana Árbol 2024 x_y it's tab\there",
    "",
    None,
]


def _rows(spark, col):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    return {r["id"]: r["v"] for r in df.select("id", col.alias("v")).collect()}


def test_numbers_and_prefixed_terms(spark):
    got = _rows(spark, P.extract_numbers("text"))
    want = {i: re.findall(r"(?<!\w)\d+(?:[.,]\d+)?(?!\w)", t or "") for i, t in enumerate(TEXTS)}
    assert got == want
    got = _rows(spark, P.extract_after_prefix("text", "km"))
    assert got[1] == ["km", "km"] and got[0] == []


def test_word_shapes(spark):
    got = _rows(spark, P.word_shapes("text"))
    pieces = [p for p in re.split(r"\s+", TEXTS[2]) if p]
    assert got[2]["alphanumeric"] == [p for p in pieces if re.fullmatch(r"[^\W_]+", p)]
    assert got[2]["special"] == [p for p in pieces if re.search(r"[^\w]", p)]
    assert _rows(spark, P.words_starting_with("text", "a"))[2] == ["Ana", "ana"]
    assert _rows(spark, P.words_of_length("text", 4))[2] == ["2024", "here"]


def test_line_records(spark):
    # A made-up contact list for the test.
    text = "Ana Ruiz, ana@x.org, +34 600 111 222\n\nLuis, luis@y.com\nno fields here"
    df = spark.createDataFrame([(text,)], "text string")
    recs = df.select(P.line_records("text", {"name": r"^([^,]+),", "email": P.EMAIL, "phone": P.PHONE})
                     .alias("r")).first()["r"]
    assert [(r["line_no"], r["name"], r["email"], r["phone"]) for r in recs] == [
        (0, "Ana Ruiz", "ana@x.org", "+34 600 111 222"), (2, "Luis", "luis@y.com", None),
        (3, None, None, None)]
