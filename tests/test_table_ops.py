"""Table operators on small built rows, including nulls and ties."""

from pyspark.sql import functions as F

from textweave.operators import table as TB

ROWS = [("a", 3.0, 2), ("b", 5.0, 9), ("c", 5.0, 1), ("d", None, 0), ("e", 1.0, 7), ("f", 1.0, 3)]


def test_arg_extreme_ties_and_nulls(spark):
    df = spark.createDataFrame(ROWS, "name string, `value (x)` double, tb int")
    assert TB.arg_extreme(df, "name", "value (x)", True, "tb").first()[0] == "c"
    assert TB.arg_extreme(df, "name", "value (x)", False, "tb").first()[0] == "f"
    assert TB.arg_extreme(df.filter("name = 'd'"), "name", "value (x)").first()[0] is None


def test_row_index_is_a_dense_position(spark):
    vals = [(i, (i * 7919) % 101, None if i % 13 == 0 else f"k{i % 5}") for i in range(500)]
    df = spark.createDataFrame(vals, "id long, score long, key string").repartition(7)
    out = TB.row_index(df, [F.col("score").desc(), F.col("id")], "pos").collect()
    want = [r[0] for r in sorted(vals, key=lambda r: (-r[1], r[0]))]
    got = [r["id"] for r in sorted(out, key=lambda r: r["pos"])]
    assert got == want
    assert sorted(r["pos"] for r in out) == list(range(500))
