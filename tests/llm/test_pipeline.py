"""Stages of the corpus pipeline on rows that share an id."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed, n=200):
    """A made-up text of n words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Id 1 has three equal rows, id 5 a copy of them, a text of its own and one that is too short."""
    texts = [(1, invented(1))] * 3 + [(5, invented(1)), (5, invented(2)), (5, "too short"), (7, invented(3))]
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], SCHEMA).repartition(3)


def rows(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_judges_each_row(spark, docs):
    assert rows(stages.drop_low_quality(spark, docs, "")) == rows(docs.where("text <> 'too short'"))


def test_one_row_of_near_copies_stays(spark, docs):
    assert rows(stages.drop_near_copies(spark, docs, "")) == Counter(
        [(1, invented(1)), (5, invented(2)), (5, "too short"), (7, invented(3))])


def test_decontamination_keeps_each_row_once(spark, docs, tmp_path):
    item = " ".join(invented(2).split()[:20])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = rows(stages.cut_benchmark_passages(spark, docs, str(tmp_path)))
    want = rows(docs.where("text <> 'too short'"))
    del want[5, invented(2)]
    assert {k: n for k, n in found.items() if k in want} == dict(want)
    assert sum(found.values()) == 7 and not any(item in t for _, t in found)


def test_mix_takes_each_row_by_itself(spark, docs):
    assert rows(stages.mix_to_weights(spark, docs, "")) == rows(docs)


def test_token_files_hold_each_row(spark, docs):
    assert Counter(r.doc_id for r in stages.write_tokens(spark, docs, "").collect()) == {1: 3, 5: 3, 7: 1}
