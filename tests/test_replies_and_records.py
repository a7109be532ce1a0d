"""Answered mail, earlier values, similar texts, suggested links and list records on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from textweave.operators.graph import suggest_links
from textweave.operators.messages import answered_messages, load_messages
from textweave.operators.table import best_earlier
from textweave.operators.text import contact_records
from textweave.plans.replies import refinement_prompts, resolve_preferences


def test_best_earlier_carries_values_over_days(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1)
    # One key holds most rows; times repeat, and some values are null.
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", None]), start + timedelta(hours=rng.randrange(200)), i,
             rng.choice([None, *range(40)])) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, id int, value int")
    for smallest, pick in ((False, max), (True, min)):
        got = {r.id: r.best for r in best_earlier(df, ["key"], F.to_date("at"), ["at", "id"], "value", "best", smallest).collect()}
        want = {i: pick((v for k, t, j, v in rows if k == key and (t, j) < (at, i) and v is not None), default=None)
                for key, at, i, _ in rows if key is not None}
        assert got == want


def test_answered_messages(spark):
    # Made-up mail: (id, date, sender, to, cc, subject).
    rows = [
        (1, "2024-01-01 10:00:00", "A@x.example", "b@x.example", None, "Plan"),
        (2, "2024-01-01 10:00:00", "c@x.example", " B@x.example ;d@x.example", None, "FW: plan "),
        (3, "2024-01-03 09:00:00", "b@x.example", "a@x.example", None, " Re: fwd: PLAN"),  # answers 2: the larger id
        (4, "2024-01-03 09:00:00", "b@x.example", "b@x.example", None, "re: plan"),  # own mail isn't answered
        (5, "2024-01-04 09:00:00", "a@x.example", "z@x.example", "b@x.example", "re:plan"),  # answers 3
        (6, "2024-01-04 09:00:00", "b@x.example", "a@x.example", None, "re: plan"),  # not 5, which has the same date
        (7, "2024-01-05 09:00:00", "d@x.example", "a@x.example", None, "re: other"),  # answers nothing
        (8, None, "d@x.example", "a@x.example", None, "re: plan"),
        (9, "2024-01-06 09:00:00", None, "a@x.example", None, "re: plan"),
        (10, "2024-01-07 09:00:00", "b@x.example", None, None, "re: re: plan"),  # answers 5, sent in Cc
        (11, "2024-01-07 09:00:00", "b@x.example", None, None, "plan"),  # no reply
    ]
    raw = spark.createDataFrame([(*r, "") for r in rows],
                                "email_id long, date string, sender string, recipients string, cc string, subject string, body string")
    got = {r.email_id: r.answered_id for r in answered_messages(load_messages(raw)).collect()}
    assert got == {3: 2, 4: 2, 5: 3, 6: 2, 10: 5}


def test_suggest_links(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "c"), ("c", "a"), ("c", "e"), ("b", "B")], "src string, dst string")
    got = sorted(tuple(r) for r in suggest_links(edges, 2).collect() if r.node == "a")
    assert got == [("a", 1, "d", 2), ("a", 2, "B", 1)]


def test_suggestions_do_not_depend_on_blocks(spark):
    """A hub that many follow and that follows many; with one node in each block or all in one."""
    pairs = [(f"n{i}", "hub") for i in range(30)] + [("hub", f"m{i}") for i in range(30)] + [(f"m{i}", f"n{i % 7}") for i in range(30)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    small, large = (sorted(tuple(r) for r in suggest_links(edges, 3, block_nodes=n).collect()) for n in (1, 1000))
    assert small == large and ("n0", 1, "m0", 1) in small



def test_contact_records(spark):
    text = "Contacts:\n- Ann: Lee, 3: ann@mail.example, 12\n\n- : x@mail.example, 0\nnote: a, 5\n- broken"
    got = contact_records(spark.createDataFrame([(1, text), (2, None)], "id int, text string"), "id", "text").collect()
    assert [tuple(r) for r in got] == [(1, "Ann: Lee, 3", "ann@mail.example", 12), (1, "", "x@mail.example", 0), (1, None, None, None)]


def test_refinement_prompts_take_the_preferences_of_a_namespace(spark, small_root):
    chosen = resolve_preferences(spark, small_root).where("pref_key = 'tone' and value <> 'neutral'").first()
    conv = spark.read.parquet(f"{small_root}/conversations.parquet").where("role = 'user'").first()["conv_id"]
    named = spark.createDataFrame([(conv, chosen["namespace"])], "conv_id long, namespace string")
    got = {r.conv_id: r.refine_prompt for r in refinement_prompts(spark, small_root, named).collect()}
    default = "audience=general, preferred_format=paragraph, tone=neutral"
    assert all(default in p for c, p in got.items() if c != conv)
    assert f"tone={chosen['value']}" in got[conv]
