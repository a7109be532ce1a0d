"""Raw-file readers and saved-response flattening, checked against Python's own
csv and json modules on the same bytes."""

import csv
import io
import json

import pytest

from tests.conftest import assert_same
from textweave.plans import files, responses
from textweave.sources.files import mail_csv


@pytest.fixture(scope="module")
def raw(spark, root):
    return {r["path"]: bytes(r["content"]) for r in files.raw_files(spark, root).collect()}


def _label(b: bytes) -> str:
    if b.startswith(b"\xef\xbb\xbf"):
        return "utf-8-bom"
    if all(x < 0x80 for x in b):
        return "ascii"
    try:
        b.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "latin-1"


def test_encoding_audit(spark, root, raw):
    got = {r["path"]: r for r in files.encoding_audit(spark, root).collect()}
    labels = {p: _label(b) for p, b in raw.items()}
    assert set(got) == set(raw)
    for p, b in raw.items():
        lab = labels[p]
        text = {"utf-8-bom": lambda: b[3:].decode("utf-8"), "latin-1": lambda: b.decode("latin-1")}.get(
            lab, lambda: b.decode("utf-8"))()
        assert got[p]["encoding"] == lab and got[p]["text"] == text
        assert got[p]["n_with_label"] == sum(1 for v in labels.values() if v == lab)


def test_transcode(spark, root, raw, tmp_path):
    out = str(tmp_path / "utf8")
    got = {r["path"]: r for r in files.transcode_latin1(spark, root, out_root=out).collect()}
    want = {p for p, b in raw.items() if _label(b) == "latin-1"}
    assert set(got) == want and want
    for p in want:
        text = raw[p].decode("latin-1")
        assert got[p]["text"] == text and got[p]["n_bytes"] == len(text.encode("utf-8"))
        with open(out + p, "rb") as fh:
            assert fh.read().decode("utf-8") == text


def test_mail_csv(spark, root, raw):
    want = []
    for p, b in raw.items():
        if not p.endswith(".csv"):
            continue
        reader = csv.reader(io.StringIO(b.decode("utf-8")))
        header = next(reader)
        for i, rec in enumerate(reader, start=1):
            d = dict(zip(header, rec))
            vals = [None if d.get(c, "") == "" else d.get(c) for c in header]
            row = dict(zip(header, vals))
            eid = row["email_id"]
            want.append((p, i, int(eid) if eid and eid.lstrip("-").isdigit() else None,
                         row["date"], row["sender"], row["recipients"], row["cc"], row["subject"], row["body"]))
    got = [tuple(r) for r in files.mail_csv_scan(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_json_columns(spark, root, raw):
    want = []
    for p, b in raw.items():
        if not p.endswith(".json"):
            continue
        obj = json.loads(b.decode("utf-8"))
        labels = sorted({lab for col in obj.values() for lab in col})
        for lab in labels:
            want.append((p, lab, obj.get("a", {}).get(lab), obj.get("b", {}).get(lab),
                         obj.get("c", {}).get(lab), obj.get("d", {}).get(lab)))
    got = [tuple(r) for r in files.json_columns_scan(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_text_lines_match_sql(spark, root):
    assert_same(files.text_lines_scan(spark, root), files.TEXT_LINES_SCAN_SQL, root, ["raw_files"])


def test_stop_list_matches_sql(spark, root):
    assert_same(files.stop_list_union(spark, root), files.STOP_LIST_UNION_SQL, root, ["raw_files"])


def test_trend_volumes_match_sql(spark, root):
    assert_same(responses.trend_volumes(spark, root), responses.TREND_VOLUMES_SQL, root, ["api_responses"])


def test_forum_listing_matches_sql(spark, root):
    assert_same(responses.flatten_forum_listing(spark, root), responses.FLATTEN_FORUM_LISTING_SQL, root,
                ["api_responses"])


def test_flatten_posts_matches_json(spark, root):
    rows = spark.read.parquet(f"{root}/api_responses.parquet").collect()
    want = []
    for r in rows:
        if r["endpoint"] != "timeline_search":
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("timeline"), list):
            continue
        for i, item in enumerate(body["timeline"]):
            user = (item.get("user_info") or {}).get("screen_name") or "Unknown User"
            text = item.get("text")
            want.append((r["response_id"], i, user, "No Text" if text is None else text,
                         (item.get("metrics") or {}).get("likes")))
    got = [(r["response_id"], r["pos"], r["user"], r["text"], r["likes"])
           for r in responses.flatten_posts(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_mail_csv_finds_columns_of_wide_files(spark):
    # A made-up export whose mail columns stand behind 40 others.
    names = [f"extra{i}" for i in range(40)] + ["email_id", "subject"]
    content = ",".join(names) + "\n" + "," * 40 + '7,"Hello, all"\n'
    files = spark.createDataFrame([("wide.csv", bytearray(content.encode()))], "path string, content binary")
    row = mail_csv(files).first()
    assert (row["email_id"], row["subject"]) == (7, "Hello, all")


def test_message_outputs_are_written(spark, root, tmp_path):
    from textweave.plans import mail
    loaded = mail.mail_load(spark, root, str(tmp_path / "messages"))
    assert spark.read.parquet(str(tmp_path / "messages")).count() == loaded.count() > 0
    rows = mail.messages_json_columns_export(spark, root, str(tmp_path / "summary")).collect()
    written = {}
    for part in (tmp_path / "summary" / "json").rglob("part-*.txt"):
        written |= json.loads(part.read_text())["subject"]
    assert written == {r["row_label"]: r["subject"] for r in rows}
    assert spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "summary" / "csv")).count() == len(rows)
