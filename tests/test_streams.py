"""The streaming jobs, stopped part-way and restarted, end with the batch result."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root, normalized_rows
from textweave.operators.messages import load_messages
from textweave.plans import posts
from textweave.streaming import ingest

ROOTS = ["odd", "sf0.001"]


def _split_by_ingest(table_file: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in ingest order, with increasing times."""
    t = pq.read_table(table_file)
    t = t.take(pc.sort_indices(t, sort_keys=[("ingested_at", "ascending")]))
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        names.append(name)
    return names


def _staged(table: str, root: str, parts: int = 4):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_by_ingest(os.path.join(root, f"{table}.parquet"), staging, parts)
    return work, source, files


def _arrive(files, source):
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))
    time.sleep(0.05)


@pytest.mark.parametrize("sf", ROOTS)
def test_mail_ingest_restart_equals_batch(spark, sf):
    root = data_root(sf)
    work, source, files = _staged("mail_messages", root)
    target, ckpt = os.path.join(work, "messages"), os.path.join(work, "ckpt")
    _arrive(files[:2], source)
    first = ingest.ingest_messages(spark, source, target, ckpt, max_files_per_trigger=1).count()
    _arrive(files[2:], source)
    ingest.ingest_messages(spark, source, target, ckpt, max_files_per_trigger=1)
    got = ingest.ingest_messages(spark, source, target, ckpt)
    want = load_messages(spark.read.parquet(os.path.join(root, "mail_messages.parquet")))
    assert 0 < first <= want.count()
    assert got.columns == want.columns
    assert got.count() == got.select("email_id").distinct().count()
    assert normalized_rows([tuple(r) for r in got.collect()]) == normalized_rows([tuple(r) for r in want.collect()])


@pytest.mark.parametrize("sf", ROOTS)
def test_hashtag_stream_restart_equals_batch(spark, sf):
    root = data_root(sf)
    work, source, files = _staged("social_posts", root)
    log, ckpt = os.path.join(work, "changelog"), os.path.join(work, "ckpt")
    _arrive(files[:1], source)
    ingest.stream_hourly_hashtags(spark, source, log, ckpt, max_files_per_trigger=1)
    _arrive(files[1:], source)
    ingest.stream_hourly_hashtags(spark, source, log, ckpt, max_files_per_trigger=1)
    got = ingest.stream_hourly_hashtags(spark, source, log, ckpt)
    want = posts.hashtags_by_hour(spark, root)
    assert got.columns == want.columns
    assert normalized_rows([tuple(r) for r in got.collect()]) == normalized_rows([tuple(r) for r in want.collect()])
