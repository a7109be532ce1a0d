"""Secret scans against plain patterns and plain entropies. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np

from textweave.llm.queries import secret_spans
from textweave.llm.secrets import find_secrets, window_entropies

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def made_up_texts():
    rng = random.Random(8)
    key = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choice(letters) for _ in range(n))
    parts = ["é", "語 ", "password", "PASSWD", "Secret", "token", "api_key", "apikey", "api__key", ":", "=", " = ", "\"", "'", " ", "\n", ": token=", "AKIA", "x", "ſecret="]
    texts = [None, "", "token: token: " + "a" * 12, "AKIAAKIA" + "B" * 13, "f" * 15, "0" * 16]
    for _ in range(300):
        texts.append("".join(rng.choice(parts + [key(11), key(12), key(14, string.ascii_uppercase), key(16, "0123456789abcdef")]) for _ in range(12)))
    return texts + [" ".join(texts[6:]) * 20]


def test_window_entropies():
    codes = np.array([random.Random(1).randrange(6) for _ in range(200)] + [7] * 40, dtype=np.uint8)
    for width in (1, 2, 20):
        want = [-sum(n / width * math.log2(n / width) for n in Counter(codes[i:i + width].tolist()).values()) for i in range(len(codes) - width + 1)]
        assert np.allclose(window_entropies(codes, width), want)
    assert len(window_entropies(codes[:5], 6)) == 0


def test_named_secrets(spark, tmp_path):
    """The registered job on texts that share ids two by two, with a column named as a result's."""
    rows = [(i // 2, t, "x") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r.doc_id, r.base_sha256, r.n_assign, r.n_access, r.n_hex) for r in secret_spans(spark, str(tmp_path)).collect())
    want = [(i, plain_spans(t)) for i, t, _ in rows]
    assert got == sorted((i, hashlib.sha256(s.encode()).hexdigest(), *(s.count(k) for k in ("assign", "access", "hex"))) for i, s in want)


def test_random_strings(spark):
    """Random strings are found, words and allowed strings are not."""
    texts = {
        "é zQ8vT2mK9xL4pR7wN3cY6bH1 .": [("entropy", 2, 26)],
        "k3j9x7q2m5w8r4t6y1p0 z": [("entropy", 0, 20)],
        "token=zQ8vT2mK9xL4pR7wN3cY6bH1": [("assign", 0, 30)],
        "550E8400-E29B-41D4-A716-446655440000": [],
        "EXAMPLEzQ8vT2mK9xL4pR7wN3cY6bH1": [],
        "internationalisation_of_long_function_names2": [],
        "abcdefghijklmnopqrstuvwxyz0123456789": [],
        "zQ8vT2mK9xL4pR7wN3c": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == dict(enumerate(texts.values()))
    assert find_secrets(docs, allowed=()).where("doc_id = 4").first().spans[0].kind == "entropy"
    assert find_secrets(docs.limit(0)).count() == 0
