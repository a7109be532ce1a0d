"""Suffix-rule stemming and tagging against plain-Python versions on small rows."""

from textweave.operators import text as TX

RULES = [("ations", "ate", 2), ("ation", "ate", 2), ("ings", "", 3), ("ing", "", 3), ("s", "", 3), ("ies", "y", 2)]
TERMS = ["relations", "relation", "sing", "singing", "stories", "s", "ies", "cats", "", "gas", "rings"]


def _stem(term):
    best = None
    for suffix, repl, min_stem in RULES:
        if term.endswith(suffix) and len(term) - len(suffix) >= min_stem:
            if best is None or len(suffix) > len(best[0]):
                best = (suffix, repl)
    return term if best is None else term[:len(term) - len(best[0])] + best[1]


def test_conflate_stems_matches_longest_rule(spark):
    tokens = spark.createDataFrame([(t,) for t in TERMS] + [(None,), ("cats",)], "token string")
    rules = spark.createDataFrame(RULES, "suffix string, replacement string, min_stem int")
    got = {r["term"]: (r["stem"], r["n_forms"]) for r in TX.conflate_stems(tokens, rules).collect()}
    stems = {t: _stem(t) for t in TERMS}
    want = {t: (s, sum(1 for x in stems.values() if x == s)) for t, s in stems.items()}
    assert got == want


def test_tag_tokens_prefers_known_then_suffix_then_default(spark):
    tokens = spark.createDataFrame([(1, 0, "running"), (1, 1, "ing"), (1, 2, "quickly"), (1, 3, "table"),
                                    (2, 0, "read"), (2, 1, "read")], "doc long, pos int, token string")
    # Two taggings of "read": the more frequent one wins.
    tagged = spark.createDataFrame([("read", "VB", 3), ("read", "VBD", 2), ("read", "VBD", 2), ("Table", "NN", 1)],
                                   "word string, tag string, n_seen long")
    suffixes = spark.createDataFrame([("ing", "VBG"), ("ly", "RB"), ("g", "XX")], "suffix string, tag string")
    got = {(r["doc"], r["pos"]): r["tag"] for r in TX.tag_tokens(tokens, tagged, suffixes, default_tag="NN").collect()}
    assert got == {(1, 0): "VBG", (1, 1): "XX", (1, 2): "RB", (1, 3): "NN", (2, 0): "VBD", (2, 1): "VBD"}
