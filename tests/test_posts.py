import regex

from tests.conftest import assert_same
from textweave.plans import posts


def test_hashtags_match_sql(spark, root):
    assert_same(posts.post_hashtags(spark, root), posts.POST_HASHTAGS_SQL, root, ["social_posts"])


def test_hashtags_by_hour_match_sql(spark, root):
    assert_same(posts.hashtags_by_hour(spark, root), posts.HASHTAGS_BY_HOUR_SQL, root, ["social_posts"])


def test_serials_match_sql(spark, root):
    assert_same(posts.extract_serials(spark, root), posts.EXTRACT_SERIALS_SQL, root, ["social_posts"])


def test_posts_per_user_match_sql(spark, root):
    assert_same(posts.posts_per_user_collect(spark, root), posts.POSTS_PER_USER_SQL, root, ["social_posts"])


def test_top_posts_match_sql(spark, root):
    assert_same(posts.top_posts_per_trend(spark, root), posts.TOP_POSTS_PER_TREND_SQL, root, ["social_posts"])


def test_code_fraud_matches_sql(spark, root):
    assert_same(posts.code_fraud_association(spark, root), posts.CODE_FRAUD_ASSOCIATION_SQL, root,
                ["social_posts", "account_profiles"])


def _texts(spark, root):
    return {r["post_id"]: r["text"] for r in posts.posts(spark, root).select("post_id", "text").collect()}


def test_emoji_runs_match_unicode_property(spark, root):
    texts = _texts(spark, root)
    want = sorted((pid, i, m) for pid, t in texts.items()
                  for i, m in enumerate(regex.findall(r"\p{Extended_Pictographic}[\p{Extended_Pictographic}️‍]*", t or "")))
    got = sorted(tuple(r) for r in posts.post_emoji(spark, root).collect())
    assert want and got == want


def test_cyrillic_runs_match_unicode_script(spark, root):
    texts = _texts(spark, root)
    want = sorted((pid, i, m) for pid, t in texts.items()
                  for i, m in enumerate(regex.findall(r"\p{Script=Cyrillic}+", t or "")))
    got = sorted(tuple(r) for r in posts.post_script_runs(spark, root).collect())
    assert want and got == want


def test_contacts_match_python_patterns(spark, root):
    texts = _texts(spark, root)
    pats = {"email": r"\w+@\w+\.\w+", "url": r"https?://\S+", "date": r"\d{2}/\d{2}/\d{4}",
            "ipv4": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", "phone": r"\+\d{2} \d{3} \d{3} \d{3}"}
    want = sorted((pid, k, i, m) for pid, t in texts.items() for k, p in pats.items()
                  for i, m in enumerate(regex.findall(p, t or "")))
    got = sorted(tuple(r) for r in posts.extract_contacts(spark, root).collect())
    assert got == want


def test_link_domains(spark, root):
    rows = posts.link_domains(spark, root).collect()
    assert rows
    for r in rows:
        if r["tld"] is not None:
            assert r["host"] == r["domain"] + "." + r["tld"]


def test_entity_summary_kinds(spark, root):
    rows = {r["kind"]: r for r in posts.entity_summary(spark, root).collect()}
    assert set(rows) == {"hashtag", "mention", "emoticon", "money", "date", "time"}
    for r in rows.values():
        assert r["examples"] == sorted(r["examples"]) and len(r["examples"]) <= 5
    assert rows["hashtag"]["n"] > 0 and rows["money"]["n"] > 0


def test_squeeze_text(spark, root):
    texts = _texts(spark, root)
    got = {r["post_id"]: r["text"] for r in posts.squeeze_text(spark, root).collect()}
    for pid, t in texts.items():
        want = regex.sub(r"\s{2,}", " ", regex.sub(r"\.{2,}", ".", t))
        assert got[pid] == want
