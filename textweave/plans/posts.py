"""Social-post jobs: hashtags, contacts, codes, emoji and script runs, links,
entity summaries, per-user timelines, trend leaders and code-to-fraud association.

Posts are read once per job with exact repeats (same post_id) collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.functions import patterns as P
from textweave.functions.clean import age_years, clean_price
from textweave.functions.text import squeeze_text as squeeze
from textweave.operators.chains import chain_roots
from textweave.operators.sentiment import sentiment_label, sentiment_scores
from textweave.operators.table import top_k
from textweave.sources.tables import read_table


def posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post_id."""
    return read_table(spark, root, "social_posts").dropDuplicates(["post_id"])


def matches_table(df: DataFrame, id_col: str, text: Column, pattern: str, value_name: str) -> DataFrame:
    """One row per leftmost non-overlapping match: (id, pos 0-based, value)."""
    return (df.select(id_col, F.posexplode(P.find_all(text, pattern)).alias("pos", value_name))
            .withColumn("pos", F.col("pos").cast("int")))


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags as written, one row per occurrence."""
    return matches_table(posts(spark, root), "post_id", F.col("text"), P.HASHTAG, "hashtag")


def original_posts(df: DataFrame) -> DataFrame:
    """Posts that are not reposts (no repost_of and not starting 'RT @')."""
    return df.filter(F.col("repost_of").isNull() & ~F.coalesce(F.col("text"), F.lit("")).startswith("RT @"))


def hourly_hashtag_counts(df: DataFrame) -> DataFrame:
    """Per (hour of created_at, lower-cased hashtag): occurrences and distinct posts."""
    tags = df.select("post_id", F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
                     F.explode(P.find_all("text", P.HASHTAG)).alias("tag"))
    return tags.groupBy("hour", F.lower("tag").alias("hashtag")).agg(
        F.count("*").cast("bigint").alias("n"), F.countDistinct("post_id").cast("bigint").alias("n_posts"))


def hashtags_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hashtag counts over original posts."""
    return hourly_hashtag_counts(original_posts(posts(spark, root)))


def post_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money amounts in posts: the currency sign and the number, null if it can't be read."""
    found = matches_table(posts(spark, root), "post_id", F.col("text"), P.MONEY, "found")
    return found.select("post_id", "pos", F.regexp_extract("found", "[$€£]", 0).alias("currency"),
                        clean_price(F.regexp_extract("found", "[0-9.,]+", 0)).alias("amount"))


def signup_cohorts(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Accounts by the year they signed up: their number, mean age in whole years on a day, and how many
    of them post and how much."""
    written = posts(spark, root).groupBy("user_name").agg(F.count("*").alias("n"))
    accounts = read_table(spark, root, "account_profiles").join(written, "user_name", "left")
    return accounts.groupBy(F.year("signup_date").alias("signup_year")).agg(
        F.count("*").alias("n_accounts"), F.avg(age_years("signup_date", F.lit(as_of).cast("date"))).alias("mean_age"),
        F.count("n").alias("n_active"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_posts"))


def trend_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """What original posts on each trend express from day to day: their number, mean polarity and
    the shares of positive and negative ones."""
    p = original_posts(posts(spark, root)).where("trend is not null")
    scores = sentiment_scores(p, "post_id", "text", read_table(spark, root, "sentiment_lexicon"))
    share = lambda label: F.avg((sentiment_label("polarity") == label).cast("int"))
    return (p.select("post_id", "trend", F.to_date("created_at").alias("day")).join(scores, "post_id").groupBy("trend", "day")
            .agg(F.count("*").alias("n_posts"), F.avg("polarity").alias("mean_polarity"),
                 share("positive").alias("positive_share"), share("negative").alias("negative_share")))


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    """How far each reposted original spread: its direct and indirect reposts, their distinct
    authors and the longest chain of reposts.

    A repost of a post that is not stored counts as an original; reposts in a circle are left out."""
    p = posts(spark, root).select("post_id", "user_name", "repost_of")
    found = chain_roots(p.select(F.col("post_id").alias("node"), F.col("repost_of").alias("next"))).where("depth > 0")
    authors = p.select(F.col("post_id").alias("node"), F.col("user_name").alias("by"))
    spread = found.join(authors, "node").groupBy("root", "by").agg(F.count("*").alias("n"), F.max("depth").alias("depth"))
    spread = spread.groupBy("root").agg(F.sum("n").alias("n_reposts"), F.count("by").alias("n_users"), F.max("depth").cast("int").alias("depth"))
    return (spread.join(p.withColumnRenamed("post_id", "root"), "root")
            .select(F.col("root").alias("post_id"), "user_name", "n_reposts", "n_users", "depth"))


CONTACT_KINDS = [("email", P.EMAIL), ("url", P.URL), ("date", P.SLASH_DATE), ("ipv4", P.IPV4), ("phone", P.PHONE)]


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    """E-mails, URLs, slash dates, IPv4 addresses and phones, one row per match;
    every kind is found in the same scan of each post."""
    p = posts(spark, root)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), P.find_all("text", pat).alias("m"))
                      for k, pat in CONTACT_KINDS])
    per_kind = p.select("post_id", F.explode(kinds).alias("k"))
    return per_kind.select("post_id", F.col("k.kind").alias("kind"),
                           F.posexplode("k.m").alias("pos", "value")) \
        .withColumn("pos", F.col("pos").cast("int")).select("post_id", "kind", "pos", "value")


def extract_serials(spark: SparkSession, root: str) -> DataFrame:
    """Serial codes per post in text order, NULL (not empty) when there is none."""
    m = P.find_all("text", P.SERIAL)
    return posts(spark, root).select("post_id", F.when(F.size(m) > 0, m).alias("serials"))


def post_emoji(spark: SparkSession, root: str) -> DataFrame:
    """Runs of pictographic emoji (with variation selectors and joiners)."""
    return matches_table(posts(spark, root), "post_id", F.col("text"), P.EMOJI_RUN, "emoji")


def post_script_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of Cyrillic letters."""
    return matches_table(posts(spark, root), "post_id", F.col("text"), P.CYRILLIC_RUN, "run")


def link_hosts(links: Column) -> Column:
    return F.lower(F.regexp_extract(links, r"^https?://([^/?#]*)", 1))


def link_domains(spark: SparkSession, root: str) -> DataFrame:
    """Host, domain (subdomains included) and top-level domain of every link."""
    links = matches_table(posts(spark, root), "post_id", F.col("text"), P.URL, "url")
    host = link_hosts(F.col("url"))
    tld = F.regexp_extract(host, r"\.(\p{L}{2,})$", 1)
    return links.select(
        "post_id", "pos", host.alias("host"),
        F.when(tld != "", F.regexp_extract(host, r"^(.*)\.\p{L}{2,}$", 1)).alias("domain"),
        F.when(tld != "", tld).alias("tld"))


ENTITY_KINDS = [("hashtag", P.HASHTAG), ("mention", P.MENTION), ("emoticon", P.EMOTICON),
                ("money", P.MONEY), ("date", P.SLASH_DATE), ("time", P.CLOCK_TIME)]


def entity_summary(spark: SparkSession, root: str, n_examples: int = 5) -> DataFrame:
    """Per entity kind: occurrence count and the smallest distinct examples.

    Examples come from distinct (kind, value) pairs ranked within each kind, so no
    kind's full value list is ever collected."""
    p = posts(spark, root)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), P.find_all("text", pat).alias("m"))
                      for k, pat in ENTITY_KINDS])
    hits = p.select(F.explode(kinds).alias("k")).select(F.col("k.kind").alias("kind"),
                                                        F.explode("k.m").alias("value"))
    values = hits.groupBy("kind", "value").agg(F.count("*").alias("c"))
    counts = values.groupBy("kind").agg(F.sum("c").cast("bigint").alias("n"))
    w = Window.partitionBy("kind").orderBy(F.col("value").cast("binary"))
    examples = (values.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n_examples)
                .groupBy("kind").agg(F.sort_array(F.collect_list(F.struct(F.col("value").cast("binary").alias("b"),
                                                                           "value"))).alias("ex")))
    all_kinds = p.sparkSession.createDataFrame([(k,) for k, _ in ENTITY_KINDS], "kind string")
    return (all_kinds.join(counts, "kind", "left").join(examples, "kind", "left")
            .select("kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.transform("ex", lambda s: s["value"]),
                               F.array().cast("array<string>")).alias("examples")))


def squeeze_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text with dot runs and white-space runs collapsed, case kept."""
    return posts(spark, root).select("post_id", squeeze("text").alias("text"))


def posts_per_user_collect(spark: SparkSession, root: str) -> DataFrame:
    """Each account's post ids ordered by created_at, then post_id."""
    p = posts(spark, root)
    ordered = F.sort_array(F.collect_list(F.struct("created_at", "post_id")))
    return p.groupBy("user_name").agg(ordered.alias("__o")).select(
        "user_name", F.size("__o").cast("bigint").alias("n_posts"),
        F.transform("__o", lambda s: s["post_id"]).alias("post_ids"))


def top_posts_per_trend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most-liked posts (null likes last, smaller post_id on a tie) of the
    trend with the most posts (smaller value on a tie)."""
    p = posts(spark, root)
    top_trend = top_k(p.filter(F.col("trend").isNotNull()).groupBy("trend").agg(F.count("*").alias("c")),
                      1, [F.col("c").desc(), F.col("trend").asc()]).select("trend")
    chosen = p.join(F.broadcast(top_trend), "trend")
    ranked = top_k(chosen, k, [F.col("likes").desc_nulls_last(), F.col("post_id").asc()])
    return ranked.select("rank", "post_id", "user_name", "likes", "text", "trend")


def code_fraud_association(spark: SparkSession, root: str) -> DataFrame:
    """Per error code: posts, distinct authors, fraud rate over labelled (post, code)
    rows and its lift over the fraud rate of all labelled posts."""
    p = posts(spark, root)
    profiles = read_table(spark, root, "account_profiles").select("user_name", "is_fraud")
    labelled = p.select("post_id", "user_name").join(profiles, "user_name", "left")
    codes = (p.select("post_id", "user_name", F.explode(F.array_distinct(P.find_all("text", P.ERROR_CODE))).alias("code"))
             .join(profiles, "user_name", "left"))
    base = labelled.agg(F.avg("is_fraud").alias("base")).withColumn("__k", F.lit(1))
    per = codes.groupBy("code").agg(
        F.count("*").cast("bigint").alias("n_posts"),
        F.countDistinct("user_name").cast("bigint").alias("n_users"),
        F.avg("is_fraud").alias("fraud_rate"))
    return (per.withColumn("__k", F.lit(1)).join(F.broadcast(base), "__k")
            .select("code", "n_posts", "n_users", "fraud_rate",
                    F.when(F.col("base") > 0, F.col("fraud_rate") / F.col("base")).alias("lift")))


POSTS_SQL = "SELECT DISTINCT ON (post_id) * FROM social_posts ORDER BY post_id"

POST_HASHTAGS_SQL = """
WITH p AS ({posts}),
m AS (SELECT post_id, regexp_extract_all(text, '#[\\p{L}\\p{N}_]+') AS tags FROM p)
SELECT post_id, (g.i - 1)::INT AS pos, tags[g.i] AS hashtag
FROM m, LATERAL (SELECT unnest(range(1, len(tags) + 1)) AS i) g
""".replace("{posts}", POSTS_SQL)

HASHTAGS_BY_HOUR_SQL = """
WITH p AS ({posts}),
o AS (SELECT * FROM p WHERE repost_of IS NULL AND NOT starts_with(coalesce(text, ''), 'RT @')),
t AS (SELECT post_id, date_trunc('hour', created_at) AS hour,
             lower(unnest(regexp_extract_all(text, '#[\\p{L}\\p{N}_]+'))) AS hashtag FROM o)
SELECT hour, hashtag, count(*)::BIGINT AS n, count(DISTINCT post_id)::BIGINT AS n_posts FROM t GROUP BY 1, 2
""".replace("{posts}", POSTS_SQL)

EXTRACT_SERIALS_SQL = """
WITH p AS ({posts})
SELECT post_id, CASE WHEN len(regexp_extract_all(text, '[A-Z]{3}-[0-9]{4}-[A-Z]{3}')) > 0
                     THEN regexp_extract_all(text, '[A-Z]{3}-[0-9]{4}-[A-Z]{3}') END AS serials
FROM p
""".replace("{posts}", POSTS_SQL)

POSTS_PER_USER_SQL = """
WITH p AS ({posts})
SELECT user_name, count(*)::BIGINT AS n_posts, list(post_id ORDER BY created_at, post_id) AS post_ids
FROM p GROUP BY user_name
""".replace("{posts}", POSTS_SQL)

TOP_POSTS_PER_TREND_SQL = """
WITH p AS ({posts}),
t AS (SELECT trend FROM p WHERE trend IS NOT NULL GROUP BY trend ORDER BY count(*) DESC, trend LIMIT 1)
SELECT (row_number() OVER (ORDER BY likes DESC NULLS LAST, post_id))::INT AS rank, post_id, user_name, likes, text, p.trend
FROM p JOIN t ON p.trend = t.trend ORDER BY rank LIMIT 10
""".replace("{posts}", POSTS_SQL)

CODE_FRAUD_ASSOCIATION_SQL = """
WITH p AS ({posts}),
l AS (SELECT p.post_id, p.user_name, a.is_fraud FROM p LEFT JOIN account_profiles a USING (user_name)),
c AS (SELECT DISTINCT post_id, user_name,
             unnest(regexp_extract_all(regexp_replace(' ' || text || ' ', '([^\\p{L}\\p{N}_-])', '\\1\\1', 'g'),
                                       '[^\\p{L}\\p{N}_](ERR-[0-9]{4})[^\\p{L}\\p{N}_]', 1)) AS code
      FROM p),
cl AS (SELECT c.*, a.is_fraud FROM c LEFT JOIN account_profiles a USING (user_name)),
b AS (SELECT avg(is_fraud) AS base FROM l)
SELECT code, count(*)::BIGINT AS n_posts, count(DISTINCT user_name)::BIGINT AS n_users, avg(is_fraud) AS fraud_rate,
       CASE WHEN max(b.base) > 0 THEN avg(is_fraud) / max(b.base) END AS lift
FROM cl, b GROUP BY code
""".replace("{posts}", POSTS_SQL)

SQUEEZE_TEXT_SQL = r"""
WITH p AS ({posts})
SELECT post_id, regexp_replace(regexp_replace(text, '\.{2,}', '.', 'g'), '\s{2,}', ' ', 'g') AS text FROM p
""".replace("{posts}", POSTS_SQL)

POST_SCRIPT_RUNS_SQL = r"""
WITH p AS ({posts}),
m AS (SELECT post_id, regexp_extract_all(text, '\p{Cyrillic}+') AS r FROM p)
SELECT post_id, (generate_subscripts(r, 1) - 1)::INT AS pos, unnest(r) AS run FROM m
""".replace("{posts}", POSTS_SQL)

EXTRACT_CONTACTS_SQL = r"""
WITH p AS ({posts}),
k AS (
  SELECT post_id, 'email' AS kind,
         regexp_extract_all(text, '[\p{L}\p{N}_]+@[\p{L}\p{N}_]+\.[\p{L}\p{N}_]+') AS m FROM p
  UNION ALL SELECT post_id, 'url', regexp_extract_all(text, 'https?://\S+') FROM p
  UNION ALL SELECT post_id, 'date', regexp_extract_all(text, '\d{2}/\d{2}/\d{4}') FROM p
  UNION ALL SELECT post_id, 'ipv4', regexp_extract_all(text, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}') FROM p
  UNION ALL SELECT post_id, 'phone', regexp_extract_all(text, '\+\d{2} \d{3} \d{3} \d{3}') FROM p)
SELECT post_id, kind, (generate_subscripts(m, 1) - 1)::INT AS pos, unnest(m) AS value FROM k
""".replace("{posts}", POSTS_SQL)

LINK_DOMAINS_SQL = r"""
WITH p AS ({posts}),
l AS (SELECT post_id, regexp_extract_all(text, 'https?://\S+') AS urls FROM p),
u AS (SELECT post_id, (generate_subscripts(urls, 1) - 1)::INT AS pos, unnest(urls) AS url FROM l),
h AS (SELECT post_id, pos, lower(regexp_extract(url, '^https?://([^/?#]*)', 1)) AS host FROM u),
t AS (SELECT *, regexp_extract(host, '\.(\p{L}{2,})$', 1) AS tld FROM h)
SELECT post_id, pos, host, CASE WHEN tld <> '' THEN regexp_extract(host, '^(.*)\.\p{L}{2,}$', 1) END AS domain,
       CASE WHEN tld <> '' THEN tld END AS tld
FROM t
""".replace("{posts}", POSTS_SQL)

SIGNUP_COHORTS_SQL = """
WITH p AS (SELECT user_name, count(DISTINCT post_id) AS n FROM social_posts GROUP BY user_name)
SELECT year(signup_date)::INT AS signup_year, count(*) AS n_accounts,
       avg(trunc((DATE '2025-01-01' - signup_date) / 365.25)) AS mean_age, count(n) AS n_active, coalesce(sum(n), 0)::BIGINT AS n_posts
FROM account_profiles LEFT JOIN p USING (user_name) GROUP BY 1
"""
