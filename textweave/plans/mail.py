"""E-mail jobs: the clean message table, the sender-to-recipient graph, corpus
statistics and the message corpus prepared for topic models.

Every job is ``job(spark, root) -> DataFrame`` and reads ``mail_messages`` (and, for
stop words, ``raw_files``) under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.functions.clean import email_domain
from textweave.functions.text import (normalize_address, sentences, topic_tokens,
                                      whitespace_words, word_or_punct_tokens)
from textweave.operators import graph as G
from textweave.operators import messages as M
from textweave.operators import text as TX
from textweave.operators.search import TextIndex, ask, build_index
from textweave.operators.table import describe_strings
from textweave.sources import files as RF
from textweave.session import cut_lineage, run_folder
from textweave.sources.tables import read_table

MAIL_BY_SENDER_DEFAULT = "alerts@ops-hub.example"


def clean_messages(spark: SparkSession, root: str) -> DataFrame:
    """Clean messages: one row per email_id, parsed dates, filled cc/subject/body
    and text = subject + ' ' + body."""
    return M.load_messages(read_table(spark, root, "mail_messages"))


def mail_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean message table to ``out_dir``, by default a new folder under the
    session's checkpoint folder, and return what was written."""
    out_dir = out_dir or run_folder(spark, "messages")
    messages = clean_messages(spark, root)
    messages.write.parquet(out_dir)
    return spark.read.schema(messages.schema).parquet(out_dir)


def mail_interaction_edges(spark: SparkSession, root: str, include_cc: bool = True) -> DataFrame:
    """Weighted sender-to-recipient edges, To and Cc included."""
    return M.interaction_edges(clean_messages(spark, root), include_cc=include_cc)


def mail_graph_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Node count, edge count and density of the directed mail graph."""
    return G.graph_metrics(mail_interaction_edges(spark, root))


def mail_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour and weighted degrees and degree centrality per address."""
    edges = mail_interaction_edges(spark, root)
    return G.node_degrees(edges, weight="weight")


def mail_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of addresses over the unweighted mail graph (self-loops kept)."""
    edges = mail_interaction_edges(spark, root).select("src", "dst")
    return G.pagerank(edges)


def mail_shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Lightest paths from the address with the most outgoing mentions to every
    address it reaches, with edge length 1 / weight so that frequent correspondents
    are close: (node, dist, hops, pred)."""
    edges = cut_lineage(mail_interaction_edges(spark, root).filter(F.col("src") != F.col("dst")))
    busiest = (edges.groupBy("src").agg(F.sum("weight").alias("n"))
               .orderBy(F.col("n").desc(), F.col("src")).first())
    if busiest is None:
        return spark.createDataFrame([], "node string, dist double, hops int, pred string")
    weighted = edges.select("src", "dst", (1.0 / F.col("weight")).alias("length"))
    return G.shortest_paths(weighted, busiest["src"], weight="length")


def mail_edge_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered (sender, To recipient) pair: message count, latest date, latest
    subject."""
    return M.edge_rollup(clean_messages(spark, root))


def mail_by_sender(spark: SparkSession, root: str, sender: str = MAIL_BY_SENDER_DEFAULT) -> DataFrame:
    """Messages whose sender equals ``sender`` exactly (case and spaces matter)."""
    return clean_messages(spark, root).filter(F.col("sender") == F.lit(sender))


def sender_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per sender domain (part after the first '@' of the normalized sender)."""
    m = clean_messages(spark, root).select(email_domain("sender").alias("domain"))
    return m.filter(F.col("domain").isNotNull()).groupBy("domain") \
        .agg(F.count("*").cast("bigint").alias("n_messages"))


def latest_message_per_sender(spark: SparkSession, root: str) -> DataFrame:
    """The latest dated message of each normalized sender; larger email_id on a tie."""
    m = clean_messages(spark, root).filter(F.col("date").isNotNull() & M.valid_sender("sender"))
    m = m.select(normalize_address("sender").alias("sender"), "email_id", "date", "subject")
    best = m.groupBy("sender").agg(F.max_by(F.struct("email_id", "date", "subject"),
                                            F.struct("date", "email_id")).alias("m"))
    return best.select("sender", "m.email_id", "m.date", "m.subject")


def reply_times(spark: SparkSession, root: str) -> DataFrame:
    """Who answers mail how fast: per address, its replies that answer a message and the median
    minutes they took."""
    answers = M.answered_messages(clean_messages(spark, root))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return (answers.select("address", ((micros("date") - micros("answered_date")) / 6e7).alias("minutes"))
            .groupBy("address").agg(F.count("*").alias("n_replies"), F.median("minutes").alias("median_minutes")))


def mail_topic_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Topic-model tokens: lower-case, accent-free letter runs of 2 to 15 characters,
    one row per occurrence with its position among kept tokens."""
    return TX.token_table(clean_messages(spark, root), "email_id", topic_tokens("text"))


def mail_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary with term ids in first-appearance order, document and collection
    frequency."""
    return TX.vocabulary(mail_topic_tokens(spark, root), "email_id")


def mail_bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per message over the mail vocabulary."""
    tokens = mail_topic_tokens(spark, root)
    return TX.bag_of_words(tokens, TX.vocabulary(tokens, "email_id"), "email_id")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The union of the stored stop-word lists (files ending in '.lst')."""
    files = read_table(spark, root, "raw_files").filter(F.col("path").endswith(".lst"))
    return RF.stop_list_union(files)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Message tokens without the stored stop words; positions and repeats kept."""
    return TX.remove_stopwords(mail_topic_tokens(spark, root), stop_words(spark, root))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Numbered sentences of each message body."""
    m = clean_messages(spark, root)
    return m.select("email_id", F.posexplode(sentences("body")).alias("sent_no", "sentence")) \
        .withColumn("sent_no", F.col("sent_no").cast("int"))


def mail_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """What the text columns of the raw mail export hold: filled and distinct values, and the most frequent one."""
    return describe_strings(read_table(spark, root, "mail_messages"), ["date", "sender", "recipients", "cc", "subject", "body"])


def ask_mail_archive(spark: SparkSession, root: str,
                     question: str = "Which server had the outage after the database backup?", k: int = 10) -> DataFrame:
    """The k sentences of all mail that fit a question best, with the number of messages that
    hold each and the first of them. To ask more than once, keep the index of ``mail_sentence_index``."""
    found = ask(spark, mail_sentence_index(spark, root), question, k, text_col="sentence")
    return found.select("rank", "sentence", "score", "n_messages", "email_id")


def mail_sentence_index(spark: SparkSession, root: str) -> TextIndex:
    """An index of the distinct sentences of all messages."""
    held = split_sentences(spark, root).groupBy("sentence", "email_id").agg(F.lit(1).alias("one"))
    return build_index(held.groupBy("sentence").agg(F.count("*").alias("n_messages"), F.min("email_id").alias("email_id")), "sentence")


def token_stats(spark: SparkSession, root: str) -> DataFrame:
    """Word and punctuation tokens per message, and their mean over all messages."""
    counts = clean_messages(spark, root).select(
        "email_id", F.size(word_or_punct_tokens("body")).cast("bigint").alias("n_tokens"))
    mean = counts.agg(F.avg("n_tokens").alias("mean_tokens")).withColumn("__k", F.lit(1))
    return (counts.withColumn("__k", F.lit(1)).join(F.broadcast(mean), "__k")
            .select("email_id", "n_tokens", "mean_tokens"))


def word_frequencies(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The 50 most frequent normalized body words without stop words."""
    words = clean_messages(spark, root).select(F.explode(whitespace_words("body")).alias("word"))
    return TX.word_frequencies(words, stop_words(spark, root), k=k)


def term_weights(spark: SparkSession, root: str) -> DataFrame:
    """Word-cloud weights of the top words: count over the largest count."""
    return TX.term_weights(word_frequencies(spark, root))


def balanced_spans(spark: SparkSession, root: str) -> DataFrame:
    """Outermost balanced parenthesis groups of each message body."""
    return TX.balanced_spans(clean_messages(spark, root), "email_id", "body")


def messages_json_columns_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Message summary (row label = 0-based position by email_id, email_id, subject).

    Writes it as column-oriented JSON (nulls kept) under ``out_dir/json`` and as CSV with a
    header under ``out_dir/csv``; by default in a new folder under the checkpoint folder.
    """
    from textweave.operators.table import row_index
    m = clean_messages(spark, root).select("email_id", "subject")
    indexed = row_index(m, [F.col("email_id")], "__pos")
    out = cut_lineage(indexed.select(F.col("__pos").cast("string").alias("row_label"), "email_id", "subject"))
    out_dir = (out_dir or run_folder(spark, "message-summary")).rstrip("/")
    RF.write_json_columns(out, out_dir + "/json")
    out.write.option("header", True).csv(out_dir + "/csv")
    return out


# Reference SQL over DuckDB views of the same tables, used by the tests.

MAIL_LOAD_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY ingested_at) AS rn
                 FROM mail_messages) WHERE rn = 1)
SELECT email_id,
       coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%d/%m/%Y %H:%M')) AS date,
       sender, recipients, coalesce(cc, '') AS cc, coalesce(subject, '') AS subject,
       coalesce(body, '') AS body, coalesce(subject, '') || ' ' || coalesce(body, '') AS text
FROM one
"""

MAIL_INTERACTION_EDGES_SQL = """
WITH m AS ({load}),
s AS (SELECT email_id, lower(trim(sender, ' \t\n\r')) AS src, recipients, cc FROM m),
p AS (
  SELECT src, unnest(string_split_regex(coalesce(recipients, ''), '[;,]')) AS d FROM s
  WHERE src IS NOT NULL AND src <> '' AND src <> 'nan'
  UNION ALL
  SELECT src, unnest(string_split_regex(coalesce(cc, ''), '[;,]')) AS d FROM s
  WHERE src IS NOT NULL AND src <> '' AND src <> 'nan')
SELECT src, lower(trim(d, ' \t\n\r')) AS dst, count(*)::BIGINT AS weight
FROM p WHERE lower(trim(d, ' \t\n\r')) <> ''
GROUP BY 1, 2
""".replace("{load}", MAIL_LOAD_SQL)

REPLY_TIMES_SQL = r"""
WITH m AS (SELECT email_id, date, lower(trim(sender, ' ' || chr(9) || chr(10) || chr(13))) AS sender,
                  regexp_replace(trim(lower(subject), ' ' || chr(9) || chr(10) || chr(13)), '^(re:|fwd?:|\s)+', '') AS thread,
                  trim(lower(subject), ' ' || chr(9) || chr(10) || chr(13)) LIKE 're:%' AS is_reply,
                  coalesce(recipients, '') || ';' || cc AS targets
           FROM ({load}) WHERE date IS NOT NULL),
v AS (SELECT * FROM m WHERE sender IS NOT NULL AND sender NOT IN ('', 'nan')),
r AS (SELECT DISTINCT email_id, date, sender, thread,
             lower(trim(unnest(string_split_regex(targets, '[;,]')), ' ' || chr(9) || chr(10) || chr(13))) AS address FROM v),
a AS (SELECT v.email_id, v.sender AS address, v.date, max(r.date) AS answered
      FROM v JOIN r ON r.thread = v.thread AND r.address = v.sender AND r.sender <> v.sender AND r.date < v.date
      WHERE v.is_reply GROUP BY 1, 2, 3)
SELECT address, count(*)::BIGINT AS n_replies, median((epoch_us(date) - epoch_us(answered)) / 6e7) AS median_minutes
FROM a GROUP BY address
""".replace("{load}", MAIL_LOAD_SQL)

MAIL_GRAPH_METRICS_SQL = """
WITH e AS ({edges}),
n AS (SELECT count(*) AS n FROM (SELECT src AS v FROM e UNION SELECT dst FROM e)),
m AS (SELECT count(*) AS m FROM e)
SELECT n::BIGINT AS num_nodes, m::BIGINT AS num_edges,
       CASE WHEN n < 2 THEN 0.0 ELSE m::DOUBLE / (n * (n - 1)) END AS density FROM n, m
""".replace("{edges}", MAIL_INTERACTION_EDGES_SQL)

MAIL_DEGREES_SQL = """
WITH e AS ({edges}),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*) AS n FROM v)
SELECT v.node,
       coalesce((SELECT count(DISTINCT src) FROM e WHERE e.dst = v.node), 0)::BIGINT AS in_degree,
       coalesce((SELECT count(DISTINCT dst) FROM e WHERE e.src = v.node), 0)::BIGINT AS out_degree,
       coalesce((SELECT sum(weight) FROM e WHERE e.dst = v.node), 0)::BIGINT AS in_weight,
       coalesce((SELECT sum(weight) FROM e WHERE e.src = v.node), 0)::BIGINT AS out_weight,
       CASE WHEN n.n <= 1 THEN 0.0 ELSE
         (coalesce((SELECT count(DISTINCT src) FROM e WHERE e.dst = v.node), 0)
          + coalesce((SELECT count(DISTINCT dst) FROM e WHERE e.src = v.node), 0))::DOUBLE / (n.n - 1) END
         AS degree_centrality
FROM v, n
""".replace("{edges}", MAIL_INTERACTION_EDGES_SQL)

SENDER_DOMAIN_COUNTS_SQL = """
WITH m AS ({load}),
d AS (SELECT split_part(lower(trim(sender)), '@', 2) AS domain FROM m
      WHERE sender IS NOT NULL AND contains(lower(trim(sender)), '@'))
SELECT domain, count(*)::BIGINT AS n_messages FROM d GROUP BY domain
""".replace("{load}", MAIL_LOAD_SQL)

MAIL_BY_SENDER_SQL = """
SELECT * FROM ({load}) WHERE sender = 'alerts@ops-hub.example'
""".replace("{load}", MAIL_LOAD_SQL)

SPLIT_SENTENCES_SQL = r"""
WITH m AS ({load}),
a AS (
  SELECT email_id,
         list_filter(string_split(regexp_replace(trim(regexp_replace(body, '\s+', ' ', 'g')),
                                                 '([.!?]) ', '\1' || chr(1), 'g'), chr(1)), lambda x: x <> '') AS parts
  FROM m)
SELECT email_id, (generate_subscripts(parts, 1) - 1)::INT AS sent_no, unnest(parts) AS sentence FROM a
""".replace("{load}", MAIL_LOAD_SQL)

TOKEN_STATS_SQL = r"""
WITH m AS ({load}),
c AS (
  SELECT email_id,
         len(regexp_extract_all(body, '[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)*|[^\p{L}\p{N}_\s]'))::BIGINT AS n_tokens
  FROM m)
SELECT email_id, n_tokens, avg(n_tokens) OVER () AS mean_tokens FROM c
""".replace("{load}", MAIL_LOAD_SQL)

MAIL_EDGE_ROLLUP_SQL = r"""
WITH m AS ({load}),
p AS (
  SELECT email_id, date, subject, lower(trim(sender, ' ' || chr(9) || chr(10) || chr(13))) AS src,
         lower(trim(unnest(string_split_regex(coalesce(recipients, ''), '[;,]')), ' ' || chr(9) || chr(10) || chr(13))) AS dst
  FROM m),
e AS (SELECT * FROM p WHERE src IS NOT NULL AND src <> '' AND src <> 'nan' AND dst <> '' AND src <> dst)
SELECT src, dst, count(DISTINCT email_id)::BIGINT AS n_messages, max(date) AS last_date,
       arg_max(subject, (date, email_id)) FILTER (WHERE date IS NOT NULL AND subject IS NOT NULL AND subject <> '')
         AS last_subject
FROM e GROUP BY src, dst
""".replace("{load}", MAIL_LOAD_SQL)

LATEST_MESSAGE_PER_SENDER_SQL = r"""
WITH m AS ({load}),
s AS (SELECT lower(trim(sender, ' ' || chr(9) || chr(10) || chr(13))) AS sender, email_id, date, subject FROM m WHERE date IS NOT NULL)
SELECT sender, arg_max(email_id, (date, email_id)) AS email_id, max(date) AS date,
       arg_max(subject, (date, email_id)) AS subject
FROM s WHERE sender IS NOT NULL AND sender <> '' AND sender <> 'nan' GROUP BY sender
""".replace("{load}", MAIL_LOAD_SQL)

MAIL_TOPIC_TOKENS_SQL = r"""
WITH m AS ({load}),
t AS (
  SELECT email_id,
         list_filter(regexp_extract_all(strip_accents(lower(text)), '[\p{L}_]+'),
                     lambda x: length(x) BETWEEN 2 AND 15) AS toks
  FROM m)
SELECT email_id, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS token FROM t
""".replace("{load}", MAIL_LOAD_SQL)

MAIL_VOCABULARY_SQL = """
WITH t AS ({tokens}),
g AS (SELECT token AS term, min(email_id) AS first_id, count(DISTINCT email_id) AS df, count(*) AS cf
      FROM t GROUP BY token)
SELECT (row_number() OVER (ORDER BY first_id, term) - 1)::BIGINT AS term_id, term, df::BIGINT AS df,
       cf::BIGINT AS cf
FROM g
""".replace("{tokens}", MAIL_TOPIC_TOKENS_SQL)

MAIL_BAG_OF_WORDS_SQL = """
WITH t AS ({tokens}), v AS ({vocab})
SELECT t.email_id, v.term_id, count(*)::BIGINT AS n FROM t JOIN v ON v.term = t.token GROUP BY ALL
""".replace("{tokens}", MAIL_TOPIC_TOKENS_SQL).replace("{vocab}", MAIL_VOCABULARY_SQL)

# Stored stop lists: one word per line of each '.lst' raw file.
_STOP_WORDS_SQL = r"""
WITH f AS (SELECT decode(content) AS t FROM raw_files WHERE ends_with(path, '.lst'))
SELECT DISTINCT lower(trim(unnest(string_split_regex(t, '\r?\n')), ' ' || chr(9) || chr(10) || chr(13))) AS word
FROM f
"""

WORD_FREQUENCIES_SQL = r"""
WITH m AS ({load}),
p AS (SELECT unnest(string_split(trim(regexp_replace(body, '\s+', ' ', 'g')), ' ')) AS piece FROM m),
w AS (SELECT regexp_replace(lower(piece), '[^\p{L}\p{N}_]', '', 'g') AS word FROM p),
c AS (SELECT word, count(*)::BIGINT AS n FROM w
      WHERE word <> '' AND word NOT IN (SELECT word FROM ({stops}) WHERE word IS NOT NULL) GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM c ORDER BY rank LIMIT 50
""".replace("{load}", MAIL_LOAD_SQL).replace("{stops}", _STOP_WORDS_SQL)

TERM_WEIGHTS_SQL = """
WITH f AS ({freq})
SELECT word, n, n / max(n) OVER () AS weight FROM f
""".replace("{freq}", WORD_FREQUENCIES_SQL)

REMOVE_STOPWORDS_SQL = """
WITH t AS ({tokens}), s AS ({stops})
SELECT email_id, pos, token FROM t WHERE token NOT IN (SELECT word FROM s WHERE word IS NOT NULL)
""".replace("{tokens}", MAIL_TOPIC_TOKENS_SQL).replace("{stops}", _STOP_WORDS_SQL)

MAIL_TEXT_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", count({c}) AS count, count(DISTINCT {c}) AS n_unique,
       (SELECT {c} FROM mail_messages WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM mail_messages WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq
FROM mail_messages""" for c in ("date", "sender", "recipients", "cc", "subject", "body"))
