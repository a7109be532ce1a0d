"""E-mail operators: loading an export into a clean message table, and the
sender-to-recipient graph built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textweave.functions.clean import parse_timestamp
from textweave.functions.text import WS_RUN, normalize_address, strip_ws
from textweave.operators.table import best_earlier
from textweave.sources.tables import require_columns

MESSAGE_COLUMNS = ["email_id", "date", "sender", "recipients", "cc", "subject", "body"]


def load_messages(raw: DataFrame, sep: str = " ") -> DataFrame:
    """Clean message table, one row per ``email_id``.

    Fails with ``ValueError`` when a required column is missing.  ``date`` accepts
    'yyyy-MM-dd HH:mm:ss' and 'dd/MM/yyyy HH:mm'; anything else becomes NULL.
    ``cc``, ``subject`` and ``body`` have NULL replaced by ''; ``text`` is subject,
    ``sep`` and body.  Exact repeats of a message collapse to one row.
    """
    require_columns(raw, MESSAGE_COLUMNS, "message export")
    one = raw.select(*MESSAGE_COLUMNS).dropDuplicates(["email_id"])
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("cc", "subject", "body")]
    out = one.select(
        F.col("email_id").cast("bigint").alias("email_id"),
        parse_timestamp("date").alias("date"),
        F.col("sender"), F.col("recipients"), *filled)
    return out.withColumn("text", F.concat(F.col("subject"), F.lit(sep), F.col("body")))


def address_list(c) -> Column:
    """A recipient field split on ';' and ',', each piece trimmed and lower-cased,
    empty pieces dropped; NULL gives an empty list."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.coalesce(col, F.lit("")), "[;,]")
    return F.filter(F.transform(pieces, normalize_address), lambda a: a != "")


def valid_sender(c) -> Column:
    s = normalize_address(c)
    return s.isNotNull() & (s != "") & (s != "nan")


def interaction_edges(messages: DataFrame, include_cc: bool = True) -> DataFrame:
    """Weighted directed sender-to-recipient edges.  Weight counts every mention: an
    address twice in one message, or in both To and Cc, counts twice.  Self-loops
    stay.  The aggregation combines partial counts before the shuffle, so a sender
    holding a large share of the mail does not gather its rows in one task."""
    targets = address_list("recipients")
    if include_cc:
        targets = F.concat(targets, address_list("cc"))
    mentions = (messages.filter(valid_sender("sender"))
                .select(normalize_address("sender").alias("src"), F.explode(targets).alias("dst")))
    return mentions.groupBy("src", "dst").agg(F.count("*").cast("bigint").alias("weight"))


def edge_rollup(messages: DataFrame) -> DataFrame:
    """Per ordered (sender, To recipient) pair without self-loops: distinct message
    count, latest non-null date, and the subject of the latest dated message with a
    non-empty subject (larger ``email_id`` on a tie)."""
    pairs = (messages.filter(valid_sender("sender"))
             .select("email_id", "date", "subject", normalize_address("sender").alias("src"),
                     F.explode(address_list("recipients")).alias("dst"))
             .filter(F.col("src") != F.col("dst")))
    subj_ok = F.col("date").isNotNull() & F.col("subject").isNotNull() & (F.col("subject") != "")
    return pairs.groupBy("src", "dst").agg(
        F.countDistinct("email_id").cast("bigint").alias("n_messages"),
        F.max("date").alias("last_date"),
        F.max_by(F.when(subj_ok, F.col("subject")),
                 F.when(subj_ok, F.struct("date", "email_id"))).alias("last_subject"))


def thread_subject(c) -> Column:
    """A subject as all messages of its thread share it: lower-cased, without the marks of
    replies and forwards at its start, however many, and without white space around it."""
    return strip_ws(F.regexp_replace(F.lower(strip_ws(c)), r"(?U)^(?:re:|fwd?:|\s++)*+", ""))


def answered_messages(messages: DataFrame) -> DataFrame:
    """Which message each reply answers: rows (address, email_id, date, answered_id,
    answered_date), where address sent the reply.

    A reply's subject starts with 're:'.  It answers the latest earlier message of its thread that
    another address sent to the replying one, in To or Cc; of several with one date, that with
    the largest ``email_id``.  Replies that answer nothing, and messages without a date or a
    sender, are left out.
    """
    sent_type = "struct<date:timestamp_ntz,email_id:bigint>"
    m = messages.filter(F.col("date").isNotNull() & valid_sender("sender")).select(
        "email_id", "date", normalize_address("sender").alias("from"), thread_subject("subject").alias("thread"),
        F.array_distinct(F.concat(address_list("recipients"), address_list("cc"))).alias("to"),
        F.lower(strip_ws("subject")).startswith("re:").alias("is_reply"))
    # Each message is an event for every address that got it, and a reply also one for its sender.
    # Replies come first among events of one time, so that they only see earlier messages.
    event = lambda address, kind, sent: F.struct(address.alias("address"), F.lit(kind).alias("kind"), sent.cast(sent_type).alias("sent"))
    received = F.transform(F.filter("to", lambda a: a != F.col("from")), lambda a: event(a, 1, F.struct("date", "email_id")))
    replied = F.when(F.col("is_reply"), F.array(event(F.col("from"), 0, F.lit(None)))).otherwise(F.array())
    events = m.select("thread", "date", "email_id", F.explode(F.concat(received, replied)).alias("e")).select(
        "thread", "date", "email_id", "e.*")
    found = best_earlier(events, ["thread", "address"], F.to_date("date"), ["date", "kind"], "sent", "answered")
    return found.filter((F.col("kind") == 0) & F.col("answered").isNotNull()).select(
        "address", "email_id", "date", F.col("answered.email_id").alias("answered_id"), F.col("answered.date").alias("answered_date"))
