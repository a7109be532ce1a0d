from pyspark.sql import functions as F

from tests.conftest import assert_same
from textweave.plans import mail


def test_load_matches_sql(spark, root):
    assert_same(mail.mail_load(spark, root), mail.MAIL_LOAD_SQL, root, ["mail_messages"])


def test_edges_match_sql(spark, root):
    assert_same(mail.mail_interaction_edges(spark, root), mail.MAIL_INTERACTION_EDGES_SQL, root,
                ["mail_messages"])


def test_metrics_match_sql(spark, root):
    assert_same(mail.mail_graph_metrics(spark, root), mail.MAIL_GRAPH_METRICS_SQL, root, ["mail_messages"])


def test_degrees_match_sql(spark, root):
    assert_same(mail.mail_degrees(spark, root), mail.MAIL_DEGREES_SQL, root, ["mail_messages"])


def test_domains_match_sql(spark, root):
    assert_same(mail.sender_domain_counts(spark, root), mail.SENDER_DOMAIN_COUNTS_SQL, root, ["mail_messages"])


def test_by_sender_matches_sql(spark, root):
    assert_same(mail.mail_by_sender(spark, root), mail.MAIL_BY_SENDER_SQL, root, ["mail_messages"])
