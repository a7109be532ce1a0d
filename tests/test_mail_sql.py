import pytest

from tests.conftest import assert_same, data_root
from textweave.plans import mail, posts

CASES = [
    (mail.split_sentences, mail.SPLIT_SENTENCES_SQL, ["mail_messages"]),
    (mail.token_stats, mail.TOKEN_STATS_SQL, ["mail_messages"]),
    (mail.mail_edge_rollup, mail.MAIL_EDGE_ROLLUP_SQL, ["mail_messages"]),
    (mail.latest_message_per_sender, mail.LATEST_MESSAGE_PER_SENDER_SQL, ["mail_messages"]),
    (mail.mail_topic_tokens, mail.MAIL_TOPIC_TOKENS_SQL, ["mail_messages"]),
    (mail.mail_vocabulary, mail.MAIL_VOCABULARY_SQL, ["mail_messages"]),
    (mail.mail_bag_of_words, mail.MAIL_BAG_OF_WORDS_SQL, ["mail_messages"]),
    (posts.squeeze_text, posts.SQUEEZE_TEXT_SQL, ["social_posts"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, tables):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root, tables)
