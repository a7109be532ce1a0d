import pytest

from tests.conftest import assert_same
from textweave.plans import replies

CASES = [
    ("validate_replies", "VALIDATE_REPLIES_SQL", ["model_replies"]),
    ("reply_failure_counts", "REPLY_FAILURE_COUNTS_SQL", ["model_replies"]),
    ("generation_metrics", "GENERATION_METRICS_SQL", ["model_replies"]),
    ("label_agreement", "LABEL_AGREEMENT_SQL", ["model_replies"]),
    ("normalize_tickets", "NORMALIZE_TICKETS_SQL", ["support_tickets"]),
    ("resolve_preferences", "RESOLVE_PREFERENCES_SQL", ["preference_log"]),
    ("conversation_history", "CONVERSATION_HISTORY_SQL", ["conversations"]),
    ("render_prompts", "RENDER_PROMPTS_SQL", ["support_tickets", "prompt_templates"]),
    ("few_shot_prompts", "FEW_SHOT_PROMPTS_SQL", ["support_tickets", "prompt_templates"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, sql, tables):
    assert_same(getattr(replies, name)(spark, root), getattr(replies, sql), root, tables)
