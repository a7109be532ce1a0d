"""Jobs over saved API responses: flattened search results, forum listings and
trend volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textweave.sources import api
from textweave.sources.tables import read_table


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per search-result post with user, text, time and likes."""
    return api.flatten_posts(read_table(spark, root, "api_responses"))


def flatten_forum_listing(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """The first ``limit`` entries of each saved forum listing."""
    return api.flatten_forum_listing(read_table(spark, root, "api_responses"), limit=limit)


def trend_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Reports and total volume per trend name."""
    return api.trend_volumes(read_table(spark, root, "api_responses"))


TREND_VOLUMES_SQL = """
WITH ok AS (SELECT * FROM api_responses WHERE endpoint = 'trends_place' AND json_valid(body)
            AND json_type(body::JSON) = 'ARRAY'),
places AS (SELECT unnest(from_json(body, '[{"trends": [{"name": "VARCHAR", "volume": "BIGINT"}]}]')) AS p FROM ok),
t AS (SELECT unnest(p.trends) AS e FROM places)
SELECT e.name AS name, count(*)::BIGINT AS n_reports, sum(e.volume)::BIGINT AS total_volume FROM t GROUP BY 1
"""

FLATTEN_FORUM_LISTING_SQL = """
WITH ok AS (SELECT * FROM api_responses WHERE endpoint = 'forum_hot' AND json_valid(body)),
c AS (SELECT response_id,
             from_json(body, '{"data": {"children": [{"data": {"title": "VARCHAR", "url": "VARCHAR", "selftext": "VARCHAR"}}]}}').data.children AS ch
      FROM ok)
SELECT response_id, (g.i - 1)::INT AS pos, ch[g.i].data.title AS title, ch[g.i].data.url AS url,
       ch[g.i].data.selftext AS selftext
FROM c, LATERAL (SELECT unnest(range(1, least(coalesce(len(ch), 0), 5) + 1)) AS i) g
"""

FLATTEN_POSTS_SQL = r"""
WITH r AS (
  SELECT response_id, body::JSON AS j FROM api_responses
  WHERE endpoint = 'timeline_search' AND json_valid(body) AND json_type(body::JSON, '$.timeline') = 'ARRAY'),
e AS (
  SELECT response_id, unnest(range(json_array_length(j, '$.timeline')::BIGINT)) AS pos, j FROM r),
x AS (SELECT response_id, pos, json_extract(j, '$.timeline[' || pos || ']') AS t FROM e)
SELECT response_id, pos::INT AS pos,
       coalesce(t ->> '$.user_info.screen_name', 'Unknown User') AS "user",
       coalesce(t ->> '$.text', 'No Text') AS text,
       coalesce(try_strptime(t ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(t ->> '$.created_at', '%Y-%m-%dT%H:%M:%S.%fZ'),
                try_strptime(t ->> '$.created_at', '%Y-%m-%d %H:%M:%S')) AS created_at,
       (t ->> '$.metrics.likes')::BIGINT AS likes
FROM x
"""
