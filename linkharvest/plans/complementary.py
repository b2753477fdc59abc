"""Complementary frontier queries over a folder of tables, with their check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.functions.urls import sql_primary_key, sql_qualifies, sql_short, sql_short_key
from linkharvest.operators import frontier as primary_ops
from linkharvest.operators import harvest
from linkharvest.sources.tables import COMPLEMENTARY_STORE, PRIMARY_STORE, Tables


def tweet_links(spark: SparkSession, base: str) -> DataFrame:
    return harvest.tweet_links(Tables(spark, base).tweets())


def extract_harvest_keys(spark: SparkSession, base: str) -> DataFrame:
    return harvest.harvest_keys(Tables(spark, base).tweets()).select(*harvest.KEY_COLUMNS)


def harvest_candidates(spark: SparkSession, base: str) -> DataFrame:
    return harvest.candidates(Tables(spark, base).tweets()).select(harvest.KEY)


def harvest_frontier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return harvest.frontier(t.tweets(), t.optional(PRIMARY_STORE), t.optional(COMPLEMENTARY_STORE))


def harvest_count(spark: SparkSession, base: str) -> DataFrame:
    return primary_ops.count_keys(harvest_frontier(spark, base))


def known_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return harvest.known_keys(t.optional(PRIMARY_STORE), t.optional(COMPLEMENTARY_STORE))


def _flat(name):
    return f"""SELECT '{name}' AS source_table, id AS tweet_id, user_id, created_at, creation_date,
         CAST(generate_subscripts(urls, 1) - 1 AS INT) AS position, unnest(urls) AS link FROM {name}"""


def _nested(name):
    return f"""SELECT source_table, tweet_id, user_id, created_at, creation_date, position, e.expanded_url AS link FROM (
       SELECT '{name}' AS source_table, id AS tweet_id, "user".id AS user_id, created_at, creation_date,
         CAST(generate_subscripts(entities.urls, 1) - 1 AS INT) AS position, unnest(entities.urls) AS e FROM {name})"""


TWEET_LINKS_SQL = f"""
SELECT source_table, tweet_id, position, link, user_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, tweet_id, position
      ORDER BY creation_date DESC, link DESC, user_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM ({_flat('twint_screen_name')} UNION ALL {_flat('twint_video_id')}
        UNION ALL {_nested('tweepy_screen_name')} UNION ALL {_nested('tweepy_video_id')}) r
  WHERE link IS NOT NULL) WHERE rn = 1
"""

EXTRACT_HARVEST_KEYS_SQL = f"""
SELECT source_table, tweet_id, position, 'host' AS rule, link, substr({sql_primary_key('link')}, 1, 11) AS video_id
FROM ({TWEET_LINKS_SQL}) l WHERE {sql_qualifies('link')}
UNION ALL
SELECT source_table, tweet_id, position, 'short' AS rule, link, {sql_short_key('link')} AS video_id
FROM ({TWEET_LINKS_SQL}) l WHERE {sql_short('link')}
"""

HARVEST_CANDIDATES_SQL = f"SELECT DISTINCT video_id FROM ({EXTRACT_HARVEST_KEYS_SQL}) k"

HARVEST_FRONTIER_SQL = f"""
SELECT video_id FROM ({HARVEST_CANDIDATES_SQL}) c
WHERE video_id IS NOT NULL
  AND video_id NOT IN (SELECT id FROM collected_video WHERE id IS NOT NULL)
  AND video_id NOT IN (SELECT id FROM collected_complementary_video WHERE id IS NOT NULL)
"""

HARVEST_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS video_count FROM ({HARVEST_FRONTIER_SQL}) f"

KNOWN_KEYS_SQL = """
SELECT id AS video_id, bool_or(p) AS in_primary, bool_or(c) AS in_complementary,
       CAST(count(*) AS BIGINT) AS n_rows, bool_or(snippet IS NOT NULL) AS available
FROM (SELECT id, true AS p, false AS c, snippet FROM collected_video
      UNION ALL SELECT id, false, true, snippet FROM collected_complementary_video) s
WHERE id IS NOT NULL GROUP BY id
"""
