"""Primary frontier queries over a folder of tables.

Each function takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``
folders, and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables; the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.functions.urls import sql_primary_key, sql_qualifies
from linkharvest.operators import frontier
from linkharvest.sources.tables import LINK_TABLE, PRIMARY_STORE, RELATED_TABLE, Tables


def _inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t[LINK_TABLE], t.optional(RELATED_TABLE), t.optional(PRIMARY_STORE)


def extract_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rule P over every distinct (tweet, link) of the link stream."""
    links, _, _ = _inputs(spark, base)
    return frontier.primary_key_rows(links)


def frontier_first_run(spark: SparkSession, base: str) -> DataFrame:
    links, related, _ = _inputs(spark, base)
    return frontier.first_run(links, related)


def frontier_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The flagship query: keys to look up next, with their source flags."""
    return frontier.incremental(*_inputs(spark, base))


def frontier_null_aware(spark: SparkSession, base: str) -> DataFrame:
    return frontier.null_aware(*_inputs(spark, base))


def frontier_count(spark: SparkSession, base: str) -> DataFrame:
    return frontier.count_keys(frontier_incremental(spark, base))


def frontier_by_source(spark: SparkSession, base: str) -> DataFrame:
    return frontier.by_source(frontier_incremental(spark, base))


_K = sql_primary_key("validated_url")
_Q = sql_qualifies("validated_url")

EXTRACT_PRIMARY_KEYS_SQL = f"""
SELECT DISTINCT tweet_id, validated_url, {_K} AS video_id FROM validated_url WHERE {_Q}
"""

FRONTIER_FIRST_RUN_SQL = f"""
WITH tagged AS (
  SELECT DISTINCT {_K} AS video_id, 1 AS s, 0 AS r FROM validated_url WHERE {_Q}
  UNION ALL
  SELECT DISTINCT id.videoId, 0, 1 FROM youtube_related_video
)
SELECT video_id, CAST(max(s) AS BIGINT) AS twitter_stream,
       CAST(max(r) AS BIGINT) AS youtube_related_video, CAST(0 AS BIGINT) AS twitter_search
FROM tagged GROUP BY video_id
"""

FRONTIER_INCREMENTAL_SQL = f"""
SELECT * FROM ({FRONTIER_FIRST_RUN_SQL}) f
WHERE video_id IS NOT NULL
  AND video_id NOT IN (SELECT id FROM collected_video WHERE id IS NOT NULL)
"""

FRONTIER_NULL_AWARE_SQL = f"""
SELECT * FROM ({FRONTIER_FIRST_RUN_SQL}) f
WHERE video_id NOT IN (SELECT id FROM collected_video)
   OR NOT EXISTS (SELECT 1 FROM collected_video)
"""

FRONTIER_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT video_id) AS BIGINT) AS video_count FROM ({FRONTIER_INCREMENTAL_SQL}) f
"""

FRONTIER_BY_SOURCE_SQL = f"""
SELECT twitter_stream, youtube_related_video, CAST(count(*) AS BIGINT) AS n_keys
FROM ({FRONTIER_INCREMENTAL_SQL}) f GROUP BY 1, 2
"""
