"""Queries on mentions with their videos' metadata, and on who shares what together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.operators import harvest, sharing, stored
from linkharvest.plans.complementary import EXTRACT_HARVEST_KEYS_SQL, TWEET_LINKS_SQL
from linkharvest.plans.primary import EXTRACT_PRIMARY_KEYS_SQL, FRONTIER_INCREMENTAL_SQL
from linkharvest.plans.stored import CURRENT_SNIPPET_PER_VIDEO_SQL, current_view, narrow_stores
from linkharvest.sources.publishing import add_version
from linkharvest.sources.scratch import work_dir
from linkharvest.sources.tables import LINK_TABLE, PRIMARY_STORE, RELATED_TABLE, Tables


def publish_mentions(spark: SparkSession, mentions: DataFrame, folder: str) -> DataFrame:
    """Writes enriched mentions as the latest version of the table in ``folder``, partitioned by day, and reads it back.

    Every run replaces all rows, since new metadata can change any of them. Readers of the version before are not disturbed.
    """
    path = add_version(spark, folder, lambda draft: mentions.hint("rebalance", "day").write.partitionBy("day").parquet(draft))
    return spark.read.parquet(path).select(*mentions.columns)


def enriched_mentions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every tweet's video mention with the video's current metadata, published under ``folder``."""
    t = Tables(spark, base)
    current = current_view(spark, base, "title", "channelId", "categoryId", "publishedAt")
    rows = sharing.enrich(sharing.mentions_of_tweets(t[LINK_TABLE], t.tweets()), current)
    return publish_mentions(spark, rows, folder or work_dir(spark, "enriched_mentions"))


def frontier_by_age(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sharing.by_age(t[LINK_TABLE], t.optional(RELATED_TABLE), t.optional(PRIMARY_STORE))


def channel_recommendation_flow(spark: SparkSession, base: str) -> DataFrame:
    return sharing.channel_flow(Tables(spark, base)[RELATED_TABLE], current_view(spark, base, "channelId"))


def coordinated_sharing(spark: SparkSession, base: str, seconds: int = 3600) -> DataFrame:
    """Pairs of accounts that shared the same video within an hour of each other."""
    return sharing.shared_within(harvest.harvest_keys(Tables(spark, base).tweets()), seconds)


def mentions_as_posted(spark: SparkSession, base: str) -> DataFrame:
    """Every mention with the metadata its video had when the tweet was posted."""
    t = Tables(spark, base)
    versions = stored.versions(narrow_stores(spark, base, "title", "description", "channelId"))
    return sharing.as_posted(sharing.mentions_of_tweets(t[LINK_TABLE], t.tweets()), versions)


def channel_audience_overlap(spark: SparkSession, base: str, least: int = 2) -> DataFrame:
    """Pairs of channels whose videos are shared by the same accounts."""
    shares = harvest.harvest_keys(Tables(spark, base).tweets())
    return sharing.audience_overlap(shares, current_view(spark, base, "channelId"), least)


_SHARES = f"""(SELECT k.tweet_id, k.video_id, l.user_id, l.created_at FROM ({EXTRACT_HARVEST_KEYS_SQL}) k
  JOIN ({TWEET_LINKS_SQL}) l USING (source_table, tweet_id, position) WHERE k.video_id <> '')"""

ENRICHED_MENTIONS_SQL = f"""
WITH tweets AS (
  SELECT tweet_id, min(created_at) AS created_at, min(user_id) AS user_id FROM (
    SELECT tweet_id, created_at, NULL::BIGINT AS user_id FROM validated_url
    UNION ALL SELECT id, created_at, user_id FROM twint_screen_name
    UNION ALL SELECT id, created_at, user_id FROM twint_video_id
    UNION ALL SELECT id, created_at, "user".id FROM tweepy_screen_name
    UNION ALL SELECT id, created_at, "user".id FROM tweepy_video_id) x GROUP BY 1),
mentions AS (
  SELECT tweet_id, video_id, bool_or(s) AS in_stream, bool_or(NOT s) AS in_search FROM (
    SELECT tweet_id, video_id, true AS s FROM ({EXTRACT_PRIMARY_KEYS_SQL}) p WHERE video_id <> ''
    UNION ALL SELECT tweet_id, video_id, false FROM {_SHARES} h) x GROUP BY 1, 2)
SELECT m.*, t.created_at, CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) AS day, t.user_id,
  CASE WHEN c.id IS NULL THEN 'not_collected' WHEN c.available THEN 'available' ELSE 'unavailable' END AS status,
  c.snippet_title AS title, c.snippet_channel_id AS channel_id, c.snippet_category_id AS category_id,
  c.snippet_published_at AS published_at
FROM mentions m JOIN tweets t USING (tweet_id) LEFT JOIN ({CURRENT_SNIPPET_PER_VIDEO_SQL}) c ON c.id = m.video_id
"""

FRONTIER_BY_AGE_SQL = f"""
WITH seen AS (
  SELECT video_id, v.created_at AS moment FROM ({EXTRACT_PRIMARY_KEYS_SQL}) p JOIN validated_url v USING (tweet_id, validated_url)
  UNION ALL SELECT id.videoId, retrieved_at FROM youtube_related_video),
run AS (SELECT max(moment) AS moment FROM (SELECT collected_at AS moment FROM validated_url
        UNION ALL SELECT retrieved_at FROM youtube_related_video) x)
SELECT video_id, min(seen.moment) AS first_seen,
  CAST(floor((epoch_us(any_value(run.moment)) - epoch_us(min(seen.moment))) / 1000000) AS BIGINT) AS age_seconds
FROM seen, run WHERE video_id <> '' AND video_id IN (SELECT video_id FROM ({FRONTIER_INCREMENTAL_SQL}) f) GROUP BY 1
"""

CHANNEL_RECOMMENDATION_FLOW_SQL = f"""
SELECT c.snippet_channel_id AS from_channel, r.snippet.channelId AS to_channel,
  CAST(count(DISTINCT (r.relatedToVideoId, r.id.videoId)) AS BIGINT) AS n_pairs,
  CAST(count(DISTINCT r.relatedToVideoId) AS BIGINT) AS n_from_videos,
  CAST(count(DISTINCT r.id.videoId) AS BIGINT) AS n_to_videos, min(r.rank) AS best_rank
FROM youtube_related_video r LEFT JOIN ({CURRENT_SNIPPET_PER_VIDEO_SQL}) c ON c.id = r.relatedToVideoId
WHERE r.id.videoId IS NOT NULL AND r.snippet.channelId IS NOT NULL GROUP BY 1, 2
"""

COORDINATED_SHARING_SQL = f"""
WITH s AS (SELECT DISTINCT video_id, user_id, epoch_us(created_at) AS t FROM {_SHARES} h WHERE user_id IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(count(DISTINCT video_id) AS BIGINT) AS n_videos,
  CAST(floor(min(abs(a.t - b.t)) / 1000000) AS BIGINT) AS min_gap_seconds
FROM s a JOIN s b USING (video_id) WHERE a.user_id < b.user_id AND abs(a.t - b.t) <= 3600000000 GROUP BY 1, 2
"""

MENTIONS_AS_POSTED_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, retrieved_at ORDER BY (snippet IS NOT NULL) DESC,
      (source = 'primary') DESC, etag DESC NULLS LAST, creation_date DESC NULLS LAST, kind DESC NULLS LAST) AS rn
    FROM (SELECT 'primary' AS source, * FROM collected_video UNION ALL
          SELECT 'complementary', * FROM collected_complementary_video) s
    WHERE id IS NOT NULL AND retrieved_at IS NOT NULL) WHERE rn = 1),
m AS (SELECT tweet_id, video_id, created_at FROM ({ENRICHED_MENTIONS_SQL}) e),
shown AS (
  SELECT m.*, v.retrieved_at, v.snippet, v.id, row_number() OVER (PARTITION BY tweet_id, video_id ORDER BY
      (v.retrieved_at <= m.created_at) DESC NULLS LAST, CASE WHEN v.retrieved_at <= m.created_at THEN v.retrieved_at END DESC,
      v.retrieved_at) AS rn
  FROM m LEFT JOIN v ON v.id = m.video_id),
latest AS (SELECT id, arg_max(snippet IS NOT NULL, retrieved_at) AS available FROM v GROUP BY id)
SELECT tweet_id, video_id, created_at,
  CASE WHEN s.id IS NULL THEN 'none' WHEN retrieved_at <= created_at THEN 'before' ELSE 'after' END AS basis, retrieved_at,
  CASE WHEN s.id IS NOT NULL THEN snippet IS NOT NULL END AS available, snippet.title AS title,
  snippet.description AS description, snippet.channelId AS channel_id,
  coalesce(snippet IS NOT NULL AND NOT l.available, false) AS removed_since
FROM shown s LEFT JOIN latest l ON l.id = s.id WHERE rn = 1
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.snippet_channel_id AS channel, s.user_id FROM {_SHARES} s
  JOIN ({CURRENT_SNIPPET_PER_VIDEO_SQL}) c ON c.id = s.video_id
  WHERE s.user_id IS NOT NULL AND c.snippet_channel_id IS NOT NULL),
n AS (SELECT channel, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT x.channel AS channel_a, y.channel AS channel_b, count(*) AS n_common
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.channel < y.channel GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT channel_a, channel_b, n_common, na.n AS n_a, nb.n AS n_b, n_common / (na.n + nb.n - n_common) AS overlap
FROM p JOIN n na ON na.channel = channel_a JOIN n nb ON nb.channel = channel_b
"""
