"""Mention, quality, graph and approximate reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.functions.urls import sql_invalid, sql_primary_key, sql_qualifies, sql_short, sql_short_key
from linkharvest.operators import approx, graph, mentions, quality
from linkharvest.plans.complementary import EXTRACT_HARVEST_KEYS_SQL, HARVEST_FRONTIER_SQL, TWEET_LINKS_SQL
from linkharvest.plans.primary import FRONTIER_INCREMENTAL_SQL
from linkharvest.plans.complementary import harvest_frontier
from linkharvest.plans.primary import frontier_incremental
from linkharvest.sources.tables import (
    COMPLEMENTARY_STORE, LINK_TABLE, PRIMARY_STORE, RELATED_TABLE, Tables,
)


def _stream(spark, base):
    return mentions.stream_mentions(Tables(spark, base)[LINK_TABLE])


def _search(spark, base):
    return mentions.search_mentions(Tables(spark, base).tweets())


def video_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    return mentions.video_mention_counts(_stream(spark, base), _search(spark, base))


def top_mentioned_videos(spark: SparkSession, base: str) -> DataFrame:
    return mentions.top_mentioned(video_mention_counts(spark, base))


def daily_mentions(spark: SparkSession, base: str) -> DataFrame:
    return mentions.daily_mentions(_stream(spark, base), _search(spark, base))


def user_video_shares(spark: SparkSession, base: str) -> DataFrame:
    return mentions.user_video_shares(_search(spark, base))


def top_sharing_users(spark: SparkSession, base: str) -> DataFrame:
    return mentions.top_sharing_users(user_video_shares(spark, base))


def mention_latency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.mention_latency(t[LINK_TABLE], t[PRIMARY_STORE])


def hashtag_video_pairs(spark: SparkSession, base: str) -> DataFrame:
    return mentions.hashtag_video_pairs(Tables(spark, base).tweets())


def related_edges(spark: SparkSession, base: str) -> DataFrame:
    return mentions.related_edges(Tables(spark, base)[RELATED_TABLE])


def validate_link_sources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.validate_link_sources(t[LINK_TABLE], t[RELATED_TABLE], t.tweets())


def rejected_link_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.rejected_link_summary(Tables(spark, base)[LINK_TABLE])


def keys_missed_by_primary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.keys_missed_by_primary(t[LINK_TABLE], t.optional(PRIMARY_STORE), t.optional(COMPLEMENTARY_STORE))


def key_shape_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.key_shape_audit(frontier_incremental(spark, base), harvest_frontier(spark, base))


def late_link_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_link_rows(Tables(spark, base)[LINK_TABLE])


def dedupe_validated_links(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedupe_validated_links(Tables(spark, base)[LINK_TABLE])


def unified_tweets(spark: SparkSession, base: str) -> DataFrame:
    return quality.unified_tweets(Tables(spark, base).tweets())


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Counts over all links with a key; here, the empty key counts as one."""
    links = Tables(spark, base)[LINK_TABLE]
    keys = links.where(urls.qualifies_primary("validated_url")).select("tweet_id", urls.primary_key("validated_url").alias("video_id"))
    return approx.distinct_keys(keys.where("video_id IS NOT NULL"))


def approx_top_mentioned(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_mentioned(_stream(spark, base))


def approx_mention_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.mention_quantiles(_stream(spark, base))


def approx_daily_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.daily_distinct_users(_search(spark, base))


def related_crawl_depth(spark: SparkSession, base: str, max_depth: int = 3) -> DataFrame:
    t = Tables(spark, base)
    seeds = t[PRIMARY_STORE].where(F.col("snippet").isNotNull()).select(F.col("id").alias("video_id"))
    return graph.crawl_depth(spark, related_edges(spark, base), seeds, max_depth)


def related_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.connected_components(spark, related_edges(spark, base))


def related_video_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.pagerank(spark, related_edges(spark, base))


# Check SQL for DuckDB over views named after the tables.

_PK = sql_primary_key("validated_url")
_STREAM = f"""(SELECT tweet_id, {_PK} AS video_id, created_at FROM validated_url
              WHERE {sql_qualifies('validated_url')} AND {_PK} IS NOT NULL AND {_PK} <> '')"""
_SEARCH = f"""(SELECT k.tweet_id, k.video_id, l.created_at, l.user_id
              FROM ({EXTRACT_HARVEST_KEYS_SQL}) k JOIN ({TWEET_LINKS_SQL}) l
                ON k.source_table = l.source_table AND k.tweet_id = l.tweet_id AND k.position = l.position
              WHERE k.video_id IS NOT NULL AND k.video_id <> '')"""

VIDEO_MENTION_COUNTS_SQL = f"""
SELECT video_id,
  CAST(count(DISTINCT CASE WHEN s = 1 THEN tweet_id END) AS BIGINT) AS stream_tweets,
  CAST(count(DISTINCT CASE WHEN s = 0 THEN tweet_id END) AS BIGINT) AS search_tweets,
  min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT tweet_id, video_id, created_at, 1 AS s FROM {_STREAM} a
      UNION ALL SELECT tweet_id, video_id, created_at, 0 FROM {_SEARCH} b) m GROUP BY video_id
"""

DAILY_MENTIONS_SQL = f"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, source,
  CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_tweets, CAST(count(DISTINCT video_id) AS BIGINT) AS n_keys
FROM (SELECT tweet_id, video_id, created_at, 'stream' AS source FROM {_STREAM} a
      UNION ALL SELECT tweet_id, video_id, created_at, 'search' FROM {_SEARCH} b) m GROUP BY 1, 2
"""

USER_VIDEO_SHARES_SQL = f"""
SELECT user_id, CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_tweets, CAST(count(DISTINCT video_id) AS BIGINT)
  AS n_videos, min(created_at) AS first_share, max(created_at) AS last_share FROM {_SEARCH} s GROUP BY user_id
"""

RELATED_EDGES_SQL = """
SELECT relatedToVideoId AS from_video, id.videoId AS to_video, CAST(min(rank) AS INT) AS best_rank,
       CAST(count(DISTINCT retrieved_at) AS BIGINT) AS n_crawls, min(retrieved_at) AS first_retrieved_at
FROM youtube_related_video WHERE id.videoId IS NOT NULL GROUP BY 1, 2
"""

LATE_LINK_ROWS_SQL = """
SELECT DISTINCT tweet_id, url, validated_url, created_at, collected_at,
       CAST(floor((epoch_us(collected_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM validated_url WHERE epoch_us(collected_at) - epoch_us(created_at) > 3600000000
"""

DEDUPE_VALIDATED_LINKS_SQL = "SELECT DISTINCT tweet_id, url, validated_url, created_at, collected_at FROM validated_url"

MENTION_LATENCY_SQL = f"""
WITH m AS (SELECT {_PK} AS video_id, min(created_at) AS first_mention FROM validated_url
           WHERE {sql_qualifies('validated_url')} AND {_PK} IS NOT NULL GROUP BY 1),
c AS (SELECT id AS video_id, retrieved_at, snippet.publishedAt AS p,
             row_number() OVER (PARTITION BY id ORDER BY retrieved_at, etag DESC NULLS LAST) AS rn
      FROM collected_video WHERE id IS NOT NULL AND snippet IS NOT NULL AND retrieved_at IS NOT NULL)
SELECT m.video_id, first_mention, c.retrieved_at AS first_collected,
  CAST(floor((epoch_us(c.retrieved_at) - epoch_us(first_mention)) / 1000000) AS BIGINT) AS latency_seconds,
  p AS published_at, (epoch_us(first_mention) - epoch_us(p)) / 86400000000.0 AS age_days
FROM m JOIN c ON m.video_id = c.video_id AND c.rn = 1
"""


def predict_unavailable(spark: SparkSession, base: str) -> DataFrame:
    from linkharvest.operators import models

    t = Tables(spark, base)
    return models.predict_unavailable(t[LINK_TABLE], t.optional(RELATED_TABLE), t[PRIMARY_STORE])


def classify_video_category(spark: SparkSession, base: str) -> DataFrame:
    from linkharvest.operators import models
    from linkharvest.plans.stored import current_view

    return models.classify_category(current_view(spark, base))

TOP_MENTIONED_VIDEOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, video_id) AS INT) AS rank, video_id, total FROM (
  SELECT video_id, stream_tweets + search_tweets AS total FROM ({VIDEO_MENTION_COUNTS_SQL}) c
  ORDER BY total DESC, video_id LIMIT 100) t
"""

TOP_SHARING_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_videos DESC, n_tweets DESC, user_id) AS INT) AS rank,
       user_id, n_videos, n_tweets FROM (
  SELECT * FROM ({USER_VIDEO_SHARES_SQL}) u ORDER BY n_videos DESC, n_tweets DESC, user_id LIMIT 50) t
"""

REJECTED_LINK_SUMMARY_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT validated_url) AS BIGINT) AS n_links FROM (
  SELECT validated_url, CASE
    WHEN validated_url IS NULL THEN 'null'
    WHEN {sql_invalid('validated_url')} THEN 'invalid'
    WHEN NOT {sql_qualifies('validated_url')} THEN 'other_host'
    WHEN {_PK} IS NULL THEN 'no_v'
    WHEN {_PK} = '' THEN 'empty_v'
    ELSE 'accepted' END AS reason
  FROM (SELECT DISTINCT tweet_id, validated_url FROM validated_url) d) r GROUP BY reason
"""

UNIFIED_TWEETS_SQL = """
WITH r AS (
  SELECT 'screen_name' AS search_kind, id, true AS t, user_id, created_at, creation_date FROM twint_screen_name
  UNION ALL SELECT 'video_id', id, true, user_id, created_at, creation_date FROM twint_video_id
  UNION ALL SELECT 'screen_name', id, false, "user".id, created_at, creation_date FROM tweepy_screen_name
  UNION ALL SELECT 'video_id', id, false, "user".id, created_at, creation_date FROM tweepy_video_id)
SELECT search_kind, id, bool_or(t) AS in_twint, bool_or(NOT t) AS in_tweepy,
  arg_max(user_id, (t::INT, creation_date, coalesce(user_id, -9223372036854775808), created_at)) AS user_id,
  arg_max(created_at, (t::INT, creation_date, coalesce(user_id, -9223372036854775808), created_at)) AS created_at,
  min(creation_date) AS first_scraped, max(creation_date) AS last_scraped
FROM r GROUP BY 1, 2
"""

STREAM_MENTIONS_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, CAST(count(DISTINCT tweet_id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT video_id) AS BIGINT) AS n_keys FROM {_STREAM} s GROUP BY 1
"""

STREAM_FIRST_SIGHTING_SQL = f"""
SELECT video_id, min(created_at) AS first_seen, arg_min(tweet_id, (created_at, tweet_id)) AS tweet_id
FROM {_STREAM} s GROUP BY 1
"""

SNIPPET_CHANGES_SQL = """
WITH one AS (
  SELECT id, retrieved_at, s FROM (
    SELECT id, retrieved_at, snippet AS s,
           row_number() OVER (PARTITION BY id, retrieved_at ORDER BY etag DESC NULLS LAST, snippet.title DESC NULLS LAST,
                              snippet.description DESC NULLS LAST, snippet.tags DESC NULLS LAST) AS rn
    FROM collected_video WHERE id IS NOT NULL AND retrieved_at IS NOT NULL AND snippet IS NOT NULL) WHERE rn = 1),
seq AS (SELECT id, retrieved_at, s, lag(retrieved_at) OVER w AS prev_retrieved_at, lag(s) OVER w AS p
        FROM one WINDOW w AS (PARTITION BY id ORDER BY retrieved_at))
SELECT id, prev_retrieved_at, retrieved_at,
  s.title IS DISTINCT FROM p.title AS title_changed,
  s.description IS DISTINCT FROM p.description AS description_changed,
  s.tags IS DISTINCT FROM p.tags AS tags_changed
FROM seq WHERE prev_retrieved_at IS NOT NULL
"""

_SHAPE = """CASE WHEN length(video_id) = 0 THEN 'empty' WHEN length(video_id) > 11 THEN 'long'
  WHEN length(video_id) < 11 THEN 'short' WHEN regexp_matches(video_id, '^[A-Za-z0-9_\\-]+$') THEN 'ok'
  ELSE 'bad_chars' END"""

KEY_SHAPE_AUDIT_SQL = f"""
SELECT frontier, shape, CAST(count(*) AS BIGINT) AS n_keys FROM (
  SELECT 'primary' AS frontier, {_SHAPE} AS shape FROM ({FRONTIER_INCREMENTAL_SQL}) p WHERE video_id IS NOT NULL
  UNION ALL
  SELECT 'complementary', {_SHAPE} FROM ({HARVEST_FRONTIER_SQL}) c WHERE video_id IS NOT NULL) s GROUP BY 1, 2
"""

_ROW_KEYS = f"""(
  SELECT tweet_id, video_url, 'host' AS rule, substr({sql_primary_key('video_url')}, 1, 11) AS video_id
  FROM (SELECT DISTINCT tweet_id, validated_url AS video_url FROM validated_url) d WHERE {sql_qualifies('video_url')}
  UNION ALL
  SELECT tweet_id, video_url, 'short', {sql_short_key('video_url')}
  FROM (SELECT DISTINCT tweet_id, validated_url AS video_url FROM validated_url) d WHERE {sql_short('video_url')})"""

KEYS_MISSED_BY_PRIMARY_SQL = f"""
SELECT video_id, CAST(count(DISTINCT (tweet_id, video_url)) AS BIGINT) AS n_rows, bool_or(rule = 'short') AS by_short
FROM {_ROW_KEYS} k
WHERE video_id IS NOT NULL AND video_id <> ''
  AND video_id NOT IN (SELECT {_PK} FROM validated_url WHERE {sql_qualifies('validated_url')} AND {_PK} IS NOT NULL)
  AND video_id NOT IN (SELECT id FROM collected_video WHERE id IS NOT NULL)
  AND video_id NOT IN (SELECT id FROM collected_complementary_video WHERE id IS NOT NULL)
GROUP BY video_id
"""

_TAGNORM = "nullif(lower(trim(nfc_normalize({x}), ' \t\n\r\x0b\x0c')), '')"

HASHTAG_VIDEO_PAIRS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT tweet_id, hashtag FROM (
    SELECT id AS tweet_id, regexp_replace({_TAGNORM.format(x='h')}, '^#', '') AS hashtag FROM (
      SELECT id, unnest(hashtags) AS h FROM twint_screen_name UNION ALL
      SELECT id, unnest(hashtags) FROM twint_video_id UNION ALL
      SELECT id, unnest(entities.hashtags).text FROM tweepy_screen_name UNION ALL
      SELECT id, unnest(entities.hashtags).text FROM tweepy_video_id) r) n
  WHERE hashtag IS NOT NULL AND hashtag <> ''),
keys AS (SELECT DISTINCT tweet_id, video_id FROM {_SEARCH} s)
SELECT hashtag, video_id, CAST(count(*) AS BIGINT) AS n_tweets FROM tags JOIN keys USING (tweet_id) GROUP BY 1, 2
"""


def _keyed_tweet(u: str) -> str:
    return (f"coalesce(({sql_qualifies(u)} AND coalesce(substr({sql_primary_key(u)}, 1, 11), '') <> '') OR "
            f"({sql_short(u)} AND coalesce({sql_short_key(u)}, '') <> ''), false)")


def _repeats_sql(name: str) -> str:
    return (f"SELECT '{name}' AS source_table, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS n_repeated FROM {name}")


def _links_sql(name: str, values: str, keyed: str) -> str:
    return (f"SELECT '{name}' AS source_table, CAST(count(*) AS BIGINT) AS n_links, "
            f"CAST(count(*) FILTER (WHERE link IS NULL) AS BIGINT) AS n_null_links, "
            f"CAST(count(*) FILTER (WHERE {keyed}) AS BIGINT) AS n_keyed FROM ({values}) v")


_LINK_VALUES = {
    "validated_url": ("SELECT validated_url AS link FROM validated_url",
                      f"coalesce({sql_qualifies('link')} AND coalesce({sql_primary_key('link')}, '') <> '', false)"),
    "youtube_related_video": ("SELECT id.videoId AS link FROM youtube_related_video",
                              "coalesce(link <> '', false)"),
    "twint_screen_name": ("SELECT unnest(urls) AS link FROM twint_screen_name", _keyed_tweet("link")),
    "twint_video_id": ("SELECT unnest(urls) AS link FROM twint_video_id", _keyed_tweet("link")),
    "tweepy_screen_name": ("SELECT unnest(entities.urls).expanded_url AS link FROM tweepy_screen_name",
                           _keyed_tweet("link")),
    "tweepy_video_id": ("SELECT unnest(entities.urls).expanded_url AS link FROM tweepy_video_id",
                        _keyed_tweet("link")),
}

VALIDATE_LINK_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT r.*, l.n_links, l.n_null_links, l.n_keyed FROM ({_repeats_sql(n)}) r "
    f"JOIN ({_links_sql(n, v, k)}) l USING (source_table)"
    for n, (v, k) in _LINK_VALUES.items())
