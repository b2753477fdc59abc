"""Who mentions which videos, and when: reports over the link stream and tweet searches.

A mention is a (tweet, key) pair. Distinct counts are computed in two
combinable stages: first one row per (key, kind, tweet) with the tweet's time,
then sums per key. Both stages aggregate partially on the map side, so a viral
key or a very active account is reduced before each shuffle, and no exact
``count(DISTINCT)`` expands rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.functions.text import normalize_hashtag
from linkharvest.operators import harvest

KEY = "video_id"


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def stream_mentions(links: DataFrame, link_col: str = "validated_url") -> DataFrame:
    """(tweet_id, video_id, created_at) rows from rule P, non-empty keys, repeats kept."""
    key = urls.primary_key(link_col)
    return links.where(urls.qualifies_primary(link_col)).select("tweet_id", key.alias(KEY), "created_at").where(
        nonempty(F.col(KEY)))


def search_mentions(tweets: dict[str, DataFrame]) -> DataFrame:
    """(tweet_id, video_id, created_at, user_id) rows from rules H and S, non-empty keys."""
    k = harvest.harvest_keys(tweets)
    return k.where(nonempty(F.col(KEY))).select("tweet_id", KEY, "created_at", "user_id")


def video_mention_counts(stream: DataFrame, search: DataFrame) -> DataFrame:
    both = stream.select("tweet_id", KEY, "created_at", F.lit(1).alias("s")).unionByName(
        search.select("tweet_id", KEY, "created_at", F.lit(0).alias("s")))
    per_tweet = both.groupBy(KEY, "s", "tweet_id").agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    return per_tweet.groupBy(KEY).agg(
        F.sum("s").cast("bigint").alias("stream_tweets"),
        F.sum(1 - F.col("s")).cast("bigint").alias("search_tweets"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


def top_mentioned(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most tweets; a top-k (no global sort of all keys)."""
    total = (F.col("stream_tweets") + F.col("search_tweets")).alias("total")
    top = counts.select(KEY, total).orderBy(F.col("total").desc(), F.col(KEY).asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, F.col("total").cast("bigint"))


def daily_mentions(stream: DataFrame, search: DataFrame) -> DataFrame:
    both = stream.select("tweet_id", KEY, "created_at", F.lit("stream").alias("source")).unionByName(
        search.select("tweet_id", KEY, "created_at", F.lit("search").alias("source")))
    d = both.select(utc_date("created_at").alias("day"), "source", "tweet_id", KEY)
    return d.groupBy("day", "source").agg(
        F.count_distinct("tweet_id").cast("bigint").alias("n_tweets"),
        F.count_distinct(KEY).cast("bigint").alias("n_keys"),
    )


def user_video_shares(search: DataFrame) -> DataFrame:
    """Per account: tweets with video keys, distinct videos, first and last share.

    The distinct counts are planned as one expand-and-aggregate, keyed by
    (user, tweet) and (user, key) first, so the very active account is spread
    over many tasks before its final per-user row is formed.
    """
    return search.groupBy("user_id").agg(
        F.count_distinct("tweet_id").cast("bigint").alias("n_tweets"),
        F.count_distinct(KEY).cast("bigint").alias("n_videos"),
        F.min("created_at").alias("first_share"),
        F.max("created_at").alias("last_share"),
    )


def top_sharing_users(shares: DataFrame, n: int = 50) -> DataFrame:
    order = [F.col("n_videos").desc(), F.col("n_tweets").desc(), F.col("user_id").asc()]
    top = shares.select("user_id", "n_videos", "n_tweets").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "n_videos", "n_tweets")


def mention_latency(links: DataFrame, collected: DataFrame) -> DataFrame:
    key = urls.primary_key("validated_url")
    first = links.where(urls.qualifies_primary("validated_url")).select(key.alias(KEY), "created_at").where(
        F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("created_at").alias("first_mention"))
    rows = collected.where(F.col("id").isNotNull() & F.col("snippet").isNotNull() & F.col("retrieved_at").isNotNull())
    # Earliest retrieval, ties to the greater etag: max over (-time, etag).
    order = F.struct((-F.unix_micros("retrieved_at")).alias("t"), F.col("etag").alias("e"))
    got = rows.groupBy(F.col("id").alias(KEY)).agg(
        F.min("retrieved_at").alias("first_collected"),
        F.max_by(F.col("snippet.publishedAt"), order).alias("published_at"))
    j = first.join(got, KEY)
    micros = F.unix_micros("first_collected") - F.unix_micros("first_mention")
    return j.select(
        KEY, "first_mention", "first_collected",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("latency_seconds"),
        "published_at",
        ((F.unix_micros("first_mention") - F.unix_micros("published_at")) / F.lit(86_400_000_000.0)).alias("age_days"),
    )


def tweet_hashtags(tweets: dict[str, DataFrame]) -> DataFrame:
    """(tweet_id, hashtag) pairs, normalized, across the four tables."""
    from linkharvest.sources.scratch import ship_library

    ship_library(next(iter(tweets.values())).sparkSession)
    parts = []
    for name, df in tweets.items():
        if "entities" in df.columns:
            tags = df.select(F.col("id").alias("tweet_id"), F.explode("entities.hashtags.text").alias("raw"))
        else:
            tags = df.select(F.col("id").alias("tweet_id"), F.explode("hashtags").alias("raw"))
        parts.append(tags)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select("tweet_id", normalize_hashtag(F.col("raw")).alias("hashtag")).where(
        F.col("hashtag").isNotNull()).distinct()


def hashtag_video_pairs(tweets: dict[str, DataFrame]) -> DataFrame:
    """Tweets per (hashtag, key): hashtags and keys of a tweet paired on tweet id."""
    keys = search_mentions(tweets).select("tweet_id", KEY).distinct()
    tags = tweet_hashtags(tweets)
    return tags.join(keys, "tweet_id").groupBy("hashtag", KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tweets"))


def related_edges(related: DataFrame) -> DataFrame:
    r = related.where(F.col("id.videoId").isNotNull())
    per_crawl = r.groupBy(F.col("relatedToVideoId").alias("from_video"), F.col("id.videoId").alias("to_video"),
                          "retrieved_at").agg(F.min("rank").alias("rank"))
    return per_crawl.groupBy("from_video", "to_video").agg(
        F.min("rank").cast("int").alias("best_rank"),
        F.count("retrieved_at").cast("bigint").alias("n_crawls"),
        F.min("retrieved_at").alias("first_retrieved_at"),
    )
