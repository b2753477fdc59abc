"""Mentions with what is known about their videos, and who spreads videos together.

Every join on a video key meets a few viral videos that hold a large share of the
rows. The metadata side is staged before it is joined, so that adaptive execution can
split such a key on the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.operators import frontier, harvest
from linkharvest.operators.mentions import KEY, nonempty, utc_date
from linkharvest.sources.scratch import shared_dir


def mentions_of_tweets(links: DataFrame, tweets: dict[str, DataFrame]) -> DataFrame:
    """One row per (tweet_id, video_id), with in_stream, in_search, created_at and user_id.

    The earliest time and the least account of all rows of a tweet count, whatever
    links they hold. One aggregation per tweet finds these and gathers its few keys.
    """
    key = F.when(urls.qualifies_primary("validated_url"), urls.primary_key("validated_url"))
    none = F.lit(None).cast("string")
    rows = [links.select("tweet_id", "created_at", F.lit(None).cast("bigint").alias("user_id"), key.alias("s"), none.alias("h")),
            harvest.harvest_keys(tweets).select("tweet_id", "created_at", "user_id", none.alias("s"), F.col(KEY).alias("h"))]
    for df in tweets.values():
        user = F.col("user.id") if "user" in df.columns else F.col("user_id")
        rows.append(df.select(F.col("id").alias("tweet_id"), "created_at", user.cast("bigint").alias("user_id"),
                              none.alias("s"), none.alias("h")))
    of_tweet = reduce(DataFrame.unionByName, rows).groupBy("tweet_id").agg(
        F.min("created_at").alias("created_at"), F.min("user_id").alias("user_id"),
        *(F.collect_set(F.when(nonempty(F.col(c)), F.col(c))).alias(c) for c in ("s", "h")))
    return of_tweet.select("*", F.explode(F.array_union("s", "h")).alias(KEY)).select(
        "tweet_id", KEY, F.array_contains("s", F.col(KEY)).alias("in_stream"),
        F.array_contains("h", F.col(KEY)).alias("in_search"), "created_at", "user_id")


def enrich(mentions: DataFrame, current: DataFrame) -> DataFrame:
    """Adds the day and the current metadata of its video to every mention; mentions of unknown videos stay."""
    shared_dir(mentions.sparkSession)
    snippet = F.col("snippet")
    known = current.select(
        F.col("id").alias("known"), F.when(snippet.isNotNull(), "available").otherwise("unavailable").alias("status"),
        snippet["title"].alias("title"), snippet["channelId"].alias("channel_id"),
        snippet["categoryId"].alias("category_id"), snippet["publishedAt"].alias("published_at")).checkpoint()
    return mentions.join(known, F.col(KEY) == F.col("known"), "left").select(
        "tweet_id", KEY, "in_stream", "in_search", "created_at", utc_date("created_at").alias("day"), "user_id",
        F.coalesce("status", F.lit("not_collected")).alias("status"), "title", "channel_id", "category_id", "published_at")


def by_age(links: DataFrame, related: DataFrame | None, collected: DataFrame | None, run_time=None) -> DataFrame:
    """Keys to look up, with the time of their first mention and their age in seconds at ``run_time``.

    By default, the run takes place when the latest row of the sources arrived.
    """
    seen = [links.where(urls.qualifies_primary("validated_url")).select(
        urls.primary_key("validated_url").alias(KEY), F.col("created_at").alias("at"))]
    arrived = [links.select(F.col("collected_at").alias("at"))]
    if related is not None:
        seen.append(related.select(F.col("id.videoId").alias(KEY), F.col("retrieved_at").alias("at")))
        arrived.append(related.select(F.col("retrieved_at").alias("at")))
    first = frontier.union_sources(seen).where(nonempty(F.col(KEY))).groupBy(KEY).agg(
        F.min("at").alias("first_seen"), F.count(F.lit(1)).alias("n"))
    now = F.lit(run_time) if run_time is not None else frontier.union_sources(arrived).agg(F.max("at")).scalar()
    todo = frontier.exclude_known(first, frontier.known_ids(collected), pin_col="n")
    age = F.floor((F.unix_micros(now) - F.unix_micros("first_seen")) / 1_000_000)
    return todo.select(KEY, "first_seen", age.cast("bigint").alias("age_seconds"))


def channel_flow(related: DataFrame, current: DataFrame) -> DataFrame:
    """How often related-video results lead from one channel's videos to another's; an unknown first channel is NULL."""
    shared_dir(related.sparkSession)
    pairs = related.where(F.col("id.videoId").isNotNull() & F.col("snippet.channelId").isNotNull()).groupBy(
        F.col("relatedToVideoId").alias("a"), F.col("id.videoId").alias("b"), F.col("snippet.channelId").alias("to_channel")).agg(
        F.min("rank").alias("rank"))
    channels = current.select("id", F.col("snippet.channelId").alias("from_channel")).where("from_channel IS NOT NULL").checkpoint()
    return pairs.join(channels, F.col("a") == F.col("id"), "left").groupBy("from_channel", "to_channel").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("a").alias("n_from_videos"),
        F.count_distinct("b").alias("n_to_videos"), F.min("rank").cast("int").alias("best_rank"))


def shared_within(shares: DataFrame, seconds: int = 3600) -> DataFrame:
    """Pairs of accounts that shared a video at most ``seconds`` apart: user_a < user_b, n_videos, min_gap_seconds.

    shares: video_id, user_id, created_at; rows with a NULL or an empty key take no part.
    Time is cut into slots of that length, and a share meets only those of its own and the next slot. So a
    viral video is spread over as many groups as it has slots, and shares far apart are never compared.
    """
    width = seconds * 1_000_000
    rows = shares.where(nonempty(F.col(KEY)) & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        KEY, "user_id", F.unix_micros("created_at").alias("t")).distinct()
    slot = F.floor(F.col("t") / F.lit(max(width, 1)))
    first = rows.select(KEY, F.col("user_id").alias("u"), F.col("t").alias("from"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    gap = F.col("t") - F.col("from")
    later = rows.withColumn("slot", slot).join(first, [KEY, "slot"]).where(
        (F.col("u") != F.col("user_id")) & gap.between(0, width))
    per_video = later.groupBy(F.least("u", "user_id").alias("user_a"), F.greatest("u", "user_id").alias("user_b"), KEY).agg(
        F.min(gap).alias("gap"))
    return per_video.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_videos"), F.floor(F.min("gap") / 1_000_000).cast("bigint").alias("min_gap_seconds"))


def as_posted(mentions: DataFrame, versions: DataFrame) -> DataFrame:
    """The metadata that each mention's video had when the tweet was posted, or else the first that was fetched after it.

    mentions: tweet_id, video_id, created_at; versions: see ``stored.versions``. basis tells which one it is
    (before, after, none). A viral video has many mentions and is fetched often, so its mentions are never
    compared with all its versions: each of its days is sorted by time on its own, and begins with the
    version that was the latest before that day.
    """
    shared_dir(mentions.sparkSession)
    known = versions.select(
        F.col("id").alias(KEY), "retrieved_at", F.col("snippet").isNotNull().alias("available"), F.col("snippet.title").alias("title"),
        F.col("snippet.description").alias("description"), F.col("snippet.channelId").alias("channel_id")).checkpoint()
    # a mention without a time comes before all versions
    day = F.coalesce(F.floor(F.unix_micros("at") / 86_400_000_000), F.lit(-1 << 40)).alias("day")
    mine = mentions.select("tweet_id", KEY, F.col("created_at").alias("at"), F.lit(None).cast("timestamp").alias("fetched"),
                           F.lit(None).cast("boolean").alias("available"))
    fetches = known.select(F.lit(None).cast("bigint").alias("tweet_id"), KEY, F.col("retrieved_at").alias("at"),
                           F.col("retrieved_at").alias("fetched"), "available")
    events = mine.withColumn("mention", F.lit(True)).unionByName(fetches.withColumn("mention", F.lit(False))).select("*", day)
    video = Window.partitionBy(KEY)
    days = events.groupBy(KEY, "day").agg(
        F.min("fetched").alias("first"), F.max("fetched").alias("last"), F.max_by("available", "fetched").alias("available")).select(
        KEY, "day", F.min("first").over(video).alias("first"), F.max_by("available", "last").over(video).alias("still"),
        F.max("last").over(video.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    so_far = Window.partitionBy(KEY, "day").orderBy("at", "mention").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shown = events.select("tweet_id", KEY, "day", "at", "mention", F.max("fetched").over(so_far).alias("fetched")).where("mention").join(
        days, [KEY, "day"]).select(
        "tweet_id", KEY, F.col("at").alias("created_at"), F.coalesce("fetched", "carried", "first").alias("retrieved_at"), "still")
    basis = F.when(F.col("retrieved_at").isNull(), "none").when(F.col("retrieved_at") <= F.col("created_at"), "before").otherwise("after")
    return shown.join(known, [KEY, "retrieved_at"], "left").select(
        "tweet_id", KEY, "created_at", basis.alias("basis"), "retrieved_at", "available", "title", "description", "channel_id",
        F.coalesce(F.col("available") & ~F.col("still"), F.lit(False)).alias("removed_since"))


def audience_overlap(shares: DataFrame, current: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of channels whose videos at least ``least`` accounts shared both, with the sizes of their audiences.

    A very busy account shares most channels, and pairing up all of these would give pairs that have nothing else in
    common. So each channel sets its ``least - 1`` busiest accounts aside, and only the others make pairs. No pair is
    lost: of ``least`` accounts in common, the least busy one is set aside by neither channel. The
    accounts set aside are then counted for the pairs found.
    """
    shared_dir(shares.sparkSession)
    channels = current.select("id", F.col("snippet.channelId").alias("channel")).where("channel IS NOT NULL").checkpoint()
    audience = shares.where(nonempty(F.col(KEY)) & F.col("user_id").isNotNull()).select(KEY, "user_id").distinct().join(
        channels, F.col(KEY) == F.col("id")).select("channel", "user_id").distinct().checkpoint()
    sizes = audience.groupBy("channel").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint()
    members = audience.join(sizes.select("channel"), "channel").checkpoint()
    width = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("width"))
    busiest = Window.partitionBy("channel").orderBy(F.desc("width"), "user_id")
    aside = members.join(width, "user_id").withColumn("place", F.row_number().over(busiest)).where(
        F.col("place") < least).select("channel", "user_id").checkpoint()
    others = members.join(aside, ["channel", "user_id"], "left_anti").checkpoint()
    a, b = (others.select("user_id", F.col("channel").alias(f"channel_{x}")) for x in "ab")
    pairs = a.join(b, "user_id").where("channel_a < channel_b").groupBy("channel_a", "channel_b").agg(F.count(F.lit(1)).alias("n"))
    about = sizes.join(aside.groupBy("channel").agg(F.collect_list("user_id").alias("aside")), "channel", "left").select(
        "channel", "n", F.coalesce("aside", F.array().cast("array<bigint>")).alias("aside"))
    for x in "ab":
        pairs = pairs.join(about.select(F.col("channel").alias(f"channel_{x}"), F.col("n").alias(f"n_{x}"),
                                        F.col("aside").alias(f"aside_{x}")), f"channel_{x}")
    # an account that only one of the two set aside is in common when it is among the others of the second
    asked = F.concat(*(F.transform(F.array_except(f"aside_{x}", f"aside_{y}"), lambda u: F.struct(
        F.col(f"channel_{y}").alias("channel"), u.alias("user_id"))) for x, y in ("ab", "ba")))
    found = pairs.select("channel_a", "channel_b", "n_a", "n_b", (F.col("n") + F.size(F.array_intersect("aside_a", "aside_b"))).alias("n"),
                         F.explode_outer(asked).alias("asked")).select("*", "asked.*").join(
        others.withColumn("common", F.lit(1)), ["channel", "user_id"], "left")
    return found.groupBy("channel_a", "channel_b").agg(
        (F.max("n") + F.count("common")).alias("n_common"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b")).where(
        F.col("n_common") >= least).withColumn("overlap", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common")))
