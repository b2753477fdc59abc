"""Reports over the current view of collected metadata (one row per video)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.text import normalize_tag
from linkharvest.sources.scratch import ship_library


def _found(cur: DataFrame) -> DataFrame:
    return cur.where(F.col("snippet").isNotNull())


def channel_video_counts(cur: DataFrame) -> DataFrame:
    return _found(cur).where(F.col("snippet.channelId").isNotNull()).groupBy(
        F.col("snippet.channelId").alias("channel_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_videos"),
        F.min("snippet.publishedAt").alias("first_published"),
        F.max("snippet.publishedAt").alias("last_published"),
        F.sum((F.col("snippet.liveBroadcastContent") == "live").cast("long")).cast("bigint").alias("live_videos"),
    ).withColumn("live_videos", F.coalesce("live_videos", F.lit(0)).cast("bigint"))


def category_counts(cur: DataFrame) -> DataFrame:
    return _found(cur).groupBy(F.col("snippet.categoryId").alias("category_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_videos"),
        F.count_distinct("snippet.channelId").cast("bigint").alias("n_channels"),
    )


def tag_counts(cur: DataFrame) -> DataFrame:
    ship_library(cur.sparkSession)
    tags = cur.where(F.col("snippet.tags").isNotNull()).select(
        "id", F.explode("snippet.tags").alias("tag"))
    norm = tags.select("id", normalize_tag(F.col("tag")).alias("tag")).where(F.col("tag").isNotNull())
    return norm.groupBy("tag").agg(F.count_distinct("id").cast("bigint").alias("n_videos"))


def language_mix(cur: DataFrame) -> DataFrame:
    return _found(cur).groupBy(
        F.col("snippet.defaultLanguage").alias("default_language"),
        F.col("snippet.defaultAudioLanguage").alias("audio_language"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_videos"))
