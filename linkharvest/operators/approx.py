"""Approximate reports over the link stream, for dashboards at any scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge partial sketches map-side; quantiles use Spark's mergeable quantile
summaries (``percentile_approx``). Heavy hitters are counted exactly, because a
combinable count per key already reduces each key to one row per task before
the shuffle, and the one-percent threshold keeps the output at most 100 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.operators.mentions import KEY, utc_date

# Relative standard deviation of the distinct-count sketches; well inside the
# 2% and 3% error the reports promise.
SKETCH_RSD = 0.005
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def distinct_keys(stream: DataFrame) -> DataFrame:
    """stream: rule P rows (tweet_id, video_id) with non-NULL keys."""
    return stream.agg(
        F.approx_count_distinct(KEY, SKETCH_RSD).cast("double").alias("approx_keys"),
        F.approx_count_distinct("tweet_id", SKETCH_RSD).cast("double").alias("approx_tweets"),
    )


def top_mentioned(stream: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the distinct (tweet, key) mentions."""
    per_key = stream.select("tweet_id", KEY).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    # The total is summed from the per-key counts, so the pairs are shuffled once.
    total = per_key.agg(F.sum("n")).scalar()
    return per_key.select(KEY, (F.col("n") / total).alias("approx_share")).where(
        F.col("approx_share") >= min_share)


def mention_quantiles(stream: DataFrame, accuracy: int = 100_000) -> DataFrame:
    per_key = stream.select("tweet_id", KEY).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("m"))
    qs = per_key.agg(F.percentile_approx("m", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double"))


def daily_distinct_users(search: DataFrame) -> DataFrame:
    """search: (tweet_id, video_id, created_at, user_id) rows with non-empty keys."""
    return search.groupBy(utc_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).cast("double").alias("approx_users"))
