"""Enriched mentions, frontier ages, channel flows and coordinated sharing."""

import bisect
import datetime as dt
import itertools
import os
import random
import time
import uuid

import pytest
from pyspark.sql import functions as F

from linkharvest.operators import sharing
from linkharvest.plans import sharing as plans
from linkharvest.sources.publishing import names
from tests.compare import assert_same_bag, duck, spark_rows

CASES = [(plans.enriched_mentions, plans.ENRICHED_MENTIONS_SQL), (plans.frontier_by_age, plans.FRONTIER_BY_AGE_SQL),
         (plans.channel_recommendation_flow, plans.CHANNEL_RECOMMENDATION_FLOW_SQL),
         (plans.coordinated_sharing, plans.COORDINATED_SHARING_SQL), (plans.mentions_as_posted, plans.MENTIONS_AS_POSTED_SQL),
         (plans.channel_audience_overlap, plans.CHANNEL_AUDIENCE_OVERLAP_SQL)]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)


def test_rerun_replaces_the_published_mentions(spark, sf, scratch):
    folder = os.path.join(scratch, f"mentions-{uuid.uuid4().hex[:8]}")
    first = plans.enriched_mentions(spark, sf, folder)
    rows = sorted(map(repr, spark_rows(first)))
    again = plans.enriched_mentions(spark, sf, folder)
    assert sorted(map(repr, spark_rows(again))) == rows == sorted(map(repr, spark_rows(first)))
    versions = names(spark, folder)
    assert versions == ["v00000001", "v00000002"]
    assert all(n.startswith(("day=", "_SUCCESS")) for n in names(spark, f"{folder}/{versions[-1]}"))


def test_shares_within_a_time_equal_brute_force(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 3, 1, 23, 50)
    rows = [(draw.choice(["v", "w", "V"]), draw.randrange(25), start + dt.timedelta(seconds=draw.randrange(0, 9000, 5)))
            for _ in range(500)]
    rows += [("v", None, start), (None, 1, start), ("", 2, start), ("", 3, start), ("x", 1, start), ("x", 2, start + dt.timedelta(seconds=60)),
             ("y", 1, start), ("y", 2, start + dt.timedelta(seconds=60, microseconds=1))]
    want = {}
    for v, a, t in rows:
        for w, b, u in rows:
            if v and v == w and a is not None and b is not None and a < b and abs(t - u) <= dt.timedelta(seconds=60):
                want.setdefault((a, b), {}).setdefault(v, []).append(abs(t - u))
    got = sharing.shared_within(spark.createDataFrame(rows, "video_id string, user_id bigint, created_at timestamp"), 60)
    assert {(r.user_a, r.user_b): (r.n_videos, r.min_gap_seconds) for r in got.collect()} == {
        pair: (len(x), int(min(map(min, x.values())).total_seconds())) for pair, x in want.items()}


def test_a_viral_video_that_is_fetched_often_shows_the_metadata_of_each_time(spark):
    n, start = 30_000, dt.datetime(2024, 3, 1)
    at = [start + dt.timedelta(seconds=997 * i % (40 * 86_400)) for i in range(n)]  # spread over forty days
    fetched = [start + dt.timedelta(hours=30, seconds=60 * i) for i in range(n)]
    when = lambda seconds: F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + seconds)
    mentions = spark.range(n).select(F.col("id").alias("tweet_id"), F.lit("v").alias("video_id"),
                                     when(F.col("id") * 997 % (40 * 86_400)).alias("created_at"))
    versions = spark.range(n).select(
        F.lit("v").alias("id"), when(F.lit(30 * 3600) + F.col("id") * 60).alias("retrieved_at"), F.when(F.col("id") % 7 != 1, F.struct(
            F.concat(F.lit("t"), "id").alias("title"), F.lit("d").alias("description"), F.lit("c").alias("channelId"))).alias("snippet"))
    began = time.monotonic()
    got = {r.tweet_id: (r.basis, r.retrieved_at, r.available, r.title) for r in sharing.as_posted(mentions, versions).collect()}
    assert time.monotonic() - began < 60  # comparing every mention with every version takes minutes
    for i in range(n):
        j = bisect.bisect_right(fetched, at[i]) - 1
        k = max(j, 0)
        assert got[i] == ("after" if j < 0 else "before", fetched[k], k % 7 != 1, f"t{k}" if k % 7 != 1 else None)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_audiences_in_common_equal_brute_force(spark, least):
    draw = random.Random(least)
    audience = {c: {u for u in range(12) if draw.random() < (0.9 if u < 2 else 0.15)} for c in range(25)}
    shares = spark.createDataFrame([(f"v{c}", u) for c, of in audience.items() for u in of], "video_id string, user_id bigint")
    current = spark.createDataFrame([(f"v{c}", f"c{c:02d}") for c in audience], "id string, c string").select(
        "id", F.struct(F.col("c").alias("channelId")).alias("snippet"))
    want = {(f"c{a:02d}", f"c{b:02d}"): (len(x & y), len(x), len(y))
            for (a, x), (b, y) in itertools.combinations(audience.items(), 2) if len(x & y) >= least}
    got = sharing.audience_overlap(shares, current, least).collect()
    assert {(r.channel_a, r.channel_b): (r.n_common, r.n_a, r.n_b) for r in got} == want and len(got) == len(want)


def test_one_account_that_shares_all_channels_does_not_pair_them_up(spark):
    n = 20_000
    shares = spark.range(n).select(F.concat(F.lit("v"), "id").alias("video_id"), F.explode(F.array(F.lit(-1), F.col("id"))).alias("user_id"))
    shares = shares.unionByName(spark.createDataFrame([("v1", 0), ("v2", 0)], "video_id string, user_id bigint"))
    current = spark.range(n).select(F.concat(F.lit("v"), "id").alias("id"), F.struct(F.concat(F.lit("c"), "id").alias("channelId")).alias("snippet"))
    began = time.monotonic()
    got = sharing.audience_overlap(shares, current).collect()
    assert time.monotonic() - began < 60  # the account alone gives two hundred million pairs
    assert {(r.channel_a, r.channel_b, r.n_common) for r in got} == {("c0", "c1", 2), ("c0", "c2", 2), ("c1", "c2", 2)}
