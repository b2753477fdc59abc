"""The learned reports recover a signal planted in small, made-up tables (held-out accuracy)."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from linkharvest.functions.records import SNIPPET_SCHEMA
from linkharvest.operators import models

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_unavailability_model_learns_planted_signal(spark):
    rnd = random.Random(7)
    links, related, stored = [], [], []
    for i in range(600):
        key = f"k{i:010d}"
        gone = i % 3 == 0
        # made up for the test: available keys are shared often in the stream, unavailable
        # ones only show up among related videos
        if gone:
            related.append((f"s{i}", rnd.randint(20, 50), key))
        else:
            for j in range(rnd.randint(3, 6)):
                links.append((i * 10 + j, f"https://www.youtube.com/watch?v={key}", T0, T0))
        if i < 500:
            stored.append((key, None if gone else "t"))
    ldf = spark.createDataFrame(links, "tweet_id long, validated_url string, created_at timestamp, collected_at timestamp")
    rdf = spark.createDataFrame(related, "relatedToVideoId string, rank int, v string").select(
        "relatedToVideoId", "rank", F.struct(F.col("v").alias("videoId")).alias("id"))
    sdf = spark.createDataFrame(stored, "id string, t string").select(
        "id", F.lit(T0).alias("retrieved_at"),
        F.when(F.col("t").isNotNull(), F.struct(F.col("t").alias("title")).cast(
            "struct<title:string>")).alias("snippet"))
    out = models.predict_unavailable(ldf, rdf, sdf)
    test = out.where("split = 'test'").collect()
    assert len(test) > 50
    acc = sum((r.label == 1.0) == r.predicted_unavailable for r in test) / len(test)
    assert acc > 0.9
    frontier = out.where("split = 'frontier'").collect()
    assert len(frontier) == 100 and all(0.0 <= r.p_unavailable <= 1.0 for r in frontier)


def test_unavailability_is_predicted_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    links = spark.range(60).select(
        F.col("id").alias("tweet_id"), F.concat(F.lit("https://www.youtube.com/watch?v=k"), F.col("id") % 40).alias("validated_url"),
        F.lit(T0).alias("created_at"), F.lit(T0).alias("collected_at"))
    stored = spark.range(30).select(
        F.concat(F.lit("k"), "id").alias("id"), F.lit(T0).alias("retrieved_at"),
        F.when(F.col("id") % 2 == 0, F.struct(F.lit("t").alias("title"))).alias("snippet"))
    out = models.predict_unavailable(links, None, stored).where("split = 'frontier'").collect()
    assert {r.video_id for r in out} == {f"k{i}" for i in range(30, 40)}


def test_category_model_learns_planted_signal(spark):
    rnd = random.Random(11)
    # made-up vocabularies: each category has its own words, plus shared noise
    vocab = {"10": "song album guitar drum chorus lyric".split(), "20": "game level boss quest pixel score".split(),
             "25": "news report minister vote budget court".split()}
    noise = "the a of daily new best top".split()
    rows = []
    for i in range(900):
        cat = rnd.choice(sorted(vocab))
        words = rnd.sample(vocab[cat], 3) + rnd.sample(noise, 3)
        rows.append((f"v{i:010d}", cat, " ".join(words), rnd.sample(vocab[cat], 2)))
    df = spark.createDataFrame(rows, "id string, c string, t string, g array<string>").select(
        "id", F.struct(F.col("t").alias("title"), F.col("c").alias("categoryId"), F.col("g").alias("tags"))
        .alias("snippet"))
    df = df.withColumn("snippet", F.struct(*[
        (F.col(f"snippet.{f.name}") if f.name in ("title", "categoryId", "tags") else F.lit(None)).cast(f.dataType)
        .alias(f.name) for f in SNIPPET_SCHEMA.fields]))
    out = models.classify_category(df)
    test = out.where("split = 'test'").collect()
    assert len(test) > 100
    acc = sum(r.category_id == r.predicted_category for r in test) / len(test)
    assert acc > 0.9
