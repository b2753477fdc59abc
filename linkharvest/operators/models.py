"""Learned reports: will a key come back unavailable, and which category is a video.

Both train and score with ``pyspark.ml`` estimators on DataFrames; features are
computed with joins and aggregations on the key, and the train/test split is a
hash of the key, so a run is repeatable and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.operators import frontier
from linkharvest.sources.scratch import work_dir

KEY = "video_id"
KEY_FEATURES = ["n_links", "n_tweets", "n_related", "best_rank", "in_stream", "in_related", "key_len",
                "key_ok", "late_share", "days_seen"]


def key_features(links: DataFrame, related: DataFrame | None) -> DataFrame:
    """Per key: how and how often it is mentioned, and what it looks like."""
    s = links.where(urls.qualifies_primary("validated_url")).select(
        urls.primary_key("validated_url").alias(KEY), "tweet_id", "created_at", "collected_at").where(
        F.col(KEY).isNotNull())
    late = (F.unix_micros("collected_at") - F.unix_micros("created_at")) > 3_600_000_000
    sf = s.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("tweet_id").alias("n_tweets"),
        F.avg(late.cast("double")).alias("late_share"),
        ((F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))) / 86_400e6).alias("days_seen"))
    feats = sf
    if related is not None:
        rf = related.where(F.col("id.videoId").isNotNull()).groupBy(F.col("id.videoId").alias(KEY)).agg(
            F.count(F.lit(1)).alias("n_related"), F.min("rank").alias("best_rank"))
        feats = sf.join(rf, KEY, "full_outer")
    else:
        feats = sf.withColumn("n_related", F.lit(None)).withColumn("best_rank", F.lit(None))
    k = F.col(KEY)
    return feats.select(
        KEY,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ("n_links", "n_tweets", "n_related", "late_share", "days_seen")],
        F.coalesce(F.col("best_rank").cast("double"), F.lit(100.0)).alias("best_rank"),
        F.col("n_links").isNotNull().cast("double").alias("in_stream"),
        F.col("n_related").isNotNull().cast("double").alias("in_related"),
        F.char_length(k).cast("double").alias("key_len"),
        (urls.key_shape(k) == "ok").cast("double").alias("key_ok"),
    )


def predict_unavailable(links: DataFrame, related: DataFrame | None, collected: DataFrame) -> DataFrame:
    """Trains on stored keys (tombstone = unavailable) and scores the frontier keys.

    Returns, per frontier key, the predicted probability of a tombstone and the
    0.5-threshold decision; stored keys hashed into the held-out fifth are
    scored too (``split`` = 'test'), with their known ``label``.
    """
    feats = key_features(links, related)
    latest = collected.where(F.col("id").isNotNull()).groupBy(F.col("id").alias(KEY)).agg(
        F.max(F.struct("retrieved_at", F.col("snippet").isNull().cast("double").alias("y"))).alias("m"))
    labeled = latest.select(KEY, F.col("m.y").alias("label")).join(feats, KEY)
    split = F.when(F.pmod(F.xxhash64(KEY), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train"))
    labeled = labeled.withColumn("split", split)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=KEY_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]).fit(labeled.where(F.col("split") == "train"))
    # The fitted model carries a training summary that holds the session, which cannot be sent to
    # executors once metrics were observed in it. A saved model is read back without the summary.
    model.save(path := work_dir(labeled.sparkSession, "unavailability-model"))
    model = PipelineModel.load(path)
    todo = frontier.lookup_keys(frontier.incremental(links, related, collected)).join(feats, KEY, "left").na.fill(0.0)
    todo = todo.withColumn("label", F.lit(None).cast("double")).withColumn("split", F.lit("frontier"))
    scored = model.transform(labeled.where(F.col("split") == "test").unionByName(todo))
    return scored.select(
        KEY, "split", "label",
        vector_to_array("probability")[1].alias("p_unavailable"),
        (F.col("prediction") == 1.0).alias("predicted_unavailable"),
    )


def classify_category(current: DataFrame) -> DataFrame:
    """Trains a naive Bayes text classifier on title, description and tags of
    records with a known category, and predicts every record's category.
    """
    rec = current.where(F.col("snippet").isNotNull() & F.col("snippet.categoryId").isNotNull())
    text = F.concat_ws(" ", F.col("snippet.title"), F.col("snippet.description"),
                       F.concat_ws(" ", F.coalesce(F.col("snippet.tags"), F.array())))
    data = rec.select(F.col("id").alias(KEY), F.col("snippet.categoryId").alias("category_id"), text.alias("text"))
    data = data.withColumn("split", F.when(F.pmod(F.xxhash64(KEY), F.lit(5)) == 0, "test").otherwise("train"))
    indexer = StringIndexer(inputCol="category_id", outputCol="label", handleInvalid="keep").fit(
        data.where(F.col("split") == "train"))
    model = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=1.0, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels),
    ]).fit(data.where(F.col("split") == "train"))
    out = model.transform(data)
    return out.select(KEY, "category_id", "predicted_category", "split",
                      F.array_max(vector_to_array("probability")).alias("confidence"))
