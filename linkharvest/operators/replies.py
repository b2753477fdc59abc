"""Turning decided answers into stored rows, and reports on recorded answers.

A found answer gives one record per returned item, keeping the item's own id
(which may differ from the requested key); an unavailable answer gives one
tombstone carrying the requested key, so the key is never looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.records import (
    SNIPPET_SCHEMA,
    STRICT_JSON,
    TOMBSTONE_DESCRIPTION,
    ci_get,
    flatten_record,
    is_complete_json,
    json_object,
    with_snippet,
)

KEY = "video_id"


def to_records(decided: DataFrame) -> DataFrame:
    """Typed rows to store (``requested_id`` plus the record fields) for decided keys.

    Only ``found`` and ``unavailable`` answers give rows; ``retrieved_at`` is the
    answer time truncated to milliseconds.
    """
    d = decided.where(F.col("outcome").isin("found", "unavailable")).withColumn("_env", json_object(F.col("body")))
    env = F.col("_env")
    retrieved = F.date_trunc("millisecond", F.col("answered_at"))
    items = (
        d.where(F.col("outcome") == "found")
        .select(F.col(KEY).alias("requested_id"), retrieved.alias("retrieved_at"),
                F.explode(F.from_json(F.try_element_at(env, F.lit("items")), "array<string>", STRICT_JSON)).alias("item"))
        .select("requested_id", "retrieved_at", json_object(F.col("item")).alias("m"))
        .select("requested_id", "retrieved_at",
                ci_get(F.col("m"), "kind").alias("kind"),
                ci_get(F.col("m"), "etag").alias("etag"),
                ci_get(F.col("m"), "id").alias("id"),
                ci_get(F.col("m"), "snippet").alias("snippet_text"))
    )
    found = with_snippet(items, "snippet_text").select(
        "requested_id", "kind", "etag", "id", "retrieved_at", "snippet",
        F.lit(None).cast("string").alias("description"))
    tomb = d.where(F.col("outcome") == "unavailable").select(
        F.col(KEY).alias("requested_id"),
        ci_get(env, "kind").alias("kind"),
        ci_get(env, "etag").alias("etag"),
        F.col(KEY).alias("id"),
        retrieved.alias("retrieved_at"),
        F.lit(None).cast(SNIPPET_SCHEMA).alias("snippet"),
        F.lit(TOMBSTONE_DESCRIPTION).alias("description"),
    )
    return found.unionByName(tomb)


def flatten(decided: DataFrame) -> DataFrame:
    """Flat rows to store per decided key: ``requested_id`` and the record columns."""
    return to_records(decided).select("requested_id", *flatten_record())


def availability(decided: DataFrame, rows: DataFrame) -> DataFrame:
    """Per looked-up key: whether a record came back, and how many rows are stored."""
    n = rows.groupBy(F.col("requested_id").alias(KEY)).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return decided.select(KEY, (F.col("outcome") == "found").alias("available")).join(n, KEY, "left").select(
        KEY, "available", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def distinct_attempts(replies: DataFrame) -> DataFrame:
    """Recorded answers with repeated copies of an attempt removed."""
    return replies.dropDuplicates([KEY, "attempt"])


def unparseable(replies: DataFrame) -> DataFrame:
    """200 answers whose body is NULL or not one complete JSON value."""
    bad = (F.col("status") == 200) & (F.col("body").isNull() | ~is_complete_json(F.col("body")))
    return distinct_attempts(replies.where(bad)).select(
        KEY, "attempt", "answered_at", F.char_length("body").cast("int").alias("body_length"))


def status_summary(replies: DataFrame) -> DataFrame:
    return distinct_attempts(replies).groupBy("status", "error").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_attempts"),
        F.count_distinct(KEY).cast("bigint").alias("n_keys"),
        F.max("attempt").cast("int").alias("max_attempt"),
    )


def id_mismatch(decided: DataFrame) -> DataFrame:
    """Items of found answers whose id is not the requested key (NULL ids included)."""
    rec = to_records(decided.where(F.col("outcome") == "found"))
    diff = rec.where(F.col("id").isNull() | (F.col("id") != F.col("requested_id")))
    return diff.groupBy(F.col("requested_id").alias(KEY), F.col("id").alias("returned_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"))

