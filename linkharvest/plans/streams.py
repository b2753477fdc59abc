"""Streaming forms of the frontiers and mention reports over a folder of tables.

Each call consumes the tables as streams into a fresh folder under the shared
checkpoint folder and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.sources import scratch
from linkharvest.sources.tables import (
    COMPLEMENTARY_STORE, LINK_TABLE, PRIMARY_STORE, RELATED_TABLE, TWEET_TABLES, Tables, path_exists, table_path,
)
from linkharvest.streaming import streams


def stream_frontier_incremental(spark: SparkSession, base: str) -> DataFrame:
    related = table_path(base, RELATED_TABLE)
    return streams.frontier_incremental(
        spark, table_path(base, LINK_TABLE), related if path_exists(spark, related) else None,
        Tables(spark, base).optional(PRIMARY_STORE), scratch.work_dir(spark, "stream-frontier"))


def stream_harvest_frontier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return streams.harvest_frontier(
        spark, {n: table_path(base, n) for n in TWEET_TABLES},
        [t.optional(PRIMARY_STORE), t.optional(COMPLEMENTARY_STORE)], scratch.work_dir(spark, "stream-harvest"))


def stream_mentions_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return streams.mentions_per_hour(spark, table_path(base, LINK_TABLE), scratch.work_dir(spark, "stream-hours"))


def stream_first_sighting(spark: SparkSession, base: str) -> DataFrame:
    return streams.first_sighting(spark, table_path(base, LINK_TABLE), scratch.work_dir(spark, "stream-first"))
