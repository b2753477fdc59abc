"""Queries over stored snippet data: raw landed lines and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.operators import catalog, stored
from linkharvest.plans.primary import frontier_incremental
from linkharvest.sources import scratch, worklist
from linkharvest.sources.publishing import add_version, latest_version
from linkharvest.sources.tables import COMPLEMENTARY_STORE, LINE_TABLE, PRIMARY_STORE, Tables


def _stores(spark, base):
    t = Tables(spark, base)
    return {"primary": t.optional(PRIMARY_STORE), "complementary": t.optional(COMPLEMENTARY_STORE)}


def load_stored_snippets(spark: SparkSession, base: str) -> DataFrame:
    return stored.load(Tables(spark, base)[LINE_TABLE])


def landed_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return stored.file_manifest(Tables(spark, base)[LINE_TABLE])


def stored_field_drift(spark: SparkSession, base: str) -> DataFrame:
    return stored.field_drift(Tables(spark, base)[LINE_TABLE])


def narrow_stores(spark: SparkSession, base: str, *fields: str) -> dict[str, DataFrame | None]:
    """The stored tables by source, with only ``fields`` in their snippets, so that only those are read."""
    part = F.when(F.col("snippet").isNotNull(), F.struct(*[F.col(f"snippet.{f}") for f in fields]))
    return {name: None if df is None else df.withColumn("snippet", part) for name, df in _stores(spark, base).items()}


def current_view(spark: SparkSession, base: str, *fields: str) -> DataFrame:
    """The latest row of each video; with ``fields``, its snippet has only those, and only those are read."""
    return stored.current(narrow_stores(spark, base, *fields) if fields else _stores(spark, base))


def current_snippet_per_video(spark: SparkSession, base: str) -> DataFrame:
    return stored.current_flat(current_view(spark, base))


def upsert(spark: SparkSession, folder: str, batch: DataFrame, table: str | None = None) -> DataFrame:
    """Merges a batch into the table of current rows in ``folder`` and returns the table's new rows.

    The merged rows are a new version of the table, which takes over by one rename; readers of
    the version before are not disturbed. ``table`` names it in the catalog, too.
    """
    last = latest_version(spark, folder)
    rows = stored.merge_batch(spark.read.parquet(last) if last else batch.limit(0), batch)
    path = add_version(spark, folder, rows.write.parquet)
    if table is not None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    return spark.read.parquet(path)


def merge_batch_into_current(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Upserts the landed lines into a table of the current rows, kept under ``folder`` and begun from the stored tables."""
    folder = folder or scratch.work_dir(spark, "current")
    if latest_version(spark, folder) is None:
        add_version(spark, folder, current_view(spark, base).write.parquet)
    good, _ = stored.snippet_store.load_lines(Tables(spark, base)[LINE_TABLE])
    batch = good.select(F.col("target").alias("source"), "kind", "etag", "id", "retrieved_at", "snippet", "creation_date")
    return stored.current_flat(upsert(spark, folder, batch))


def snippet_changes(spark: SparkSession, base: str) -> DataFrame:
    return stored.snippet_changes(Tables(spark, base)[PRIMARY_STORE])


def tombstone_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    return stored.tombstone_rate(_stores(spark, base))


def channel_video_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.channel_video_counts(
        current_view(spark, base, "channelId", "publishedAt", "liveBroadcastContent"))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.category_counts(current_view(spark, base, "categoryId", "channelId"))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.tag_counts(current_view(spark, base, "tags"))


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    return catalog.language_mix(current_view(spark, base, "defaultLanguage", "defaultAudioLanguage"))


WORKLIST_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("twitter_stream", T.LongType()),
    T.StructField("youtube_related_video", T.LongType()),
    T.StructField("twitter_search", T.LongType()),
])


def export_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Writes the primary frontier as a CSV worklist and reads it back by name."""
    path = scratch.work_dir(spark, "worklist")
    worklist.write_worklist(frontier_incremental(spark, base), path)
    return worklist.read_worklist(spark, path, WORKLIST_SCHEMA)


_CUR = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC NULLS LAST, (snippet IS NOT NULL) DESC,
                                (source = 'primary') DESC, etag DESC NULLS LAST, creation_date DESC NULLS LAST,
                                kind DESC NULLS LAST) AS rn_
  FROM (SELECT 'primary' AS source, * FROM collected_video UNION ALL
        SELECT 'complementary', * FROM collected_complementary_video) s WHERE id IS NOT NULL) WHERE rn_ = 1)"""

CATEGORY_COUNTS_SQL = f"""
SELECT snippet.categoryId AS category_id, CAST(count(*) AS BIGINT) AS n_videos,
       CAST(count(DISTINCT snippet.channelId) AS BIGINT) AS n_channels
FROM {_CUR} c WHERE snippet IS NOT NULL GROUP BY 1
"""

LANGUAGE_MIX_SQL = f"""
SELECT snippet.defaultLanguage AS default_language, snippet.defaultAudioLanguage AS audio_language,
       CAST(count(*) AS BIGINT) AS n_videos FROM {_CUR} c WHERE snippet IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_VIDEO_COUNTS_SQL = f"""
SELECT snippet.channelId AS channel_id, CAST(count(*) AS BIGINT) AS n_videos,
       min(snippet.publishedAt) AS first_published, max(snippet.publishedAt) AS last_published,
       CAST(count(*) FILTER (WHERE snippet.liveBroadcastContent = 'live') AS BIGINT) AS live_videos
FROM {_CUR} c WHERE snippet IS NOT NULL AND snippet.channelId IS NOT NULL GROUP BY 1
"""

TOMBSTONE_RATE_BY_DAY_SQL = """
SELECT source, creation_date,
  CAST(count(id) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE id IS NOT NULL AND snippet IS NOT NULL) AS BIGINT) AS n_found,
  CAST(count(*) FILTER (WHERE id IS NOT NULL AND snippet IS NULL) AS BIGINT) AS n_tombstones,
  CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS n_unreadable,
  CASE WHEN count(id) > 0 THEN (count(*) FILTER (WHERE id IS NOT NULL AND snippet IS NULL)) / count(id) END
    AS tombstone_share
FROM (SELECT 'primary' AS source, * FROM collected_video UNION ALL
      SELECT 'complementary', * FROM collected_complementary_video) s GROUP BY 1, 2
"""

CURRENT_IDS_SQL = f"SELECT id, source, kind, etag, retrieved_at, creation_date FROM {_CUR} c"


TAG_COUNTS_SQL = f"""
SELECT tag, CAST(count(DISTINCT id) AS BIGINT) AS n_videos FROM (
  SELECT id, nullif(lower(trim(nfc_normalize(t), ' \t\n\r\x0b\x0c')), '') AS tag
  FROM (SELECT id, unnest(snippet.tags) AS t FROM {_CUR} c WHERE snippet.tags IS NOT NULL) x) y
WHERE tag IS NOT NULL GROUP BY tag
"""

_THUMB_COLS = ", ".join(
    f"snippet.thumbnails.{sz}.{x} AS snippet_thumbnails_{sz}_{x}"
    for sz in ("default", "medium", "high", "standard", "maxres") for x in ("url", "width", "height"))

CURRENT_SNIPPET_PER_VIDEO_SQL = f"""
SELECT id, source, kind, etag, retrieved_at, creation_date,
  snippet.publishedAt AS snippet_published_at, snippet.title AS snippet_title,
  snippet.description AS snippet_description, snippet.channelId AS snippet_channel_id,
  snippet.channelTitle AS snippet_channel_title, snippet.categoryId AS snippet_category_id,
  CAST(to_json(snippet.tags) AS VARCHAR) AS snippet_tags,
  snippet.liveBroadcastContent AS snippet_live_broadcast_content,
  snippet.defaultLanguage AS snippet_default_language, snippet.defaultAudioLanguage AS snippet_default_audio_language,
  snippet.localized.title AS snippet_localized_title, snippet.localized.description AS snippet_localized_description,
  {_THUMB_COLS},
  snippet IS NOT NULL AS available
FROM {_CUR} c
"""
