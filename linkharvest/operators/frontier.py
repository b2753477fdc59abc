"""The primary frontier: keys mentioned by streamed links and related videos that
are not collected yet, with one presence flag per source.

Plan shape: each source is projected to ``(video_id, flags)`` right after the
scan (only the link column, or ``id.videoId``, is read), the sources are
unioned, and one hash aggregation on ``video_id`` turns them into one row per
key. The aggregation is partial on the map side, so a viral key that holds a
large share of the links collapses to one row per task before the shuffle. The
anti join against collected keys reuses that hash partitioning, so the left
side is not shuffled again; the known side only ships its ``id`` column and AQE
may turn the join into a broadcast when the known keys turn out small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions import urls

KEY = "video_id"
# Source flags of the primary frontier, in output order.
FLAGS = ("twitter_stream", "youtube_related_video", "twitter_search")
FRONTIER_SCHEMA = "video_id string, twitter_stream bigint, youtube_related_video bigint, twitter_search bigint"


def stream_keys(links: DataFrame, link_col: str = "validated_url") -> DataFrame:
    """Rule P keys of the streamed links that qualify; NULL keys kept."""
    return links.where(urls.qualifies_primary(link_col)).select(urls.primary_key(link_col).alias(KEY))


def primary_key_rows(links: DataFrame, link_col: str = "validated_url") -> DataFrame:
    """One row per distinct (tweet_id, link) whose link qualifies under rule P, with its key."""
    d = links.where(urls.qualifies_primary(link_col)).select("tweet_id", link_col).distinct()
    return d.select("tweet_id", link_col, urls.primary_key(link_col).alias(KEY))


def related_keys(related: DataFrame) -> DataFrame:
    """Keys of related-video results, taken as they are (NULL when id or videoId is)."""
    return related.select(F.col("id.videoId").alias(KEY))


def tag_source(keys: DataFrame, source: str, all_sources=FLAGS) -> DataFrame:
    """Adds a 1 flag for ``source`` and 0 for every other source."""
    return keys.select(KEY, *[F.lit(1 if s == source else 0).cast("bigint").alias(s) for s in all_sources])


def union_sources(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def rollup_flags(tagged: DataFrame, flags=FLAGS) -> DataFrame:
    """One row per key (NULL is a key too); each flag is 1 when any source row has it."""
    return tagged.groupBy(KEY).agg(*[F.max(f).cast("bigint").alias(f) for f in flags])


def first_run(links: DataFrame, related: DataFrame | None = None) -> DataFrame:
    """Frontier of a run with nothing collected yet; includes the NULL-key row."""
    parts = [tag_source(stream_keys(links), "twitter_stream")]
    if related is not None:
        parts.append(tag_source(related_keys(related), "youtube_related_video"))
    return rollup_flags(union_sources(parts))


def known_ids(*stored: DataFrame | None, id_col: str = "id") -> DataFrame | None:
    """Non-NULL ids of the stored tables that exist, as one ``video_id`` column."""
    parts = [s.select(F.col(id_col).alias(KEY)).where(F.col(KEY).isNotNull()) for s in stored if s is not None]
    return union_sources(parts) if parts else None


def exclude_known(frontier: DataFrame, known: DataFrame | None, pin_col: str | None = "twitter_search") -> DataFrame:
    """Drops the NULL key and every key present in ``known`` (a ``video_id`` column).

    A NULL id among the known keys excludes nothing: this is an ordinary anti join,
    not SQL's null-aware ``NOT IN``.

    ``pin_col`` names a non-negative column that the frontier's aggregation
    computes (a flag or a count). Adding ``pin_col >= 0`` to the join condition,
    always true but opaque to the optimizer, keeps the anti join from being
    pushed beneath the aggregation into every union branch, where it would scan
    the known keys once per branch and shuffle the raw, skewed link rows instead
    of the already combined keys.
    """
    kept = frontier.where(F.col(KEY).isNotNull())
    if known is None:
        return kept
    f = kept.alias("f")
    # Stored copies of one key collapse map-side before the join's shuffle, so a
    # key stored many times cannot pile up in one join partition.
    k = known.select(F.col(KEY).alias("known_id")).distinct()
    cond = F.col(f"f.{KEY}") == k["known_id"]
    if pin_col is not None:
        cond = cond & (F.col(f"f.{pin_col}") >= 0)
    return f.join(k, cond, "left_anti")


def incremental(links: DataFrame, related: DataFrame | None, collected: DataFrame | None) -> DataFrame:
    """Frontier of a later run: first-run keys minus the collected ids, NULL key dropped."""
    return exclude_known(first_run(links, related), known_ids(collected))


def null_aware(links: DataFrame, related: DataFrame | None, collected: DataFrame | None) -> DataFrame:
    """Frontier under ``NOT IN`` semantics: any NULL stored id empties it.

    With no stored table this is the first-run frontier. The two facts the
    semantics hinge on (any NULL id, any row at all) are one global aggregate,
    evaluated once as a scalar subquery, so the known keys are never broadcast whole.
    """
    first = first_run(links, related)
    if collected is None:
        return first
    stats = collected.agg(F.struct(
        F.max(F.col("id").isNull().cast("int")).alias("has_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )).scalar()
    has_null = F.coalesce(stats.getField("has_null"), F.lit(0)) == 1
    is_empty = stats.getField("n_rows") == 0
    # One pass over the frontier: mark keys that are stored, then keep unstored
    # keys unless a stored id is NULL, and the NULL key only when nothing is stored.
    stored = known_ids(collected).select(F.col(KEY).alias("_stored")).distinct()
    marked = first.join(stored, F.col(KEY) == F.col("_stored"), "left")
    keep = (F.col(KEY).isNotNull() & F.col("_stored").isNull() & ~has_null) | (F.col(KEY).isNull() & is_empty)
    return marked.where(keep).drop("_stored")


def count_keys(frontier: DataFrame) -> DataFrame:
    """Number of distinct non-NULL keys, as ``video_count`` (0 for an empty frontier)."""
    return frontier.agg(F.count_distinct(F.col(KEY)).cast("bigint").alias("video_count"))


def by_source(frontier: DataFrame) -> DataFrame:
    """Frontier rows per combination of stream and related-video flags."""
    return frontier.groupBy("twitter_stream", "youtube_related_video").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keys")
    )


def lookup_keys(frontier: DataFrame) -> DataFrame:
    """Keys a run looks up: non-NULL and non-empty."""
    return frontier.where(F.col(KEY).isNotNull() & (F.col(KEY) != "")).select(KEY)

