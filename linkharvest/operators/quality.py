"""Data-quality reports on the link sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.operators import frontier, harvest
from linkharvest.operators.mentions import nonempty

KEY = "video_id"


def _source_report(name: str, df: DataFrame, links, keyed) -> DataFrame:
    """Rows, exact repeats and links of a table in one scan; whole rows are compared with NULLs equal.

    links: the links of a row, as an array; keyed(link) tells whether a link yields a usable key.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    values = rows.select("_copies", F.posexplode_outer(links).alias("at", "link")).withColumn(
        "keyed", F.coalesce(keyed(F.col("link")), F.lit(False)))
    copies, first, is_link = F.col("_copies"), F.coalesce("at", F.lit(0)) == 0, F.col("at").isNotNull()

    def total(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("bigint")

    return values.agg(
        total(copies, first).alias("n_rows"), total(copies - 1, first).alias("n_repeated"),
        total(copies, is_link).alias("n_links"), total(copies, is_link & F.col("link").isNull()).alias("n_null_links"),
        total(copies, is_link & F.col("keyed")).alias("n_keyed")).select(F.lit(name).alias("source_table"), "*")


def _tweet_keyed(link) -> F.Column:
    host = urls.qualifies_primary(link) & F.coalesce(nonempty(urls.harvest_host_key(link)), F.lit(False))
    short = urls.is_short_link(link) & F.coalesce(nonempty(urls.short_link_key(link)), F.lit(False))
    return host | short


def validate_link_sources(links: DataFrame, related: DataFrame, tweets: dict[str, DataFrame]) -> DataFrame:
    reports = [
        _source_report("validated_url", links, F.array("validated_url"),
                       lambda link: urls.qualifies_primary(link) & nonempty(urls.primary_key(link))),
        _source_report("youtube_related_video", related, F.array("id.videoId"), nonempty)]
    for name, df in tweets.items():
        found = F.col("entities.urls.expanded_url" if "entities" in df.columns else "urls")
        reports.append(_source_report(name, df, found, _tweet_keyed))
    return reduce(DataFrame.unionByName, reports)


def rejected_link_summary(links: DataFrame) -> DataFrame:
    d = links.select("tweet_id", "validated_url").distinct()
    return d.select(urls.primary_reject_reason("validated_url").alias("reason"), "validated_url").groupBy(
        "reason").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                      F.count_distinct("validated_url").cast("bigint").alias("n_links"))


def keys_missed_by_primary(links: DataFrame, *stored: DataFrame | None) -> DataFrame:
    d = links.select("tweet_id", "validated_url").distinct().withColumnRenamed("validated_url", "link")
    found = harvest.extract_keys(d).where(nonempty(F.col(KEY)))
    per_row = found.groupBy(KEY, "tweet_id", "link").agg(F.max((F.col("rule") == "short").cast("int")).alias("s"))
    cand = per_row.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                    (F.max("s") == 1).alias("by_short"))
    primary_keys = frontier.stream_keys(links).where(F.col(KEY).isNotNull())
    known = frontier.known_ids(*stored)
    out = frontier.exclude_known(cand, primary_keys, pin_col="n_rows")
    return frontier.exclude_known(out, known, pin_col="n_rows") if known is not None else out


def key_shape_audit(primary_frontier: DataFrame, harvest_frontier: DataFrame) -> DataFrame:
    p = primary_frontier.select(F.lit("primary").alias("frontier"), KEY)
    c = harvest_frontier.select(F.lit("complementary").alias("frontier"), KEY)
    u = p.unionByName(c).where(F.col(KEY).isNotNull())
    return u.groupBy("frontier", urls.key_shape(F.col(KEY)).alias("shape")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keys"))


def late_link_rows(links: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    d = links.select("tweet_id", "url", "validated_url", "created_at", "collected_at").distinct()
    micros = F.unix_micros("collected_at") - F.unix_micros("created_at")
    return d.where(micros > threshold_seconds * 1_000_000).withColumn(
        "lateness_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint"))


def dedupe_validated_links(links: DataFrame) -> DataFrame:
    return links.select("tweet_id", "url", "validated_url", "created_at", "collected_at").distinct()


def unified_tweets(tweets: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tweets.items():
        twint = "entities" not in df.columns
        kind = "screen_name" if name.endswith("screen_name") else "video_id"
        parts.append(df.select(
            F.lit(kind).alias("search_kind"), "id", F.lit(twint).alias("t"),
            (F.col("user_id") if twint else F.col("user.id")).cast("bigint").alias("user_id"),
            "created_at", "creation_date"))
    u = reduce(DataFrame.unionByName, parts)
    pick = F.max(F.struct("t", "creation_date", "user_id", "created_at")).alias("m")
    g = u.groupBy("search_kind", "id").agg(
        F.max(F.col("t").cast("int")).alias("tw"), F.min(F.col("t").cast("int")).alias("tp"), pick,
        F.min("creation_date").alias("first_scraped"), F.max("creation_date").alias("last_scraped"))
    return g.select("search_kind", "id", (F.col("tw") == 1).alias("in_twint"), (F.col("tp") == 0).alias("in_tweepy"),
                    "m.user_id", "m.created_at", "first_scraped", "last_scraped")
