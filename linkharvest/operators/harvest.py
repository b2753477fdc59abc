"""The complementary frontier: keys in the links of scraped tweets.

Two scraping tools store tweets differently: flat ``urls`` string arrays, and
nested ``entities.urls[].expanded_url`` structs. Both are unnested with
``posexplode`` right after the scan, so each table is read once and only the
columns the rules need are read. Both key rules (H and S) are then evaluated
on every link in one projection and exploded as an array of results, instead
of scanning every table once per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.operators import frontier as primary

KEY = "video_id"
KEY_COLUMNS = ("source_table", "tweet_id", "position", "rule", "link", "video_id")


def _flat_links(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("source_table"),
        F.col("id").alias("tweet_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "created_at",
        "creation_date",
        F.posexplode("urls").alias("position", "link"),
    )


def _nested_links(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("source_table"),
        F.col("id").alias("tweet_id"),
        F.col("user.id").cast("bigint").alias("user_id"),
        "created_at",
        "creation_date",
        F.posexplode("entities.urls").alias("position", "entity"),
    ).select("source_table", "tweet_id", "user_id", "created_at", "creation_date", "position",
             F.col("entity.expanded_url").alias("link"))


def raw_links(tweets: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL link of every tweet row, rescrapes included."""
    parts = []
    for name, df in tweets.items():
        fn = _nested_links if "entities" in df.columns else _flat_links
        parts.append(fn(name, df).where(F.col("link").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def latest_links(raw: DataFrame) -> DataFrame:
    """One row per (source_table, tweet_id, position) from raw link rows, latest scrape first.

    Rescraped tweets are resolved by a max over (creation_date, link, ...), a
    combinable aggregate, so repeats collapse map-side before the shuffle.
    """
    latest = F.max(F.struct("creation_date", "link", "user_id", "created_at")).alias("m")
    return (
        raw.groupBy("source_table", "tweet_id", "position")
        .agg(latest)
        .select("source_table", "tweet_id", F.col("position").cast("int").alias("position"),
                "m.link", "m.user_id", "m.created_at")
    )


def tweet_links(tweets: dict[str, DataFrame]) -> DataFrame:
    """One row per (source_table, tweet_id, position), from the latest scrape."""
    return latest_links(raw_links(tweets))


def extract_keys(links: DataFrame, link_col: str = "link") -> DataFrame:
    """Applies rules H and S to every link; a link may give a row for each rule.

    Keeps every column of ``links`` and adds ``rule`` and ``video_id``.
    """
    c = F.col(link_col)
    results = F.array(
        F.when(urls.qualifies_primary(c), F.struct(F.lit("host").alias("rule"), urls.harvest_host_key(c).alias(KEY))),
        F.when(urls.is_short_link(c), F.struct(F.lit("short").alias("rule"), urls.short_link_key(c).alias(KEY))),
    )
    return (
        links.withColumn("_r", F.explode(F.filter(results, lambda x: x.isNotNull())))
        .withColumn("rule", F.col("_r.rule"))
        .withColumn(KEY, F.col(f"_r.{KEY}"))
        .drop("_r")
    )


def harvest_keys(tweets: dict[str, DataFrame]) -> DataFrame:
    """Rule H and S keys of all tweet links, with the tweet's user and time."""
    return extract_keys(tweet_links(tweets))


def candidates(tweets: dict[str, DataFrame]) -> DataFrame:
    """Distinct keys found by either rule in any table; NULL and '' are keys here."""
    return harvest_keys(tweets).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_links"))


def frontier(tweets: dict[str, DataFrame], *stored: DataFrame | None) -> DataFrame:
    """Candidates that no stored table holds; NULL keys dropped, '' kept."""
    return frontier_from_links(tweet_links(tweets), *stored)


def frontier_from_links(links: DataFrame, *stored: DataFrame | None) -> DataFrame:
    """The complementary frontier from resolved tweet links."""
    cand = extract_keys(links).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_links"))
    known = primary.known_ids(*stored)
    return primary.exclude_known(cand, known, pin_col="n_links").select(KEY)


def known_keys(primary_store: DataFrame | None, complementary_store: DataFrame | None) -> DataFrame:
    """Per stored key: which tables hold it, how many rows, and whether any is a record."""
    parts = []
    for df, p, c in ((primary_store, 1, 0), (complementary_store, 0, 1)):
        if df is not None:
            parts.append(df.where(F.col("id").isNotNull()).select(
                F.col("id").alias(KEY), F.lit(p).alias("p"), F.lit(c).alias("c"),
                F.col("snippet").isNotNull().cast("int").alias("a")))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy(KEY).agg(
        (F.max("p") == 1).alias("in_primary"),
        (F.max("c") == 1).alias("in_complementary"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.max("a") == 1).alias("available"),
    )
