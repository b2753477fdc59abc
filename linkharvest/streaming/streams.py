"""Frontiers, collection and mention counts kept current with Structured Streaming.

Each stream reads its tables as file streams and, per micro-batch, writes a
small combinable summary of that batch into ``<sink>/batch=<id>`` with
``foreachBatch``. A replayed batch overwrites its own folder, so a restart from
the checkpoint neither loses nor repeats input. The current answer is a rollup
over the batch folders (max flags, min first sighting, distinct pairs), which
is the same whatever the batch sizes or arrival order, so late rows need no
watermark and nothing is dropped for its event time. State lives in the sink
table, not in an ever-growing state store.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions import urls
from linkharvest.operators import frontier, harvest, lookup, mentions
from linkharvest.plans import jobs
from linkharvest.sources import snippet_store

KEY = "video_id"


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A parquet table (a folder, or a single file) read as a stream, a few files per micro-batch."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    if hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hp):
        # A file stream watches a folder; a one-file glob keeps it to this table.
        name = hp.getName()
        path = f"{hp.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _batch_writer(sink: str, summarize):
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, summarize) -> None:
    """Processes everything available now, then stops; resumable from ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(_batch_writer(sink, summarize))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not snippet_store.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch long").parquet(sink).drop("batch")


# Primary frontier -----------------------------------------------------------

def _stream_flags(batch: DataFrame) -> DataFrame:
    return frontier.rollup_flags(frontier.tag_source(frontier.stream_keys(batch), "twitter_stream"))


def _related_flags(batch: DataFrame) -> DataFrame:
    return frontier.rollup_flags(frontier.tag_source(frontier.related_keys(batch), "youtube_related_video"))


def frontier_incremental(spark: SparkSession, links_path: str, related_path: str | None,
                         collected: DataFrame | None, root: str) -> DataFrame:
    """Consumes the link and related streams, then returns the current frontier."""
    run_to_end(file_stream(spark, links_path), f"{root}/links", f"{root}/_checkpoints/links", _stream_flags)
    parts = [read_sink(spark, f"{root}/links", frontier.FRONTIER_SCHEMA)]
    if related_path is not None:
        run_to_end(file_stream(spark, related_path), f"{root}/related", f"{root}/_checkpoints/related",
                   _related_flags)
        parts.append(read_sink(spark, f"{root}/related", frontier.FRONTIER_SCHEMA))
    current = frontier.rollup_flags(reduce(DataFrame.unionByName, parts))
    return frontier.exclude_known(current, frontier.known_ids(collected))


# Complementary frontier -----------------------------------------------------

RAW_LINK_SCHEMA = ("source_table string, tweet_id bigint, user_id bigint, created_at timestamp, "
                   "creation_date string, position int, link string")


def _raw_links(name: str):
    def summarize(batch: DataFrame) -> DataFrame:
        return harvest.raw_links({name: batch}).select(
            "source_table", "tweet_id", "user_id", "created_at", "creation_date",
            F.col("position").cast("int"), "link").distinct()
    return summarize


def harvest_frontier(spark: SparkSession, tweet_paths: dict[str, str], stored: list[DataFrame | None],
                     root: str) -> DataFrame:
    parts = []
    for name, path in tweet_paths.items():
        run_to_end(file_stream(spark, path), f"{root}/{name}", f"{root}/_checkpoints/{name}", _raw_links(name))
        parts.append(read_sink(spark, f"{root}/{name}", RAW_LINK_SCHEMA))
    links = harvest.latest_links(reduce(DataFrame.unionByName, parts))
    return harvest.frontier_from_links(links, *stored)


# Mentions -------------------------------------------------------------------

HOUR_SCHEMA = "window_start timestamp, tweet_id bigint, video_id string"
SIGHT_SCHEMA = "video_id string, first struct<created_at: timestamp, tweet_id: bigint>"


def _hour_pairs(batch: DataFrame) -> DataFrame:
    m = mentions.stream_mentions(batch)
    return m.select(F.window("created_at", "1 hour").start.alias("window_start"), "tweet_id", KEY).distinct()


def mentions_per_hour(spark: SparkSession, links_path: str, root: str) -> DataFrame:
    run_to_end(file_stream(spark, links_path), f"{root}/hours", f"{root}/_checkpoints/hours", _hour_pairs)
    pairs = read_sink(spark, f"{root}/hours", HOUR_SCHEMA)
    return pairs.groupBy("window_start").agg(
        F.count_distinct("tweet_id").cast("bigint").alias("n_tweets"),
        F.count_distinct(KEY).cast("bigint").alias("n_keys"))


def _first(batch: DataFrame) -> DataFrame:
    m = mentions.stream_mentions(batch)
    return m.groupBy(KEY).agg(F.min(F.struct("created_at", "tweet_id")).alias("first"))


def first_sighting(spark: SparkSession, links_path: str, root: str) -> DataFrame:
    run_to_end(file_stream(spark, links_path), f"{root}/first", f"{root}/_checkpoints/first", _first)
    s = read_sink(spark, f"{root}/first", SIGHT_SCHEMA)
    return s.groupBy(KEY).agg(F.min("first").alias("f")).select(
        KEY, F.col("f.created_at").alias("first_seen"), F.col("f.tweet_id").alias("tweet_id"))


# Continuous collection ------------------------------------------------------

LEDGER_SCHEMA = "video_id string"


def _run_prefix(spark: SparkSession, root: str) -> str:
    """What the ids of all runs of the collecting stream begin with; a stream keeps its id over restarts."""
    return spark.read.json(f"{root}/_checkpoints/collect/metadata").first()["id"].replace("-", "")[:16]


def collected_rows(spark: SparkSession, store_root: str, root: str) -> DataFrame | None:
    """All rows that the collecting stream with the state folder ``root`` has appended so far; None before the first."""
    if not snippet_store.exists(spark, f"{root}/_checkpoints/collect/metadata"):
        return None
    return snippet_store.rows_of_runs(spark, store_root, _run_prefix(spark, root))


def collect_primary(spark: SparkSession, links_path: str, related_path: str | None, service,
                    settings: jobs.RunSettings, root: str) -> DataFrame:
    """Looks up each micro-batch's new keys, appends their rows to the store and returns all rows appended.

    A key is new when the store has no row with it and no earlier batch looked
    it up (the ledger under ``<root>/ledger``). The published file is named for
    the stream and the batch, so a batch that is replayed after a stop between
    publishing and the ledger is not appended again. A failing key raises, which
    stops the stream; that batch publishes nothing and is retried on restart.
    Rows of earlier batches stay (``collected_rows``).
    """
    ledger = f"{root}/ledger"
    stream = file_stream(spark, links_path).select(urls.primary_key("validated_url").alias(KEY),
                                                   urls.qualifies_primary("validated_url").alias("ok"))
    stream = stream.where("ok").select(KEY)
    if related_path is not None:
        stream = stream.unionByName(file_stream(spark, related_path).select(F.col("id.videoId").alias(KEY)))

    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{_run_prefix(spark, root)}{batch_id:016x}"
        keys = frontier.lookup_keys(batch.distinct())
        known = frontier.known_ids(snippet_store.known_ids(spark, settings.store_root))
        looked = read_sink(spark, ledger, LEDGER_SCHEMA)
        todo = frontier.exclude_known(keys, known, pin_col=None)
        todo = todo.join(looked, KEY, "left_anti").withColumn("twitter_search", F.lit(0))
        if snippet_store.rows_of_runs(spark, settings.store_root, run_id) is None:
            jobs.collect(spark, todo, service, lookup.PRIMARY_POLICY,
                         replace(settings, run_date=jobs.run_day(settings.clock), run_id=run_id))
            settings.step("collected")
        frontier.lookup_keys(todo).write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoints/collect")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = collected_rows(spark, settings.store_root, root)
    return rows if rows is not None else snippet_store.published_rows(spark, settings.store_root, settings.run_date, [])
