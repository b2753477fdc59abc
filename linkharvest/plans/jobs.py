"""The collection jobs: find new keys, look them up, publish records and tombstones.

Each run:

1. stages its frontier, the keys to look up;
2. looks the keys up once, through a service and in parts, and writes the decided
   answers to a hidden staging folder, so later steps never fetch again. Parts that
   end report progress and rejected credentials, which later parts then skip;
3. fails, publishing nothing, as soon as any key failed or stayed unanswered, or
   the rejected credentials reach the size of the credential pool;
4. turns the answers into records and tombstones, writes them to one staged
   file and registers the table over the stored folder;
5. publishes that file under ``creation_date=<run day>``, its index entries and its manifest row as one unit;
6. recovers the table's partitions and removes the staging folder it made.

Known keys are read from the stored folder itself (through its key index, see
``snippet_store.known_ids``), not from the catalog, so a stop between dropping
and re-creating the table registration cannot turn the next run into a first
run. ``on_step`` is called with the name of each step
(``looked_up``, ``staged``, ``registering``, ``publishing``, ``published``)
and may raise to stop the run there. Up to ``publishing`` a stop leaves the
stored rows as they were.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import frontier, harvest, lookup, replies, stored
from linkharvest.sources import snippet_store
from linkharvest.sources.publishing import read_text
from linkharvest.sources.run_log import RunLog

KEY = "video_id"


class RunFailed(RuntimeError):
    """The run published nothing."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_day(clock=utc_now) -> str:
    """The partition day of a run: the UTC date read once from ``clock``.

    Records keep their own retrieval times; a run that crosses midnight still
    writes one partition.
    """
    return clock().astimezone(dt.timezone.utc).strftime("%Y-%m-%d")


@dataclass
class RecordedService:
    """Answers taken from a table of recorded service answers (one row per attempt)."""

    replies: DataFrame
    #: In how many parts the keys are looked up, so that the run can report in between.
    parts: int = 4
    #: Whether as many rejections as there are credentials mean that none is left.
    shares_credentials = True

    def plan(self, spark: SparkSession, n_keys: int, step: int) -> tuple[int, int]:
        """(parts to look the keys up in, parts to work on at a time)."""
        return max(1, min(self.parts, n_keys // step)), 2

    def decide(self, keys: DataFrame, policy: lookup.RetryPolicy, credentials: list, part: int, rejected: set[int]) -> DataFrame:
        asked = self.replies.join(keys, KEY, "left_semi")
        return lookup.replay(asked, policy)


@dataclass
class FetcherService:
    """Answers from a live service through ``factory() -> fetch(key, credential)``.

    ``partitions`` is the number of concurrent requests; by default, one per core.
    """

    factory: object
    partitions: int | None = None
    #: Each part tries all credentials that are left; keys fail once none is.
    shares_credentials = False

    def plan(self, spark: SparkSession, n_keys: int, step: int) -> tuple[int, int]:
        return max(1, min(MAX_PARTS, -(-n_keys // step))), self.partitions or spark.sparkContext.defaultParallelism

    def decide(self, keys: DataFrame, policy: lookup.RetryPolicy, credentials: list, part: int, rejected: set[int]) -> DataFrame:
        return lookup.fetch(keys, self.factory, credentials, policy, 1, rejected, part)


#: More keys than this many times ``log_every`` are looked up in larger parts, as every part is a Spark job.
MAX_PARTS = 1000


@dataclass
class RunSettings:
    store_root: str
    table: str
    run_date: str
    credentials: list = field(default_factory=list)
    clock: object = utc_now
    on_step: object = None
    log_every: int = 100
    #: Names the published file; a new id by default.
    run_id: str | None = None
    log: RunLog = field(default_factory=RunLog)

    def step(self, name: str) -> None:
        if self.on_step is not None:
            self.on_step(name)


def look_up(spark: SparkSession, keys: DataFrame, service, policy: lookup.RetryPolicy, settings: RunSettings, path: str,
             all_or_nothing: bool = True) -> dict:
    """Looks the keys up in parts, several at a time, and writes the decided answers below ``path``.

    Parts that end report how many keys are done and which credentials were
    rejected; parts that begin after that no longer try those. The first
    key that fails cancels what is still running, as the run cannot succeed any more, unless
    ``all_or_nothing`` is off.
    """
    log, every, total = settings.log, settings.log_every, settings.log.n_total
    parts, at_a_time = service.plan(spark, total, every)
    tag = f"lookup-{uuid.uuid4().hex}"
    sums = {"keys": 0, "switches": 0, "unavailable": 0, "resets": 0}
    rejected: set[int] = set()

    def one(part: int) -> dict:
        sc = spark.sparkContext
        sc.addJobTag(tag)
        try:
            mine = keys.where(F.pmod(F.xxhash64(KEY), F.lit(parts)) == part)
            answers = service.decide(mine, policy, settings.credentials, part, set(rejected))
            # Keys the service has no answer for are answered with no items.
            decided = mine.join(answers, KEY, "left").select(
                KEY, F.coalesce("outcome", F.lit("unavailable")).alias("outcome"), "reason", "attempts", "wait_seconds",
                F.coalesce("switches", F.lit(0)).alias("switches"), "status", "body",
                F.coalesce("answered_at", F.lit(settings.clock())).alias("answered_at"),
                "rejected", "n_unavailable", "n_resets")
            seen = Observation(f"part-{part}")
            decided.observe(
                seen, F.count(F.lit(1)).alias("keys"), F.sum("switches").alias("switches"),
                F.sum("n_unavailable").alias("unavailable"), F.sum("n_resets").alias("resets"),
                F.collect_set("rejected").alias("rejected"),
                F.count_if(F.col("outcome") == "failed").alias("failed"),
                F.count_if(F.col("outcome") == "unanswered").alias("unanswered"),
                F.collect_set("reason").alias("reasons"),
            ).write.mode("errorifexists").parquet(f"{path}/part={part}")
            return seen.get
        finally:
            sc.removeJobTag(tag)

    reported = 0
    if total:
        log.add("progress", 0)
    with ThreadPoolExecutor(at_a_time) as pool:
        for done in as_completed([pool.submit(one, i) for i in range(parts)]):
            try:
                found = done.result()
                for name in sums:
                    sums[name] += found[name] or 0
                for position in sorted({p for some in found["rejected"] for p in some} - rejected):
                    rejected.add(position)
                    log.add("credential_rejected", position)
                while reported + every <= min(sums["keys"], total - 1):
                    reported += every
                    log.add("progress", reported)
                if not all_or_nothing:
                    continue
                if found["failed"] or found["unanswered"]:
                    raise RunFailed(f"{found['failed']} keys failed ({', '.join(sorted(found['reasons']))}) and "
                                    f"{found['unanswered']} stayed unanswered")
                n = len(settings.credentials)
                if service.shares_credentials and (len(rejected) or sums["switches"]) >= max(n, 1):
                    raise RunFailed(f"all {n} credentials were rejected")
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)
                spark.sparkContext.cancelJobsWithTag(tag)
                raise
    return sums


def collect(spark: SparkSession, frontier_df: DataFrame, service, policy: lookup.RetryPolicy,
            settings: RunSettings) -> DataFrame:
    """Runs one collection over ``frontier_df`` and returns the rows it published.

    Raises ``RunFailed`` (having published nothing) when the run must fail.
    """
    log = settings.log
    try:
        return _collect(spark, frontier_df, service, policy, settings)
    except BaseException as e:
        # the text of other errors may hold a credential, so only their kind is saved
        log.add("failed", 0, str(e) if isinstance(e, RunFailed) else type(e).__name__)
        raise


def _collect(spark, frontier_df, service, policy, settings) -> DataFrame:
    attempt = snippet_store.new_run_id()
    run_id = settings.run_id or attempt
    root, log = settings.store_root.rstrip("/"), settings.log
    staging = f"{root}/_staging/{attempt}"
    # The keys are staged, so that the frontier is worked out once.
    counted = Observation("keys")
    frontier.lookup_keys(frontier_df).observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(f"{staging}/keys")
    log.n_total = n_keys = int(counted.get["n"])
    log.add("started", 0, f"run {run_id}")
    sums = look_up(spark, spark.read.schema(f"{KEY} string").parquet(f"{staging}/keys"), service, policy, settings,
                    f"{staging}/answers")
    settings.step("looked_up")
    log.add("service_unavailable", sums["unavailable"])
    log.add("connection_reset", sums["resets"])
    answers = spark.read.parquet(f"{staging}/answers").drop("part")
    settings.step("staged")
    records = replies.to_records(answers).drop("requested_id")

    def before_publish() -> None:
        settings.step("registering")
        snippet_store.declare_table(spark, settings.table, root)
        settings.step("publishing")

    result = snippet_store.append_batch(spark, records, root, settings.run_date, n_keys, run_id, staging, before_publish)
    settings.step("published")
    log.add("published", result["n_rows"], f"in {result['files']}")
    snippet_store.recover_partitions(spark, settings.table)
    log.add("concluded", n_keys)
    # The staging folder was made by this run; once published it is no longer needed.
    snippet_store.remove_own_folder(spark, staging)
    return snippet_store.published_rows(spark, root, settings.run_date, result["files"])


def collect_primary(spark: SparkSession, links: DataFrame, related: DataFrame | None, service,
                    settings: RunSettings) -> DataFrame:
    """Primary job: keys of streamed links and related videos that the store lacks."""
    known = snippet_store.known_ids(spark, settings.store_root)
    todo = frontier.incremental(links, related, known)
    return collect(spark, todo, service, lookup.PRIMARY_POLICY, settings)


def recheck_unavailable(spark: SparkSession, stores: dict[str, str], service, settings: RunSettings) -> DataFrame:
    """Looks up again every key whose latest stored row is a tombstone, and stores the records of videos that are back.

    stores: the root of each stored table by its source name (primary, complementary). Records go to the table that
    has the tombstone, under the run day and with the run's time, so they supersede it. Tombstones are never
    written anew, and keys that fail just keep theirs. Returns one row per key: video_id,
    source, last_checked, outcome, n_stored and recovered (whether a record has the key itself as id).
    """
    attempt, log = snippet_store.new_run_id(), settings.log
    staging = f"{settings.store_root.rstrip('/')}/_staging/{attempt}"
    tables = {source: snippet_store.read_store(spark, root) for source, root in stores.items()}
    found = F.when(F.col("snippet").isNotNull(), F.struct(F.lit(1).alias("x")))  # whether there is one is all that counts
    latest = stored.current({s: df.withColumn("snippet", found) for s, df in tables.items() if df is not None})
    counted = Observation("keys")
    latest.where("snippet IS NULL AND id != ''").select(F.col("id").alias(KEY), "source", F.col("retrieved_at").alias(
        "last_checked")).observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(f"{staging}/keys")
    keys = spark.read.parquet(f"{staging}/keys")
    log.n_total = int(counted.get["n"])
    log.add("started", 0, f"recheck {attempt}")
    look_up(spark, keys.select(KEY), service, lookup.PRIMARY_POLICY, settings, f"{staging}/answers", all_or_nothing=False)
    answers = spark.read.parquet(f"{staging}/answers").drop("part")
    now = F.date_trunc("millisecond", F.lit(settings.clock()))
    records = replies.to_records(answers.where("outcome = 'found'")).withColumn("retrieved_at", now)
    records.join(keys.select(F.col(KEY).alias("requested_id"), "source"), "requested_id").write.parquet(f"{staging}/records")
    records = spark.read.parquet(f"{staging}/records")
    for source, root in stores.items():
        mine = records.where(F.col("source") == source)
        if not mine.isEmpty():
            n_keys = mine.select("requested_id").distinct().count()
            result = snippet_store.append_batch(spark, mine, root, settings.run_date, n_keys)
            log.add("published", result["n_rows"], f"{source}: {result['files']}")
            settings.step(f"published {source}")
    log.add("concluded", log.n_total)
    per_key = records.groupBy(F.col("requested_id").alias(KEY)).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("id") == F.col("requested_id"), F.lit(False))).alias("own"))
    return keys.join(answers.select(KEY, "outcome"), KEY).join(per_key, KEY, "left").select(
        KEY, "source", "last_checked", "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_stored"),
        F.coalesce("own", F.lit(False)).alias("recovered"))


def collect_complementary(spark: SparkSession, tweets: dict[str, DataFrame], primary_root: str, service,
                          settings: RunSettings) -> DataFrame:
    """Complementary job: tweet-link keys that neither store holds."""
    known_primary = snippet_store.known_ids(spark, primary_root)
    known_own = snippet_store.known_ids(spark, settings.store_root)
    todo = harvest.frontier(tweets, known_primary, known_own).withColumn("twitter_search", F.lit(0))
    return collect(spark, todo, service, lookup.COMPLEMENTARY_POLICY, settings)


@dataclass
class CollectionConfig:
    """What a scheduled run needs: credentials, locations, the run day and switches."""

    credentials: list
    primary_root: str
    complementary_root: str
    run_date: str
    log_path: str
    primary_table: str = "collected_video"
    complementary_table: str = "collected_complementary_video"
    run_complementary: bool = False

    @classmethod
    def from_dict(cls, d: dict) -> "CollectionConfig":
        return cls(**d)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CollectionConfig":
        """Reads a JSON configuration file from any Hadoop file system."""
        return cls.from_dict(json.loads(read_text(spark, path)))


def run_collection(spark: SparkSession, config: CollectionConfig, links: DataFrame, related: DataFrame | None,
                   tweets: dict[str, DataFrame], service_for) -> tuple[bool, DataFrame | None]:
    """Runs the primary job and, when enabled and the primary job succeeded, the
    complementary job. Returns (succeeded, published rows with a ``target`` column).

    The run log is written to ``config.log_path`` while the jobs work, and is complete
    whether or not one fails. It names credentials only by their position in the shuffled pool.
    """
    pool = list(config.credentials)
    random.shuffle(pool)
    out = None
    with RunLog(spark, config.log_path) as log:
        log.add("configured", len(pool), f"run day {config.run_date}; {len(pool)} credentials; complementary "
                f"{'on' if config.run_complementary else 'off'}")
        try:
            p = collect_primary(spark, links, related, service_for("primary"), RunSettings(
                config.primary_root, config.primary_table, config.run_date, pool, log=log))
            out = p.withColumn("target", F.lit("primary"))
            if config.run_complementary:
                c = collect_complementary(spark, tweets, config.primary_root, service_for("complementary"), RunSettings(
                    config.complementary_root, config.complementary_table, config.run_date, pool, log=log))
                out = out.unionByName(c.withColumn("target", F.lit("complementary")))
        except RunFailed:
            log.add("job_failed", 0, "primary" if out is None else "complementary")
            return False, out
    return True, out
