"""Collecting a frontier that is too large for one day's credentials, over several days.

Keys are dealt to days once, the freshest first, and the deal is kept. Each day looks its keys
up and publishes their rows as one batch of its own, so nothing fetched is ever thrown away.
A key that fails stores nothing, stops nothing and stays in the frontier.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions.records import json_object
from linkharvest.operators import lookup, replies
from linkharvest.plans.jobs import KEY, RunSettings, look_up
from linkharvest.sources import snippet_store
from linkharvest.sources.publishing import exists, finish_moves, names, rename

#: Days that a frontier is spread over unless the keys per day are given.
DAYS = 4
#: Rows that one file of a day's batch holds at most, or about so; a larger batch has several, written in parallel.
FILE_ROWS = 50_000


def deal(spark: SparkSession, frontier: DataFrame, folder: str, per_day: int | None = None) -> str:
    """Deals the keys (video_id, first_seen) to days and keeps that under ``folder``; returns the path of the plan.

    A plan that is there already stays as it is, so a restart moves no key to another day.
    """
    plans = [n for n in names(spark, folder) if n.startswith("plan-")]
    if plans:
        return f"{folder}/{plans[0]}"
    name = uuid.uuid4().hex[:24]
    order = f"{folder}/_order-{name}"
    # the sorted keys stay in many partitions; their numbers follow from the sizes of those before
    frontier.orderBy(F.desc("first_seen"), KEY).select(KEY, F.monotonically_increasing_id().alias("at")).write.parquet(order)
    keys = spark.read.parquet(order).select(KEY, F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("i"))
    before, offsets = 0, []
    for part, n in sorted(map(tuple, keys.groupBy("part").count().collect())):
        offsets.append((part, before))
        before += n
    size = per_day or max(1, -(-before // DAYS))
    day = (F.floor((F.col("before") + F.col("i")) / size) + 1).cast("int")
    keys.join(spark.createDataFrame(offsets, "part bigint, before bigint"), "part").select(KEY, day.alias("day_no")).write.parquet(
        draft := f"{folder}/_draft-{name}")
    rename(spark, draft, path := f"{folder}/plan-{name}")
    return path


def collect_within_quota(spark: SparkSession, frontier: DataFrame, service, settings: RunSettings, folder: str,
                         per_day: int | None = None) -> DataFrame:
    """Works through all days that are not done yet; one row per key: video_id, day_no, outcome, n_stored.

    frontier: video_id, first_seen. ``folder`` belongs to this collection; with it, a stopped collection goes on where
    it was, asks for no key again whose answer is kept, and publishes no batch twice. Day n has the
    n-th date from the run day on.
    """
    root, path = settings.store_root.rstrip("/"), deal(spark, frontier, folder, per_day)
    plan = spark.read.parquet(path)
    for day, n_keys in sorted(map(tuple, plan.groupBy("day_no").count().collect())):
        attempt, answers = snippet_store.new_run_id(), f"{folder}/answers/day_no={day}"
        if not exists(spark, answers):
            settings.log.n_total = n_keys
            settings.log.add("started", 0, f"day {day}")
            draft = f"{folder}/_draft-{attempt}"
            look_up(spark, plan.where(F.col("day_no") == day).select(KEY), service, lookup.PRIMARY_POLICY, settings, draft,
                    all_or_nothing=False)
            rename(spark, draft, answers)
            settings.step(f"looked up {day}")
        run_id = f"{path.rsplit('-', 1)[1]}{day:08d}"
        finish_moves(spark, root)
        if not exists(spark, f"{root}/_manifest/{run_id}"):
            date = dt.date.fromisoformat(settings.run_date) + dt.timedelta(days=day - 1)
            records = replies.to_records(spark.read.parquet(answers)).drop("requested_id")
            result = snippet_store.append_batch(spark, records, root, date.isoformat(), n_keys, run_id, f"{root}/_staging/{attempt}",
                                                file_rows=FILE_ROWS)
            settings.log.add("published", result["n_rows"], f"day {day}: {result['files']}")
            settings.step(f"published {day}")
    if plan.isEmpty():
        return plan.select(KEY, "day_no", F.lit("").alias("outcome"), F.lit(0).cast("bigint").alias("n_stored"))
    stored = F.when(F.col("outcome") == "found", lookup.item_count(json_object(F.col("body")))).when(
        F.col("outcome") == "unavailable", 1).otherwise(0)
    return spark.read.parquet(f"{folder}/answers").select(KEY, F.col("day_no").cast("int"), "outcome", stored.cast("bigint").alias("n_stored"))
