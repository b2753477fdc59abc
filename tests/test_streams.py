"""Streams resume from their checkpoints without losing or repeating input."""

import json
import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from linkharvest.operators import frontier
from linkharvest.plans import jobs
from linkharvest.sources import snippet_store
from linkharvest.sources.tables import Tables
from linkharvest.streaming import streams


def test_restart_resumes_where_it_stopped(spark, sf, scratch):
    t = Tables(spark, sf)
    links = t["validated_url"]
    work = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    src = os.path.join(work, "links")
    parts = links.withColumn("_p", F.pmod(F.xxhash64("tweet_id", "collected_at"), F.lit(3)))
    for i in range(2):
        parts.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(src)
    root = os.path.join(work, "state")
    first = streams.frontier_incremental(spark, src, None, t["collected_video"], root).count()
    # the rest of the input arrives after a stop; the stream restarts from its checkpoint
    parts.where(F.col("_p") == 2).drop("_p").write.mode("append").parquet(src)
    again = streams.frontier_incremental(spark, src, None, t["collected_video"], root)
    want = frontier.incremental(links, None, t["collected_video"])
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert first <= again.count()
    # a rerun with nothing new changes nothing
    same = streams.frontier_incremental(spark, src, None, t["collected_video"], root)
    assert same.exceptAll(want).count() == 0 and want.exceptAll(same).count() == 0
    batches = [d for d in os.listdir(os.path.join(root, "links")) if d.startswith("batch=")]
    assert len(batches) == 3


def other_id_fetcher():
    """Answers every key with an item of another id (made up for the test)."""
    def fetch(key, credential):
        item = {"kind": "youtube#video", "etag": "e", "id": f"other-{key}", "snippet": {"title": key}}
        return 200, None, json.dumps({"kind": "youtube#videoListResponse", "etag": "x", "items": [item]})
    return fetch


def test_a_replayed_batch_is_not_appended_again(spark, scratch):
    work = os.path.join(scratch, f"collect-{uuid.uuid4().hex[:8]}")
    src, store, state = (os.path.join(work, x) for x in ("links", "store", "state"))
    keys = [f"{i:011d}" for i in range(5)]
    for part in (keys[:3], keys[2:]):
        rows = [(f"https://www.youtube.com/watch?v={k}",) for k in part]
        spark.createDataFrame(rows, "validated_url string").coalesce(1).write.mode("append").parquet(src)

    def stop(step):
        if step == "collected":
            raise RuntimeError("stopped before the ledger")

    service = jobs.FetcherService(other_id_fetcher, 1)
    settings = jobs.RunSettings(store, f"t_{uuid.uuid4().hex[:8]}", "2024-09-02", ["c"], on_step=stop)
    with pytest.raises(Exception):
        streams.collect_primary(spark, src, None, service, settings, state)
    assert streams.collected_rows(spark, store, state).count() == 3
    rows = streams.collect_primary(spark, src, None, service, replace(settings, on_step=None), state)
    assert sorted(r.id for r in rows.collect()) == [f"other-{k}" for k in keys]
    assert snippet_store.read_store(spark, store).count() == 5
