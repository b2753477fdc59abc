"""Updates of stored tables: rechecked tombstones, landed files, and the table of current rows. All rows are made up."""

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkharvest.functions.records import RECORD_SCHEMA
from linkharvest.operators import stored as operators
from linkharvest.plans import ingest, jobs, quota, stored
from linkharvest.sources import snippet_store
from linkharvest.sources.publishing import names

LINES = "target string, creation_date string, file_name string, line_no int, line string"


def folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def records(spark, rows):
    """rows: (id, minutes after midnight, title); a title of None makes a tombstone."""
    day = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([("k", "e", i, day + dt.timedelta(minutes=m), t and {"title": t}, None) for i, m, t in rows],
                                 RECORD_SCHEMA)


def test_rechecked_videos_come_back(spark, scratch):
    stores = {name: folder(scratch, name) for name in ("primary", "complementary")}
    snippet_store.append_batch(spark, records(spark, [
        ("back", 1, None), ("other", 1, None), ("gone", 1, None), ("ok", 1, "t"), ("lost", 1, "t"), ("lost", 2, None),
        ("again", 1, None), ("again", 2, "t"), ("", 1, None), ("fails", 1, None)]), stores["primary"], "2024-05-01", 9)
    snippet_store.append_batch(spark, records(spark, [("Back", 1, None)]), stores["complementary"], "2024-05-01", 1)
    files = {s: snippet_store.data_files(spark, root) for s, root in stores.items()}

    def factory():
        def fetch(key, credential):
            if key == "fails":
                return 404, None, None
            ids = {"back": ["back", "more"], "other": ["another"], "Back": ["Back"]}.get(key, [])
            return 200, None, json.dumps({"items": [{"id": i, "snippet": {"title": "new"}} for i in ids]})
        return fetch

    def run():
        settings = jobs.RunSettings(stores["primary"], "", "2024-05-02", ["c"])
        rows = jobs.recheck_unavailable(spark, stores, jobs.FetcherService(factory, 2), settings).collect()
        return {r.video_id: (r.source, r.outcome, r.n_stored, r.recovered) for r in rows}

    left = {"other": ("primary", "found", 1, False), "gone": ("primary", "unavailable", 0, False),
            "lost": ("primary", "unavailable", 0, False), "fails": ("primary", "failed", 0, False)}
    assert run() == left | {"back": ("primary", "found", 2, True), "Back": ("complementary", "found", 1, True)}
    current = operators.current({s: snippet_store.read_store(spark, root) for s, root in stores.items()})
    assert {r.id for r in current.where("snippet IS NULL AND id != ''").collect()} == set(left)
    assert run() == left
    assert all(set(files[s]) < set(snippet_store.data_files(spark, root)) for s, root in stores.items())


@pytest.mark.parametrize("stop_at", [None, "looked up 2", "published 2"])
def test_collection_over_several_days(spark, scratch, stop_at):
    asked, root, home = (folder(scratch, name) for name in ("asked", "store", "quota"))
    os.makedirs(asked)

    def factory():
        def fetch(key, credential):
            open(os.path.join(asked, f"{key}-{uuid.uuid4().hex}"), "w").close()
            items = [{"id": key}, {"id": "more"}] if key < "k5" else []
            return (404 if key == "k7" else 200), None, json.dumps({"items": items})
        return fetch

    day = dt.datetime(2024, 5, 1)
    keys = spark.createDataFrame([(f"k{i}", day + dt.timedelta(hours=i // 2)) for i in range(10)],
                                 "video_id string, first_seen timestamp").repartition(4)

    def stop(step):
        if step == stop_at:
            raise InterruptedError(step)

    settings = jobs.RunSettings(root, "", "2024-05-31", ["c"], on_step=stop)
    if stop_at:
        with pytest.raises(InterruptedError):
            quota.collect_within_quota(spark, keys, jobs.FetcherService(factory, 2), settings, home, 3)
        settings.on_step = None
    got = quota.collect_within_quota(spark, keys, jobs.FetcherService(factory, 2), settings, home, 3)
    order = ["k8", "k9", "k6", "k7", "k4", "k5", "k2", "k3", "k0", "k1"]
    assert {r.video_id: (r.day_no, r.outcome, r.n_stored) for r in got.collect()} == {
        k: (1 + n // 3, *(("failed", 0) if k == "k7" else ("found", 2) if k < "k5" else ("unavailable", 1)))
        for n, k in enumerate(order)}
    assert sorted(x.split("-")[0] for x in os.listdir(asked)) == sorted(order)  # each key once, stopped or not
    stored = snippet_store.read_store(spark, root).groupBy("creation_date").count().collect()
    assert {r.creation_date: r["count"] for r in stored} == {
        "2024-05-31": 3, "2024-06-01": 3, "2024-06-02": 6, "2024-06-03": 2}


def landed(spark):
    lines = {("primary", "a-5"): ['{"id":"A"}', '{"id":"A"}', "{broken", "", '{"id":5}', '{"id":"B","snippet":{"title":"t"}}'],
             ("complementary", "b-1"): ["{'id':'C'}", '{"id":"C"}'], ("elsewhere", "c-2"): ['{"id":"D"}', "x"],
             ("primary", "d-0"): ["[]"]}
    return spark.createDataFrame([(t, f"2024-05-0{len(f) + i % 2}", f"{f}.json.bz2", i, x) for (t, f), group in lines.items()
                                  for i, x in enumerate(group, 1)], LINES)


def state(spark, stores, home):
    rows = Counter()
    for source, root in stores.items():
        df = snippet_store.read_store(spark, root)
        rows += Counter((source, r.creation_date, r.id) for r in df.collect())
        rows += Counter((source, "key", r.id) for r in snippet_store.known_ids(spark, root).distinct().collect())
    return (rows, Counter(map(tuple, ingest.quarantine(spark, home).collect())),
            Counter(map(tuple, ingest.manifest(spark, home).collect())))


@pytest.fixture(scope="module")
def loaded_once(spark, scratch):
    stores, home = {s: folder(scratch, s) for s in ("primary", "complementary")}, folder(scratch, "landing")
    ingest.load_files(spark, landed(spark), stores, home)
    return state(spark, stores, home)


def test_every_landed_line_is_stored_or_quarantined(loaded_once):
    rows, quarantine, manifest = loaded_once
    assert Counter(i for _, day, i in rows.elements() if day != "key") == {"A": 2, "B": 1, "C": 1}
    assert {(r[2][0], r[3]): r[5] for r in quarantine} == {
        ("a", 3): "not_object", ("a", 4): "not_object", ("a", 5): "no_id", ("b", 1): "not_object",
        ("c", 1): "unknown_target", ("c", 2): "unknown_target", ("d", 1): "not_object"}
    assert {r[0][0]: r[3:] for r in manifest} == {"a": (5, 3, 3), "b": (1, 1, 1), "c": (2, 0, 2), "d": (0, 0, 1)}


@pytest.mark.parametrize("stop_at", ["recorded", "creation_date", "_keys", "quarantine", "manifest", "moved"])
def test_stopped_load_is_finished_once(spark, scratch, loaded_once, stop_at):
    stores, home = {s: folder(scratch, s) for s in ("primary", "complementary")}, folder(scratch, "landing")

    def stop(name):
        if stop_at in name:
            raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        ingest.load_files(spark, landed(spark), stores, home, stop)
    for _ in range(2):
        ingest.load_files(spark, landed(spark), stores, home)
        assert state(spark, stores, home) == loaded_once


def test_upsert_into_the_table_of_current_rows(spark, scratch):
    home, table = folder(scratch, "current"), f"current_{uuid.uuid4().hex[:8]}"
    batch = lambda rows: records(spark, rows).withColumns({"source": F.lit("primary"), "creation_date": F.lit("2024-05-01")})
    titles = lambda df: sorted((r.id, r.snippet and r.snippet.title) for r in df.collect())
    first = stored.upsert(spark, home, batch([("a", 5, "old"), ("b", 5, "keep"), ("a", 4, "older")]), table)
    assert titles(first) == [("a", "old"), ("b", "keep")]
    for _ in range(2):
        new = stored.upsert(spark, home, batch([("a", 5, "new"), ("b", 4, "late"), ("c", 1, None)]), table)
        assert titles(new) == titles(spark.table(table)) == [("a", "new"), ("b", "keep"), ("c", None)]
    assert titles(first) == [("a", "old"), ("b", "keep")]  # readers of an earlier version are not disturbed
    assert names(spark, home) == [f"v0000000{i}" for i in (1, 2, 3)]
