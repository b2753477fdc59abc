"""Stored JSON lines: parsing, appends, registration and all-or-nothing publishing."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from linkharvest.operators import stored
from linkharvest.sources import snippet_store

# Made-up stored lines for the test, including malformed ones.
FULL = {"kind": "youtube#video", "etag": "e1", "id": "AAAAAAAAAAA", "retrieved_at": "2024-05-01 10:00:00.123",
        "snippet": {"publishedAt": "2020-01-02 03:04:05", "title": "t", "tags": ["a", "b"], "defaultlanguage": "de",
                    "localized": {"title": "lt"}, "thumbnails": {"high": {"url": "u", "width": 480, "height": 360}}},
        "contentDetails": {"x": 1}}
LINES = [
    json.dumps(FULL),
    json.dumps({"kind": "youtube#video", "id": "BBBBBBBBBBB", "snippet": {"publishedAt": "2020-01-02T03:04:05Z"}}),
    json.dumps({"kind": "youtube#videoListResponse", "etag": "e", "items": [], "id": "CCCCCCCCCCC",
                "retrieved_at": "2024-05-01 10:00:00.000", "description": "Video unavailable."}),
    "{broken",
    json.dumps({"id": "DDDDDDDDDDD", "retrieved_at": "nope"}),
    "",
    json.dumps({"id": 5}),
    '{"id": "EEEEEEEEEEE", "snippet": {"title": "caf\\u00e9"}}',
]


def lines_df(spark):
    rows = [("primary", "2024-05-01", "f-8.json.bz2", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "target string, creation_date string, file_name string, line_no int, line string")


def test_load_lines(spark):
    got = {r.id: r for r in stored.load(lines_df(spark)).collect()}
    assert set(got) == {"AAAAAAAAAAA", "BBBBBBBBBBB", "CCCCCCCCCCC", "DDDDDDDDDDD", "EEEEEEEEEEE"}
    a = got["AAAAAAAAAAA"]
    assert a.snippet_default_language == "de" and json.loads(a.snippet_tags) == ["a", "b"]
    assert a.snippet_thumbnails_high_width == 480 and a.snippet_thumbnails_maxres_url is None
    assert str(a.retrieved_at) == "2024-05-01 10:00:00.123000"
    assert got["BBBBBBBBBBB"].snippet_published_at == a.snippet_published_at
    assert got["CCCCCCCCCCC"].has_snippet is False
    assert got["DDDDDDDDDDD"].retrieved_at is None
    assert got["EEEEEEEEEEE"].snippet_title == "café"
    bad = stored.quarantine(lines_df(spark)).collect()
    assert sorted(r.line_no for r in bad) == [4, 6, 7]


def test_manifest_and_drift(spark):
    m = stored.file_manifest(lines_df(spark)).collect()[0]
    assert (m.n_keys, m.n_lines, m.n_records, m.n_tombstones, m.n_bad) == (8, 8, 3, 2, 3)
    drift = {r.field for r in stored.field_drift(lines_df(spark)).collect()}
    assert {"contentDetails", "snippet.defaultlanguage", "items", "description"} <= drift


def test_append_publish_and_register(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    good, _ = snippet_store.load_lines(lines_df(spark))
    batch = good.drop("target", "creation_date", "file_name", "line_no")
    r1 = snippet_store.append_batch(spark, batch, root, "2024-05-02", 8)
    r2 = snippet_store.append_batch(spark, batch, root, "2024-05-02", 8)
    assert len(r1["files"]) == 1 and r1["files"] != r2["files"]
    back = snippet_store.read_store(spark, root)
    assert back.count() == 10 and back.where("description = 'Video unavailable.'").count() == 2
    empty = snippet_store.append_batch(spark, batch.limit(0), root, "2024-05-03", 0)
    assert empty["files"] == [] and not os.path.exists(os.path.join(root, "creation_date=2024-05-03"))
    name = f"snippets_{uuid.uuid4().hex[:8]}"
    snippet_store.register_table(spark, name, root)
    snippet_store.register_table(spark, name, root)
    counts = {r.creation_date: r.n_rows for r in snippet_store.partition_counts(spark, name).collect()}
    assert counts == {"2024-05-02": 10}
    assert snippet_store.read_manifest(spark, root).count() == 3


def test_large_batch_is_written_as_several_files(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    batch = snippet_store.load_lines(lines_df(spark))[0].drop("target", "creation_date", "file_name", "line_no")
    moved = []

    def stop(name):
        moved.append(name)
        if len(moved) == 3:
            raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        snippet_store.append_batch(spark, batch, root, "2024-05-02", 8, "run", on_move=stop, file_rows=2)
    row = snippet_store.read_manifest(spark, root).collect()  # this finishes the moves
    assert [(r.file_name, r.n_keys, r.n_rows) for r in row] == [("run-*-8.json.bz2", 8, 5)]
    files = [f"creation_date=2024-05-02/run-{i:05d}-8.json.bz2" for i in range(3)]
    assert sorted(snippet_store.data_files(spark, root)) == files
    ids = sorted(r.id for r in batch.select("id").collect())
    assert sorted(r.id for r in snippet_store.read_store(spark, root).collect()) == ids
    assert {r.id for r in snippet_store.known_ids(spark, root).collect()} == set(ids)
    assert len(os.listdir(snippet_store.index_folder(spark, root))) == 1  # no file had to be indexed anew


def test_stopped_run_publishes_nothing(spark, scratch, sf):
    from linkharvest.plans import jobs
    from linkharvest.sources.tables import Tables

    t = Tables(spark, sf)
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    # no stored rows yet: a first run, answers taken from the recordings
    links = t["validated_url"]

    class Stop(Exception):
        pass

    def stop(step):
        if step == "publishing":
            raise Stop()

    settings = jobs.RunSettings(root, f"t_{uuid.uuid4().hex[:8]}", "2024-09-02", ["c"] * 50, on_step=stop)
    try:
        jobs.collect_primary(spark, links, None, jobs.RecordedService(t["service_reply"]), settings)
    except (Stop, jobs.RunFailed):
        pass
    assert snippet_store.read_store(spark, root) is None


MOVES = ["recorded", "creation_date=2024-05-02", "_keys/", "_manifest/", "moved"]


@pytest.mark.parametrize("stop_at", MOVES)
def test_stop_at_any_move_is_finished_by_the_next_run(spark, scratch, stop_at):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    batch = snippet_store.load_lines(lines_df(spark))[0].drop("target", "creation_date", "file_name", "line_no")
    snippet_store.append_batch(spark, batch.limit(1), root, "2024-05-01", 1)

    def stop(name):
        if stop_at in name:
            raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        snippet_store.append_batch(spark, batch, root, "2024-05-02", 8, on_move=stop)
    batches = 1 if stop_at == "recorded" else 2
    for _ in range(2):  # finishing twice changes nothing
        assert snippet_store.read_manifest(spark, root).count() == batches
        assert len(snippet_store.data_files(spark, root)) == batches
        assert snippet_store.known_ids(spark, root).distinct().count() == (1 if batches == 1 else 5)
    assert snippet_store.index_size(spark, root)[0] >= batches


def test_compacting_the_key_index(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    batch = snippet_store.load_lines(lines_df(spark))[0].drop("target", "creation_date", "file_name", "line_no")
    for day in range(1, 5):
        snippet_store.append_batch(spark, batch, root, f"2024-05-0{day}", 8)
    no_ids = batch.limit(1).withColumn("id", F.lit(None).cast("string"))
    snippet_store.append_batch(spark, no_ids, root, "2024-05-05", 1)
    stored = {f: open(os.path.join(root, f), "rb").read() for f in snippet_store.data_files(spark, root)}
    ids = {r.id for r in snippet_store.known_ids(spark, root).collect()}
    before = snippet_store.index_size(spark, root)[0]
    for _ in range(2):
        assert sorted(r.id for r in snippet_store.compact_index(spark, root).collect()) == sorted(ids)
        assert snippet_store.index_size(spark, root)[0] == 1 < before
    # the batch without ids counts as indexed: reading the known ids adds nothing to the index
    snippet_store.known_ids(spark, root)
    assert snippet_store.index_size(spark, root)[0] == 1
    snippet_store.append_batch(spark, batch.limit(1).withColumn("id", F.lit("new")), root, "2024-05-06", 1)
    assert {r.id for r in snippet_store.compact_index(spark, root).collect()} == ids | {"new"}
    assert snippet_store.index_size(spark, root)[0] == 1
    assert all(open(os.path.join(root, f), "rb").read() == data for f, data in stored.items())


def test_key_index_covers_every_file(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    good, _ = snippet_store.load_lines(lines_df(spark))
    batch = good.drop("target", "creation_date", "file_name", "line_no")
    snippet_store.append_batch(spark, batch, root, "2024-05-02", 8)
    # a file written by another tool, not through the store
    spark.createDataFrame([("ZZZZZZZZZZZ",)], "id string").write.json(
        os.path.join(root, "creation_date=2024-05-04"))
    ids = {r.id for r in snippet_store.known_ids(spark, root).collect()}
    assert ids == {"AAAAAAAAAAA", "BBBBBBBBBBB", "CCCCCCCCCCC", "DDDDDDDDDDD", "EEEEEEEEEEE", "ZZZZZZZZZZZ"}
    again = snippet_store.known_ids(spark, root).count()
    assert again == snippet_store.known_ids(spark, root).count()


def test_batch_is_one_file(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    good, _ = snippet_store.load_lines(lines_df(spark))
    batch = good.drop("target", "creation_date", "file_name", "line_no").repartition(4)
    r = snippet_store.append_batch(spark, batch, root, "2024-05-02", 8)
    assert len(r["files"]) == 1 and r["n_rows"] == 5
    assert snippet_store.read_store(spark, root).count() == 5


def test_line_endings_and_trailing_values(spark):
    # made-up lines, deliberately damaged
    lines = {'{"id":"A"}\r': True, '{"id":"B"}\n': True, '{"id":"C"}{"id":"D"}': False, '{"id":"E"} }': False,
             '{"id":"F","etag":"x","etag":"y"}': True, '{"id":"G","snippet":"oops"}': True, '{"id":"H","snippet":[1]}': True,
             '{"id":7}': False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = {r.line: r for r in snippet_store.parse_lines(df).collect()}
    assert {x: r.ok for x, r in rows.items()} == lines
    assert all(r.snippet is None for r in rows.values())


def test_keys_in_other_case_at_any_level(spark):
    # made-up line with declared keys spelled in other cases, nested too
    line = json.dumps({"id": "FFFFFFFFFFF", "snippet": {
        "Title": "x", "titles": "not a field", "THUMBNAILS": {"High": {"URL": "u", "Width": "480"}},
        "Localized": {"TITLE": "lt"}, "TAGS": ["a"], "publishedat": "2020-01-02T03:04:05Z"}})
    rows = [("primary", "2024-05-01", "f-1.json.bz2", 1, line)]
    df = spark.createDataFrame(rows, "target string, creation_date string, file_name string, line_no int, line string")
    r = stored.load(df).collect()[0]
    assert (r.snippet_title, r.snippet_thumbnails_high_url, r.snippet_thumbnails_high_width) == ("x", "u", 480)
    assert r.snippet_localized_title == "lt" and json.loads(r.snippet_tags) == ["a"]
    assert str(r.snippet_published_at) == "2020-01-02 03:04:05"


def test_reregistering_a_changed_schema_keeps_files(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    good, _ = snippet_store.load_lines(lines_df(spark))
    snippet_store.append_batch(spark, good.drop("target", "creation_date", "file_name", "line_no"), root,
                               "2024-05-02", 8)
    files = sorted(snippet_store.data_files(spark, root))
    name = f"snippets_{uuid.uuid4().hex[:8]}"
    # an older registration with another declared schema
    spark.sql(f"CREATE TABLE {name} (id string, creation_date string) USING json "
              f"PARTITIONED BY (creation_date) LOCATION '{root}'")
    snippet_store.register_table(spark, name, root)
    assert "snippet" in spark.table(name).columns
    assert sorted(snippet_store.data_files(spark, root)) == files
    assert spark.table(name).count() == 5
