import pytest

from linkharvest.plans import stored as s
from tests.compare import assert_same_bag, duck

CASES = [
    (s.category_counts, s.CATEGORY_COUNTS_SQL),
    (s.language_mix, s.LANGUAGE_MIX_SQL),
    (s.channel_video_counts, s.CHANNEL_VIDEO_COUNTS_SQL),
    (s.tombstone_rate_by_day, s.TOMBSTONE_RATE_BY_DAY_SQL),
    (s.tag_counts, s.TAG_COUNTS_SQL),
    (s.current_snippet_per_video, s.CURRENT_SNIPPET_PER_VIDEO_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_current_view_rows(spark, request, which):
    base = request.getfixturevalue(which)
    df = s.current_snippet_per_video(spark, base).select("id", "source", "kind", "etag", "retrieved_at",
                                                          "creation_date")
    assert_same_bag(df, duck(base), s.CURRENT_IDS_SQL)


def test_load_and_manifest_agree(spark, sf):
    loaded = s.load_stored_snippets(spark, sf)
    man = s.landed_file_manifest(spark, sf)
    tot = man.agg({"n_records": "sum", "n_tombstones": "sum"}).collect()[0]
    assert loaded.count() == tot[0] + tot[1]
    # the lower-case spelling still fills the declared field
    assert loaded.where("snippet_default_language IS NOT NULL").count() > 0


def test_worklist_round_trip(spark, sf):
    from linkharvest.plans.primary import frontier_incremental

    back = s.export_worklist(spark, sf)
    want = frontier_incremental(spark, sf).selectExpr("nullif(video_id, '') AS video_id", "twitter_stream",
                                                       "youtube_related_video", "twitter_search")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_merge_batch_brute_force(spark, request, which):
    from pyspark.sql import functions as F

    base = request.getfixturevalue(which)
    cur = {r.id: r for r in s.current_snippet_per_video(spark, base).collect()}
    from linkharvest.sources.tables import Tables

    lines = Tables(spark, base)["snippet_line"]
    good, _ = s.stored.snippet_store.load_lines(lines)
    batch = good.where("id IS NOT NULL").select(
        F.col("target").alias("source"), "id", "retrieved_at", "etag", "creation_date",
        F.col("snippet").isNotNull().alias("a")).collect()

    def rank(r):
        return (r.retrieved_at is not None, r.retrieved_at or 0, r.a, r.source == "primary",
                r.etag is not None, r.etag or "", r.creation_date or "")

    best = {}
    for r in batch:
        if r.id not in best or rank(r) > rank(best[r.id]):
            best[r.id] = r
    want = {k: (v.source, v.etag, v.retrieved_at) for k, v in cur.items()}
    for k, b in best.items():
        c = cur.get(k)
        c_at = c.retrieved_at if c is not None else None
        if c is None or b.retrieved_at is not None and (c_at is None or b.retrieved_at >= c_at) or \
                (b.retrieved_at is None and c_at is None):
            want[k] = (b.source, b.etag, b.retrieved_at)
    got = {r.id: (r.source, r.etag, r.retrieved_at) for r in s.merge_batch_into_current(spark, base).collect()}
    assert got == want
