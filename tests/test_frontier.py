import pytest

from linkharvest.plans import primary
from tests.compare import assert_same_bag, duck

CASES = [
    (primary.extract_primary_keys, primary.EXTRACT_PRIMARY_KEYS_SQL),
    (primary.frontier_first_run, primary.FRONTIER_FIRST_RUN_SQL),
    (primary.frontier_incremental, primary.FRONTIER_INCREMENTAL_SQL),
    (primary.frontier_null_aware, primary.FRONTIER_NULL_AWARE_SQL),
    (primary.frontier_count, primary.FRONTIER_COUNT_SQL),
    (primary.frontier_by_source, primary.FRONTIER_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)


def test_null_aware_truth_table(spark):
    from linkharvest.operators import frontier

    w = "https://www.youtube.com/watch"
    # made-up links giving the keys a, b and NULL
    links = spark.createDataFrame([(f"{w}?v=a",), (f"{w}?v=b",), (f"{w}?x=1",)], "validated_url string")

    def stored(ids):
        return spark.createDataFrame([(i,) for i in ids], "id string")

    def keys(df):
        return sorted((r.video_id for r in df.collect()), key=lambda k: (k is None, k or ""))

    assert keys(frontier.null_aware(links, None, stored(["a"]))) == ["b"]
    assert keys(frontier.null_aware(links, None, stored(["a", None]))) == []
    assert keys(frontier.null_aware(links, None, stored([]))) == ["a", "b", None]
    assert keys(frontier.null_aware(links, None, None)) == ["a", "b", None]
    # the default frontier ignores NULL stored ids and drops the NULL key
    assert keys(frontier.incremental(links, None, stored(["a", None]))) == ["b"]
    assert keys(frontier.incremental(links, None, stored([]))) == ["a", "b"]


def test_counts_agree_with_their_frontiers(spark, sf):
    from linkharvest.plans import complementary

    f = primary.frontier_incremental(spark, sf)
    total = sum(r.n_keys for r in primary.frontier_by_source(spark, sf).collect())
    assert total == f.count()
    assert primary.frontier_count(spark, sf).collect()[0].video_count == f.where("video_id IS NOT NULL").count()
    h = complementary.harvest_frontier(spark, sf)
    assert complementary.harvest_count(spark, sf).collect()[0].video_count == h.count()
