import math
from collections import defaultdict

import pytest

from linkharvest.plans import analytics as a
from tests.compare import assert_same_bag, duck

CASES = [
    (a.video_mention_counts, a.VIDEO_MENTION_COUNTS_SQL),
    (a.daily_mentions, a.DAILY_MENTIONS_SQL),
    (a.user_video_shares, a.USER_VIDEO_SHARES_SQL),
    (a.related_edges, a.RELATED_EDGES_SQL),
    (a.late_link_rows, a.LATE_LINK_ROWS_SQL),
    (a.dedupe_validated_links, a.DEDUPE_VALIDATED_LINKS_SQL),
    (a.mention_latency, a.MENTION_LATENCY_SQL),
    (a.top_mentioned_videos, a.TOP_MENTIONED_VIDEOS_SQL),
    (a.top_sharing_users, a.TOP_SHARING_USERS_SQL),
    (a.rejected_link_summary, a.REJECTED_LINK_SUMMARY_SQL),
    (a.unified_tweets, a.UNIFIED_TWEETS_SQL),
    (a.key_shape_audit, a.KEY_SHAPE_AUDIT_SQL),
    (a.keys_missed_by_primary, a.KEYS_MISSED_BY_PRIMARY_SQL),
    (a.hashtag_video_pairs, a.HASHTAG_VIDEO_PAIRS_SQL),
    (a.validate_link_sources, a.VALIDATE_LINK_SOURCES_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)


def _edges(spark, base):
    return [(r.from_video, r.to_video) for r in a.related_edges(spark, base).collect()]


def test_components_brute_force(spark, sf):
    edges = _edges(spark, sf)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.video_id: (r.component, r.size) for r in a.related_components(spark, sf).collect()}
    assert got == want


def test_pagerank_brute_force(spark, sf):
    edges = {(u, v) for u, v in _edges(spark, sf) if u != v}
    nodes = sorted({x for e in _edges(spark, sf) for x in e})
    n = len(nodes)
    out = defaultdict(list)
    for u, v in edges:
        out[u].append(v)
    s = {x: 1.0 / n for x in nodes}
    for _ in range(500):
        dangling = sum(s[x] for x in nodes if not out[x])
        nxt = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for u in nodes:
            for v in out[u]:
                nxt[v] += 0.85 * s[u] / len(out[u])
        s = nxt
    got = {r.video_id: r.score for r in a.related_video_rank(spark, sf).collect()}
    assert set(got) == set(s)
    assert all(math.isclose(got[k], s[k], rel_tol=1e-3) for k in s)


def test_crawl_depth_brute_force(spark, sf):
    from linkharvest.sources.tables import Tables

    edges = _edges(spark, sf)
    seeds = {r.id for r in Tables(spark, sf)["collected_video"].where("snippet IS NOT NULL AND id IS NOT NULL")
             .select("id").collect()}
    adj = defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
    depth = {x: 0 for x in seeds}
    layer = set(seeds)
    for d in range(1, 4):
        layer = {v for u in layer for v in adj[u]} - set(depth)
        depth.update({v: d for v in layer})
    got = {r.video_id: r.depth for r in a.related_crawl_depth(spark, sf).collect()}
    assert got == depth


def test_approx_reports_within_bounds(spark, sf):
    con = duck(sf)
    exact = con.execute(f"SELECT count(DISTINCT video_id), count(DISTINCT tweet_id) FROM "
                        f"(SELECT tweet_id, {a._PK} AS video_id FROM validated_url "
                        f"WHERE {a.sql_qualifies('validated_url')} AND {a._PK} IS NOT NULL)").fetchone()
    got = a.approx_distinct_keys(spark, sf).collect()[0]
    assert abs(got.approx_keys - exact[0]) <= 0.02 * exact[0]
    assert abs(got.approx_tweets - exact[1]) <= 0.02 * exact[1]
    pairs = con.execute(f"SELECT video_id, count(*) FROM (SELECT DISTINCT tweet_id, video_id FROM {a._STREAM} s) "
                        f"GROUP BY 1").fetchall()
    total = sum(c for _, c in pairs)
    share = {k: c / total for k, c in pairs}
    top = {r.video_id: r.approx_share for r in a.approx_top_mentioned(spark, sf).collect()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(top)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.05 * share[k] for k, v in top.items())
    m = sorted(c for _, c in pairs)
    for r in a.approx_mention_quantiles(spark, sf).collect():
        target = math.ceil(r.q * len(m))
        ranks = [i + 1 for i, x in enumerate(m) if x == r.value]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.005 * len(m) + 1


def test_snippet_changes(spark, sf):
    from linkharvest.plans import stored

    assert_same_bag(stored.snippet_changes(spark, sf), duck(sf), a.SNIPPET_CHANGES_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_streams_equal_batch(spark, request, which):
    from linkharvest.plans import complementary, primary, streams

    base = request.getfixturevalue(which)
    con = duck(base)
    assert_same_bag(streams.stream_frontier_incremental(spark, base), con, primary.FRONTIER_INCREMENTAL_SQL)
    assert_same_bag(streams.stream_harvest_frontier(spark, base), con, complementary.HARVEST_FRONTIER_SQL)
    assert_same_bag(streams.stream_mentions_per_hour(spark, base), con, a.STREAM_MENTIONS_PER_HOUR_SQL)
    assert_same_bag(streams.stream_first_sighting(spark, base), con, a.STREAM_FIRST_SIGHTING_SQL)


def test_key_shapes_cover_both_frontiers(spark, sf):
    from linkharvest.plans import complementary, primary

    got = {r.frontier: 0 for r in a.key_shape_audit(spark, sf).collect()}
    for r in a.key_shape_audit(spark, sf).collect():
        got[r.frontier] += r.n_keys
    assert got["primary"] == primary.frontier_incremental(spark, sf).where("video_id IS NOT NULL").count()
    assert got["complementary"] == complementary.harvest_frontier(spark, sf).count()
