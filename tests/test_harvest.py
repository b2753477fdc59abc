import pytest

from linkharvest.plans import complementary as c
from tests.compare import assert_same_bag, duck

CASES = [
    (c.tweet_links, c.TWEET_LINKS_SQL),
    (c.extract_harvest_keys, c.EXTRACT_HARVEST_KEYS_SQL),
    (c.harvest_candidates, c.HARVEST_CANDIDATES_SQL),
    (c.harvest_frontier, c.HARVEST_FRONTIER_SQL),
    (c.harvest_count, c.HARVEST_COUNT_SQL),
    (c.known_keys, c.KNOWN_KEYS_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)
