import pytest

from linkharvest.plans import service as s
from tests.compare import assert_same_bag, duck

CASES = [
    (s.lookup_outcomes, s.LOOKUP_OUTCOMES_SQL),
    (s.lookup_outcomes_complementary, s.LOOKUP_OUTCOMES_COMPLEMENTARY_SQL),
    (s.unparseable_replies, s.UNPARSEABLE_REPLIES_SQL),
    (s.reply_status_summary, s.REPLY_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(query(spark, base), duck(base), sql)
