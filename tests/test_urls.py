"""Key rules on hand-made links, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from linkharvest.functions import urls

W = "https://www.youtube.com"
CASES = [
    # link, primary key (or "no row"), complementary keys as {rule: key}
    (f"{W}/watch?v=AAAAAAAAAAA", "AAAAAAAAAAA", {"host": "AAAAAAAAAAA"}),
    (f"{W}/watch?t=5&v=BBBBBBBBBBB#x", "BBBBBBBBBBB", {"host": "BBBBBBBBBBB"}),
    (f"{W}/watch?v=CCCCCCCCCCCextra", "CCCCCCCCCCCextra", {"host": "CCCCCCCCCCC"}),
    (f"{W}/watch?v=DDDDDDDDDDD&v=EEEEEEEEEEE", "DDDDDDDDDDD", {"host": "DDDDDDDDDDD"}),
    (f"{W}/watch?v=AAAAA%2DAAAAA", "AAAAA-AAAAA", {"host": "AAAAA-AAAAA"}),
    (f"{W}/watch?v=a+b", "a b", {"host": "a b"}),
    ("https://www.youtube.com:443/watch?v=JJJJJJJJJJJ", "JJJJJJJJJJJ", {"host": "JJJJJJJJJJJ"}),
    (f"{W}/watch?v=", "", {"host": ""}),
    (f"{W}/watch?v", None, {"host": None}),
    (f"{W}/channel/UC1", None, {"host": None}),
    (f"{W}/watch?v=a b", "no row", {}),
    (f"{W}/watch?v=%zz", "no row", {}),
    ("https://m.youtube.com/watch?v=FFFFFFFFFFF", "no row", {}),
    ("https://WWW.YOUTUBE.COM/watch?v=FFFFFFFFFFF", "no row", {}),
    ("https://youtu.be/GGGGGGGGGGG?t=3", "no row", {"short": "GGGGGGGGGGG"}),
    ("https://youtu.be/", "no row", {"short": ""}),
    ("https://youtu.be/ab/cd", "no row", {"short": "abcd"}),
    ("youtu.be/IIIIIIIIIII", "no row", {"short": "youtu.beIII"}),
    ("https://example.com/out/page?u=youtu.be/HHHHHHHHHHH", "no row", {"short": "outpage"}),
    ("https://youtu.be/a b", "no row", {"short": None}),
    (f"{W}/watch?v=KKKKKKKKKKK&feature=youtu.be/", "KKKKKKKKKKK", {"host": "KKKKKKKKKKK", "short": "watch"}),
    (None, "no row", {}),
]


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, link string")


def test_primary_rule(links):
    got = {r.i: r.k for r in links.where(urls.qualifies_primary("link")).select(
        "i", urls.primary_key("link").alias("k")).collect()}
    for i, (_, want, _) in enumerate(CASES):
        if want == "no row":
            assert i not in got, CASES[i]
        else:
            assert got[i] == want, CASES[i]


def test_harvest_rules(links):
    from linkharvest.operators.harvest import extract_keys

    got = {}
    for r in extract_keys(links).collect():
        got.setdefault(r.i, {})[r.rule] = r.video_id
    for i, (_, _, want) in enumerate(CASES):
        assert got.get(i, {}) == want, CASES[i]


def test_reject_reasons(spark):
    df = spark.createDataFrame([(None,), ("https://a b",), ("https://m.youtube.com/watch?v=x",),
                                (f"{W}/channel/x",), (f"{W}/watch?v=",), (f"{W}/watch?v=x",)], "link string")
    got = [r.r for r in df.select(urls.primary_reject_reason("link").alias("r")).collect()]
    assert got == ["null", "invalid", "other_host", "no_v", "empty_v", "accepted"]


def test_key_shapes(spark):
    df = spark.createDataFrame([("",), ("a" * 12,), ("abc",), ("AZaz09-_xyz",), ("AZaz09-_xy!",)], "k string")
    got = [r.s for r in df.select(urls.key_shape(F.col("k")).alias("s")).collect()]
    assert got == ["empty", "long", "short", "ok", "bad_chars"]
