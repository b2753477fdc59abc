"""Exact duplicates against plain Python."""

from collections import defaultdict

import pytest

from linkharvest.llm import exact_duplicates

SCHEMA = "doc_id long, text string, size long, part string, keep_id string, digit int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y", None) for i, t in rows], SCHEMA)


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


@pytest.mark.parametrize("first,growth", [(32, 8), (1, 2)])
def test_groups_equal_brute_force(spark, first, growth):
    long = "é long text 0123456789 " * 40
    texts = [None, "", " ", "a", "A", "a ", "a", "aa", "\x00", "\x00\x00", long, long, long[:-1] + "x", "x" + long[1:],
             long[:100] + "y" + long[101:], long, "é", "é", *["copy"] * 60, *[long * 3] * 30, long * 3 + "!"]
    rows = [(7 * i - 90, t) for i, t in enumerate(texts)]
    assert found(exact_duplicates.exact_duplicates(frame(spark, rows), first, growth)) == expected(rows)


def test_documents_without_id_and_empty_tables(spark):
    rows = [(None, "a"), (None, "a"), (1, "a")]
    got = exact_duplicates.exact_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 0, 1, True), (1, 1, 1, True)]
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0
