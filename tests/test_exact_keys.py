"""Keys and answers that differ only in white space, line breaks or JSON types."""

import os
import uuid

import pytest

from linkharvest.functions.urls import key_shape
from linkharvest.operators.lookup import classify_200
from linkharvest.sources.worklist import read_worklist, write_worklist


def test_worklist_keeps_keys(spark, scratch):
    keys = ["abc ", " abc", "a\tb", "a\nb", 'a"b', "a\\b", "a,b", "\\", '"', "plain"]
    df = spark.createDataFrame([(k, 1) for k in keys], "video_id string, n int")
    path = os.path.join(scratch, f"worklist-{uuid.uuid4().hex[:8]}")
    write_worklist(df, path)
    assert sorted(r.video_id for r in read_worklist(spark, path, df.schema).collect()) == sorted(keys)


def test_key_with_line_break_has_bad_characters(spark):
    df = spark.createDataFrame([("abcdefghij\n",), ("abcdefghijk",)], "k string")
    assert [r[0] for r in df.select(key_shape("k")).collect()] == ["bad_chars", "ok"]


@pytest.mark.parametrize("body, outcome", [
    ('{"items":[]}\n', "unavailable"), ('{"items":[]}\t', "unavailable"), ('{"items":[]}{"x":1}', "failed"),
    ('{"items":[]} }', "failed"), ('{"items":"[1]"}', "failed"), ('{"items":[1]}', "found"), ('{"items":[', "failed")])
def test_answer_bodies(spark, body, outcome):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(classify_200(df.body)).first()[0] == outcome
