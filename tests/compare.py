"""Bag comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "validated_url youtube_related_video twint_screen_name twint_video_id tweepy_screen_name "
    "tweepy_video_id collected_video collected_complementary_video service_reply snippet_line "
    "events orders customer part"
).split()


def duck(base: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            if d.get(c) is not None:
                d[c] = json.loads(d[c])
        out.append(tuple(_norm(d[c]) for c in df.columns))
    return out


def duck_rows(con, sql, columns, json_cols=()):
    res = con.execute(sql)
    names = [x[0] for x in res.description]
    rows = []
    for r in res.fetchall():
        d = dict(zip(names, r))
        for c in json_cols:
            if isinstance(d.get(c), str):
                d[c] = json.loads(d[c])
        rows.append(tuple(_norm(d[c]) for c in columns))
    return rows


def assert_same_bag(df, con, sql, json_cols=()):
    got = Counter(spark_rows(df, json_cols))
    want = Counter(duck_rows(con, sql, df.columns, json_cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
