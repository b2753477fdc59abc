"""Answer flattening and stored-line loading checked against plain Python over the same rows."""

import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest

from linkharvest.operators import lookup
from linkharvest.operators import stored as operators
from linkharvest.plans import service, stored

SIZES = ("default", "medium", "high", "standard", "maxres")
FIELDS = [("title", "title"), ("description", "description"), ("channelId", "channel_id"),
          ("channelTitle", "channel_title"), ("categoryId", "category_id"),
          ("liveBroadcastContent", "live_broadcast_content"), ("defaultLanguage", "default_language"),
          ("defaultAudioLanguage", "default_audio_language")]


def ci(obj, name):
    if not isinstance(obj, dict):
        return None
    if name in obj and obj[name] is not None:
        return obj[name]
    for k, v in obj.items():
        if k.lower() == name.lower():
            return v
    return obj.get(name)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_int(v):
    try:
        return int(str(v))
    except (TypeError, ValueError):
        return None


def parse_ts(s, fmt):
    if not isinstance(s, str):
        return None
    try:
        return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def published(s):
    if not isinstance(s, str):
        return None
    return parse_ts(s.rstrip("Z").replace("T", " "), "%Y-%m-%d %H:%M:%S")


def test_only_json_is_accepted(spark):
    """Made-up answers and lines: live and recorded answers agree, and bad lines never load."""
    bodies = {"{'items':[]}": ("failed", "bad_body"), "{'items':[1]}": ("failed", "bad_body"),
              '{"items":[NaN]}': ("failed", "bad_body"), '{"items":[]}': ("unavailable", None), '{"items":[1]}': ("found", None),
              '{"items":[]} x': ("failed", "bad_body"), '[]': ("failed", "bad_body"), '{"items":"a"}': ("failed", "bad_body")}
    rows = [(str(i), 1, 200, None, body, None) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "video_id string, attempt int, status int, error string, body string, answered_at timestamp")
    recorded = {r.video_id: (r.outcome, r.reason) for r in lookup.replay(df).collect()}
    for i, (body, want) in enumerate(bodies.items()):
        live = lookup.run_policy("k", lambda key, credential: (200, None, body), ["c"], {"credential": 0}, lookup.PRIMARY_POLICY)
        assert recorded[str(i)] == live[1:3] == want, body
    lines = {"{'id':'A'}": None, '{"id":5,"id":6}': None, '{"id":true,"id":true}': None, '{"id":NaN}': None,
             '{"id":"B"}': "B", '{"id":"5","id":"5"}': "5", '{"x":1,"x":2,"id":"C"}': "C"}
    df = spark.createDataFrame([("primary", "2024-05-01", "f", i, x) for i, x in enumerate(lines)],
                               "target string, creation_date string, file_name string, line_no int, line string")
    got = {r.line_no: r.id for r in operators.load(df).collect()}
    assert [got.get(i) for i in range(len(lines))] == list(lines.values())


@pytest.mark.parametrize("partial", ["true", "false"])
def test_published_times_of_stored_lines(spark, partial):
    times = {"2020-01-01 00:00:00": True, "2020-01-01T00:00:00Z": True, "2020-01-01T00:00:00": False,
             "2020-01-01 00:00:00Z": False, "2020-01-01T00:00:00ZZ": False, "2020-01-01T00:00:00Z\n": False, "": False}
    lines = [json.dumps({"id": "A", "snippet": {"publishedAt": t, "title": "t", "tags": 5 if len(t) % 2 else ["x"]}}) for t in times]
    df = spark.createDataFrame([("primary", "2024-05-01", "f", i, x) for i, x in enumerate(lines)],
                               "target string, creation_date string, file_name string, line_no int, line string")
    spark.conf.set("spark.sql.json.enablePartialResults", partial)
    try:
        got = {r.line_no: r for r in operators.load(df).collect()}
    finally:
        spark.conf.unset("spark.sql.json.enablePartialResults")
    assert [got[i].snippet_published_at is not None for i in range(len(times))] == list(times.values())
    assert all(r.snippet_title == "t" for r in got.values())


def flat_snippet(sn):
    if not isinstance(sn, dict):
        return {"has_snippet": False}
    out = {"has_snippet": True, "snippet_published_at": published(ci(sn, "publishedAt"))}
    for f, n in FIELDS:
        out[f"snippet_{n}"] = text(ci(sn, f))
    tags = ci(sn, "tags")
    out["snippet_tags"] = tuple(tags) if isinstance(tags, list) else None
    loc = ci(sn, "localized")
    out["snippet_localized_title"] = text(ci(loc, "title")) if isinstance(loc, dict) else None
    out["snippet_localized_description"] = text(ci(loc, "description")) if isinstance(loc, dict) else None
    th = ci(sn, "thumbnails")
    for s in SIZES:
        t = ci(th, s) if isinstance(th, dict) else None
        out[f"snippet_thumbnails_{s}_url"] = text(ci(t, "url")) if isinstance(t, dict) else None
        out[f"snippet_thumbnails_{s}_width"] = as_int(ci(t, "width")) if isinstance(t, dict) else None
        out[f"snippet_thumbnails_{s}_height"] = as_int(ci(t, "height")) if isinstance(t, dict) else None
    return out


def norm(row: dict, cols):
    out = []
    for c in cols:
        v = row.get(c)
        if c == "snippet_tags" and isinstance(v, str):
            v = tuple(json.loads(v))
        if isinstance(v, dt.datetime):
            v = (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


def replay(rows):
    """Deciding answer per key under the primary policy, in plain Python."""
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["video_id"], r["attempt"])):
        lst = by_key.setdefault(r["video_id"], [])
        if not lst or lst[-1]["attempt"] != r["attempt"]:
            lst.append(r)
    out = {}
    for key, attempts in by_key.items():
        n503 = nreset = 0
        decided = None
        for a in attempts:
            st, err = a["status"], a["error"]
            if st == 200:
                try:
                    doc = json.loads(a["body"])
                except (TypeError, ValueError):
                    doc = None
                if not isinstance(doc, dict):
                    decided = ("failed", a)
                elif doc.get("items") in (None, []):
                    decided = ("unavailable", a)
                elif isinstance(doc.get("items"), list):
                    decided = ("found", a)
                else:
                    decided = ("failed", a)
                break
            if st == 403:
                continue
            if st == 503:
                n503 += 1
                if n503 > 10:
                    decided = ("failed", a)
                    break
                continue
            if st is None and err == "ECONNRESET":
                nreset += 1
                if nreset > 10:
                    decided = ("failed", a)
                    break
                continue
            decided = ("failed", a)
            break
        out[key] = decided
    return out


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reply_rows(base):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(base, 'service_reply.parquet')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def test_flatten_replies(spark, base, reply_rows):
    want = []
    for key, d in replay(reply_rows).items():
        if d is None or d[0] == "failed":
            continue
        a = d[1]
        at = a["answered_at"].astimezone(dt.timezone.utc)
        at = at.replace(microsecond=at.microsecond // 1000 * 1000)
        doc = json.loads(a["body"])
        if d[0] == "unavailable":
            want.append({"requested_id": key, "kind": text(ci(doc, "kind")), "etag": text(ci(doc, "etag")), "id": key,
                         "retrieved_at": at, "has_snippet": False})
            continue
        for item in doc["items"]:
            row = {"requested_id": key, "kind": text(ci(item, "kind")), "etag": text(ci(item, "etag")),
                   "id": text(ci(item, "id")), "retrieved_at": at}
            row.update(flat_snippet(ci(item, "snippet")))
            want.append(row)
    got_df = service.flatten_replies(spark, base)
    cols = got_df.columns
    got = Counter(norm(r.asDict(), cols) for r in got_df.collect())
    exp = Counter(norm(r, cols) for r in want)
    assert got == exp, (list((exp - got).items())[:2], list((got - exp).items())[:2])


def test_mismatch_and_summary(spark, base, reply_rows):
    decided = replay(reply_rows)
    want = Counter()
    for key, d in decided.items():
        if d and d[0] == "found":
            for item in json.loads(d[1]["body"])["items"]:
                rid = text(ci(item, "id"))
                if rid != key:
                    want[(key, rid)] += 1
    got = {(r.video_id, r.returned_id): r.n_items for r in service.returned_id_mismatch(spark, base).collect()}
    assert got == dict(want)


@pytest.fixture(scope="module")
def line_rows(base):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(base, 'snippet_line.parquet')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def load_line(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(ci(doc, "id"), str):
        return None
    return doc


def test_load_stored_snippets(spark, base, line_rows):
    want = []
    for r in line_rows:
        doc = load_line(r["line"])
        if doc is None:
            continue
        row = {k: r[k] for k in ("target", "creation_date", "file_name", "line_no")}
        row.update({"kind": text(ci(doc, "kind")), "etag": text(ci(doc, "etag")), "id": ci(doc, "id"),
                    "retrieved_at": parse_ts(ci(doc, "retrieved_at"), "%Y-%m-%d %H:%M:%S.%f")
                    if isinstance(ci(doc, "retrieved_at"), str) and len(ci(doc, "retrieved_at")) == 23 else None})
        row.update(flat_snippet(ci(doc, "snippet")))
        want.append(row)
    got_df = stored.load_stored_snippets(spark, base)
    cols = got_df.columns
    got = Counter(norm(r.asDict(), cols) for r in got_df.collect())
    exp = Counter(norm(r, cols) for r in want)
    assert got == exp, (list((exp - got).items())[:2], list((got - exp).items())[:2])
    manifest = {r.file_name: r for r in stored.landed_file_manifest(spark, base).collect()}
    for f, m in manifest.items():
        lines = [r for r in line_rows if r["file_name"] == f]
        docs = [load_line(r["line"]) for r in lines]
        recs = sum(1 for d in docs if d is not None and isinstance(ci(d, "snippet"), dict))
        tombs = sum(1 for d in docs if d is not None and not isinstance(ci(d, "snippet"), dict))
        assert (m.n_lines, m.n_records, m.n_tombstones) == (len(lines), recs, tombs)
        assert m.n_keys == int(f.rsplit("-", 1)[1].split(".")[0])


DECLARED_TOP = {"kind", "etag", "id", "retrieved_at", "snippet"}
DECLARED_SNIPPET = {"publishedAt", "title", "description", "channelId", "channelTitle", "categoryId", "tags",
                    "liveBroadcastContent", "defaultLanguage", "defaultAudioLanguage", "localized", "thumbnails"}


def test_stored_field_drift(spark, base, line_rows):
    lines, files = Counter(), {}
    for r in line_rows:
        try:
            doc = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        fields = {k for k in doc if k not in DECLARED_TOP}
        if isinstance(doc.get("snippet"), dict):
            fields |= {"snippet." + k for k in doc["snippet"] if k not in DECLARED_SNIPPET}
        for f in fields:
            lines[(r["target"], f)] += 1
            files.setdefault((r["target"], f), set()).add(r["file_name"])
    got = {(r.target, r.field): (r.n_lines, r.n_files) for r in stored.stored_field_drift(spark, base).collect()}
    assert got == {k: (n, len(files[k])) for k, n in lines.items()}


def test_lookup_run_summary(spark, base, reply_rows):
    from linkharvest.operators import frontier
    from linkharvest.plans.primary import frontier_incremental

    keys = {r.video_id for r in frontier.lookup_keys(frontier_incremental(spark, base)).collect()}
    decided = replay(reply_rows)
    outcome = Counter()
    n_rows = switches = waits = 0
    for k in keys:
        d = decided.get(k)
        if k not in decided:
            outcome["unavailable"] += 1
            n_rows += 1
            continue
        attempts = [a for a in reply_rows if a["video_id"] == k]
        seen = {}
        for a in sorted(attempts, key=lambda a: a["attempt"]):
            seen.setdefault(a["attempt"], a)
        last = d[1]["attempt"] if d else max(seen)
        walked = [a for n, a in sorted(seen.items()) if n <= last]
        switches += sum(1 for a in walked if a["status"] == 403)
        waits += sum(30 for a in walked if a["status"] == 503 and not (d and a is d[1] and d[0] == "failed"))
        waits += sum(60 for a in walked if a["status"] is None and a["error"] == "ECONNRESET"
                     and not (d and a is d[1] and d[0] == "failed"))
        if d is None:
            outcome["unanswered"] += 1
        else:
            outcome[d[0]] += 1
            if d[0] == "found":
                n_rows += len(json.loads(d[1]["body"])["items"])
            elif d[0] == "unavailable":
                n_rows += 1
    got = service.lookup_run_summary(spark, base).collect()[0]
    assert (got.n_total, got.n_found, got.n_unavailable, got.n_failed, got.n_unanswered) == (
        len(keys), outcome["found"], outcome["unavailable"], outcome["failed"], outcome["unanswered"])
    assert (got.n_rows, got.n_switches, got.wait_seconds) == (n_rows, switches, waits)
