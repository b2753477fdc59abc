"""The retry and failover policy, with an in-process fetcher and a recording sleep.

Credentials and answers here are made up for the tests.
"""

import json

from linkharvest.operators import lookup

FOUND = json.dumps({"kind": "k", "etag": "e", "items": [{"id": "x"}]})
EMPTY = json.dumps({"kind": "k", "etag": "e", "items": []})


def scripted(answers):
    it = iter(answers)
    return lambda key, cred: next(it)


def policy(waits, **kw):
    return lookup.RetryPolicy(sleep=waits.append, **kw)


def test_success_after_ten_unavailable():
    waits = []
    r = lookup.run_policy("k", scripted([(503, None, None)] * 10 + [(200, None, FOUND)]), ["c"],
                          {"credential": 0}, policy(waits))
    assert r[1:6] == ("found", None, 11, 300, 0) and waits == [30] * 10


def test_eleventh_unavailable_fails():
    r = lookup.run_policy("k", scripted([(503, None, None)] * 11), ["c"], {"credential": 0}, policy([]))
    assert r[1:3] == ("failed", "unavailable_exhausted")


def test_resets_retried_only_in_primary_job():
    waits = []
    state = {"credential": 0}
    r = lookup.run_policy("k", scripted([(None, "ECONNRESET", None)] * 10 + [(200, None, EMPTY)]), ["c"], state,
                          policy(waits))
    assert r[1] == "unavailable" and r[3] == 11 and waits == [60] * 10 and state["rebuild"]
    r = lookup.run_policy("k", scripted([(None, "ECONNRESET", None)]), ["c"], {"credential": 0},
                          policy([], retry_resets=False))
    assert r[1:3] == ("failed", "socket_error")
    r = lookup.run_policy("k", scripted([(None, "ETIMEDOUT", None)]), ["c"], {"credential": 0}, policy([]))
    assert r[1:3] == ("failed", "socket_error")


def test_failover_moves_to_next_credential_without_waiting():
    waits = []
    state = {"credential": 0}
    seen = []

    def fetch(key, cred):
        seen.append(cred)
        return (403, None, None) if len(seen) == 1 else (200, None, FOUND)

    r = lookup.run_policy("k", fetch, ["a", "b"], state, policy(waits))
    assert r[5] == 1 and seen == ["a", "b"] and waits == [] and state["credential"] == 1


def test_exhausted_pool_fails():
    state = {"credential": 0}
    r = lookup.run_policy("k", scripted([(403, None, None)] * 3), ["a", "b"], state, policy([]))
    assert r[1:3] == ("failed", "credentials_exhausted") and r[5] == 2
    # later keys of the same task fail at once
    r = lookup.run_policy("k2", scripted([]), ["a", "b"], state, policy([]))
    assert r[1:3] == ("failed", "credentials_exhausted") and r[3] == 0


def test_other_status_and_bad_body_fail():
    assert lookup.run_policy("k", scripted([(404, None, None)]), ["c"], {"credential": 0}, policy([]))[1:3] == (
        "failed", "http_error")
    assert lookup.run_policy("k", scripted([(200, None, '{"items": [')]), ["c"], {"credential": 0},
                             policy([]))[1:3] == ("failed", "bad_body")


def test_replay_agrees_with_policy(spark):
    # Made-up recorded answers for the test.
    rows = []
    script = {
        "a": [(503, None, None)] * 3 + [(200, None, FOUND)],
        "b": [(403, None, None), (200, None, EMPTY)],
        "c": [(None, "ECONNRESET", None)] * 11,
        "d": [(503, None, None)] * 2,
        "e": [(500, None, "{}")],
    }
    for key, answers in script.items():
        for n, (status, error, body) in enumerate(answers, 1):
            rows.append((key, n, status, error, body))
            if n == 1:
                rows.append((key, n, status, error, body))
    df = spark.createDataFrame(rows, "video_id string, attempt int, status int, error string, body string") \
        .selectExpr("*", "timestamp'2024-05-01 00:00:00' + make_interval(0,0,0,0,0,0,attempt) AS answered_at")
    got = {r.video_id: tuple(r)[1:] for r in lookup.outcomes(lookup.replay(df)).collect()}
    assert got["a"] == ("found", None, 4, 90, 0)
    assert got["b"] == ("unavailable", None, 2, 0, 1)
    assert got["c"] == ("failed", "reset_exhausted", 11, 600, 0)
    assert got["d"] == ("unanswered", None, 2, 60, 0)
    assert got["e"] == ("failed", "http_error", 1, 0, 0)


def test_fetch_in_tasks_matches_policy(spark):
    from tests.fetchers import parity_fetcher

    keys = spark.createDataFrame([(f"v{i:010d}",) for i in range(50)] + [("short",)], "video_id string")
    got = {r.video_id: r.outcome for r in lookup.fetch(keys, parity_fetcher, ["c"], partitions=4).collect()}
    assert len(got) == 51
    assert all(v == ("found" if int(k[1:]) % 2 else "unavailable") for k, v in got.items() if k != "short")


def test_tasks_start_on_different_credentials(spark):
    from tests.fetchers import credential_echo_fetcher

    keys = spark.createDataFrame([(f"v{i:010d}",) for i in range(40)], "video_id string")
    # made-up credential names for the test
    got = lookup.fetch(keys, credential_echo_fetcher, ["c0", "c1", "c2", "c3"], partitions=4).collect()
    used = {json.loads(r.body)["items"][0]["etag"] for r in got}
    assert len(used) > 1 and all(r.outcome == "found" for r in got)
