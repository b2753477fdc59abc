"""Whole runs: configuration, both jobs, the run log, failure status."""

import json
import os
import time
import uuid

import pytest

from linkharvest.operators import lookup
from linkharvest.plans import cli, jobs
from linkharvest.sources import snippet_store
from linkharvest.sources.run_log import RunLog, read_log
from linkharvest.sources.tables import Tables
from tests.fetchers import parity_fetcher

# made-up credentials for the test; none may reach logs or rows
CREDS = ["secret-key-one", "secret-key-two", "secret-key-three"]


def _config(scratch, complementary=True):
    work = os.path.join(scratch, f"run-{uuid.uuid4().hex[:8]}")
    os.makedirs(work)
    cfg = {"credentials": CREDS, "primary_root": os.path.join(work, "primary"),
           "complementary_root": os.path.join(work, "complementary"), "run_date": "2024-09-02",
           "log_path": os.path.join(work, "run.log"), "primary_table": f"p_{uuid.uuid4().hex[:6]}",
           "complementary_table": f"c_{uuid.uuid4().hex[:6]}", "run_complementary": complementary}
    path = os.path.join(work, "config.json")
    with open(path, "w") as f:
        json.dump(cfg, f)
    return path, cfg


def test_live_fetch_run_publishes_both_jobs(spark, sf, scratch):
    path, cfg = _config(scratch)
    config = jobs.CollectionConfig.load(spark, path)
    t = Tables(spark, sf)
    ok, rows = jobs.run_collection(spark, config, t["validated_url"], t.optional("youtube_related_video"),
                                   t.tweets(), lambda job: jobs.FetcherService(parity_fetcher, 4))
    assert ok
    got = {r.target: r["count"] for r in rows.groupBy("target").count().collect()}
    assert got["primary"] > 0 and got["complementary"] > 0
    # the complementary job saw the primary rows: no key collected twice
    p = {r.id for r in snippet_store.read_store(spark, cfg["primary_root"]).collect()}
    c = {r.id for r in snippet_store.read_store(spark, cfg["complementary_root"]).collect()}
    assert not (p & c)
    log = open(cfg["log_path"]).read()
    assert '"published"' in log and '"concluded"' in log and not any(k in log for k in CREDS)
    staging = os.path.join(cfg["primary_root"], "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []
    assert rows.where(" OR ".join(f"etag = '{k}' OR id = '{k}'" for k in CREDS)).count() == 0
    # a second run right after finds nothing new to look up
    path2, cfg2 = _config(scratch, complementary=False)
    again = jobs.CollectionConfig.from_dict({**cfg, "log_path": cfg2["log_path"], "run_complementary": False})
    ok2, rows2 = jobs.run_collection(spark, again, t["validated_url"], t.optional("youtube_related_video"),
                                     t.tweets(), lambda job: jobs.FetcherService(parity_fetcher, 4))
    assert ok2 and rows2.count() == 0


def test_failed_primary_job_ends_with_failure_status(spark, sf, scratch):
    path, cfg = _config(scratch)
    # the recorded answers hold a key that exhausts its retries, so the primary job fails
    code = cli.main(["--config", path, "--tables", sf, "--replies", sf])
    assert code == 1
    log = open(cfg["log_path"]).read()
    assert '"failed"' in log and "unavailable_exhausted" in log and '"published"' not in log
    assert not any(k in log for k in CREDS)
    assert snippet_store.read_store(spark, cfg["primary_root"]) is None


def test_rejected_credentials_fail_the_run(spark, sf, scratch):
    from tests.fetchers import rejecting_fetcher

    path, cfg = _config(scratch)
    config = jobs.CollectionConfig.load(spark, path)
    t = Tables(spark, sf)
    ok, rows = jobs.run_collection(spark, config, t["validated_url"], t.optional("youtube_related_video"),
                                   t.tweets(), lambda job: jobs.FetcherService(rejecting_fetcher, 2))
    assert not ok and rows is None
    assert snippet_store.read_store(spark, cfg["primary_root"]) is None
    assert "credentials_exhausted" in open(cfg["log_path"]).read()


def test_progress_and_rejections_are_known_while_lookups_run(spark, scratch):
    """Answers are made up: one credential is rejected, and the last keys are answered once the log shows progress."""
    log_path = os.path.join(scratch, f"log-{uuid.uuid4().hex[:8]}")
    asked = os.path.join(scratch, f"asked-{uuid.uuid4().hex[:8]}")
    os.makedirs(asked)

    def factory():
        def fetch(key, credential):
            if credential == CREDS[1]:
                open(os.path.join(asked, uuid.uuid4().hex), "w").close()
                return 403, None, "{}"
            time.sleep(0.002)
            return 200, None, '{"items": []}'
        return fetch

    keys = spark.range(1000).selectExpr("'k' || id AS video_id", "0 AS twitter_search")
    with RunLog(spark, log_path) as log:
        seen = []
        settings = jobs.RunSettings(os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}"), f"t_{uuid.uuid4().hex[:8]}",
                                    "2024-09-02", CREDS, log=log, on_step=lambda name: seen.append((name, len(log.events))))
        jobs.collect(spark, keys, jobs.FetcherService(factory, 2), lookup.PRIMARY_POLICY, settings)
    events = [(r.event, r.n) for r in read_log(spark, log_path).orderBy("at").collect()]
    assert [n for e, n in events if e == "progress"] == list(range(0, 1000, 100))
    times = [e["at"] for e in log.events if e["event"] == "progress"]
    assert len(set(times)) > 5  # one after the other, not all at the end
    assert events.count(("credential_rejected", 1)) == 1 and ("published", 1000) in events and ("concluded", 1000) in events
    # only the parts that ran when it was first rejected have tried it
    assert 1 <= len(os.listdir(asked)) <= 3
    assert not any(c in open(log_path).read() for c in CREDS)


def test_first_failed_key_stops_the_run(spark, scratch):
    """Answers are made up: one key fails at once, and most of the others are never asked for."""
    asked = os.path.join(scratch, f"asked-{uuid.uuid4().hex[:8]}")
    os.makedirs(asked)

    def factory():
        def fetch(key, credential):
            open(os.path.join(asked, key), "w").close()
            time.sleep(0.005)
            return (404 if key == "k7" else 200), None, '{"items": []}'
        return fetch

    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    settings = jobs.RunSettings(root, f"t_{uuid.uuid4().hex[:8]}", "2024-09-02", CREDS)
    keys = spark.range(4000).selectExpr("'k' || id AS video_id", "0 AS twitter_search")
    with pytest.raises(jobs.RunFailed, match="http_error"):
        jobs.collect(spark, keys, jobs.FetcherService(factory, 2), lookup.PRIMARY_POLICY, settings)
    assert settings.log.events[-1]["event"] == "failed" and snippet_store.read_store(spark, root) is None
    assert len(os.listdir(asked)) < 4000
