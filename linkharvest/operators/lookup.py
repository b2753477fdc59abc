"""Looking keys up in the metadata service under a retry and failover policy.

The policy, per key, walking attempts in order:

- 200 decides: ``found`` when the body is a JSON object with a non-empty
  ``items`` list, ``unavailable`` when ``items`` is missing or empty, else
  ``failed`` with reason ``bad_body``.
- 503: wait and retry; the 11th 503 of a key fails (``unavailable_exhausted``).
- Connection reset: in the primary job, wait longer and retry, the 11th failing
  (``reset_exhausted``); any other socket error, or any socket error in the
  complementary job, fails (``socket_error``).
- 403: the credential is rejected; retry at once with the next one.
- Any other status fails (``http_error``).

Two implementations share one output schema (``DECIDED_SCHEMA``): ``replay``
evaluates the policy over recorded answers with window functions (one shuffle
on the key; the answers never leave the JVM), and ``fetch`` calls a
caller-supplied fetcher from ``mapInPandas`` tasks, one client per task.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.functions.records import is_complete_json, is_json_text, json_object

KEY = "video_id"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry budgets of the lookup (per key; counters reset for every key)."""

    unavailable_retries: int = 10  # 503 answers retried before the key fails
    unavailable_wait: int = 30  # seconds slept after a 503
    reset_retries: int = 10  # connection resets retried before the key fails
    reset_wait: int = 60  # seconds slept after a connection reset
    retry_resets: bool = True  # False in the complementary job: any socket error fails
    reset_error: str = "ECONNRESET"
    sleep: object = field(default=time.sleep, compare=False)


PRIMARY_POLICY = RetryPolicy()
COMPLEMENTARY_POLICY = RetryPolicy(retry_resets=False)


def policy_for(job: str) -> RetryPolicy:
    return PRIMARY_POLICY if job == "primary" else COMPLEMENTARY_POLICY


DECIDED_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("wait_seconds", T.LongType()),
    T.StructField("switches", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
    # positions of the credentials that were rejected, as far as the answers tell
    T.StructField("rejected", T.ArrayType(T.IntegerType())),
    T.StructField("n_unavailable", T.IntegerType()),
    T.StructField("n_resets", T.IntegerType()),
])
OUTCOME_COLUMNS = (KEY, "outcome", "reason", "attempts", "wait_seconds", "switches")


def item_count(members) -> F.Column:
    """Number of items in a parsed answer; a missing or JSON-null list counts 0,
    anything that is not a list gives NULL."""
    items = F.try_element_at(members, F.lit("items"))
    return F.when(items.isNull(), F.lit(0)).otherwise(F.json_array_length(items))


def classify_200(body, members=None) -> F.Column:
    """Outcome of a 200 answer from its body: found, unavailable or failed.

    ``members`` may pass the body already parsed with ``json_object``.
    """
    members = json_object(body) if members is None else members
    n_items = item_count(members)
    is_object = members.isNotNull() & is_complete_json(F.col(body) if isinstance(body, str) else body)
    return (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("failed"))
        .when(n_items.isNull() | is_json_text(F.col(body) if isinstance(body, str) else body, "$.items"), F.lit("failed"))
        .when(n_items > 0, F.lit("found"))
        .otherwise(F.lit("unavailable"))
    )


def replay(replies: DataFrame, policy: RetryPolicy = PRIMARY_POLICY) -> DataFrame:
    """One decided answer per key, from recorded answers (``service_reply`` rows).

    Repeated copies of an attempt count once. Two shuffles: copies are combined
    on (key, attempt), then the window and the final aggregation share one
    partitioning on the key.
    """
    # Copies of an attempt collapse in a combinable aggregation first (map-side),
    # so even a key whose copies make up a large share of the table reaches the
    # per-key window with one row per attempt.
    credential = F.col("credential") if "credential" in replies.columns else F.lit(None).cast("int").alias("credential")
    r = replies.groupBy(KEY, "attempt").agg(
        F.max(F.struct("status", "error", "body", "answered_at", credential)).alias("_a")).select(KEY, "attempt", "_a.*")
    # Parse each 200 body once, in its own projection.
    r = r.withColumn("_members", F.when(F.col("status") == 200, json_object(F.col("body"))))
    by_key = Window.partitionBy(KEY).orderBy("attempt")
    status, error = F.col("status"), F.col("error")
    is503 = F.coalesce(status == 503, F.lit(False))
    is403 = F.coalesce(status == 403, F.lit(False))
    is_socket = status.isNull()
    retry_reset = is_socket & F.lit(policy.retry_resets) & F.coalesce(error == policy.reset_error, F.lit(False))
    other = status.isNotNull() & ~status.isin(200, 403, 503)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n503 = F.sum(is503.cast("int")).over(running)
    nreset = F.sum(retry_reset.cast("int")).over(running)
    decisive = (
        F.coalesce(status == 200, F.lit(False))
        | (is503 & (n503 > policy.unavailable_retries))
        | (retry_reset & (nreset > policy.reset_retries))
        | (is_socket & ~retry_reset)
        | other
    )
    reason = (
        F.when(F.coalesce(status == 200, F.lit(False)), F.lit("bad_body"))
        .when(is503, F.lit("unavailable_exhausted"))
        .when(retry_reset, F.lit("reset_exhausted"))
        .when(is_socket, F.lit("socket_error"))
        .otherwise(F.lit("http_error"))
    )
    outcome = F.when(F.coalesce(status == 200, F.lit(False)), classify_200(F.col("body"), F.col("_members"))) \
        .otherwise(F.lit("failed"))
    r = (
        r.withColumn("_decisive", decisive)
        .withColumn("_decided_at", F.min(F.when(F.col("_decisive"), F.col("attempt"))).over(Window.partitionBy(KEY)))
        .where(F.col("_decided_at").isNull() | (F.col("attempt") <= F.col("_decided_at")))
        .withColumn("_wait", F.when(is503 & ~F.col("_decisive"), F.lit(policy.unavailable_wait))
                    .when(retry_reset & ~F.col("_decisive"), F.lit(policy.reset_wait)).otherwise(F.lit(0)))
        .withColumn("_decision", F.when(F.col("_decisive"), F.struct(
            outcome.alias("outcome"), reason.alias("reason"), status.alias("status"),
            F.col("body").alias("body"), F.col("answered_at").alias("answered_at"))))
    )
    g = r.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.sum("_wait").cast("bigint").alias("wait_seconds"),
        F.sum(is403.cast("int")).cast("int").alias("switches"),
        F.max("_decision").alias("d"),
        F.array_sort(F.collect_set(F.when(is403, F.col("credential")))).alias("rejected"),
        F.sum(is503.cast("int")).cast("int").alias("n_unavailable"),
        F.sum(F.coalesce(is_socket & (error == policy.reset_error), F.lit(False)).cast("int")).cast("int").alias("n_resets"),
    )
    d = F.col("d")
    outcome_col = F.coalesce(d.outcome, F.lit("unanswered"))
    return g.select(
        KEY,
        outcome_col.alias("outcome"),
        F.when(d.outcome == "failed", d.reason).alias("reason"),
        "attempts", "wait_seconds", "switches",
        d.status.alias("status"), d.body.alias("body"), d.answered_at.alias("answered_at"),
        "rejected", "n_unavailable", "n_resets",
    )


def outcomes(decided: DataFrame) -> DataFrame:
    return decided.select(*OUTCOME_COLUMNS)


def _decide_200(body: str | None):
    import json

    def no_number(text: str):
        raise ValueError(f"{text} is no JSON")

    try:
        doc = json.loads(body, parse_constant=no_number) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "failed", "bad_body"
    items = doc.get("items")
    if items is None or items == []:
        return "unavailable", None
    if isinstance(items, list):
        return "found", None
    return "failed", "bad_body"


def run_policy(key: str, fetcher, credentials: list, state: dict, policy: RetryPolicy, now=None):
    """Looks one key up with ``fetcher(key, credential) -> (status, error, body)``.

    ``state['credential']`` is the index of the credential in use; it moves on
    at every 403 and never wraps; once it passes the last credential the key
    fails with reason ``credentials_exhausted``. Returns one decided-answer tuple.
    """
    import datetime as dt

    now = now or (lambda: dt.datetime.now(dt.timezone.utc))
    attempts = waits = n503 = nreset = 0
    rejected = []

    def decided(outcome, reason=None, status=None, body=None):
        return (key, outcome, reason, attempts, waits, len(rejected), status, body, now(), rejected, n503, nreset)

    while True:
        if state["credential"] >= len(credentials):
            # Every credential was rejected: this key (and any later key of the task)
            # fails, so the run fails without publishing.
            return decided("failed", "credentials_exhausted")
        status, error, body = fetcher(key, credentials[state["credential"]])
        attempts += 1
        if status == 200:
            return decided(*_decide_200(body), status, body)
        if status == 403:
            rejected.append(state["credential"])
            state["credential"] += 1
            continue
        if status == 503:
            n503 += 1
            if n503 > policy.unavailable_retries:
                return decided("failed", "unavailable_exhausted", status, body)
            policy.sleep(policy.unavailable_wait)
            waits += policy.unavailable_wait
            continue
        if status is None:
            nreset += error == policy.reset_error
            if policy.retry_resets and error == policy.reset_error:
                if nreset > policy.reset_retries:
                    return decided("failed", "reset_exhausted", status, body)
                policy.sleep(policy.reset_wait)
                waits += policy.reset_wait
                state["rebuild"] = True
                continue
            return decided("failed", "socket_error", status, body)
        return decided("failed", "http_error", status, body)


def fetch(keys: DataFrame, fetcher_factory, credentials: list, policy: RetryPolicy = PRIMARY_POLICY,
          partitions: int | None = None, rejected: set[int] = frozenset(), first: int = 0) -> DataFrame:
    """Looks every key up through a caller-supplied fetcher, in parallel tasks.

    ``fetcher_factory()`` builds one client per task (and again after a
    connection reset); ``partitions`` bounds the number of concurrent tasks and
    so the request rate against the service. Each task walks its keys under
    ``policy``. Credentials at the positions in ``rejected`` are not tried, and
    ``first`` shifts which one the tasks start with. Looking up has side effects: write the result once (see the
    jobs) instead of evaluating it in several actions, because every action
    would fetch again. Task retries can repeat requests, so fetching is
    at-least-once.
    """
    import pandas as pd

    names = [f.name for f in DECIDED_SCHEMA.fields]
    usable = [i for i in range(len(credentials)) if i not in rejected]
    creds = list(credentials)

    def run(batches):
        from pyspark import TaskContext

        # Tasks start at different credentials, spreading the load over the pool;
        # within a task the order never wraps.
        shift = (first + TaskContext.get().partitionId()) % len(usable) if usable else 0
        order = usable[shift:] + usable[:shift]
        task_creds = [creds[i] for i in order]
        state = {"credential": 0, "rebuild": True}
        client = {}

        def call(key, credential):
            if state["rebuild"]:
                client["fetch"] = fetcher_factory()
                state["rebuild"] = False
            return client["fetch"](key, credential)

        for pdf in batches:
            out = pd.DataFrame([run_policy(key, call, task_creds, state, policy) for key in pdf[KEY]], columns=names)
            out["rejected"] = [[order[i] for i in r] for r in out["rejected"]]
            yield out

    from linkharvest.sources.scratch import ship_library

    ship_library(keys.sparkSession)
    src = keys.select(KEY)
    if partitions is not None:
        src = src.repartition(partitions, KEY)
    return src.mapInPandas(run, schema=DECIDED_SCHEMA)
