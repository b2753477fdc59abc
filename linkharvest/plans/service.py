"""Queries over the recorded answers of the metadata service.

``service_reply`` holds every answer the service gave, one row per attempt. It
stands in for the live service: replaying it under the retry policy gives the
answer a run would decide on for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions.records import json_object
from linkharvest.operators import frontier, lookup, replies
from linkharvest.sources.scratch import shared_dir
from linkharvest.sources.tables import REPLY_TABLE, Tables


def decided(spark: SparkSession, base: str, job: str = "primary") -> DataFrame:
    return lookup.replay(Tables(spark, base)[REPLY_TABLE], lookup.policy_for(job))


def lookup_outcomes(spark: SparkSession, base: str, job: str = "primary") -> DataFrame:
    return lookup.outcomes(decided(spark, base, job))


def lookup_outcomes_complementary(spark: SparkSession, base: str) -> DataFrame:
    return lookup_outcomes(spark, base, "complementary")


def flatten_replies(spark: SparkSession, base: str) -> DataFrame:
    return replies.flatten(decided(spark, base, "primary"))


def unparseable_replies(spark: SparkSession, base: str) -> DataFrame:
    return replies.unparseable(Tables(spark, base)[REPLY_TABLE])


def reply_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return replies.status_summary(Tables(spark, base)[REPLY_TABLE])


def returned_id_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return replies.id_mismatch(decided(spark, base, "primary"))


def run_summary(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """Run metrics of a lookup: outcome counts, rows written, switches and waits.

    Keys without a decided answer count as unavailable and write one tombstone.
    """
    k = keys.join(answers, frontier.KEY, "left")
    outcome = F.coalesce(F.col("outcome"), F.lit("unavailable"))
    rows = F.when(outcome == "found", lookup.item_count(json_object(F.col("body")))).when(outcome == "unavailable", 1).otherwise(0)

    def n(name):
        return F.sum((outcome == name).cast("long")).alias(f"n_{name}")

    return k.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
        n("found"), n("unavailable"), n("failed"), n("unanswered"),
        F.sum(rows).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("switches"), F.lit(0)).cast("bigint").alias("n_switches"),
        F.coalesce(F.sum("wait_seconds"), F.lit(0)).cast("bigint").alias("wait_seconds"),
    ).select("n_total", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                          ("n_found", "n_unavailable", "n_failed", "n_unanswered")],
             "n_rows", "n_switches", "wait_seconds")


def lookup_run_summary(spark: SparkSession, base: str) -> DataFrame:
    from linkharvest.plans.primary import frontier_incremental

    shared_dir(spark)
    keys = frontier.lookup_keys(frontier_incremental(spark, base)).checkpoint()  # read twice below
    asked = Tables(spark, base)[REPLY_TABLE].join(keys, frontier.KEY, "left_semi")
    return run_summary(keys, lookup.replay(asked, lookup.policy_for("primary")))


_DEDUP = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, attempt) AS rn_ FROM service_reply) WHERE rn_ = 1)"""


def _outcomes_sql(retry_resets: bool) -> str:
    reset = "coalesce(status IS NULL AND error = 'ECONNRESET', false)" if retry_resets else "false"
    return f"""
WITH r AS (SELECT video_id, attempt, status, error, body, answered_at,
                  coalesce(status = 503, false) AS is503, coalesce(status = 403, false) AS is403,
                  {reset} AS rr FROM {_DEDUP}),
c AS (SELECT *, sum(CAST(is503 AS INT)) OVER w AS n503, sum(CAST(rr AS INT)) OVER w AS nrr FROM r
      WINDOW w AS (PARTITION BY video_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, coalesce(status = 200, false) OR (is503 AND n503 > 10) OR (rr AND nrr > 10)
                OR (status IS NULL AND NOT rr) OR (status IS NOT NULL AND status NOT IN (200, 403, 503)) AS decisive
      FROM c),
e AS (SELECT *, min(CASE WHEN decisive THEN attempt END) OVER (PARTITION BY video_id) AS decided_at FROM d),
f AS (SELECT * FROM e WHERE decided_at IS NULL OR attempt <= decided_at),
g AS (SELECT video_id, CAST(count(*) AS INT) AS attempts,
             CAST(sum(CASE WHEN is503 AND NOT decisive THEN 30 WHEN rr AND NOT decisive THEN 60 ELSE 0 END) AS BIGINT) AS wait_seconds,
             CAST(sum(CAST(is403 AS INT)) AS INT) AS switches,
             max(CASE WHEN decisive THEN status END) AS d_status, bool_or(decisive) AS any_decisive,
             max(CASE WHEN decisive THEN body END) AS d_body,
             max(CASE WHEN decisive THEN CASE WHEN is503 THEN 'unavailable_exhausted' WHEN rr THEN 'reset_exhausted'
                                               WHEN status IS NULL THEN 'socket_error' ELSE 'http_error' END END) AS d_reason
      FROM f GROUP BY video_id)
SELECT video_id,
  CASE WHEN NOT any_decisive THEN 'unanswered'
       WHEN d_status = 200 THEN
         CASE WHEN NOT coalesce(json_valid(d_body) AND json_type(d_body) = 'OBJECT', false) THEN 'failed'
              WHEN json_type(d_body, '$.items') IS NULL OR json_type(d_body, '$.items') = 'NULL' THEN 'unavailable'
              WHEN json_type(d_body, '$.items') <> 'ARRAY' THEN 'failed'
              WHEN json_array_length(d_body, '$.items') > 0 THEN 'found' ELSE 'unavailable' END
       ELSE 'failed' END AS outcome,
  CASE WHEN any_decisive AND d_status = 200 AND NOT coalesce(json_valid(d_body) AND json_type(d_body) = 'OBJECT', false)
         THEN 'bad_body'
       WHEN any_decisive AND d_status = 200 AND json_type(d_body, '$.items') NOT IN ('ARRAY', 'NULL') THEN 'bad_body'
       WHEN any_decisive AND coalesce(d_status, 0) <> 200 THEN d_reason END AS reason,
  attempts, wait_seconds, switches
FROM g
"""


LOOKUP_OUTCOMES_SQL = _outcomes_sql(True)
LOOKUP_OUTCOMES_COMPLEMENTARY_SQL = _outcomes_sql(False)

UNPARSEABLE_REPLIES_SQL = f"""
SELECT video_id, attempt, answered_at, CAST(length(body) AS INT) AS body_length FROM {_DEDUP}
WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))
"""

REPLY_STATUS_SUMMARY_SQL = f"""
SELECT status, error, CAST(count(*) AS BIGINT) AS n_attempts, CAST(count(DISTINCT video_id) AS BIGINT) AS n_keys,
       CAST(max(attempt) AS INT) AS max_attempt FROM {_DEDUP} GROUP BY status, error
"""

