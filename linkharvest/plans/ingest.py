"""Loading landed batch files into the stored tables, each exactly once.

Lines are parsed once. Those that hold a record or a tombstone are appended to the
table of their target; every other line goes to a quarantine, with its file, line
number and reason. Data files, key index, quarantine and the list of loaded files
appear as one unit, which the next run finishes if this one is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions.records import RECORD_SCHEMA
from linkharvest.sources import snippet_store
from linkharvest.sources.publishing import exists, finish_moves, publish_moves

PLACE = ("target", "creation_date", "file_name", "line_no")
MANIFEST_SCHEMA = "file_name string, target string, creation_date string, n_keys bigint, n_stored bigint, n_quarantined bigint"
QUARANTINE_SCHEMA = "target string, creation_date string, file_name string, line_no int, line string, reason string"


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loaded file: keys requested (from its name), lines stored and lines quarantined."""
    finish_moves(spark, folder)
    return _read(spark, f"{folder}/manifest", MANIFEST_SCHEMA)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that could not be loaded. reason is unknown_target, not_object or no_id (no string id)."""
    finish_moves(spark, folder)
    return _read(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


def load_files(spark: SparkSession, lines: DataFrame, stores: dict[str, str], folder: str,
               on_move=lambda name: None) -> DataFrame:
    """Appends the lines of files that are not loaded yet to their stores and returns the whole quarantine.

    lines: target, creation_date, file_name, line_no, line. ``stores`` has the root of
    the stored table for each target. ``folder`` belongs to this job; it holds the quarantine
    and the manifest. ``on_move`` is called before each move into place. Run one load at a time.
    """
    run = snippet_store.new_run_id()
    staging = f"{folder}/_staging/{run}"
    loaded = manifest(spark, folder).select("file_name")
    fresh = lines.join(loaded, "file_name", "left_anti")
    reason = F.when(~F.col("target").isin(*stores), "unknown_target").when(
        ~F.col("is_object"), "not_object").when(~F.col("ok"), "no_id")
    snippet_store.parse_lines(fresh).select(
        *PLACE, reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"),
        *(f.name for f in RECORD_SCHEMA)).write.parquet(f"{staging}/lines")
    parsed = spark.read.parquet(f"{staging}/lines")
    if parsed.isEmpty():
        snippet_store.remove_own_folder(spark, staging)
        return quarantine(spark, folder)
    moves = []
    for target, root in stores.items():
        snippet_store.finish_moves(spark, root)
        good = parsed.where((F.col("target") == target) & F.col("reason").isNull())
        data = f"{staging}/data-{target}"
        good.select(*(f.name for f in RECORD_SCHEMA), "creation_date").hint("rebalance", "creation_date").write.partitionBy(
            "creation_date").option("compression", snippet_store.CODEC).option(
            "timestampFormat", snippet_store.WRITE_TIMESTAMP_FORMAT).option("timeZone", "UTC").json(data)
        files = snippet_store.data_files(spark, data)
        moves += [(f"{data}/{file}", f"{root}/{file}") for file in files]
        if files:
            snippet_store.write_entries(spark, good, files, f"{staging}/keys-{target}")
            moves.append((f"{staging}/keys-{target}", f"{snippet_store.index_folder(spark, root)}/{run}"))
    bad = F.col("reason").isNotNull()
    parsed.where(bad).select(*PLACE, "line", "reason").write.parquet(f"{staging}/quarantine")
    n_keys = F.try_to_number(F.regexp_extract("file_name", r"-(\d{1,18})\.json\.bz2$", 1), F.lit("9" * 18)).cast("bigint")
    parsed.groupBy("file_name").agg(
        F.max("target").alias("target"), F.max("creation_date").alias("creation_date"), F.max(n_keys).alias("n_keys"),
        F.count_if(~bad).alias("n_stored"), F.count_if(bad).alias("n_quarantined")).write.parquet(f"{staging}/manifest")
    moves += [(f"{staging}/{name}", f"{folder}/{name}/{run}") for name in ("quarantine", "manifest")]
    publish_moves(spark, folder, run, moves, on_move)
    snippet_store.remove_own_folder(spark, staging)
    return quarantine(spark, folder)
