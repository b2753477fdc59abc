"""Erasing what is stored about videos that have since become unavailable.

A store's published files are never changed or deleted. Erasure therefore writes a
cleaned copy of each store to a new folder. Point the collection jobs at the copies,
then delete the old folders: after that, no file holds metadata of a removed video,
and its key is still known, so it is not collected anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.functions.records import RECORD_SCHEMA
from linkharvest.operators import stored
from linkharvest.sources import snippet_store
from linkharvest.sources.publishing import exists, finish_moves, names, publish_moves
from linkharvest.sources.scratch import shared_dir

#: What stays of a removed video's line, as text; undeclared fields go with the snippet.
KEPT_FIELDS = ", ".join(f"{f.name} string" for f in RECORD_SCHEMA.fields if f.name != "snippet")


def removed_videos(stores: dict[str, DataFrame | None]) -> DataFrame:
    """Ids whose current row, over all stores, has no snippet."""
    present = F.when(F.col("snippet").isNotNull(), F.struct(F.lit(True).alias("present")))
    return stored.current({name: None if df is None else df.withColumn("snippet", present) for name, df in stores.items()}) \
        .where("snippet IS NULL").select("id")


def clean_lines(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Takes the snippet and undeclared fields out of the lines of removed videos; other lines stay as they are.

    lines: line, and any other columns. A line that cannot be read has no id and stays.
    """
    gone = removed.select(F.col("id").alias("_id"), F.lit(True).alias("_gone"))
    marked = lines.withColumn("_id", F.from_json("line", "id string")["id"]).join(gone, "_id", "left")
    short = F.to_json(F.from_json("line", KEPT_FIELDS))
    return marked.withColumn("line", F.when(F.col("_gone"), short).otherwise(F.col("line"))).drop("_id", "_gone")


def _copy(spark: SparkSession, root: str, target: str, removed: DataFrame, on_move) -> None:
    """Copies a store file by file, under the same names; all files appear as one unit."""
    files = {hashlib.md5(f.encode()).hexdigest(): f for f in snippet_store.data_files(spark, root)}
    unit = snippet_store.new_run_id()
    staged = f"{target}/_staging/{unit}"
    relative = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)
    lines = spark.read.text([f"{root}/{f}" for f in files.values()]).select(
        F.col("value").alias("line"), F.md5(relative).alias("file"))
    clean_lines(lines, removed).repartition("file").write.partitionBy("file").option(
        "compression", snippet_store.CODEC).text(f"{staged}/files")
    moves = []
    for folder in names(spark, f"{staged}/files"):
        if folder.startswith("file="):
            part, = (n for n in names(spark, f"{staged}/files/{folder}") if n.startswith("part-"))
            moves.append((f"{staged}/files/{folder}/{part}", f"{target}/{files[folder.removeprefix('file=')]}"))
    if exists(spark, f"{root}/_manifest"):
        snippet_store.read_manifest(spark, root).coalesce(1).write.parquet(f"{staged}/manifest")
        moves.append((f"{staged}/manifest", f"{target}/_manifest/{unit}"))
    publish_moves(spark, target, unit, moves, on_move)


def erase_removed(spark: SparkSession, stores: dict[str, str], targets: dict[str, str],
                  on_move=lambda name: None) -> DataFrame | None:
    """Writes a copy of each store without the metadata of removed videos; returns the copies' rows, by source.

    stores, targets: folders by source (``primary``, ``complementary``). A target is a
    folder that does not exist yet, or one that a stopped call left: repeating the call
    finishes it, and a complete target is not written again. No run may publish to the
    stores until the copies have replaced them. Stores without rows are left out; None if
    all are. ``on_move`` is called before each file appears and may raise to stop there.
    """
    stores = {name: root.rstrip("/") for name, root in stores.items()}
    for root in stores.values():
        finish_moves(spark, root)
    rows = {name: snippet_store.read_store(spark, root) for name, root in stores.items()}
    stores = {name: root for name, root in stores.items() if rows[name] is not None}
    if not stores:
        return None
    shared_dir(spark)
    removed = removed_videos(rows).checkpoint()  # decided once, for all stores
    for name, root in stores.items():
        target = targets[name].rstrip("/")
        finish_moves(spark, target)
        if not snippet_store.has_partitions(spark, target):
            _copy(spark, root, target, removed, on_move)
    return stored.tag_source({name: snippet_store.read_store(spark, targets[name]) for name in stores})
