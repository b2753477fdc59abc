"""Making staged data visible so that a stop at any moment leaves nothing half done.

Two tools, both on plain renames:

- *Versions*: a folder holds numbered versions of a data set, and readers take the
  latest. A new one is written beside them and gets its number by one rename.
- *Recorded moves*: a batch that has to appear in several places at once is first
  recorded as a list of renames. Once the record stands, the batch counts as
  published; whoever comes next finishes what a stopped run left of it.

Nothing is deleted: old versions and finished records stay until the owner of the folder removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

RECORDS = "_moves"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it is missing."""
    fs, p = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = file_system(spark, source)
    to = file_system(spark, target)[1]
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the latest version in a folder; None before the first."""
    found = [n for n in names(spark, folder) if n.startswith("v")]
    return f"{folder}/{found[-1]}" if found else None


def add_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Lets ``write(path)`` fill a new version, then makes it the latest; returns its path."""
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    write(draft)
    last = latest_version(spark, folder)
    number = int(last.rsplit("/v", 1)[1]) + 1 if last else 1
    rename(spark, draft, path := f"{folder}/v{number:08d}")
    return path


def publish_moves(spark: SparkSession, root: str, name: str, moves: list[tuple[str, str]],
                  step: Callable[[str], None] = lambda name: None) -> None:
    """Renames every (source, target) of ``moves``, as one unit named ``name``.

    ``step`` is called before each rename and may raise to stop there; ``finish_moves`` then does the rest.
    """
    draft = f"{root}/{RECORDS}/_{name}"
    write_text(spark, draft, json.dumps(moves))
    step("recorded")
    rename(spark, draft, f"{root}/{RECORDS}/{name}.open")
    _move(spark, root, name, moves, step)


def finish_moves(spark: SparkSession, root: str) -> None:
    """Finishes the recorded moves under ``root`` that a stopped run left."""
    for name in names(spark, f"{root}/{RECORDS}"):
        if name.endswith(".open"):
            moves = json.loads(read_text(spark, f"{root}/{RECORDS}/{name}"))
            _move(spark, root, name.removesuffix(".open"), moves, lambda name: None)


def _move(spark, root, name, moves, step) -> None:
    for source, target in moves:
        step(target)
        if not exists(spark, target):
            rename(spark, source, target)
    step("moved")
    rename(spark, f"{root}/{RECORDS}/{name}.open", f"{root}/{RECORDS}/{name}.done")
