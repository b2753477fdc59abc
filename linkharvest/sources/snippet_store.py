"""The stored snippet tables: date-partitioned, bzip2-compressed JSON lines.

Layout: ``<root>/creation_date=yyyy-MM-dd/<run id>-<keys requested>.json.bz2``.
Folders whose name starts with ``_`` (staging, key index, manifest) are invisible
to the table. A batch is written to a staging folder first: its data file (or several of a
large batch, ``<run id>-<part>-<keys requested by the whole batch>.json.bz2``), its entries
of the key index and its manifest row. All of these are published by recorded moves, so after a stop at any moment the next run finds either none of
them or finishes the rest. Published files are never overwritten, moved or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.functions.records import (
    RECORD_SCHEMA,
    STORED_SCHEMA,
    STRICT_JSON,
    ci_get,
    flatten_record,
    is_complete_json,
    json_object,
    parse_retrieved,
    parse_stored_published,
    with_snippet,
)
from linkharvest.sources.publishing import (
    add_version,
    exists,
    file_system,
    finish_moves,
    latest_version,
    names,
    publish_moves,
    rename,
)

# Text formats of timestamps in stored lines; reading accepts 0 to 6 fraction digits.
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CODEC = "bzip2"
SUFFIX = ".json.bz2"
MANIFEST_SCHEMA = "run_id string, creation_date string, file_name string, n_keys bigint, n_rows bigint"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder that the calling run created itself."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_partitions(spark: SparkSession, root: str) -> bool:
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith("creation_date=") for s in fs.listStatus(p))


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored rows with the declared schema, or None when nothing is stored.

    Malformed lines are kept as all-NULL rows (``PERMISSIVE``), and their
    partition column is still filled; callers that need keys filter NULL ids.
    """
    if not has_partitions(spark, root):
        return None
    return (
        spark.read.schema(STORED_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", READ_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(root)
    )


def read_store_flat(spark: SparkSession, root: str) -> DataFrame | None:
    df = read_store(spark, root)
    return None if df is None else df.select(*flatten_record(), "creation_date")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parses raw stored lines; adds ``is_object``, ``ok`` and the typed record fields.

    A line loads when it is one complete JSON object whose ``id`` is a string.
    Field names match ignoring case; bad field values become NULL and never
    drop their line.
    """
    line = F.col(line_col)
    # Each parse happens once, in its own projection: members as text, and a
    # variant that tells whether the line is complete and its id is a string.
    staged = lines.select("*", json_object(line).alias("_m"), F.try_parse_json(line).alias("_v"))
    id_type = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.id", "variant"))
    # a repeated field name leaves no variant; then the id itself tells its type
    id_text = ci_get(F.col("_m"), "id")
    other_type = id_text.rlike(r"^[\[{]") | F.from_json(line, "id double", STRICT_JSON)["id"].isNotNull() | F.from_json(
        line, "id boolean", STRICT_JSON)["id"].isNotNull()
    is_object = F.coalesce(F.col("_m").isNotNull() & is_complete_json(line), F.lit(False))
    has_id = F.when(F.col("_v").isNotNull(), id_type == "STRING").otherwise(id_text.isNotNull() & ~other_type)
    parsed = staged.withColumn("is_object", is_object).withColumn(
        "ok", F.col("is_object") & F.coalesce(has_id, F.lit(False))).drop("_v").select(
        "*",
        ci_get(F.col("_m"), "kind").alias("kind"),
        ci_get(F.col("_m"), "etag").alias("etag"),
        ci_get(F.col("_m"), "id").alias("id"),
        parse_retrieved(ci_get(F.col("_m"), "retrieved_at")).alias("retrieved_at"),
        ci_get(F.col("_m"), "snippet").alias("_snippet_text"),
        ci_get(F.col("_m"), "description").alias("description"),
    ).drop("_m")
    return with_snippet(parsed, "_snippet_text", published=parse_stored_published).drop("_snippet_text")


def load_lines(lines: DataFrame, keep=("target", "creation_date", "file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(loaded typed rows, quarantined lines with file name and line number)."""
    parsed = parse_lines(lines)
    good = parsed.where("ok").select(*keep, "kind", "etag", "id", "retrieved_at", "snippet", "description")
    bad = parsed.where(~F.col("ok")).select(*keep, "line")
    return good, bad


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_batch(spark: SparkSession, records: DataFrame, root: str, run_date: str, n_keys: int,
                 run_id: str | None = None, staging: str | None = None, before_publish=None, on_move=lambda name: None,
                 file_rows: int | None = None) -> dict:
    """Appends typed records as one new file under ``creation_date=run_date``.

    ``records`` has the record fields (kind, etag, id, retrieved_at, snippet,
    description). The batch is written to ``staging`` (by default
    ``<root>/_staging/<run id>``) and moved from there; nothing else is touched.
    ``before_publish`` is called between the two, and ``on_move`` before each move.
    An empty batch writes no data file, only a manifest row. Readers see the whole
    data file or nothing. One task writes it, streaming its rows. With ``file_rows``, a batch of more rows than that is
    spread over several files, written in parallel and moved one after the other; the manifest row then names them by a pattern.
    """
    root = root.rstrip("/")
    finish_moves(spark, root)
    run_id = run_id or new_run_id()
    staged = f"{staging or root + '/_staging/' + run_id}/batch"
    rows = records.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields])
    # Build the records once, in parallel, counting them on the way; each
    # final file is written by one task.
    counted = Observation("batch_rows")
    rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{staged}-records")
    rows = spark.read.parquet(f"{staged}-records")
    n_rows = int(counted.get["n"])
    moves, published = [], []
    if n_rows:
        n_files = -(-n_rows // file_rows) if file_rows else 1
        (rows.coalesce(1) if n_files == 1 else rows.repartition(n_files)).write.mode("errorifexists") \
            .option("compression", CODEC).option("timestampFormat", WRITE_TIMESTAMP_FORMAT) \
            .option("timeZone", "UTC").json(staged)
        parts = sorted(n for n in names(spark, staged) if n.startswith("part-"))
        published = [f"{run_id}{f'-{i:05d}' if len(parts) > 1 else ''}-{n_keys}{SUFFIX}" for i in range(len(parts))]
        files = [f"creation_date={run_date}/{n}" for n in published]
        write_entries(spark, rows, files, f"{staged}-keys")
        moves = [(f"{staged}/{part}", f"{root}/{file}") for part, file in zip(parts, files)]
        moves.append((f"{staged}-keys", f"{index_folder(spark, root)}/{run_id}"))
    file_name = f"{run_id}-*-{n_keys}{SUFFIX}" if len(published) > 1 else next(iter(published), None)
    row = [(run_id, run_date, file_name, int(n_keys), n_rows)]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{staged}-manifest")
    moves.append((f"{staged}-manifest", f"{root}/_manifest/{run_id}"))
    if before_publish is not None:
        before_publish()
    publish_moves(spark, root, run_id, moves, on_move)
    return {"run_id": run_id, "creation_date": run_date, "files": published, "n_keys": n_keys, "n_rows": n_rows}


INDEX_DIR = "_keys"
INDEX_SCHEMA = "file string, id string"
#: Size that files of a compacted key index should have.
INDEX_FILE_BYTES = 128 << 20


def data_files(spark: SparkSession, root: str) -> list[str]:
    """Data files of the store, as ``creation_date=<day>/<name>`` paths."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    pattern = file_system(spark, f"{root.rstrip('/')}/creation_date=*/*")[1]
    out = []
    for st in fs.globStatus(pattern) or []:
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(f"{st.getPath().getParent().getName()}/{name}")
    return out


def index_folder(spark: SparkSession, root: str) -> str:
    """Folder of the key index in force: the latest version, in which every batch has a folder."""
    folder = f"{root.rstrip('/')}/{INDEX_DIR}"
    return latest_version(spark, folder) or f"{folder}/v{0:08d}"


def _read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).option("recursiveFileLookup", "true").parquet(index_folder(spark, root))


def write_entries(spark: SparkSession, ids: DataFrame, files: list[str], path: str) -> None:
    """Writes index entries: the distinct ids, and the names of the files they are from, even of files without any."""
    marks = spark.createDataFrame([(f, None) for f in files], INDEX_SCHEMA).coalesce(1)
    ids.select(F.lit(None).cast("string").alias("file"), "id").where("id IS NOT NULL").distinct().unionByName(
        marks).write.parquet(path)


def index_files(spark: SparkSession, root: str, files: list[str]) -> None:
    """Indexes the ids of stored data files (paths relative to the store root); all of them appear at once."""
    root, unit = root.rstrip("/"), new_run_id()
    ids = spark.read.schema("id string").option("mode", "PERMISSIVE").json([f"{root}/{f}" for f in files])
    write_entries(spark, ids, files, draft := f"{root}/{INDEX_DIR}/_draft-{unit}")
    rename(spark, draft, f"{index_folder(spark, root)}/{unit}")


def known_ids(spark: SparkSession, root: str) -> DataFrame | None:
    """Non-NULL ids held by the store, read from its key index (a narrow parquet table).

    Data files the index does not cover yet (files from another writer) are
    indexed first, so the result always covers every published file. Only file
    names pass through the driver, never ids.
    """
    finish_moves(spark, root.rstrip("/"))
    files = data_files(spark, root)
    if not files:
        return None
    covered = set()
    if exists(spark, index_folder(spark, root)):
        covered = {r["file"] for r in _read_index(spark, root).select("file").distinct().collect()}
    missing = [f for f in files if f not in covered]
    if missing:
        index_files(spark, root, missing)
    return _read_index(spark, root).select("id").where(F.col("id").isNotNull())


def index_size(spark: SparkSession, root: str) -> tuple[int, int]:
    """Number of files of the key index in force, and their bytes."""
    fs, p = file_system(spark, index_folder(spark, root))
    if not fs.exists(p):
        return 0, 0
    sizes, found = [], fs.listFiles(p, True)
    while found.hasNext():
        status = found.next()
        if status.getPath().getName().endswith(".parquet"):
            sizes.append(status.getLen())
    return len(sizes), sum(sizes)


def compact_index(spark: SparkSession, root: str) -> DataFrame | None:
    """Merges the key index into as few files as its size needs; returns the ids read back from it.

    The merged index holds every id once and every indexed file once, and takes
    over by a single rename. Until then, and after a stop, the index before it stays in force. A batch
    that another run has published meanwhile is indexed again on the next read. Data files are not touched.
    """
    if known_ids(spark, root) is None:
        return None
    n, size = index_size(spark, root)
    wanted = 1 + size // INDEX_FILE_BYTES
    if n > wanted:
        merged = _read_index(spark, root).distinct().repartition(wanted, "id", "file")
        add_version(spark, f"{root.rstrip('/')}/{INDEX_DIR}", lambda path: merged.write.parquet(f"{path}/merged"))
    return _read_index(spark, root).select("id").where(F.col("id").isNotNull()).distinct()


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch; what a stopped run left is finished first."""
    finish_moves(spark, root.rstrip("/"))
    return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/_manifest")


def published_rows(spark: SparkSession, root: str, run_date: str, files: list[str]) -> DataFrame:
    """The rows of files this run published, flat, with their partition day."""
    if not files:
        return spark.createDataFrame([], STORED_SCHEMA).select(*flatten_record(), "creation_date")
    paths = [f"{root.rstrip('/')}/creation_date={run_date}/{f}" for f in files]
    return (
        spark.read.schema(RECORD_SCHEMA).option("timestampFormat", READ_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC").json(paths)
        .select(*flatten_record(), F.lit(run_date).alias("creation_date"))
    )


def rows_of_runs(spark: SparkSession, root: str, run_prefix: str) -> DataFrame | None:
    """The rows, flat, of all runs whose id begins with ``run_prefix``; None when they published no file."""
    files = f"{root.rstrip('/')}/creation_date=*/{run_prefix}*{SUFFIX}"
    fs, pattern = file_system(spark, files)
    if not fs.globStatus(pattern):
        return None
    return (
        spark.read.schema(STORED_SCHEMA).option("basePath", root).option("timestampFormat", READ_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC").json(files).select(*flatten_record(), "creation_date")
    )


def table_ddl(name: str, root: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    return (f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING json "
            f"OPTIONS (timestampFormat '{READ_TIMESTAMP_FORMAT}', timeZone 'UTC', mode 'PERMISSIVE') "
            f"PARTITIONED BY (creation_date) LOCATION '{root}'")


def declare_table(spark: SparkSession, name: str, root: str) -> None:
    """Registers the folder as a partitioned table.

    The table is dropped and re-created only when its declared schema differs;
    dropping an external table keeps its files.
    """
    if spark.catalog.tableExists(name):
        current = spark.table(name).schema
        want = T.StructType([f for f in STORED_SCHEMA.fields])
        if [(f.name, f.dataType) for f in current.fields] != [(f.name, f.dataType) for f in want.fields]:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(table_ddl(name, root))


def register_table(spark: SparkSession, name: str, root: str) -> None:
    """Registers the folder as a partitioned table and makes every partition visible; doing so twice changes nothing."""
    declare_table(spark, name, root)
    recover_partitions(spark, name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Makes every ``creation_date=`` folder of the table visible to SQL."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).groupBy("creation_date").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
