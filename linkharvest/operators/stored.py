"""Reports and views over stored snippet data.

Inputs are stored rows with the record schema (``kind, etag, id,
retrieved_at, snippet, creation_date``) or raw stored lines
(``target, creation_date, file_name, line_no, line``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.functions.records import SNIPPET_SCHEMA, flatten_record, flatten_snippet, is_complete_json, json_object
from linkharvest.sources import snippet_store

# Declared top-level fields of a stored line.
DECLARED_TOP = ("kind", "etag", "id", "retrieved_at", "snippet")
DECLARED_SNIPPET = tuple(f.name for f in SNIPPET_SCHEMA.fields)


def load(lines: DataFrame) -> DataFrame:
    """Typed, flat rows of the lines that load (see ``snippet_store.parse_lines``)."""
    good, _ = snippet_store.load_lines(lines)
    return good.select("target", "creation_date", "file_name", F.col("line_no").cast("int"),
                       *flatten_record())


def quarantine(lines: DataFrame) -> DataFrame:
    return snippet_store.load_lines(lines)[1]


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: keys requested (from its name) against what its lines hold."""
    p = snippet_store.parse_lines(lines)
    n_keys = F.regexp_extract(F.col("file_name"), r"-(\d+)\.json\.bz2$", 1)
    agg = p.groupBy("file_name").agg(
        F.max("target").alias("target"),
        F.max("creation_date").alias("creation_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum((F.col("ok") & F.col("snippet").isNotNull()).cast("long")).alias("n_records"),
        F.sum((F.col("ok") & F.col("snippet").isNull()).cast("long")).alias("n_tombstones"),
    )
    return agg.select(
        "file_name", "target", "creation_date",
        F.when(n_keys != "", n_keys.cast("bigint")).alias("n_keys"),
        "n_lines", F.col("n_records").cast("bigint"), F.col("n_tombstones").cast("bigint"),
        (F.col("n_lines") - F.col("n_records") - F.col("n_tombstones")).cast("bigint").alias("n_bad"),
    )


def field_drift(lines: DataFrame) -> DataFrame:
    """Undeclared or differently spelled fields in stored lines, per target."""
    m = json_object(F.col("line"))
    objs = lines.where(m.isNotNull() & is_complete_json(F.col("line"))).select(
        "target", "file_name", "line_no", m.alias("m"))
    top = objs.select("target", "file_name", "line_no", F.explode(F.map_keys("m")).alias("field")).where(
        ~F.col("field").isin(*DECLARED_TOP))
    snip = objs.select("target", "file_name", "line_no",
                       F.explode(F.map_keys(json_object(F.try_element_at("m", F.lit("snippet"))))).alias("f")).where(
        ~F.col("f").isin(*DECLARED_SNIPPET)).select("target", "file_name", "line_no",
                                                    F.concat(F.lit("snippet."), "f").alias("field"))
    return top.unionByName(snip).groupBy("target", "field").agg(
        F.count_distinct("file_name", "line_no").cast("bigint").alias("n_lines"),
        F.count_distinct("file_name").cast("bigint").alias("n_files"),
    )


def tag_source(stored: dict[str, DataFrame | None]) -> DataFrame:
    """Stored rows of several tables, with a ``source`` column naming the table."""
    parts = [df.select(F.lit(src).alias("source"), "kind", "etag", "id", "retrieved_at", "snippet", "creation_date")
             for src, df in stored.items() if df is not None]
    return reduce(DataFrame.unionByName, parts)


def _best(df: DataFrame, *by: str) -> DataFrame:
    """Latest row per id (and ``by``) by the current-view order, as a combinable max over a sort key.

    The max of (retrieved_at, has_snippet, is_primary, etag, creation_date, row)
    is partial on the map side, so a key stored many times is reduced before the
    shuffle; no per-key group is materialized.
    """
    key = F.struct(
        F.col("retrieved_at"), F.col("snippet").isNotNull().alias("a"), (F.col("source") == "primary").alias("p"),
        F.col("etag").alias("e"), F.col("creation_date").alias("d"),
        F.struct(*[F.col(c) for c in df.columns]).alias("row"))
    return df.groupBy("id", *by).agg(F.max(key).alias("m")).select("m.row.*")


def versions(stored: dict[str, DataFrame | None]) -> DataFrame:
    """One row per video and time it was fetched at (id, retrieved_at, snippet); of several, the one the current view prefers."""
    return _best(tag_source(stored).where("id IS NOT NULL AND retrieved_at IS NOT NULL"), "retrieved_at").select(
        "id", "retrieved_at", "snippet")


def current(stored: dict[str, DataFrame | None]) -> DataFrame:
    """Latest stored row per id across tables; a later tombstone replaces a record."""
    rows = tag_source(stored).where(F.col("id").isNotNull())
    return _best(rows)


def current_flat(cur: DataFrame) -> DataFrame:
    return cur.select("id", "source", "kind", "etag", "retrieved_at", "creation_date",
                      *flatten_snippet(F.col("snippet")), F.col("snippet").isNotNull().alias("available"))


def merge_batch(cur: DataFrame, batch: DataFrame) -> DataFrame:
    """Upserts a batch into the current view: a batch row replaces its id's current
    row when its retrieved_at is greater or equal (NULL lowest); new ids are added.
    """
    b = _best(batch.where(F.col("id").isNotNull()).select(
        "source", "kind", "etag", "id", "retrieved_at", "snippet", "creation_date"))
    c = cur.select("source", "kind", "etag", "id", "retrieved_at", "snippet", "creation_date")
    tagged = c.withColumn("_b", F.lit(0)).unionByName(b.withColumn("_b", F.lit(1)))
    # Batch wins ties on retrieved_at, so _b ranks right after it.
    key = F.struct(F.col("retrieved_at"), F.col("_b"), F.struct(*[F.col(x) for x in c.columns]).alias("row"))
    return tagged.groupBy("id").agg(F.max(key).alias("m")).select("m.row.*")


def snippet_changes(stored: DataFrame) -> DataFrame:
    """Title, description or tag edits between successive fetches of a video."""
    rows = stored.where(F.col("id").isNotNull() & F.col("retrieved_at").isNotNull() & F.col("snippet").isNotNull())
    one = rows.groupBy("id", "retrieved_at").agg(
        F.max(F.struct(F.col("etag"), F.col("snippet.title").alias("t"), F.col("snippet.description").alias("d"),
                       F.col("snippet.tags").alias("g"))).alias("m"))
    w = Window.partitionBy("id").orderBy("retrieved_at")
    prev = F.lag("m").over(w)
    out = one.select("id", "retrieved_at", "m", prev.alias("p"), F.lag("retrieved_at").over(w).alias("prev_retrieved_at"))
    return out.where(F.col("p").isNotNull()).select(
        "id", "prev_retrieved_at", "retrieved_at",
        (~F.col("m.t").eqNullSafe(F.col("p.t"))).alias("title_changed"),
        (~F.col("m.d").eqNullSafe(F.col("p.d"))).alias("description_changed"),
        (~F.col("m.g").eqNullSafe(F.col("p.g"))).alias("tags_changed"),
    )


def tombstone_rate(stored: dict[str, DataFrame | None]) -> DataFrame:
    rows = tag_source(stored)
    has_id = F.col("id").isNotNull()
    g = rows.groupBy("source", "creation_date").agg(
        F.sum(has_id.cast("long")).alias("n_rows"),
        F.sum((has_id & F.col("snippet").isNotNull()).cast("long")).alias("n_found"),
        F.sum((has_id & F.col("snippet").isNull()).cast("long")).alias("n_tombstones"),
        F.count_distinct("id").alias("n_ids"),
        F.sum((~has_id).cast("long")).alias("n_unreadable"),
    )
    return g.select("source", "creation_date", *[F.col(c).cast("bigint") for c in
                                                 ("n_rows", "n_found", "n_tombstones", "n_ids", "n_unreadable")],
                    F.when(F.col("n_rows") > 0, F.col("n_tombstones") / F.col("n_rows")).alias("tombstone_share"))
