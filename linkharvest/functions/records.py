"""The stored record schema, and column expressions that build or flatten it.

A record is one item of a metadata answer plus ``retrieved_at``; a tombstone is
the answer envelope with the requested ``id`` and a NULL ``snippet``. The JSON
the service sends is parsed into ``map<string,string>`` (Spark keeps nested
values as raw JSON text there), and declared fields are then picked by name
ignoring case, so a lower-case ``defaultlanguage`` still fills
``defaultLanguage``. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

THUMB = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])
# Thumbnail sizes of the record schema.
THUMB_SIZES = ("default", "medium", "high", "standard", "maxres")
# Declared snippet fields as (field, output column suffix, kind).
SNIPPET_FIELDS = (
    ("publishedAt", "published_at", "timestamp"),
    ("title", "title", "string"),
    ("description", "description", "string"),
    ("channelId", "channel_id", "string"),
    ("channelTitle", "channel_title", "string"),
    ("categoryId", "category_id", "string"),
    ("tags", "tags", "tags"),
    ("liveBroadcastContent", "live_broadcast_content", "string"),
    ("defaultLanguage", "default_language", "string"),
    ("defaultAudioLanguage", "default_audio_language", "string"),
    ("localized", "localized", "localized"),
    ("thumbnails", "thumbnails", "thumbnails"),
)
SNIPPET_SCHEMA = T.StructType([
    T.StructField("publishedAt", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("channelTitle", T.StringType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("liveBroadcastContent", T.StringType()),
    T.StructField("defaultLanguage", T.StringType()),
    T.StructField("defaultAudioLanguage", T.StringType()),
    T.StructField("localized", T.StructType([T.StructField("title", T.StringType()),
                                             T.StructField("description", T.StringType())])),
    T.StructField("thumbnails", T.StructType([T.StructField(s, THUMB) for s in THUMB_SIZES])),
])
# Schema of a stored line; ``description`` is only written by tombstones.
RECORD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("snippet", SNIPPET_SCHEMA),
    T.StructField("description", T.StringType()),
])
STORED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("creation_date", T.StringType())])
# Text stored in a tombstone's top-level description field.
TOMBSTONE_DESCRIPTION = "Video unavailable."
# Text format of retrieved_at in stored lines.
RETRIEVED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def flat_snippet_names() -> list[str]:
    names = []
    for _, suffix, kind in SNIPPET_FIELDS:
        if kind == "localized":
            names += ["snippet_localized_title", "snippet_localized_description"]
        elif kind == "thumbnails":
            for s in THUMB_SIZES:
                names += [f"snippet_thumbnails_{s}_url", f"snippet_thumbnails_{s}_width",
                          f"snippet_thumbnails_{s}_height"]
        else:
            names.append(f"snippet_{suffix}")
    return names


FLAT_SNIPPET_COLUMNS = flat_snippet_names()


def flatten_snippet(snippet: Column) -> list[Column]:
    """Flat ``snippet_*`` columns of a typed snippet struct; tags as JSON array text."""
    out = []
    for field, suffix, kind in SNIPPET_FIELDS:
        v = snippet.getField(field)
        if kind == "localized":
            out += [v.getField("title").alias("snippet_localized_title"),
                    v.getField("description").alias("snippet_localized_description")]
        elif kind == "thumbnails":
            for s in THUMB_SIZES:
                t = v.getField(s)
                out += [t.getField(x).alias(f"snippet_thumbnails_{s}_{x}") for x in ("url", "width", "height")]
        elif kind == "tags":
            out.append(F.when(v.isNotNull(), F.to_json(v)).alias("snippet_tags"))
        else:
            out.append(v.alias(f"snippet_{suffix}"))
    return out


def flatten_record(record: Column | None = None) -> list[Column]:
    """Flat columns of a stored record struct (or of the current row's columns)."""
    def g(name):
        return F.col(name) if record is None else record.getField(name)

    snippet = g("snippet")
    return [g("kind").alias("kind"), g("etag").alias("etag"), g("id").alias("id"),
            g("retrieved_at").alias("retrieved_at"), snippet.isNotNull().alias("has_snippet"),
            *flatten_snippet(snippet)]


# Spark's parser also reads single quotes and NaN by default, which JSON does not have.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """``map<string,string>`` of a JSON object's members (nested values as JSON text)."""
    return F.from_json(text, "map<string,string>", STRICT_JSON)


def ci_get(members: Column, name: str) -> Column:
    """Member ``name`` of a parsed object: exact spelling first, else any case."""
    lower = name.lower()
    any_case = F.try_element_at(
        F.map_values(F.map_filter(members, lambda k, v: F.lower(k) == F.lit(lower))), F.lit(1)
    )
    return F.coalesce(F.try_element_at(members, F.lit(name)), any_case)


def parse_utc(text: Column, pattern: str) -> Column:
    """Reads zone-less text as UTC, whatever the session time zone; NULL when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def parse_published(text: Column) -> Column:
    """publishedAt text: trailing 'Z's dropped, 'T' read as a space, UTC."""
    return parse_utc(F.replace(_rtrim_z(text), F.lit("T"), F.lit(" ")), "yyyy-MM-dd HH:mm:ss")


def parse_stored_published(text: Column) -> Column:
    """publishedAt text of a stored line: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ', nothing else."""
    zoned = F.replace(F.substring(text, 1, 19), F.lit("T"), F.lit(" "))
    return parse_utc(F.when(text.rlike(r"^[\d-]{10}T[\d:]{8}Z\z"), zoned).otherwise(text), "yyyy-MM-dd HH:mm:ss")


def parse_retrieved(text: Column) -> Column:
    return parse_utc(text, RETRIEVED_AT_FORMAT)


def _rtrim_z(text: Column) -> Column:
    return F.regexp_replace(text, r"Z+$", "")


def snippet_from_json(text: Column, published=parse_published) -> Column:
    """Typed snippet struct from the JSON text of a snippet object; NULL unless an object."""
    m = json_object(text)
    fields = []
    for field, _, kind in SNIPPET_FIELDS:
        raw = ci_get(m, field)
        if kind == "timestamp":
            v = published(raw)
        elif kind == "tags":
            v = F.from_json(raw, T.ArrayType(T.StringType()))
        elif kind == "localized":
            lm = json_object(raw)
            v = F.when(lm.isNotNull(), F.struct(ci_get(lm, "title").alias("title"),
                                                ci_get(lm, "description").alias("description")))
        elif kind == "thumbnails":
            tm = json_object(raw)
            sizes = []
            for s in THUMB_SIZES:
                sm = json_object(ci_get(tm, s))
                sizes.append(F.when(sm.isNotNull(), F.struct(
                    ci_get(sm, "url").alias("url"),
                    ci_get(sm, "width").try_cast("int").alias("width"),
                    ci_get(sm, "height").try_cast("int").alias("height"),
                )).alias(s))
            v = F.when(tm.isNotNull(), F.struct(*sizes))
        else:
            v = raw
        fields.append(v.alias(field))
    return F.when(m.isNotNull(), F.struct(*fields)).cast(SNIPPET_SCHEMA)


# Every key name the snippet schema declares, at any nesting level.
DECLARED_KEYS = tuple(dict.fromkeys(
    [f for f, _, _ in SNIPPET_FIELDS] + ["title", "description"] + list(THUMB_SIZES) + ["url", "width", "height"]))
_KEY_ALTERNATIVES = "|".join(DECLARED_KEYS)
# A declared key written in another case: not the exact spelling, but equal ignoring case.
_OTHER_CASE_KEY_RE = '"(?!(?:' + _KEY_ALTERNATIVES + ')")(?i:' + _KEY_ALTERNATIVES + r')"\s*:'
# Exact-case parse schema: leaves as text, converted afterwards, so that a bad
# value never nulls more than its own field.
_FAST_SCHEMA = T.StructType(
    [T.StructField(f, T.ArrayType(T.StringType()) if kind == "tags" else T.StringType())
     for f, _, kind in SNIPPET_FIELDS if kind not in ("localized", "thumbnails")]
    + [T.StructField("localized", T.StructType([T.StructField("title", T.StringType()),
                                                T.StructField("description", T.StringType())])),
       T.StructField("thumbnails", T.StructType([T.StructField(sz, T.StructType(
           [T.StructField(x, T.StringType()) for x in ("url", "width", "height")])) for sz in THUMB_SIZES]))])


def _fast_snippet(p: Column, published) -> Column:
    """Typed snippet from the exact-case parse ``p`` (a column holding ``_FAST_SCHEMA``)."""
    fields = []
    for field, _, kind in SNIPPET_FIELDS:
        v = p.getField(field)
        if kind == "timestamp":
            v = published(v)
        elif kind == "thumbnails":
            v = F.when(v.isNotNull(), F.struct(*[
                F.when(v.getField(sz).isNotNull(), F.struct(
                    v.getField(sz).getField("url").alias("url"),
                    v.getField(sz).getField("width").try_cast("int").alias("width"),
                    v.getField(sz).getField("height").try_cast("int").alias("height"))).alias(sz)
                for sz in THUMB_SIZES]))
        fields.append(v.alias(field))
    return F.when(p.isNotNull(), F.struct(*fields)).cast(SNIPPET_SCHEMA)


def with_snippet(df: DataFrame, text_col: str, out_col: str = "snippet", published=parse_published) -> DataFrame:
    """Adds ``out_col``, the typed snippet parsed from the JSON text in ``text_col``.

    Texts whose declared keys are all spelled exactly are parsed once, as a
    struct, in a projection of their own (so the parse is not repeated per
    field). Texts with a declared key in another case, and those of which the
    struct parse keeps nothing, take the field-by-field, case-insensitive path.
    ``published`` reads the text of publishedAt.
    """
    # a snippet that is not an object is none
    text = F.when(F.col(text_col).rlike(r"^\s*\{"), F.col(text_col))
    staged = df.select("*", F.coalesce(text.rlike(_OTHER_CASE_KEY_RE), F.lit(False)).alias("_other_case"),
                       F.from_json(text, _FAST_SCHEMA, STRICT_JSON).alias("_parsed"))
    parsed = F.col("_parsed")
    fast = ~F.col("_other_case") & F.coalesce(*(F.when(parsed[f.name].isNotNull(), True) for f in _FAST_SCHEMA), F.lit(False))
    snippet = F.when(fast, _fast_snippet(parsed, published)).otherwise(snippet_from_json(text, published))
    return staged.withColumn(out_col, snippet).drop("_other_case", "_parsed")


def is_complete_json(text: Column) -> Column:
    """True when ``text`` is one complete JSON value (nothing cut off, nothing but white space after it).

    The text is parsed as the first of two elements, so anything that ends it
    early or follows it leaves the second one out of place.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"~end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == "~end"), F.lit(False))


def is_json_text(json: Column, path: str) -> Column:
    """True when the member at ``path`` is a JSON string, and not a list or an object."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(json), path, "variant"))
    return F.coalesce(kind == "STRING", F.lit(False))
