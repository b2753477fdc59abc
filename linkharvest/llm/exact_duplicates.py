"""Exact duplicates by radix partitioning, most significant bytes first.

Documents are first split by the length of their text, and then, level by level,
by its next bytes. Documents alone in their group are done at once, and groups
whose texts have ended hold equal texts. Bytes are compared as they are: no text
is judged by a digest.

The first level reads a few bytes of every text. Only texts that still share
their group are moved after that, by ``doc_id``, so no group, however large,
puts its texts into one task. Digits get wider with depth: a text of n bytes takes
about log(n) levels, and each of its bytes is compared once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.sources.scratch import shared_dir


def exact_duplicates(docs: DataFrame, first: int = 32, growth: int = 8) -> DataFrame:
    """Per document: doc_id, keep_id, group_size and kept.

    docs: doc_id (unique), text; other columns are ignored. Texts are equal when
    all their bytes are; a null text counts as empty. Of equal texts, the document
    with the largest doc_id stays. A document without doc_id forms a group of its own.

    ``first`` is the number of bytes that the first level compares, and each
    level ends ``growth`` times as far into the text as the one before.
    """
    shared_dir(docs.sparkSession)
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).where("doc_id IS NOT NULL")
    size = F.octet_length("data").cast("long")
    rows = texts.select("doc_id", size.alias("part"), size.alias("size"), _digit("data", 0, first).alias("digit"))
    done, start, end, rest = [], 0, first, None
    while True:
        groups = rows.groupBy("part", "digit").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.max("size").alias("longest"),
        ).where("group_size > 1").checkpoint()  # a side of its own lets Spark split the rows of a large group
        members = rows.join(groups.drop("longest"), ["part", "digit"]).drop("part", "digit").checkpoint()
        done.append(members.where(F.col("size") <= end).drop("size"))
        if (groups.agg(F.max("longest")).first()[0] or 0) <= end:
            break
        open_ = members.where(F.col("size") > end).select("doc_id", "size", F.col("keep_id").alias("part"))
        if rest is None:
            rest = texts.where(size > end).join(open_.select("doc_id"), "doc_id").checkpoint()
        start, end = end, end * growth
        digits = rest.where(size > start).select("doc_id", _digit("data", start, end).alias("digit"))
        rows = open_.join(digits, "doc_id")
    found = reduce(DataFrame.unionByName, done)
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _digit(column: str, start: int, end: int):
    return F.substring(column, start + 1, end - start)
