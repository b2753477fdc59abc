"""The corpus operators applied to the tables of a folder, as functions of (spark, folder).

They return digests instead of whole texts, so that results of large corpora
stay small enough to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.llm import (
    exact_duplicates,
    hosts,
    languages,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    ranked_search,
    repeats,
    segmentations,
)
from linkharvest.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document under 50-word windows that an earlier document has, and a digest of the rest."""
    out = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, on 4-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from three quarters of the documents; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of each text, with digests of the pieces and of the text decoded from them.

    The environment variable TOKENIZER_DIR names the folder of the piece model.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentations.sample_segmentations(read_table(spark, folder, "documents"), model)
    return found.select("doc_id", "sample", F.size("ids").alias("n_pieces"), "log_prob", "log_inclusion",
                        F.xxhash64("ids").alias("pieces_hash"),
                        F.sha2(segmentations.decode(spark, "ids", model), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from heuristics that vote on all of them."""
    docs = read_table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


URL_RULES = [hosts.Rule("allow", "org", "/"), hosts.Rule("block", "example.org", "/es/"),
             hosts.Rule("block", "example.org", "/en/1"), hosts.Rule("allow", "com", "/fr/"),
             hosts.Rule("block", "com", "/de/")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by rules and by how good the labelled pages of their hosts are.

    The number in a page's path names the document whose labels it has.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[a-z]+/([0-9]+)', 1) AS bigint)")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return hosts.judge(pages, outcomes, URL_RULES)


#: Token shares of the mixture; values that are not listed share the rest as they are.
MIXTURE = {"source": {"src0": 0.05}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15}, "topic": {"prose": 0.95}}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The largest sample of documents with the token shares of MIXTURE."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, MIXTURE).select(
        "doc_id", "source", "lang", mixing.form_of().alias("topic"), mixing.token_count().alias("n_tokens"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices in its lines."""
    return licenses.scan(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, and a digest of the text."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates.exact_duplicates(docs).join(docs.select("doc_id", digest.alias("text_sha256")), "doc_id")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark text."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
