"""From raw documents to token sequences for training, in five stages.

Every stage reads what the one before has kept: documents in no known
language go, near-duplicates are reduced to one per group, passages that an
earlier document has are cut, sources and languages are mixed to target shares,
and what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.llm import languages, mixing, near_duplicates, repeats, segmentations
from linkharvest.llm.queries import MIXTURE
from linkharvest.sources.scratch import work_dir
from linkharvest.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and lang, and all columns but the text as a struct, whose names no stage can clash with."""
    return docs.select("doc_id", "text", "lang", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs again, those in ``changed`` with new values."""
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts in a language that the labelled ones have; fills in missing languages and corrects wrong ones.

    A quarter of the documents is held out to see how texts score whose language is found right. Scores rise above an
    even share among the languages as texts get longer, so what is asked of a text grows with its length. A text goes if
    it scores less than one in 10,000 of the held-out ones, or hardly more than an even share, as texts in other languages
    do. Its label is wrong if another language scores as high as nine in ten of them, which few words hardly ever do.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = _packed(docs)
    model = languages.fit(rows.where(~held_out))
    even = 1 / max(1, len(model.languages))
    length = F.length("text")
    tells = length / (length + 40)  # how much of a long text's margin a text of this length shows
    margin = (F.col("score") - even) / tells
    right = languages.identify(rows.where(held_out), model).where("lang = lang_pred")
    least, clear = right.agg(F.percentile_approx(margin, 1e-4, 100_000), F.percentile_approx("score", 0.1, 100_000)).first()
    found = languages.identify(rows, model).where((F.col("lang_pred") != languages.UNKNOWN) & (
        margin >= max(least or 0.0, (1 - even) / 6)))
    wrong = (F.col("lang") != F.col("lang_pred")) & (F.col("score") >= (clear or 1.0))
    lang = F.when(wrong, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))
    return _unpacked(found, docs, text=F.col("text"), lang=lang)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go."""
    text = F.col("kept_text")
    found = repeats.remove_repeats(docs, whole=True).where(text != "")
    return _unpacked(found, docs, text=text, n_chars=F.length(text).cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and forms have their target shares of tokens."""
    return mixing.mix(docs, MIXTURE)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document as piece ids."""
    return segmentations.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("repeated passages", without_repeats),
          ("mixture", mixed), ("encoding", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
