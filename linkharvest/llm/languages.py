"""Language identification with string kernels.

Two texts are as alike as their sets of byte n-grams (lengths 1 to 4, lower
case): the blended-spectrum presence kernel, |A & B| / sqrt(|A| |B|). A Nyström
map onto a few landmark texts per language makes it a short vector, on which
kernel ridge regression separates each language from the rest. Scoring a block
of pieces takes two matrix products; a text has the mean of its pieces' values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.words import prepare, raw_bytes, slices

LENGTHS = 4
CELLS = 1 << 14
#: Longer texts are scored in pieces of at most so many bytes, as the n-grams of a long text would fill all cells.
PIECE = 1 << 13
_BLOCK = 128
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """languages: names by class; landmarks: packed n-gram sets; weights: landmarks x classes."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, cut into even pieces of PIECE bytes at most.

    Returns the bytes, the bounds of all pieces, where the text of each piece ends, and how many pieces each text has.
    """
    data, at = raw_bytes(pc.utf8_lower(texts))
    size = np.diff(at)
    count = np.maximum(1, -(-size // PIECE))
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - (np.cumsum(count) - count)[text]
    return data, np.r_[at[text] + size[text] * place // count[text], at[-1]], at[1:][text], count


def ngram_sets(data: np.ndarray, bounds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sets of n-grams that begin in each piece, hashed into CELLS cells: a 0/1 matrix."""
    out = np.zeros((len(ends), CELLS), np.uint8)
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(ends), dtype=np.int64) * CELLS, size)
    left = np.repeat(ends, size) - np.arange(bounds[0], bounds[-1])
    data = data[bounds[0]:bounds[-1] + LENGTHS - 1]
    code = np.zeros(len(data), np.uint32)
    for n in range(LENGTHS):
        code = code[:len(data) - n] * np.uint32(0x9E3779B1) + data[n:] + np.uint32(n + 1)
        here = code[:len(row)]
        cell = ((here ^ (here >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(18)
        whole = left[:len(cell)] > n
        out.reshape(-1)[(row[:len(cell)] + cell)[whole]] = 1
    return out


def _kernel(sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Presence kernel of 0/1 rows with 0/1 landmark rows, both as float32."""
    size = np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1)) * np.sqrt(np.maximum(landmarks.sum(1), 1))
    return sets @ landmarks.T / size


def fit(labelled: DataFrame, per_language: int = 500, landmarks: int = 50, ridge: float = 1e-2) -> LanguageModel:
    """Learns from labelled rows (text, lang); rows without text or lang are ignored.

    Fits on a sample of about ``per_language`` rows of each language, chosen by
    a hash of the text, of which ``landmarks`` become landmarks. Copies of a text count once. A long text gives
    one piece, chosen by its length. Only n-gram sets of 2 KB each come to the driver.
    """
    prepare(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND length(text) > 0")
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(counts), "lang").where(draw < F.lit(float(per_language)) / F.col("n")).dropDuplicates(["lang", "text"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds, ends, count = _cut(part.column("text"))
            chosen = np.cumsum(count) - count + pc.binary_length(part.column("text")).to_numpy() % count
            sets = [np.packbits(ngram_sets(data, bounds[i:i + 2], ends[i:i + 1])).tobytes() for i in chosen]
            yield pa.record_batch([part.column("lang"), pa.array(sets, pa.binary())], ["lang", "grams"])

    known = sorted((r.lang, bytes(r.grams)) for r in sample.select("lang", "text").mapInArrow(
        pack, "lang string, grams binary").collect())
    languages = sorted({lang for lang, _ in known})
    if not known:
        return LanguageModel([], np.zeros((0, CELLS // 8), np.uint8), np.zeros((0, 0), np.float32))
    sets = np.frombuffer(b"".join(g for _, g in known), np.uint8).reshape(len(known), -1)
    label = np.array([languages.index(lang) for lang, _ in known])
    marks = np.concatenate([np.flatnonzero(label == c)[:landmarks] for c in range(len(languages))])
    base = np.unpackbits(sets[marks], axis=1).astype(np.float32)
    k = np.concatenate([_kernel(np.unpackbits(sets[i:i + _BLOCK], axis=1).astype(np.float32), base)
                        for i in range(0, len(sets), _BLOCK)]).astype(np.float64)
    values, vectors = np.linalg.eigh(k[marks])
    fine = values > 1e-6 * values[-1]
    project = vectors[:, fine] / np.sqrt(values[fine])
    x = k @ project
    share = 1 / np.bincount(label)[label]  # languages weigh alike
    y = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weights = np.linalg.solve(x.T @ (x * share[:, None]) + ridge * np.eye(x.shape[1]) / 10, x.T @ (y * share[:, None]))
    return LanguageModel(languages, sets[marks], (project @ weights).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and score (0 to 1, the softmax share of the best class) added.

    The language is ``und`` with score 0 where text is null or has no letter, or
    where the model knows no language. Only the text decides. Columns that are
    already called lang_pred or score are replaced.
    """
    prepare(docs.sparkSession)
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        base = np.unpackbits(model.landmarks, axis=1).astype(np.float32)
        best, share = [np.zeros(0, int)], [np.zeros(0)]
        for part in slices([pa.record_batch([texts], ["text"])]):
            data, bounds, ends, count = _cut(part.column("text"))
            pieces = np.concatenate([
                _kernel(ngram_sets(data, bounds[at:at + _BLOCK + 1], ends[at:at + _BLOCK]).astype(np.float32), base)
                @ model.weights for at in range(0, len(ends), _BLOCK)]).astype(np.float64)
            values = 4 * np.add.reduceat(pieces, np.cumsum(count) - count) / count[:, None]
            odds = np.exp(values - values.max(1, keepdims=True))
            best.append(values.argmax(1))
            share.append(1 / odds.sum(1))
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()),
                                           pa.array(np.concatenate(share))], ["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    found = "__found" + "_" * max(map(len, docs.columns))
    return docs.withColumn(found, predict("text")).withColumns({
        "lang_pred": F.when(letters, F.col(found)["lang_pred"]).otherwise(UNKNOWN),
        "score": F.when(letters, F.col(found)["score"]).otherwise(0.0)}).drop(found)
