"""A quality classifier that needs no labels.

Simple heuristics vote good, bad or nothing on each document. Expectation-
maximisation estimates how reliable each one is from how they agree: documents
with equal votes are alike to it, so it works on the counts of the vote patterns,
of which there are 3^7 at most. The posterior of each pattern then labels a
bounded sample, on which a linear scorer of hashed words and word shapes is
trained. It scores documents on which the heuristics are silent, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.words import Words, mix, prepare, slices

CELLS = 1 << 12
VOTERS = ("few_signs", "few_capitals", "varied_words", "few_echoes", "sentences", "usual_words", "enough_words")
#: Values of each voter's measure up to which it votes one way and from which it votes the other.
_LIMITS = np.array([[0.02, 0.08], [0.1, 0.5], [0.2, 0.4], [0.02, 0.2], [0.005, 0.02], [9.0, 14.0], [5, 20]])
_HIGH_IS_GOOD = np.array([False, False, True, False, True, False, True])
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_END = np.isin(np.arange(256), list(b".!?"))
_SIGN = (_KIND == 3) & ~np.isin(np.arange(256), [*b" .,;:'\"()-", *range(0x09, 0x0E)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Votes (texts x voters; 1 good, -1 bad, 0 none) and hashed features (texts x CELLS, 0/1)."""
    words = Words(texts)
    n = len(texts)
    lone = np.flatnonzero(np.diff(words.bounds) > 0)
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    count = np.maximum(np.diff(words.bounds), 1).astype(float)
    spans = np.zeros(n + 1, np.int64)
    spans[1:] = np.r_[0, words.ends][words.bounds[1:]]
    size = np.maximum(np.diff(spans), 1).astype(float)
    kind = _KIND[words.data]
    letters = np.maximum(_sums(kind <= 1, spans), 1)
    echo = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])] if len(words) else owner
    named = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16)))
    new = np.r_[True, named[1:] != named[:-1]] if len(named) else np.zeros(0, bool)
    distinct = np.bincount((named[new] >> np.uint64(48)).astype(np.int64), minlength=n)
    ends = _END[words.data[words.ends - 1]] if len(words) else np.zeros(0, bool)
    measures = np.stack([
        _sums(_SIGN[words.data], spans) / size, _sums(kind == 1, spans) / letters,
        # long texts repeat words by nature, so the first power of the length is too strict
        distinct / count ** 0.9, _sums(echo, words.bounds) / count, _sums(ends, words.bounds) / count,
        size / count, np.diff(words.bounds)], axis=1)
    votes = np.where(measures >= _LIMITS[:, 1], 1, np.where(measures <= _LIMITS[:, 0], -1, 0))
    votes = np.where(_HIGH_IS_GOOD, votes, -votes).astype(np.int8)
    features = np.zeros((n, CELLS), np.uint8)
    if len(lone):
        first, last = kind[words.starts].astype(np.uint64), words.data[words.ends - 1].astype(np.uint64)
        shape = mix((words.ends - words.starts).astype(np.uint64) * np.uint64(2048) + first * np.uint64(256)
                    + np.where(kind[words.ends - 1] == 0, np.uint64(0), last))
        for hashes in (words.hashes, shape, mix(last + np.uint64(99))):
            features[owner, (hashes >> np.uint64(52)).astype(np.int64)] = 1
    return votes, features


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that documents with each vote pattern are good, by expectation-maximisation.

    Every voter has its own chances of voting good, bad or nothing on good and on
    bad documents. It starts from the majority, which also fixes which class is which.
    """
    good = 1 / (1 + np.exp(-patterns.sum(1).astype(float)))
    options = np.stack([patterns == v for v in (-1, 0, 1)])
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            chance = (options * weight[None, :, None]).sum(1) + 1
            logs.append(np.log(weight.sum() + 1) + np.einsum("opv,ov->p", options, np.log(chance / chance.sum(0))))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


@dataclass
class QualityModel:
    """posteriors: label by vote pattern; weights and bias of the linear scorer."""

    posteriors: dict[str, float]
    weights: np.ndarray
    bias: float


def _described(docs: DataFrame, features: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            votes, cells = describe(part.column("text"))
            out = [pa.array(["".join("-0+"[v + 1] for v in row) for row in votes.tolist()])]
            if features:
                out.append(pa.array([x.tobytes() for x in np.packbits(cells, axis=1)], pa.binary()))
            yield pa.record_batch(out, ["votes", "cells"][:len(out)])

    return docs.select("text").mapInArrow(run, "votes string" + ", cells binary" * features)


def fit(docs: DataFrame, sample: int = 8_000, ridge: float = 1e-5) -> QualityModel:
    """Learns from all documents' votes and trains the scorer on about ``sample`` of them.

    These are chosen by a hash of the text, and copies of a text count once.
    """
    prepare(docs.sparkSession)
    docs = docs.where("length(text) > 0")
    seen = sorted((r.votes, r.n) for r in _described(docs, False).groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect())
    if not seen:
        return QualityModel({}, np.zeros(CELLS, np.float32), 0.0)
    patterns = np.array([["-0+".index(c) - 1 for c in votes] for votes, _ in seen])
    counts = np.array([n for _, n in seen], float)
    posteriors = dict(zip((votes for votes, _ in seen), estimate(patterns, counts).tolist()))
    part = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(1 << 30)) < int(min(1.0, sample / counts.sum()) * (1 << 30))
    rows = sorted((r.votes, bytes(r.cells)) for r in _described(docs.where(part).dropDuplicates(["text"]), True).collect())
    x = np.unpackbits(np.frombuffer(b"".join(c for _, c in rows), np.uint8).reshape(len(rows), -1), axis=1)
    x = x.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    y = np.array([posteriors[votes] for votes, _ in rows], np.float32)
    weights, bias, speed = np.zeros(CELLS, np.float32), 0.0, np.zeros(CELLS, np.float32)
    for _ in range(300):  # gradient descent with momentum on the cross-entropy
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        speed = 0.9 * speed - 8.0 * (x.T @ error / max(len(y), 1) + ridge * weights)
        weights, bias = weights + speed, bias - 0.5 * float(error.mean() if len(y) else 0)
    return QualityModel(posteriors, weights, bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, votes (one sign per voter), label (the votes' posterior) and score of every document, both 0 to 1.

    Texts that are null or empty have score and label 0.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            votes, cells = describe(part.column("text"))
            norm = np.sqrt(np.maximum(cells.sum(1), 1))
            value = 1 / (1 + np.exp(-(cells @ model.weights / norm + model.bias)))
            signs = ["".join("-0+"[v + 1] for v in row) for row in votes.tolist()]
            some = np.array([bool(t) for t in part.column("text").to_pylist()])
            label = np.array([model.posteriors.get(v, 0.5) for v in signs])
            yield pa.record_batch([part.column("doc_id"), pa.array(signs), pa.array(np.where(some, label, 0.0)),
                                   pa.array(np.where(some, value, 0.0).astype(np.float64))], ["doc_id", "votes", "label", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, votes string, label double, score double")
