"""Grouping near-duplicate documents with SuperMinHash signatures.

A document is the set of its word shingles. Every shingle ranks the signature's
slots by a permutation of its own; the slot at rank j may get the value j + r,
with r drawn from the shingle's hash, and a slot keeps its least value. As ranks
are used up in order, a document is done once every slot is below the next rank.
Because one shingle never gives two slots the same rank, slots are negatively
correlated and estimates vary less than with independent minima.

Documents that agree on all rows of a band are candidates, and so are small sets
that agree but for one or two shingles, since those may share no band. Candidates are
filtered by two sketches and confirmed on the full sets: one bit of each slot
estimates the similarity, and the parities of the shingles in 1,024 cells give a
lower bound of the number of shingles that only one side has. To avoid
all pairs of a large group, every bucket is first linked to its least document;
after those links are merged, only pairs from parts that are still separate are
compared. Union-find is done by distributed star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.words import SHINGLE_BITS, mix, prepare, shingle_keys, slices
from linkharvest.operators.graph import component_labels
from linkharvest.sources.scratch import shared_dir

#: A prime number of slots makes every arithmetic progression a permutation of them.
SLOTS = 257
BANDS, ROWS = 42, 6
CELLS = 1024
_RANK = np.uint32(1 << 23)


def signatures(keys: np.ndarray, rows: int) -> np.ndarray:
    """SuperMinHash signatures (rows x SLOTS) of the shingle sets in ``keys``; sets that are empty keep the top value."""
    out = np.full((rows, SLOTS), np.iinfo(np.uint32).max, np.uint32)
    owner = (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)
    seed = mix(keys & np.uint64((1 << SHINGLE_BITS) - 1))
    slot = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + (seed // np.uint64(SLOTS) % np.uint64(SLOTS - 1)).astype(np.int64)
    flat = out.reshape(-1)
    for rank in range(SLOTS):
        draw = (mix(seed + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(41)).astype(np.uint32)
        np.minimum.at(flat, owner * SLOTS + slot, np.uint32(rank) * _RANK + draw)
        here = owner[np.r_[True, owner[1:] != owner[:-1]]] if len(owner) else owner
        open_rows = np.zeros(rows, bool)
        open_rows[here] = out[here].max(axis=1) >= np.uint32(rank + 1) * _RANK
        more = open_rows[owner]
        if not more.any():
            break
        owner, seed, slot, step = owner[more], seed[more], slot[more], step[more]
        slot = (slot + step) % SLOTS
    return out


#: Sets of at most so many shingles also meet through what is left of them without one or two shingles.
SMALL = 14


def _remainders(values: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of small sets: one bucket for the set and each rest of it that a linked set can share.

    ``values`` holds the sets' mixed shingles one after the other. A set is named by
    their sum, so a rest is named by a difference.
    """
    rows, names, count = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], np.diff(ends)
    for n in range(1, SMALL + 1):
        some = np.flatnonzero(count == n)
        if not len(some):
            continue
        each = values[ends[some][:, None] + np.arange(n)]
        parts = [each.sum(axis=1, keepdims=True)]
        apart = n * (100 - percent) // 100  # shingles in which sets of this size may differ
        if apart >= 1:
            parts.append(parts[0] - each)
        if apart >= 2:
            i, j = np.triu_indices(n, 1)
            parts.append(parts[0] - each[:, i] - each[:, j])
        found = np.concatenate(parts, axis=1)
        rows.append(np.repeat(some, found.shape[1]))
        names.append(mix(found.ravel() + np.uint64(BANDS)))
    return np.concatenate(rows), np.concatenate(names)


def _lists(values: np.ndarray, size: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), size).cast(pa.list_(pa.int64()))


def _sign(size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n = part.num_rows
            keys = shingle_keys(part.column("text"), size)
            ends = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
            count = np.diff(ends)
            values = signatures(keys, n)
            bands = np.zeros((n, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(3) + values[:, row:BANDS * ROWS:ROWS] + np.arange(BANDS, dtype=np.uint64))
            bits = np.packbits((values[:, :256] & 1).astype(bool), axis=1).view(np.int64)
            hashes = keys & np.uint64((1 << SHINGLE_BITS) - 1)
            cells = (keys >> np.uint64(SHINGLE_BITS)) * np.uint64(CELLS) + hashes % np.uint64(CELLS)
            odd = np.packbits((np.bincount(cells.astype(np.int64), minlength=n * CELLS) & 1).astype(bool)).view(np.int64)
            # two sums of mixed hashes name the set
            sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(c)))] for c in (11, 1 << 60)]
            a, b = (mix(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
            rows, names = _remainders(mix(hashes + np.uint64(11)), ends, percent)
            owner = np.r_[np.repeat(np.arange(n), BANDS), rows]
            buckets = np.r_[bands.reshape(-1), names][np.argsort(owner, kind="stable")].view(np.int64)
            yield pa.record_batch([
                part.column("doc_id"), pa.array(count), pa.array(a), pa.array(b),
                pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32), buckets),
                _lists(odd, CELLS // 64),
                *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(4))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd", "s0", "s1", "s2", "s3"])

    return sign


def _confirm(size: int, percent: int):
    """Keeps pairs whose shingle sets have 100 * intersection >= percent * union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            left, right = (shingle_keys(part.column(c), size) for c in ("text", "other"))
            rows = lambda keys: np.bincount((keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=part.num_rows)
            shared = rows(np.intersect1d(left, right, assume_unique=True))
            near = 100 * shared >= percent * (rows(left) + rows(right) - shared)
            yield part.select(["a", "b"]).filter(pa.array(near))

    return confirm


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the least doc_id it is linked with) and kept.

    docs: doc_id (unique), text; other columns are ignored. Documents link when
    100 * intersection >= percent * union of their ``shingle``-word shingles.
    Texts that are null or have no words link with nothing. At 80 percent, all links
    between sets of at most 14 shingles are found; one between larger sets is
    missed by banding with a probability of 3 in a million. For ``percent``
    below 80 it is more.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared_dir(spark)
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_sign(shingle, percent), "doc_id long, n_shingles long, set_a long, set_b long, "
                              "bands array<long>, odd array<long>, s0 long, s1 long, s2 long, s3 long").checkpoint()
    full = signed.where("n_shingles > 0")
    firsts = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = full.select("doc_id", "set_a", "set_b", "n_shingles").join(
        firsts, ["set_a", "set_b", "n_shingles"]).select("doc_id", "first")
    rows = full.join(firsts.select(F.col("first").alias("doc_id")), "doc_id").select(
        F.explode("bands").alias("bucket"), "doc_id")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    sketch = full.select("doc_id", F.struct("doc_id", "n_shingles", "s0", "s1", "s2", "s3", "odd").alias("d"))
    buckets = rows.join(shared, "bucket").join(sketch, "doc_id").select("bucket", "d").checkpoint()
    used = buckets.select(F.col("d.doc_id").alias("doc_id")).distinct()
    known = texts.join(used, "doc_id").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().join(known.withColumnRenamed("doc_id", "a"), "a").join(
            known.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b").mapInArrow(
            _confirm(shingle, percent), "a long, b long")

    def alike(a: str, b: str):
        small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
        # one-bit slots agree with probability (1 + J) / 2; the bound is 5 standard deviations below J = percent / 100
        agree = (1 + percent / 100) / 2
        most = int(256 * (1 - agree) + 5 * (256 * agree * (1 - agree)) ** 0.5)
        differ = lambda fields: sum((F.bit_count(F.expr(f"{a}.{x} ^ {b}.{x}")) for x in fields), F.lit(0))
        apart = differ(f"s{i}" for i in range(4))
        # each shingle of one side alone turns one parity, and a link allows so many of them
        single = differ(f"odd[{i}]" for i in range(CELLS // 64)) * (100 + percent) <= (small + large) * (100 - percent)
        # slots of small sets depend on each other and stray further, but few shingles hardly ever share a cell
        return (small * 100 >= large * percent) & ((large <= CELLS // 16) | (apart <= most)) & single

    leaders = buckets.groupBy("bucket").agg(F.min("d").alias("lead"))
    stars = linked(buckets.join(leaders, "bucket").where("d.doc_id > lead.doc_id").where(alike("d", "lead")).select(
        F.col("lead.doc_id").alias("a"), F.col("d.doc_id").alias("b"))).checkpoint()
    parts = component_labels(spark, stars)
    placed = buckets.join(parts.withColumnRenamed("node", "id"), F.col("d.doc_id") == F.col("id"), "left").select(
        "bucket", "d", F.coalesce("label", "d.doc_id").alias("part"))
    sizes = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("main"),
                                       F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    placed = placed.join(main, "bucket").checkpoint()
    rest = placed.where("part != main").select("bucket", F.col("d").alias("e"), F.col("part").alias("other_part"))
    across = placed.join(rest, "bucket").where("part != other_part AND (part = main OR d.doc_id < e.doc_id)").where(
        alike("d", "e")).select(F.least("d.doc_id", "e.doc_id").alias("a"), F.greatest("d.doc_id", "e.doc_id").alias("b"))
    labels = component_labels(spark, stars.unionByName(linked(across)))
    return signed.select("doc_id", "n_shingles").join(members, "doc_id", "left").join(
        labels, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "first", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
