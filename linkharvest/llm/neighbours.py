"""Approximate nearest neighbours by adaptive dimension scans of inverted lists.

Vectors are rotated at random and filed under their nearest centroid. A query
scans the lists of its nearest centroids in blocks of columns. After a random
rotation, the distance over the first columns estimates the whole distance, so
candidates that a test finds too far are abandoned early. The distances of those
that are left are computed in full, on the original vectors.

How many lists there are and how many a query probes is measured: the true
neighbours of some vectors are found in one pass over the table, which tells how
far down a query's order of lists they lie. Where vectors form clusters, more
lists come with more vectors, and a query reads an ever smaller share of them.

Lists are cut into blocks of bounded size, and so are the queries of a list. A
list that holds a large part of all vectors is therefore many small tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.sources.scratch import shared_dir, ship_library

COLUMNS = 16
BLOCK = 4096
LISTS = 64
ASKED = 200


def _usable(vector: str):
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _means(x: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means from a spread of the rows."""
    rng = np.random.default_rng(1)
    centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=len(centres))
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres).astype(np.float32)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    far = (centres ** 2).sum(1) - 2 * x @ centres.T
    if n == 1:
        return far.argmin(axis=1)[:, None]
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def scan_block(query: np.ndarray, columns: list[np.ndarray], k: int, caution: float) -> np.ndarray:
    """Rows that may be among the k nearest of a block, whose rotated vectors are given in groups of columns."""
    dims = sum(c.shape[1] for c in columns)
    n = len(columns[0])
    ends = np.cumsum([c.shape[1] for c in columns])
    cuts = np.split(query, ends[:-1])
    first = np.linspace(0, n - 1, min(n, 4 * k)).astype(np.int64)
    near = sum(((c[first] - q) ** 2).sum(1) for c, q in zip(columns, cuts))
    bound = np.partition(near, k - 1)[k - 1] if len(first) > k else np.inf
    rows, part = np.arange(n), np.zeros(n, np.float32)
    for c, q, d in zip(columns, cuts, ends):
        part = part + ((c[rows] - q) ** 2).sum(1)
        # for a distance at the bound, the scaled partial distance is higher with small probability only
        allowed = bound * d / dims * (1 + caution / np.sqrt(d)) ** 2 if d < dims else bound * (1 + 1e-4) + 1e-6
        keep = part <= allowed
        rows, part = rows[keep], part[keep]
    if len(rows) > k:
        top = np.partition(part, k - 1)[k - 1]
        rows = rows[part <= top * (1 + 1e-4) + 1e-6]  # ties and rounding are settled on the original vectors
    return rows


def _matrix(part: pa.RecordBatch) -> np.ndarray:
    return part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1).astype(np.float32)


def plan_lists(vectors: DataFrame, some: np.ndarray, count: int, k: int, recall: float) -> tuple[np.ndarray, int]:
    """Centroids, and the number of probes that find the share ``recall`` of the k nearest of ``ASKED`` vectors.

    ``some`` holds distinct vectors of the table, which has ``count``. Indexes of 64, 256, ... lists are tried, up to
    twice the root of ``count`` and a list for 16 of ``some``. A finer one is taken if it halves the share of lists to
    probe, as each probe moves the query.
    """
    sizes = [LISTS]
    while 4 * sizes[-1] <= min(2 * count ** 0.5, len(some) / 16):
        sizes.append(4 * sizes[-1])
    indexes = [_means(some, size) for size in sizes]
    asked = some[np.random.default_rng(3).permutation(len(some))[:ASKED]]
    # the place of each list in the order in which a query probes them
    order = [np.argsort(_nearest(asked, centres, len(centres)), axis=1) for centres in indexes]
    every = np.arange(len(asked))[:, None]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far, places = np.zeros((len(asked), 0), np.float32), np.zeros((len(asked), 0, len(indexes)), np.int32)
        for part in batches:
            if part.num_rows:
                x = _matrix(part)
                new = (x ** 2).sum(1) - 2 * asked @ x.T
                top = np.argsort(new, axis=1)[:, :k + 1]
                at = np.stack([o[every, _nearest(x, c, 1)[:, 0][top]] for o, c in zip(order, indexes)], axis=2)
                far, places = np.c_[far, new[every, top]], np.concatenate([places, at], axis=1)
                top = np.argsort(far, axis=1)[:, :k + 1]
                far, places = far[every, top], places[every, top]
        if far.size:
            yield pa.record_batch([
                pa.array(np.repeat(every, far.shape[1])), pa.array(far.reshape(-1)), pa.ListArray.from_arrays(
                    pa.array(np.arange(0, places.size + 1, len(indexes), dtype=np.int32)),
                    pa.array(places.reshape(-1).astype(np.int32)))], ["query", "far", "places"])

    best = Window.partitionBy("query").orderBy("far")
    found = vectors.select("embedding").mapInArrow(scan, "query long, far float, places array<int>").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank").between(2, k + 1))  # the nearest is the vector itself
    places = np.array([r.places for r in found.select("places").collect()], np.int64).reshape(-1, len(indexes))
    if not len(places):
        return indexes[0], 1
    probes = np.sort(places, axis=0)[int(np.ceil(recall * len(places))) - 1] + 1
    chosen = 0
    for i in range(1, len(indexes)):
        if 2 * probes[i] * len(indexes[chosen]) <= probes[chosen] * len(indexes[i]):
            chosen = i
    return indexes[chosen], int(probes[chosen])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int | None = None, probes: int | None = None,
            caution: float = 2.1, sample: int = 20_000, recall: float = 0.98) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k nearest vectors found for each query, nearest first.

    vectors, queries: vec_id (unique), embedding; other columns are ignored. A
    vector is not its own neighbour. score is the Euclidean distance in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or hold
    null or non-finite numbers take no part, nor do those of another length than
    most. Centroids are fitted on ``sample`` vectors at most; every vector is filed.
    Lists and probes are chosen so that the share ``recall`` of all neighbours lies
    in the lists that are read, or are as given; give both or neither.
    """
    if (lists is None) != (probes is None):
        raise ValueError("give both lists and probes, or neither")
    spark = vectors.sparkSession
    ship_library(spark)
    shared_dir(spark)
    usable = vectors.select("vec_id", "embedding").where(_usable("embedding"))
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == usual["size"]
    usable = usable.where(fits)
    some = np.array([r.embedding for r in usable.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").collect()],
                    np.float32)
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((some.shape[1],) * 2))[0].astype(np.float32)
    some = np.unique(some, axis=0)  # copies would draw centroids to themselves
    if probes is None:
        centres, probes = plan_lists(usable, some, usual["count"], k, recall)
        centres = centres @ turn
    else:
        centres = _means(some @ turn, lists)

    def file(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                if part.num_rows:
                    near = _nearest(_matrix(part) @ turn, centres, probes)
                    yield pa.record_batch([part.column("vec_id"), part.column("embedding"), pa.ListArray.from_arrays(
                        pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)),
                        pa.array(near.reshape(-1).astype(np.int32)))], ["vec_id", "embedding", "lists"])

        return run

    def filed(rows: DataFrame, probes: int, side: str) -> DataFrame:
        rows = rows.mapInArrow(file(probes), "vec_id long, embedding array<float>, lists array<int>").select(
            "vec_id", "embedding", F.explode("lists").alias("list")).checkpoint()
        blocks = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(f"{side}s"))
        return rows.join(F.broadcast(blocks), "list").withColumn(side, F.pmod(F.xxhash64("vec_id"), f"{side}s"))

    base = filed(usable, 1, "block")
    asked = filed(queries.select("vec_id", "embedding").where(_usable("embedding") & fits), min(probes, len(centres)), "part")
    # each block of vectors meets each part of the list's queries; there is at most one row of counts for each list
    parts = asked.select("list", "parts").distinct()
    blocks = base.select("list", "blocks").distinct()
    base = base.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = asked.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def scan(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            left = left.sort_values("vec_id")
            ids, exact = left["vec_id"].to_numpy(), np.stack(left["embedding"].to_numpy())
            turned = exact @ turn
            columns = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
            for query, vector in zip(right["vec_id"], right["embedding"]):
                rows = scan_block(vector @ turn, columns, k + 1, caution)
                far = np.sqrt(((exact[rows].astype(np.float64) - vector.astype(np.float64)) ** 2).sum(1))
                order = np.lexsort((ids[rows], far))
                order = order[ids[rows][order] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][order], "score": far[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "block", "part"]
    found = base.select(*keys, "vec_id", "embedding").groupBy(*keys).cogroup(
        asked.select(*keys, "vec_id", "embedding").groupBy(*keys)).applyInPandas(scan, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
