"""Ranked search of many texts at once: Block-Max MaxScore over sharded inverted lists.

Documents are indexed in shards. A shard has one list per term: the documents that
hold it and how often, in compressed blocks, each with its greatest count and the
length of its shortest document. These two bound the score of any document in the block, whatever
the statistics of the corpus turn out to be, so texts are read once.

Each query visits the shards of a task with the best documents found so far. The
weakest of them splits the query's lists: those whose bounds together stay below it are not
essential, since no document gets in by them alone. Essential lists
give the candidates; the others are only looked up for these, and
a candidate that the bound of its block rules out is dropped before the block is
decompressed. The best documents of all tasks are merged in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.llm.words import Words, prepare, slices
from linkharvest.sources.scratch import shared_dir

BLOCK = 64
#: A shard ends once it has so many bytes of text.
SHARD_BYTES = 16 << 20
#: Queries are answered in groups of about so many bytes of text, since every task holds a whole group.
QUERY_BYTES = 4 << 20
_GAPS = np.ones(256, bool)
_GAPS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
       *range(0x80, 0x100)]] = False

_LIST = pa.struct([("term", pa.int64()), ("n", pa.int32()), ("first", pa.list_(pa.int32())),
                   ("most", pa.list_(pa.int32())), ("least", pa.list_(pa.int32())), ("steps", pa.binary()),
                   ("counts", pa.binary())])
_SHARD = ("doc_ids array<long>, lengths array<int>, lists array<struct<term: long, n: int, first: array<int>, "
          "most: array<int>, least: array<int>, steps: binary, counts: binary>>")


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, and (place in ``terms``, text, count) of those that are in ``terms``."""
    words = Words(texts, lower=True, gaps=_GAPS)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    text = np.searchsorted(words.bounds, known, "right") - 1
    keys, counts = np.unique(place[known] * len(texts) + text, return_counts=True)
    return np.diff(words.bounds), keys // len(texts), keys % len(texts), counts


def _pack(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _unpack(data: bytes, blocks: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // (blocks * BLOCK)}").reshape(blocks, BLOCK)


def _list(term: int, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> dict:
    blocks = -(-len(docs) // BLOCK)
    fill = blocks * BLOCK - len(docs)  # the last block repeats its last document
    docs, counts = (np.pad(x, (0, fill), "edge").reshape(blocks, BLOCK) for x in (docs, counts))
    return {"term": term, "n": blocks * BLOCK - fill, "first": docs[:, 0], "most": counts.max(axis=1),
            "least": lengths[docs].min(axis=1), "steps": _pack(np.diff(docs, axis=1, prepend=docs[:, :1])),
            "counts": _pack(counts)}


def _index(terms: np.ndarray):
    def shard(parts: list) -> pa.RecordBatch:
        ids, lengths, *lists = (np.concatenate(x) for x in zip(*parts))
        place, doc, count = lists
        order = np.lexsort((doc, place))
        place, doc, count = place[order], doc[order], count[order]
        bounds = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True]) if len(place) else [0]
        made = [_list(int(terms[place[a]].view(np.int64)), doc[a:b], count[a:b], lengths)
                for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.record_batch([pa.array([x], t) for x, t in (
            (ids, pa.list_(pa.int64())), (lengths, pa.list_(pa.int32())), (made, pa.list_(_LIST)))],
            ["doc_ids", "lengths", "lists"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, docs = [], 0, 0
        for part in slices(batches):
            lengths, place, text, count = _postings(part.column("text"), terms)
            parts.append((part.column("doc_id").to_numpy(), lengths, place, text + docs, count))
            docs += part.num_rows
            size += part.column("text").nbytes
            if size >= SHARD_BYTES:
                yield shard(parts)
                parts, size, docs = [], 0, 0
        if parts:
            yield shard(parts)

    return build


class _Scores:
    """What a term adds to a document's score: weight * (10**9 * count div (1000 * count + 12 * m)), m growing with length."""

    def __init__(self, documents: int, total: int, held_by: dict[int, int]):
        self.documents, self.total = documents, max(1, total)
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held_by.items()}

    def share(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + 12 * (75 + 25 * lengths.astype(np.int64) * self.documents // self.total))


class _List:
    """One list of a shard while it is searched; blocks are decompressed only on demand."""

    def __init__(self, row: dict, weight: int, scores: _Scores, lengths: np.ndarray):
        self.weight, self.scores, self.lengths = weight, scores, lengths
        self.first = np.array(row["first"])
        self.steps, self.counts = (_unpack(row[x], len(self.first)) for x in ("steps", "counts"))
        self.tops = weight * scores.share(np.array(row["most"]), np.array(row["least"]))
        self.top = int(self.tops.max())

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, what the term adds to them) of some blocks, each document once and in ascending order."""
        docs = (np.cumsum(self.steps[blocks], axis=1, dtype=np.int64) + self.first[blocks, None]).ravel()
        once = np.r_[True, docs[1:] != docs[:-1]][:len(docs)]
        docs = docs[once]
        return docs, self.weight * self.scores.share(self.counts[blocks].ravel()[once], self.lengths[docs])


def _candidates(lists: list[_List], documents: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard, and their scores, among which are all that reach ``least``."""
    lists = sorted(lists, key=lambda x: x.top)
    below = np.cumsum([0] + [x.top for x in lists])
    split = int(np.searchsorted(below[1:], least))  # lists before it cannot reach ``least`` together
    sums = np.zeros(documents, np.int64)
    for x in lists[split:]:
        docs, more = x.read(np.flatnonzero(x.tops + below[-1] - x.top >= least))
        sums[docs] += more
    docs = np.flatnonzero(sums)
    sums = sums[docs]
    for i in range(split - 1, -1, -1):
        x = lists[i]
        block = np.searchsorted(x.first, docs, "right") - 1
        top = np.where(block >= 0, x.tops[block], 0)
        stay = sums + top + below[i] >= least
        docs, sums, block = docs[stay], sums[stay], block[stay]
        if not len(docs):
            break
        held, more = x.read(np.unique(block[block >= 0]))
        if len(held):
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            sums = sums + np.where(held[at] == docs, more[at], 0)
    return docs, sums


def _search(queries: list, scores: _Scores, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 2 for _ in queries]
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.array(row["doc_ids"]), np.array(row["lengths"])
                lists = {x["term"]: x for x in row["lists"]}
                for i, (_, terms) in enumerate(queries):
                    mine = [_List(lists[t], n * scores.weights[t], scores, lengths) for t, n in terms if t in lists]
                    known, sums = best[i]
                    docs, more = _candidates(mine, len(ids), int(sums[-1]) if len(sums) == k else 1)
                    known, sums = np.r_[known, ids[docs]], np.r_[sums, more]
                    order = np.lexsort((known, -sums))[:k]
                    best[i] = known[order], sums[order]
        for (item, _), (ids, sums) in zip(queries, best):
            if len(ids):
                yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(sums)],
                                      ["item_id", "doc_id", "score"])

    return search


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = Words(part.column("text"), lower=True, gaps=_GAPS)
        yield pa.record_batch([part.column("item_id"), pa.array([
            words.hashes[a:b].view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])],
            pa.list_(pa.int64()))], ["item_id", "terms"])


def _answer(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    asked = [(r.item_id, list(Counter(r.terms).items()))
             for r in queries.mapInArrow(_terms, "item_id long, terms array<long>").where("size(terms) > 0").collect()]
    terms = np.unique(np.array([t for _, x in asked for t, _ in x] or [0], np.int64).view(np.uint64))
    shards = docs.mapInArrow(_index(terms), _SHARD).checkpoint()
    documents, total = shards.select(F.explode("lengths").alias("n")).agg(
        F.count(F.when(F.col("n") > 0, 1)), F.sum(F.col("n").cast("long"))).first()
    held_by = shards.select(F.explode("lists").alias("x")).groupBy("x.term").agg(F.sum("x.n").alias("n")).collect()
    scores = _Scores(documents, total or 0, {r.term: r.n for r in held_by})
    return shards.mapInArrow(_search(asked, scores, k), "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of each query: item_id, rank (from 1), doc_id, score.

    docs: doc_id (unique), text; queries: item_id (unique), text; other columns are
    ignored. Terms are runs of ASCII letters, ASCII digits and characters beyond
    ASCII; only A-Z are lower-cased. Rare terms weigh more, repeated ones add less and
    less, and long documents need more of them. Equal scores rank by doc_id. Only documents with a score
    above 0 are returned, so a query without terms, or whose terms no document has, gets no row.
    Documents without doc_id and queries without item_id take no part.
    """
    prepare(docs.sparkSession)
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    queries = queries.select("item_id", "text").where("item_id IS NOT NULL")
    groups = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = reduce(DataFrame.unionByName, [_answer(docs, queries.where(group == i), k) for i in range(groups)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
