"""Removing word passages that already stand in an earlier document.

A window is ``window`` consecutive words of one document. A word goes if a
window over it also starts in a document with a smaller id. Repeats are read off
suffix trees over words, which are built in parts:

1. Only suffixes at *anchors* are kept. The anchor of a window is where the
   ``ANCHOR``-word run with the least hash begins in it, so equal windows have it
   at the same place, and one anchor serves about twenty windows.
2. The run at the anchor, with which the suffix begins, is its *prefix*. Suffixes
   are dealt to tasks by prefix, and a task builds the subtrees of a bounded number
   of prefixes at a time. Prefixes that stand in one text only cannot repeat and
   are left out before any text moves.
3. A subtree is the sorted suffixes and the depths to which neighbours agree; the
   leaves between two shallower places are those below one node. The words before
   the anchors make a second tree, read backwards. Leaves that share a node d words
   deep and one ``window`` - d words deep in the other tree share a window, and
   adjoining shared windows make up a maximal repeat.
4. A prefix with more than ``hot`` suffixes would outgrow one task. It is lengthened
   to whole windows, and each of these is reduced to its least document by a
   combinable minimum.

Documents with equal texts take part once, through the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.llm.words import Words, prepare, raw_bytes, runs, slices

ANCHOR = 16
_GROUP_BYTES = 2 << 20


def _least_runs(grams: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the leftmost least value of the next ``width`` lies."""
    at, have = np.arange(len(grams)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(grams[right] < grams[left], right, left)
        have += step
    return at


def _anchors(window: int):
    """Rows (prefix, doc_id, version, lo, hi): the windows lo to hi of a document that share a prefix."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            if len(words) < window:
                continue
            grams = runs(words.hashes, ANCHOR)
            least = _least_runs(grams, window - ANCHOR + 1)
            doc = np.searchsorted(words.bounds, np.arange(len(least)), "right") - 1
            whole = np.flatnonzero(np.arange(len(least)) + window <= words.bounds[doc + 1])
            if not len(whole):
                continue
            new = np.r_[True, (least[whole[1:]] != least[whole[:-1]]) | (doc[whole[1:]] != doc[whole[:-1]])]
            lo, hi = whole[new], whole[np.r_[np.flatnonzero(new)[1:] - 1, len(whole) - 1]]
            own = doc[lo]
            yield pa.record_batch([
                pa.array(grams[least[lo]].view(np.int64)), part.column("doc_id").take(pa.array(own)),
                part.column("version").take(pa.array(own)), pa.array((lo - words.bounds[own]).astype(np.int32)),
                pa.array((hi - words.bounds[own]).astype(np.int32))], ["prefix", "doc_id", "version", "lo", "hi"])

    return scan


def _suffixes(window: int):
    """Cuts the words of repeated prefixes out of their texts, or names each window of a hot one by all its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            deep = runs(words.hashes, window)
            raw = words.data.tobytes()
            lists = part.column("places")
            places, ends = lists.flatten(), np.diff(lists.offsets.to_numpy())
            own = np.repeat(np.arange(part.num_rows), ends)
            prefix, lo, hi, hot = (places.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ids = part.column("doc_id").to_numpy()
            first = words.bounds[own] + lo
            last = words.bounds[own] + hi
            cold = np.flatnonzero(~hot)
            texts = [raw[s:e] for s, e in zip(words.starts[first[cold]], words.ends[last[cold] + window - 1])]
            n = (hi - lo + 1)[hot]
            at = np.repeat(first[hot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            seen = np.repeat(own[hot], n)
            yield pa.record_batch([
                pa.array(np.r_[prefix[cold], deep[at].view(np.int64)]), pa.array(np.r_[ids[own[cold]], ids[seen]]),
                pa.array(np.r_[lo[cold], at - words.bounds[seen]].astype(np.int32)),
                pa.array(np.r_[hi[cold], at - words.bounds[seen]].astype(np.int32)),
                pa.array(texts + [None] * len(at), pa.binary())], ["prefix", "doc_id", "lo", "hi", "words"])

    return cut


def _nodes(keys: np.ndarray, words: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """For each row of words and each depth, the tree node that deep above the row's leaf.

    Rows with different keys have no node in common. Nodes are numbered in the order of the sorted rows.
    """
    order = np.lexsort((*words.T[::-1], keys))
    key, row = keys[order], words[order]
    differ = np.c_[row[1:] != row[:-1], np.ones(max(len(row) - 1, 0), bool)]
    agree = np.where(key[1:] == key[:-1], differ.argmax(axis=1), -1)  # words that neighbours have in common
    nodes = np.zeros((len(keys), len(depths)), np.int64)
    nodes[order[1:]] = np.cumsum(agree[:, None] < depths, axis=0)
    return nodes


def _subtree(window: int, prefix: np.ndarray, ids: np.ndarray, lo: np.ndarray, hi: np.ndarray,
             texts: pa.Array) -> pa.RecordBatch:
    """The repeats (doc_id, lo, hi), as runs of windows, that also stand in a smaller document under these prefixes."""
    words = Words(texts)
    start, end = words.bounds[:-1], words.bounds[1:]
    # a suffix begins at the first run of its text that equals the prefix
    same = np.flatnonzero(runs(words.hashes, ANCHOR) == np.repeat(prefix, end - start)[:len(words) - ANCHOR + 1])
    anchor = same[np.searchsorted(same, start)]
    reach = window - ANCHOR
    step = np.arange(reach)
    after, before = anchor[:, None] + ANCHOR + step, anchor[:, None] - 1 - step
    after = np.where(after < end[:, None], words.hashes[np.minimum(after, len(words) - 1)], 0)
    before = np.where(before >= start[:, None], words.hashes[np.maximum(before, 0)], 0)
    depths = np.arange(reach + 1)
    forward, backward = _nodes(prefix, after, depths), _nodes(prefix, before, depths)
    n = hi - lo + 1
    leaf = np.repeat(np.arange(len(ids)), n)
    at = np.arange(len(leaf)) - np.repeat(np.cumsum(n) - n, n)
    left = (anchor - start)[leaf] - at  # words of the window before its anchor
    shared = (left * len(ids) + backward[leaf, left]) * len(ids) + forward[leaf, reach - left]
    _, node = np.unique(shared, return_inverse=True)
    least = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, node, ids[leaf])
    again = np.flatnonzero(least[node] < ids[leaf])
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) != 1) | (np.diff(leaf[again]) != 0)
    a, b = again[new], again[np.r_[new[1:], np.ones(min(len(again), 1), bool)]]
    return pa.record_batch([pa.array(ids[leaf[a]]), pa.array((lo[leaf[a]] + at[a]).astype(np.int32)),
                            pa.array((lo[leaf[b]] + at[b]).astype(np.int32))], ["doc_id", "lo", "hi"])


def _subtrees(window: int):
    """Builds the subtrees of a partition sorted by prefix, a bounded number of whole prefixes at a time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def trees(rows: pa.Table) -> pa.RecordBatch:
            prefix, ids, lo, hi = (rows.column(c).to_numpy() for c in ("prefix", "doc_id", "lo", "hi"))
            texts = rows.column("words").combine_chunks()
            return _subtree(window, prefix.view(np.uint64), ids, lo, hi, texts.view(pa.string()))

        size = 0
        for part in slices(batches, "words"):
            held.append(part)
            size += len(raw_bytes(part.column("words").view(pa.string()))[0])
            if size < _GROUP_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            prefix = rows.column("prefix").to_numpy()
            whole = int(np.searchsorted(prefix, prefix[-1]))
            if whole:
                yield trees(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size = size * (len(prefix) - whole) // len(prefix)
        if held:
            yield trees(pa.Table.from_batches(held))

    return build


def _remove(window: int, whole: bool):
    """Takes the words under the repeated windows out of each text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept, total, gone = [], [], []
            copies = part.column("copy").to_pylist()
            for text, spans, copy in zip(part.column("text"), part.column("spans"), copies):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if copy and len(words) >= window:
                    words = []
                elif spans.is_valid:
                    drop = np.zeros(len(words) + 1, np.int32)
                    np.add.at(drop, spans.values.field("lo").to_numpy(), 1)
                    np.add.at(drop, spans.values.field("hi").to_numpy() + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
                gone.append(total[-1] - len(words))
                kept.append(text.as_buffer().to_pybytes() if whole and text.is_valid and not gone[-1] else b" ".join(words))
            yield pa.record_batch([part.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(kept, pa.binary()).view(pa.string()), *([part.column("row")] if whole else [])],
                                  ["doc_id", "n_words", "n_removed", "kept_text", *["row"] * whole])

    return keep


def remove_repeats(docs: DataFrame, window: int = 50, hot: int = 20_000, whole: bool = False) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text (the kept words joined by one space).

    docs: doc_id (unique), text; other columns are ignored. A null text has no
    words. Texts shorter than ``window`` words keep all of them. Repeats inside
    one document stay. ``hot`` is the number of places beyond which a prefix is
    split further; it bounds memory and does not change the result. With ``whole``,
    kept_text is the text itself where nothing is removed, and ``row``, a struct of all other columns of docs, follows.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be over {ANCHOR} words")
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select("doc_id", "text")
    # two 64-bit hashes of the text, as one could collide in a large corpus
    versions = texts.select("doc_id", F.xxhash64("text").alias("v"), F.xxhash64(F.lit(1), "text").alias("w"))
    firsts = versions.groupBy("v", "w").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = versions.join(firsts, ["v", "w"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
    places = texts.withColumn("version", F.xxhash64("text")).mapInArrow(
        _anchors(window), "prefix long, doc_id long, version long, lo int, hi int")
    repeated = places.groupBy("prefix").agg(
        F.min("version").alias("a"), F.max("version").alias("b"), F.count(F.lit(1)).alias("n")).where("a < b").select(
        "prefix", (F.col("n") > hot).alias("hot")).checkpoint()  # a side of its own lets Spark split hot prefixes
    by_doc = places.join(repeated, "prefix").groupBy("doc_id").agg(
        F.collect_list(F.struct("prefix", "lo", "hi", "hot")).alias("places")).join(copies, "doc_id", "left_anti")
    suffixes = texts.join(by_doc, "doc_id").mapInArrow(
        _suffixes(window), "prefix long, doc_id long, lo int, hi int, words binary")
    if whole:
        texts = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    return _answer(texts, suffixes, copies, window)


def _answer(texts: DataFrame, suffixes: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    # staged once, because both kinds of suffixes read it
    suffixes = suffixes.checkpoint()
    found = suffixes.where("words IS NOT NULL").repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        _subtrees(window), "doc_id long, lo int, hi int")
    deep = suffixes.where("words IS NULL").drop("words")
    least = deep.groupBy("prefix").agg(F.min("doc_id").alias("least"))
    found = found.unionByName(deep.join(least, "prefix").where("least < doc_id").select("doc_id", "lo", "hi"))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    schema = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    carried = [f for f in texts.schema if f.name == "row"]
    return texts.join(spans.join(copies, "doc_id", "full"), "doc_id", "left").mapInArrow(
        _remove(window, bool(carried)), T.StructType([*schema, *carried]))
