"""Scanning words of many texts at once with numpy, inside Arrow-batched tasks.

A word is a run of characters other than the ASCII white space 0x20 and
0x09-0x0D. All texts of a slice are scanned as one byte array, so the cost per
document is small and memory is bounded by the slice, not by the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from linkharvest.sources.scratch import ship_library

SLICE_BYTES = 1 << 19
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def prepare(spark: SparkSession) -> None:
    """Readies a session for Python code on executors: ships the library and keeps Arrow batches small.

    Executor and worker each hold whole batches, and texts fill Spark's usual 64 MB. A size that the session already
    sets stays.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Gives freed memory back to the system. Spark keeps Python workers for later tasks, with all they once took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows with about ``budget`` text bytes; 1 to ``MAX_ROWS`` rows each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
                         .astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = min(at + MAX_ROWS, max(at + 1, int(np.searchsorted(ends, before + budget, "right"))))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n+1 offsets of the texts in it; a null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; those of usual slices are kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


class Words:
    """The words of a slice: byte ranges, 64-bit hashes and the bounds of each text's words.

    ``gaps`` tells for each byte value whether it lies between words; by default, those of white space do.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE):
        data, at = raw_bytes(texts)
        word = ~gaps[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = at[(at > 0) & (at < len(data))]
        first[inner] = word[inner]
        last = word.copy()
        last[:-1] &= ~word[1:]
        last[inner - 1] = word[inner - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, at)
        self.hashes = self._hash(lower)

    def _hash(self, lower: bool) -> np.ndarray:
        """Hashes words piece by piece, as sums over bytes take many times the memory of a very long text."""
        out, at = np.empty(len(self.starts), np.uint64), 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + 2 * SLICE_BYTES, "right")))
            data = self.data[base:self.ends[to - 1]]
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
            start, end = self.starts[at:to] - base, self.ends[at:to] - base
            out[at:to] = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
            at = to
        return out

    def __len__(self) -> int:
        return len(self.starts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes, by doubling; len - length + 1 values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    label, have = hashes, 1
    while have < length:
        step = min(have, length - have)
        label = mix(label[:len(label) - step] * np.uint64(3) + label[step:] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(step))
        have += step
    return label


#: Shingle hashes have 52 bits, so that the row of a slice fits above them in one sortable integer.
SHINGLE_BITS = 52
MAX_ROWS = (1 << (64 - SHINGLE_BITS)) - 1  # the bound above the last row has to fit, too


def shingle_keys(texts: pa.Array, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of each text, in ascending order of (row, hash).

    A-Z count as lower case. A text with fewer words is one shingle; one without
    words has none. A key is the row above ``SHINGLE_BITS`` bits of hash.
    """
    words = Words(texts, lower=True)
    count = np.diff(words.bounds)
    values, owners = [], []
    full = runs(words.hashes, size)
    if len(full):
        owner = np.searchsorted(words.bounds, np.arange(len(full)), "right") - 1
        whole = np.arange(len(full)) + size <= words.bounds[owner + 1]
        values.append(full[whole])
        owners.append(owner[whole])
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            values.append(mix(runs(words.hashes, n)[words.bounds[short]] + np.uint64(n)))
            owners.append(short)
    if not values:
        return np.zeros(0, np.uint64)
    keys = (np.concatenate(owners).astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (
        np.concatenate(values) >> np.uint64(64 - SHINGLE_BITS))
    keys.sort()
    return keys[np.r_[True, keys[1:] != keys[:-1]]]
