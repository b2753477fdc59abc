"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period q has at least 4 q words, each equal to the one q places on. It
is found at the dyadic scale whose blocks of B words have 2 B / 3 <= q < 4 B / 3:
some aligned block lies so deep in the run that it occurs again q words later. The
squared differences between a block and every window that may hold that
occurrence come from one convolution, by number-theoretic transforms modulo a
prime, and are zero exactly where the words agree. The distance to such a place
seeds a run, which is then extended to both sides as far as its period holds.

Blocks with a short word sequence that does not come again soon enough cannot
lie in a run and need no convolution; in prose, that is nearly all of them.
The documents of a slice are scanned as one sequence with a unique word
after each of them, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkharvest.llm.words import Words, mix, prepare, runs, slices

#: A prime with 2**27 dividing PRIME - 1, so that transforms of up to that length exist, and a generator of its group.
PRIME, GENERATOR = 2013265921, 31
_P = np.uint64(PRIME)
#: Number of values that one batch of convolutions holds.
BATCH = 1 << 18
LEAST, REPEATS = 6, 4
_NEVER = np.iinfo(np.int64).max


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, by doubling."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(half, np.uint64)
    have = 1
    while have < half:
        out[have:2 * have] = out[:have] * np.uint64(pow(root, have, PRIME)) % _P
        have *= 2
    return out


def _transform(a: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The transform along the first axis, in place; its order of frequencies is what the inverse expects."""
    size, columns = a.shape
    halves = [1 << i for i in range(size.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        pairs = a.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        roots = _roots(half, inverse)[:, None]
        if inverse:
            turned = high * roots % _P
            pairs[:, 0], pairs[:, 1] = (low + turned) % _P, (low + _P - turned) % _P
        else:
            pairs[:, 0], pairs[:, 1] = (low + high) % _P, (low + _P - high) * roots % _P
    return a * np.uint64(pow(size, -1, PRIME)) % _P if inverse else a


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again ``low`` to ``high`` places on: (start, distance) of each occurrence.

    Codes are below PRIME; ``high - low`` is at most ``size``, a power of two.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    step = max(1, BATCH // (2 * size))
    for at in range(0, len(starts), step):
        some = starts[at:at + step]
        place = np.arange(2 * size)[:, None] + some
        block = codes[place[:size]]
        window = codes[np.minimum(place + low, len(codes) - 1)]
        turned = np.zeros_like(window)
        turned[0], turned[:size:-1] = block[0], block[1:]
        product = _transform(_transform(turned) * _transform(window.copy()) % _P, inverse=True)
        sums = np.zeros((2 * size + 1, len(some)), np.uint64)
        np.cumsum(window * window % _P, axis=0, out=sums[1:])
        lags = high - low + 1
        squares = (block * block % _P).sum(axis=0) + sums[size:size + lags] - sums[:lags]
        lag, column = np.nonzero(squares % _P == 2 * product[:lags] % _P)
        found.append((some[column], low + lag))
    return tuple(np.concatenate(x) for x in zip(*found))


def _returns(values: np.ndarray) -> np.ndarray:
    """How far on each value comes again."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    out = np.full(len(values), _NEVER)
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


class _Reach:
    """How far a sequence equals itself ``period`` places on, from given places to the right or to the left."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.powers = np.full(len(values) + 1, 0x9E3779B97F4A7C15, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.r_[np.uint64(0), np.cumsum(values * self.powers[:-1])]

    def extend(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The stretches around ``start`` in which the period holds, as distinct rows of (start, end, period)."""
        last = start + self._search(start, period, len(self.values) - period - start, 1)
        first = start - self._search(start, period, start, -1)
        out, seed = np.unique(np.c_[first, last + period, period], axis=0, return_index=True)
        long = out[:, 1] - out[:, 0] >= np.maximum(LEAST, REPEATS * out[:, 2])
        out, seed = out[long], start[seed[long]]
        for i, (a, b, q) in enumerate(out):
            if not np.array_equal(self.values[a:b - q], self.values[a + q:b]):
                # different words with equal sums: take the stretch from the words themselves
                differ = np.flatnonzero(self.values[:-q] != self.values[q:])
                at = np.searchsorted(differ, seed[i])
                out[i, 0] = differ[at - 1] + 1 if at else 0
                out[i, 1] = (differ[at] if at < len(differ) else len(self.values) - q) + q
        return out[out[:, 1] - out[:, 0] >= np.maximum(LEAST, REPEATS * out[:, 2])]

    def _search(self, start, period, most, way) -> np.ndarray:
        low, high = np.zeros_like(start), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            a, b = (start, start + middle) if way > 0 else (start - middle, start)
            same = (self.sums[b] - self.sums[a]) * self.powers[period] == self.sums[b + period] - self.sums[a + period]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(values: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word hashes: rows of (start, end, period) by start, then period.

    ``longest`` is the most words that a run can have.
    """
    found = np.zeros((0, 3), np.int64)
    if longest < LEAST:
        return found
    n, reach = len(values), None
    codes = mix(values) % _P
    gram, again, size = 1, _returns(values), 1
    while REPEATS * -(-2 * size // 3) <= longest:
        low, high = -(-2 * size // 3), (4 * size - 1) // 3
        if size == 4:
            gram, again = 4, _returns(runs(values, 4))
        far = np.zeros(n // size * size, bool)
        far[:len(again)] = again[:len(far)] > high
        starts = np.flatnonzero(~far.reshape(-1, size)[:, :size - gram + 1].any(axis=1)) * size
        place, period = occurrences(codes, starts, size, low, high)
        new = place + period + size <= n
        if len(found):  # multiples of the period of a known run say nothing new
            run = found[np.searchsorted(found[:, 0], place, "right") - 1]
            new &= (place < run[:, 0]) | (place + period + size > run[:, 1]) | (period % run[:, 2] != 0)
        if new.any():
            reach = reach or _Reach(values)
            found = np.r_[found, reach.extend(place[new], period[new])]
            found = found[np.lexsort(found.T[[2, 1, 0]])]
            # of the periods of one stretch, the least counts
            found = found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][:len(found)]]
        size *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = Words(part.column("text"))
        n, count = part.num_rows, np.diff(words.bounds)
        owner = np.repeat(np.arange(n), count)
        values = np.empty(len(words) + n, np.uint64)
        first = words.bounds[:-1] + np.arange(n)
        values[np.arange(len(words)) + owner] = words.hashes
        values[first + count] = mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(40))  # one unique word after each text
        found = find_runs(values, int(count.max(initial=0)))
        document = np.searchsorted(first, found[:, 0], "right") - 1
        change = np.zeros(len(values) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 1], -1)
        keep, touched = np.cumsum(change) == 0, np.zeros(n, bool)
        touched[document] = True
        kept = []
        for i, text in enumerate(part.column("text")):
            of_text = (text.as_py() or "").encode().split()
            if touched[i]:
                of_text = [of_text[j] for j in np.flatnonzero(keep[first[i]:first[i] + count[i]])]
            kept.append(b" ".join(of_text))
        ends = np.searchsorted(document, np.arange(n + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(found[:, 0] - first[document]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
            ["start", "length", "period"]))
        yield pa.record_batch([part.column("doc_id"), pa.array(count.astype(np.int64)), lists,
                               pa.array(kept, pa.binary()).view(pa.string())], ["doc_id", "n_words", "runs", "kept_text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, runs and kept_text.

    docs: doc_id, text; other columns are ignored. Words are what white space
    separates; a null text has none. ``runs`` lists every longest stretch of words
    that repeats its first ``period`` words at least four times and has six words or more, as
    (start, length, period) by start, then period; words count from 0, and the
    period is the least one. ``kept_text`` is the text with each run cut to its first
    period, its words joined by one space.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan, _SCHEMA)
