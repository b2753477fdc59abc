"""Sampling distinct SentencePiece segmentations of whole texts, and decoding them.

All ways to cut a text into pieces form a lattice. Gumbel top-k draws ``samples``
of them without replacement: every segmentation has its log-probability plus
Gumbel noise, and those with the largest sums are taken. The noise is drawn top
down, as the maximum of each set of segmentations that share a beginning, so an
A* search finds the best ones in order and expands little more than their paths.

The lattice of each distinct word is summed once for a slice of texts; a text's
lattice is the chain of its words'. Texts are cut only where no piece of the model
spans the place, so the chain has every segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.llm.words import mix, prepare, raw_bytes, release_memory, slices

#: Longer words are cut wherever no piece spans the place.
LONGEST_WORD = 24
LONGEST_PIECE = 16
_SPACE, _LITERAL = 0x2581, 0x110000
_TABLE_BITS = 20
_BYTE_LOG_PROB = -12.0
_ODD = 0x9E3779B97F4A7C15


class Pieces:
    """A model's pieces for lookup by the hash of their characters."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.surface = [b""] * size
        self.bytes = np.full(256, model.unk_id(), np.int32)
        names, ids = [], []
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(name[1:-1], 16)] = i
                self.surface[i] = bytes([int(name[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.surface[i] = name.replace("▁", " ").encode()
                if len(name) <= LONGEST_PIECE:
                    names.append(name)
                    ids.append(i)
        # white space inside pieces does not end a word; only spaces before it belong to one, unless a piece has others
        inner = "".join(sorted({re.escape(c) for name in names if len(name) > 1 for c in name if c.isspace()}))
        parted = not any(re.search("[^▁]▁", name) for name in names)
        self.words = re.compile(rf" *(?:\S|[{inner}])+| +|\s" if parted and inner else r" *\S+| +|\s" if parted else r"(?s:.+)")
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            # merge ranks, not log-probabilities: piece frequencies fall about as 1 / rank
            scores = -np.log(2 + scores.max() - scores)
            scores -= np.log(np.exp(scores).sum())
        # beginnings of pieces are entries too, so that a search can stop where no piece goes on
        begins = sorted({name[:n] for name in names for n in range(1, len(name) + 1)}, key=len)
        place = {b: i for i, b in enumerate(begins)}
        self.ids = np.full(len(begins), -1, np.int32)
        self.scores = np.zeros(len(begins), np.float32)
        whole = [place[name] for name in names]
        self.ids[whole], self.scores[whole] = ids, scores
        self.keys = np.zeros(len(begins), np.uint64)
        for n in range(1, LONGEST_PIECE + 1):
            here = [i for i, b in enumerate(begins) if len(b) == n]
            parent = self.keys[[place[begins[i][:-1]] for i in here]] if n > 1 else np.zeros(len(here), np.uint64)
            self.keys[here] = _extend(parent, np.array([ord(begins[i][-1]) for i in here], np.uint64))
        self.tables, rest = [], np.arange(len(begins))
        while len(rest):
            table = np.full(1 << _TABLE_BITS, -1, np.int32)
            cell = self._cells(self.keys[rest], len(self.tables))
            table[cell] = rest
            self.tables.append(table)
            rest = rest[table[cell] != rest]

    @staticmethod
    def _cells(keys: np.ndarray, table: int) -> np.ndarray:
        return (mix(keys + np.uint64(table)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the beginnings of pieces, or -1."""
        out = np.full(len(keys), -1, np.int32)
        rest = np.arange(len(keys))
        for n, table in enumerate(self.tables):
            at = table[self._cells(keys, n)]
            used = np.flatnonzero(at >= 0)  # a key is in a later table only if another one has its cell in this one
            rest, keys, at = rest[used], keys[used], at[used]
            hit = self.keys[at] == keys
            out[rest[hit]] = at[hit]
            rest, keys = rest[~hit], keys[~hit]
        return out

    def units(self, text: str) -> list[str]:
        """The text in parts such that no piece spans two of them."""
        out = []
        for word in self.words.findall(text):
            out += [word] if len(word) <= LONGEST_WORD else self._cut(word)
        return out

    def _cut(self, word: str) -> list[str]:
        chars = _characters(word)
        at, keys, size = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0
        reach = at + 1
        while len(at):
            keys = _extend(keys, chars[at + size])
            size += 1
            place = self.find(keys)
            whole = (place >= 0) & (self.ids[place] >= 0)
            reach[at[whole]] = at[whole] + size
            more = (place >= 0) & (at + size < len(chars))
            at, keys = at[more], keys[more]
        ends = np.flatnonzero(np.maximum.accumulate(reach) == np.arange(1, len(chars) + 1)) + 1
        return [word[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _characters(text: str) -> np.ndarray:
    """Code points as pieces have them: a space is ▁, and a ▁ of the text is a character without a piece."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(chars == 0x20, _SPACE, np.where(chars == _SPACE, _LITERAL, chars)).astype(np.uint64)


def _extend(keys: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return (keys + chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Sums over the segmentations of each distinct word, by character position and length of the next piece."""

    def __init__(self, words: list[str], pieces: Pieces):
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        raw = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        utf8 = 1 + (raw > 0x7F).astype(np.int64) + (raw > 0x7FF) + (raw > 0xFFFF)
        chars = _characters(text)
        self.chars, self.starts = chars, np.cumsum(size) - size
        self.left = np.repeat(self.starts + size, size) - np.arange(len(chars))
        at, keys, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        while len(at):
            keys = _extend(keys, chars[at + len(found)])
            place = pieces.find(keys)
            found.append((at[place >= 0], place[place >= 0]))
            more = (place >= 0) & (self.left[at] > len(found))
            at, keys = at[more], keys[more]
        widest = len(found)
        self.ids = np.full((len(chars), widest), -1, np.int32)
        # sums run over columns that are sorted by what is left of their word, so that equal lengths lie together
        order = np.argsort(self.left.astype(np.min_scalar_type(int(size.max()))), kind="stable")
        column = np.empty(len(chars), np.int64)
        column[order] = np.arange(len(chars))
        logs = np.full((widest, len(chars)), -np.inf, np.float32)
        for n, (at, place) in enumerate(found):
            whole = pieces.ids[place] >= 0
            self.ids[at[whole], n] = pieces.ids[place[whole]]
            logs[n, column[at[whole]]] = pieces.scores[place[whole]]
        lone = self.ids[:, 0] < 0
        logs[0, column[lone]] = _BYTE_LOG_PROB * utf8[lone]
        single = np.flatnonzero(lone & (utf8 == 1))
        self.ids[single, 0] = pieces.bytes[chars[single].astype(np.int64)]
        # sums over long words need more digits
        total = np.zeros(len(chars) + widest + 1, np.float32 if size.max() < 256 else np.float64)
        ends = np.searchsorted(self.left[order], np.arange(1, int(size.max()) + 2))
        for n, (a, b) in enumerate(zip(ends[:-1], ends[1:]), 1):
            here, wide = order[a:b], min(n, widest)
            after = total[here + np.arange(1, wide + 1)[:, None]]
            if wide == n:
                after[-1] = 0  # the word ends there
            after += logs[:wide, a:b]
            top = after.max(0)
            share = np.exp(after - top)
            whole = share.sum(0)
            total[here] = top + np.log(whole)
            logs[:wide, a:b] = share / whole
            logs[wide:, a:b] = 0
        #: The chance of each piece length at a position, given all segmentations of the rest of the word.
        self.chance = np.ascontiguousarray(logs.T)[column]
        self.below = np.cumsum(self.chance, axis=1)
        self.below[np.arange(len(chars)), np.minimum(self.left, widest) - 1] = 2  # rounding leaves no gap at the end


def _uniform(seeds: np.ndarray, places: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds, places and salt alone."""
    drawn = mix(places.astype(np.uint64) * np.uint64(_ODD) + seeds + np.uint64(salt * 0xD6E8FEB86659FD93 % 2**64))
    return ((drawn >> np.uint64(12)) + np.float64(0.5)) * 2.0**-52


@dataclass
class _Path:
    """One segmentation. Its own part, after the piece where it left another, starts at piece ``own``."""

    at: np.ndarray
    size: np.ndarray
    own: int
    places: np.ndarray
    before: np.ndarray
    branch: np.ndarray
    value: float
    log_prob: float

    def best(self) -> float:
        """The noisy log-probability of the best segmentation that leaves this one."""
        return -float(np.logaddexp(-self.value, -self.branch.max()))


def search(lattice: Lattice, words: np.ndarray, counts: np.ndarray, seeds: np.ndarray,
           samples: int) -> list[list[tuple]]:
    """For each text, up to ``samples`` distinct segmentations (positions, lengths, log_prob, log_inclusion).

    words: the words of all texts in order, as places in the lattice; counts: how many each text has, 1 at least.
    The paths of all texts are drawn together; only the choice of where to branch is made text by text.
    """
    starts = lattice.starts[words]
    ends = np.cumsum(lattice.left[starts])
    begins = ends - lattice.left[starts]
    last = np.cumsum(counts)
    first = last - counts
    seeds = mix(seeds.astype(np.uint64)) - begins[first].astype(np.uint64) * np.uint64(_ODD)
    text = np.repeat(np.arange(len(counts)), counts)

    def draw(salt: int, at, place, owner, fixed=None):
        """Pieces from the given positions to the ends of their words, after the fixed ones, in order of place."""
        got = [fixed] if fixed else []
        while len(at):
            chance = _uniform(seeds[owner], place, 2 * salt).astype(np.float32)
            size = (lattice.below[at] >= chance[:, None]).argmax(1) + 1
            got.append((place, at, size, owner))
            more = lattice.left[at] > size
            at, place, owner = (at + size)[more], (place + size)[more], owner[more]
        place, at, size, owner = (np.concatenate(x) for x in zip(*got))
        order = np.argsort(place)
        return place[order], at[order], size[order], owner[order]

    def paths(salt: int, drawn, values, heads, base, used) -> list[_Path]:
        place, at, size, owner = drawn
        cut = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        chance = lattice.chance[at, size - 1].astype(np.float64)
        logs = np.log(np.maximum(chance, 1e-300))
        total = np.cumsum(logs)
        n = np.diff(np.r_[cut, len(at)])
        before = total - logs + np.repeat(base - (total - logs)[cut], n)
        rest = 1 - chance
        rest[cut] -= used
        rest[rest < 1e-6] = 0  # float32 sums cannot tell such chances from none
        with np.errstate(divide="ignore"):
            branch = before + np.log(rest / -np.log(_uniform(seeds[owner], place, 2 * salt + 1)))
        out = []
        for i, (a, b) in enumerate(zip(cut.tolist(), (cut + n).tolist())):
            head = heads[i] if heads else None
            out.append(_Path(np.concatenate([head[0], at[a:b]]) if head else at[a:b],
                             np.concatenate([head[1], size[a:b]]) if head else size[a:b],
                             len(head[0]) if head else 0, place[a:b], before[a:b], branch[a:b], float(values[i]),
                             float(before[b - 1] + logs[b - 1])))
        return out

    noise = -np.log(-np.log(_uniform(seeds, begins[first], -1)))
    none = np.zeros(len(counts))
    found = [[p] for p in paths(0, draw(0, starts, begins, text), noise, None, none, none)]
    taken: list[dict] = [{} for _ in counts]
    bounds = [p[0].best() for p in found]
    for salt in range(1, samples):
        forks = []
        for i, mine in enumerate(found):
            if len(mine) < salt or bounds[i] == -np.inf:
                continue
            best = mine[int(np.argmax([p.best() for p in mine]))] if salt > 1 else mine[0]
            j = int(best.branch.argmax())
            best.branch[j] = -np.inf
            step, where = best.own + j, int(best.places[j])
            here = int(best.at[step])
            # a node is named by the pieces before it; its lengths in use grow with every branch
            node = taken[i].setdefault((where, best.size[:step].tobytes() if samples > 2 else b""), [int(best.size[step])])
            chance = lattice.chance[here].astype(np.float64)
            used = sum(chance[n - 1] for n in node)
            chance[[n - 1 for n in node]] = 0
            forks.append((i, where, here, chance, used, bounds[i], (best.at[:step], best.size[:step]), best.before[j], node))
        if not forks:
            break
        owner, where, here = (np.array([f[n] for f in forks]) for n in range(3))
        below = np.cumsum([f[3] for f in forks], axis=1)
        pick = _uniform(seeds[owner], where, -1 - salt) * below[:, -1]
        length = (below > pick[:, None]).argmax(1) + 1
        for f, n in zip(forks, length.tolist()):
            f[8].append(n)
        word = np.searchsorted(ends, where, "right")
        inner = where + length < ends[word]
        n = last[owner] - word - 1
        rest = np.repeat(word + 1 - (np.cumsum(n) - n), n) + np.arange(n.sum())
        drawn = draw(salt, np.r_[(here + length)[inner], starts[rest]], np.r_[(where + length)[inner], begins[rest]],
                     np.r_[owner[inner], text[rest]], (where, here, length, owner))
        new = paths(salt, drawn, [f[5] for f in forks], [f[6] for f in forks], np.array([f[7] for f in forks]),
                    np.array([f[4] for f in forks]))
        for i, p in zip(owner.tolist(), new):
            found[i].append(p)
            bounds[i] = max(q.best() for q in found[i])
    out = []
    for mine, bound in zip(found, bounds):
        odds = [min(p.log_prob - bound, 50.0) for p in mine]
        out.append([(p.at, p.size, p.log_prob, o if o < -30 else float(np.log(-np.expm1(-np.exp(o)))))
                    for p, o in zip(mine, odds)])
    return out


_LOADED: dict[str, Pieces] = {}


def _pieces(name: str) -> Pieces:
    if name not in _LOADED:
        _LOADED[name] = Pieces(SparkFiles.get(name))
        release_memory()
    return _LOADED[name]


def _ship_model(spark: SparkSession, model: str) -> str:
    """Sends the model file to all executors; returns its name there."""
    prepare(spark)
    spark.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def sample_segmentations(docs: DataFrame, model: str, samples: int = 2) -> DataFrame:
    """Rows (doc_id, sample, ids, log_prob, log_inclusion): up to ``samples`` distinct segmentations of each text.

    docs: doc_id, text; other columns are ignored. model: path of a SentencePiece
    model. log_inclusion is the log-probability of being among the samples, for
    weighting estimates. The draw depends on doc_id and text alone. Texts that
    are null or empty have one segmentation without pieces. Characters without a
    piece become bytes.
    """
    name = _ship_model(docs.sparkSession, model)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for part in slices(batches, budget=1 << 19):
            units = [pieces.units(" " + t) if t else [] for t in part.column("text").to_pylist()]
            flat = [u for doc in units for u in doc]
            codes, known = pd.factorize(np.array(flat, object)) if flat else (np.zeros(0, np.int64), [])
            counts = np.array([len(doc) for doc in units])
            seeds = part.column("doc_id").fill_null(0).to_numpy()
            rows = []
            if flat:
                lattice = Lattice(list(known), pieces)
                found = iter(search(lattice, codes, counts[counts > 0], seeds[counts > 0], samples))
            for doc_id, doc in zip(part.column("doc_id").to_pylist(), units):
                if not doc:
                    rows.append((doc_id, 0, np.zeros(0, np.int32), 0.0, 0.0))
                    continue
                for n, (place, size, log_prob, inclusion) in enumerate(next(found)):
                    ids = lattice.ids[place, size - 1]
                    if (ids < 0).any():
                        ids = _with_bytes(ids, lattice.chars[place], pieces)
                    rows.append((doc_id, n, ids, log_prob, inclusion))
            doc_ids, numbers, ids, logs, inclusions = zip(*rows)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.record_batch([
                pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64())],
                ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    return docs.select("doc_id", "text").mapInArrow(
        sample, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double")


def _with_bytes(ids: np.ndarray, chars: np.ndarray, pieces: Pieces) -> np.ndarray:
    out = []
    for i, c in zip(ids.tolist(), chars.tolist()):
        if i >= 0:
            out.append(i)
        else:
            out += pieces.bytes[list(chr(_SPACE if c == _LITERAL else c).encode())].tolist()
    return np.array(out, np.int32)


def decode(spark: SparkSession, ids: Column | str, model: str) -> Column:
    """The text that a column of piece ids stands for."""
    name = _ship_model(spark, model)

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        surface = pa.array(_pieces(name).surface, pa.large_binary())
        out = [pa.array([], pa.large_string())]
        for at in range(0, len(lists), 500):
            part = lists.slice(at, 500)
            text, ends = raw_bytes(surface.take(part.flatten()).view(pa.large_string()))
            # each text begins with a space that the encoder put there
            count = part.value_lengths().fill_null(0).to_numpy()
            bounds = ends[np.r_[0, np.cumsum(count)]]
            text = np.delete(text, bounds[:-1][count > 0])
            bounds = bounds - np.r_[0, np.cumsum(count > 0)]
            texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(bounds), pa.py_buffer(text))
            out.append(pc.if_else(part.is_valid(), texts, None) if part.null_count else texts)
        return pa.concat_arrays(out).cast(pa.string())

    return join(ids)
