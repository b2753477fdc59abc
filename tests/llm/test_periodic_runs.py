"""Periodic runs against comparing every word with every later one."""

import random

import numpy as np

from linkharvest.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, n_words string, source string"


def brute_force(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if length >= max(6, 4 * period):
                runs.setdefault((i, length), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def periodic_texts():
    """Made-up texts of few different words, most with a periodic part."""
    draw = random.Random(8)
    for _ in range(150):
        n = draw.randrange(300)
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 60]))}" for _ in range(n)]
        if n > 10 and draw.random() < 0.6:
            start, period = draw.randrange(n), draw.randrange(1, 1 + n // 4)
            words[start:] = [words[start + i % period] for i in range(min(period, n - start))] * (n // period + 1)
            words = words[:n]
        yield draw.choice([" ", "\n", " \t"]).join(words)


def test_runs_and_kept_words_equal_brute_force(spark):
    texts = [*periodic_texts(), None, "", " \n", "one", "a " * 5, "a " * 6, "a a " * 6, "a " * 500 + "x " + "a " * 700,
             "A a " * 9, *["a b c d " * 4] * 3]
    df = spark.createDataFrame([(i, t, "x", None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].n_words == len(words)
        assert got[i].kept_text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_occurrences_equal_direct_comparison():
    codes = np.random.default_rng(3).integers(0, 2, 4000).astype(np.uint64)
    codes[1000:3000] = np.tile(codes[1000:1011], 182)[:2000]
    starts = np.arange(0, 3900, 8)
    place, distance = periodic_runs.occurrences(codes, starts, 8, 6, 10)
    want = {(s, d) for s in starts for d in range(6, 11)
            if s + d + 8 <= 4000 and (codes[s:s + 8] == codes[s + d:s + d + 8]).all()}
    assert want and {(s, d) for s, d in zip(place, distance) if s + d + 8 <= 4000} == want


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
