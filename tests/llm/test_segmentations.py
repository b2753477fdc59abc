"""Sampled segmentations: exact round trips, distinct samples and the right distribution."""

import os
from collections import Counter

import numpy as np

from linkharvest.llm.segmentations import Lattice, Pieces, decode, sample_segmentations, search

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_and_distinct_samples(spark):
    texts = ["This is  a test.\n\tNew line", "", None, " lead and trail ", "naïve 東京 🙂 ▁ literal", "x" * 500, " \r\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sample_segmentations(df, MODEL, 3).withColumn("back", decode(spark, "ids", MODEL)).collect()
    assert all(r.back == (texts[r.doc_id] or "") for r in rows)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert all(r.log_inclusion >= r.log_prob - 1e-9 or r.log_inclusion <= 0 for r in rows)


def test_draws_follow_the_lattice():
    lattice = Lattice([" this", "tea"], Pieces(MODEL))
    n = 20_000
    found = search(lattice, np.tile([0, 1], n), np.full(n, 2), np.arange(n), 3)
    first = Counter(tuple(r[0][1].tolist()) for r in found)
    for sizes, count in first.most_common(4):
        chance = np.prod([lattice.chance[a, s - 1] for a, s in zip(next(r[0][0] for r in found if tuple(r[0][1].tolist()) == sizes), sizes)])
        assert abs(count / n - chance) < 4 * (chance * (1 - chance) / n) ** 0.5 + 1e-4
    # weighting by inclusion makes the sampled chances add up to one
    assert abs(np.mean([sum(np.exp(s[2] - s[3]) for s in r) for r in found]) - 1) < 0.02


def test_units_lose_no_segmentation():
    pieces = Pieces(MODEL)
    texts = [" https://www.example.com/international/understanding/configuration", " a" + " " * 40 + "b  c", " x();\r\n  }\r\n",
             " 東京は日本の首都であり世界最大の都市の一つです。人口は多く、経済と文化の中心でもあります", " " + "ab" * 300]
    for text in texts:
        units = pieces.units(text)
        assert "".join(units) == text
        parts, whole = Lattice(units, pieces), Lattice([text], pieces)
        assert np.array_equal(parts.ids >= 0, whole.ids[:, :parts.ids.shape[1]] >= 0)
        assert (whole.ids >= 0).sum() == (parts.ids >= 0).sum()
        assert np.allclose(parts.chance, whole.chance[:, :parts.chance.shape[1]], atol=1e-4)
