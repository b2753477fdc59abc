"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from linkharvest.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard_bytes,query_bytes", [(1 << 20, 1 << 20), (3000, 300)])
def test_results_equal_brute_force(spark, monkeypatch, shard_bytes, query_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.7))}"
    texts = [" ".join(word() for _ in range(draw.randrange(90))) for _ in range(900)]
    texts += [None, "", "?!", "Ünï ünï ÜNÏ", "日本 語", "a_b-C9", *["w1 w2 same"] * 30, "w3 " * 5000]
    docs = [(3 * i - 50, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(word() for _ in range(draw.randrange(1, 40)))) for i in range(25)]
    queries += [(100, None), (101, "..."), (102, "nowhere"), (103, "ÜNÏ W1"), (104, "same same w2"), (105, "A B c9 日本")]
    got = ranked_search.search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                               spark.createDataFrame([(*q, None) for q in queries], "item_id long, text string, rank int"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(docs, queries, 20))


def test_candidates_before_every_block_of_a_list(spark):
    texts = ["rare"] * 25 + ["common"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    twice = docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 1000))
    got = ranked_search.search(twice, spark.createDataFrame([(1, "rare common")], "item_id long, text string"))
    both = [*enumerate(texts), *((i + 1000, t) for i, t in enumerate(texts))]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(both, [(1, "rare common")], 20))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search(docs, queries).select("item_id", "rank", "doc_id").collect()] == [(1, 1, 1)]
