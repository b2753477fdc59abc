"""Corpus operators against plain Python, on small rows with nulls, empty texts, repeats and clashing columns."""

import random
import re
import textwrap

import numpy as np
import pytest

from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from linkharvest.llm import fingerprints, hosts, languages, licenses, mixing, near_duplicates, neighbours, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, score string, version int"


def docs(spark, texts, lang=None, source=None):
    rows = [(i, t, lang and lang[i], source and source[i], None, "x", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    base = [" ".join(f"w{draw.randrange(3000)}" for _ in range(n)) for n in (60, 90, 200, 400, 120)]
    words = [t.split() for t in base]
    edited = [" ".join(w if draw.random() > 0.01 * n else "edit" for w in words[3]) for n in range(1, 6)]
    shared = [" ".join(words[0][:5] + words[2][40:110] + words[1][:9]), " ".join(words[2][60:109]), "the " * 130]
    return [*base, None, "", " \t\n", "one", "One", base[1], base[1], *edited, *shared, "the " * 131, base[3].upper()]


def removed(texts, window):
    first, out = {}, {}
    words = [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j:j + window]), i)
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j:j + window])] < i for k in range(j, j + window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeats_equal_brute_force(spark, texts, hot):
    got = repeats.remove_repeats(docs(spark, texts), hot=hot).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == removed(texts, 50)


@pytest.mark.parametrize("window", [17, 50])
def test_repeats_around_the_window_length(spark, window):
    draw = random.Random(window)
    word = lambda: draw.choice("abcd") if draw.random() < 0.7 else f"w{draw.randrange(400)}"
    shared = [[word() for _ in range(window + n)] for n in (-1, 0, 1, 20)] + [["a", "b"] * window]
    texts = [" ".join(w for _ in range(draw.randrange(5)) for w in [word(), *draw.choice(shared), word()]) for _ in range(60)]
    got = repeats.remove_repeats(docs(spark, texts), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == removed(texts, window)


def test_near_duplicates_equal_brute_force(spark, texts):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates.near_duplicates(docs(spark, texts), shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_all_links_between_short_texts_are_found(spark):
    draw = random.Random(1)
    rows = []
    for i in range(0, 40_000, 2):  # n and n - 1 shingles of four words, or one other shingle on each side
        words = [f"x{draw.randrange(10**9)}" for _ in range(draw.randrange(8, 17))]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-1] + ["other"] * (len(words) > 12)))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = near_duplicates.near_duplicates(df, shingle=4)
    assert groups.where("component_id = doc_id - doc_id % 2").count() == 40_000


def test_signatures_estimate_similarity():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 52, 1500, dtype=np.uint64))
    both = np.r_[keys[:1000], keys[500:] | np.uint64(1 << 52)]
    a, b = near_duplicates.signatures(both, 2)
    assert abs((a == b).mean() - 1 / 3) < 0.12


def test_languages_on_held_out_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "mo", "ri", "tan"], "bb": ["sch", "ung", "ein", "lich"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(12))
    known = [lang for lang in parts for _ in range(30)]
    model = languages.fit(docs(spark, [make(x) for x in known], lang=known))
    got = languages.identify(docs(spark, [make(x) for x in known] + [None, "", "12 !?", "ein"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == known + ["und"] * 3 + ["bb"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = languages.fit(docs(spark, ["abc"]))
    assert languages.identify(docs(spark, ["abc"]), nothing).first().lang_pred == "und"


def test_languages_of_very_long_texts(spark):
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # invented languages of the same letters, each with a large vocabulary of its own
    vocabulary = {lang: ["".join(draw.choices(letters, weights, k=draw.randint(2, 9))) for _ in range(30_000)]
                  for lang, weights in (("aa", range(10, 36)), ("bb", range(35, 9, -1)))}
    make = lambda lang, n: " ".join(draw.choices(vocabulary[lang], k=n))
    known = ["aa", "bb"] * 40
    model = languages.fit(docs(spark, [make(x, 150) for x in known], lang=known))
    long = ["aa", "bb"] * 3
    got = languages.identify(docs(spark, [make(x, 400_000) for x in long]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == long
    assert all(r.score > 0.6 for r in got)


def test_pipeline_drops_unknown_languages_and_corrects_labels(spark):
    draw = random.Random(6)
    parts = {"aa": ["ka", "mo", "ri", "tan"], "bb": ["sch", "ung", "ein", "lich"], "cc": ["ñol", "ció", "dad", "yex"],
             "other": ["жэ", "що", "бы", "ґу"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    known = ["aa", "bb", "cc"] * 60
    # made-up labels: wrong, missing, and two for texts in a language that no label names
    texts = [make(x) for x in [*known, "aa", "bb", "other", "other"]]
    rows = docs(spark, texts, lang=[*known, "bb", None, "aa", None])
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, rows, "").collect()}
    assert got == dict(enumerate([*known, "aa", "bb"]))


def test_fingerprints(spark, texts):
    df = docs(spark, texts).withColumn("f", fingerprints.fingerprint(spark, "text"))
    rows = {r.doc_id: r for r in df.select(
        "doc_id", "f", fingerprints.resemblance("f", "f").alias("same"), fingerprints.distinct_shingles("f").alias("n")).collect()}
    assert rows[5].f == rows[6].f == rows[7].f == [] and rows[1].f == rows[10].f
    assert all(r.same == 1 for r in rows.values())
    assert rows[0].n == 56 and abs(rows[3].n - 396) < 150


def test_hosts(spark):
    urls = ["https://A.Good.example/x?y", "http://bad.example#z", "no scheme", None, "http://new.good.example/a/b",
            "http://x.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [(f"http://a.good.example/{i}", True) for i in range(40)] + [(f"http://bad.example/{i}", False) for i in range(40)]
    got = {r.page_id: r for r in hosts.judge(pages, spark.createDataFrame(seen, "url string, good boolean"), [
        hosts.Rule("block", "org", "/"), hosts.Rule("allow", "x.org", "/en/")]).collect()}
    assert (got[0].host, got[0].path, got[0].verdict, got[0].rule) == ("a.good.example", "/x", "allow", None)
    assert (got[1].host, got[1].path, got[1].verdict) == ("bad.example", "", "block")
    assert [(got[i].host, got[i].path) for i in (2, 3)] == [("", "")] * 2
    assert (got[5].rule, got[5].verdict) == ("x.org/en/", "allow")


def test_registered_domains_under_suffixes_of_several_labels(spark):
    wanted = {"a.b.foo.co.uk": ("foo.co.uk", "co.uk"), "foo.com.au": ("foo.com.au", "com.au"), "co.uk": ("co.uk", "co.uk"),
              "x.y.example.com": ("example.com", "com"), "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"),
              "localhost": ("localhost", "localhost"), "": ("", ""), "a.foo.com:8080": ("foo.com", "com")}
    rows = hosts.with_levels(spark.createDataFrame([(h,) for h in wanted], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == wanted
    seen = [(f"http://a.foo.co.uk/{i}", True) for i in range(40)] + [
        (f"http://s{n}.bad{n}.co.uk/{i}", False) for n in range(9) for i in range(40)]
    pages = spark.createDataFrame([(1, "http://b.foo.co.uk/"), (2, "http://b.bad1.co.uk/")], "page_id long, url string")
    got = hosts.judge(pages, spark.createDataFrame(seen, "url string, good boolean"), []).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "allow", 2: "block"}


def test_mixing_meets_targets(spark):
    cells = spark.createDataFrame([(s, l, None, 10 * (1 + i)) for i, (s, l) in enumerate(
        (s, l) for s in ("a", "b", None) for l in ("x", "y"))], "source string, lang string, topic string, tokens long")
    rows = mixing.rake(cells, {"source": {"a": 0.5}, "lang": {"x": 0.7}}).collect()
    share = lambda k, v: sum(r.weight for r in rows if r[k] == v)
    assert share("source", "a") == pytest.approx(0.5, abs=1e-3) and share("lang", "x") == pytest.approx(0.7, abs=1e-3)
    many = docs(spark, ["a b c"] * 900 + [None], source=["a", "b", None] * 300 + ["a"])
    kept = [r.source for r in mixing.mix(many, {"source": {"a": 0.6}}).collect()]
    assert kept.count("a") == 300 and 160 < len(kept) - 300 < 240


def test_tokens_and_forms_of_texts(spark):
    texts = {"": (0, "prose"), None: (0, "prose"), "a b\tc\nd": (4, "prose"), "é|é|é|": (1, "table"), "$#%!*& é": (2, "symbols"),
             "x" * 60 + "|": (1, "prose"), "  ": (3, "prose")}
    rows = docs(spark, list(texts)).select("text", mixing.token_count().alias("n"), mixing.form_of().alias("form")).collect()
    assert {r.text: (r.n, r.form) for r in rows} == texts


def test_mixing_without_any_wanted_value(spark):
    rows = docs(spark, ["a b"] * 5, lang=["x"] * 5).withColumnsRenamed({"label": "_source", "version": "__tokens"})
    assert mixing.mix(rows, {"lang": {"y": 1.0}}).count() == 0
    assert mixing.mix(rows, {"lang": {"x": 1.0}}).columns == rows.columns


def test_pipeline_stages_keep_other_columns(spark, texts):
    clashing = {"label": "row", "score": "kept_text", "version": "n_removed"}
    rows = docs(spark, [t for t in texts], lang=["aa"] * len(texts)).withColumnsRenamed(clashing)
    cut = corpus_pipeline.without_repeats(spark, rows, "")
    want = {i: kept if n else texts[i] for i, (_, n, kept) in removed(texts, 50).items()}
    got = {r.doc_id: r for r in cut.collect()}
    assert {i: r.text for i, r in got.items()} == {i: t for i, t in want.items() if t}
    assert cut.columns == rows.columns and all((r.row, r.n_chars) == ("x", len(r.text)) for r in got.values())
    first = corpus_pipeline.one_of_each(spark, rows, "")
    assert first.columns == rows.columns and first.where("doc_id IN (9, 10, 11)").count() == 0


def test_licenses(spark):
    isc = licenses.KNOWN["ISC"][0]
    got = licenses.scan(docs(spark, [
        "Copyright (c) 2001, made-up owner\n" + isc.upper().replace(",", " ,"), "text\nreleased under the MIT Licence!\nmore",
        isc + " but changed", None, "", "..."])).orderBy("doc_id").collect()
    assert [(r.license, r.notices) for r in got] == [("ISC", []), (None, ["MIT"]), *[(None, [])] * 4]


def test_whole_licenses_in_any_wrapping(spark):
    known = [(name, text) for name, text in licenses.known_texts() if len(text) > 400]
    assert {"MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause",
            "CC-BY-SA-4.0"} <= {name for name, _ in known}
    head = "The MIT License (MIT)\n\nCopyright (c) 2001 Made-up Owner\nAll rights reserved.\n\n"  # invented for the test
    wanted, copies = [], []
    for name, text in known:
        parts = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        for width in (40, 66, 72, 79, 100, 10**6):
            wanted.append(name)
            copies.append(head + "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in parts))
        wanted.append(name)
        copies.append(text)
    got = licenses.scan(docs(spark, copies)).orderBy("doc_id").collect()
    assert [r.license for r in got] == wanted


def clustered(spark, clusters, seed=8):
    rng = np.random.default_rng(seed)
    x = (np.repeat(rng.standard_normal((clusters, 16)), 40, axis=0) + 0.1 * rng.standard_normal((clusters * 40, 16))).astype(np.float32)
    return x, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").repartition(4)


def test_neighbours_are_found_at_default_settings(spark):
    x, df = clustered(spark, 100)
    loose = np.random.default_rng(9).standard_normal((2000, 16)).astype(np.float32)  # and vectors without clusters
    more = [(10_000 + i, v.tolist()) for i, v in enumerate(loose)] + [(1, None), (2, [0.0] * 16), (3, [1.0] * 5), (4, [])]
    more = spark.createDataFrame([(50_000 + i if i < 10 else i, v) for i, v in more], df.schema)
    every, ids = np.r_[x, loose].astype(np.float64), np.r_[np.arange(len(x)), 10_000 + np.arange(len(loose))]
    df = df.union(more)
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(got) == 60
    hits = 0
    for q, found in got.items():
        far = ((every - every[ids == q]) ** 2).sum(1)
        far[ids == q] = np.inf
        hits += len(found & set(ids[np.argsort(far)[:10]].tolist()))
    assert hits >= 0.95 * 600


def test_share_of_vectors_read_falls_as_clusters_are_added(spark):
    share = []
    for clusters in (50, 800):
        x, df = clustered(spark, clusters)
        centres, probes = neighbours.plan_lists(df, x, len(x), 10, 0.95)
        share.append(probes / len(centres))
    assert share[1] <= share[0] / 2


def test_neighbours_with_all_lists_are_exact(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((300, 20)).astype(np.float32)
    x[50:120] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (1000, [0.0] * 20), (1100, [float("nan")] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=5, lists=4, probes=4, caution=50.0).collect()
    exact = x.astype(float)
    for q in (0, 100, 200):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(300), far)) if i != q][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [v for _, v, _ in mine] == want and [s for _, _, s in mine] == [far[i] for i in want]
    assert {r.query_id for r in got} == {0, 100, 200}


def test_models_fit_on_few_rows_though_one_text_fills_the_table(spark, monkeypatch):
    draw = random.Random(9)
    rows = spark.createDataFrame([(" ".join(draw.choices("abcdefgh", k=9)), "aa") for _ in range(300)], "text string, lang string")
    for seed in range(30):  # a text that the sample takes
        rows = rows.unionByName(spark.range(1500).selectExpr(f"'copied text {seed}' AS text", "'bb' AS lang"))
    sizes = []
    collect = DataFrame.collect
    monkeypatch.setattr(type(rows), "collect", lambda df: sizes.append(len(out := collect(df))) or out)
    languages.fit(rows, per_language=500)
    quality.fit(rows, sample=8_000)
    assert max(sizes) <= 400


def test_quality_finds_reliable_voters():
    draw = np.random.default_rng(5)
    good = draw.random(20_000) < 0.7
    votes = np.stack([np.where(draw.random(20_000) < p, np.where(good, 1, -1), np.where(good, -1, 1)) for p in (0.95, 0.9, 0.6, 0.8)], 1)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((quality.estimate(patterns, counts)[at.ravel()] > 0.5) == good).mean() > 0.94


def test_empty_table(spark):
    none = docs(spark, [])
    assert repeats.remove_repeats(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix(none, {"lang": {"en": 0.5}}).count() == licenses.scan(none).count() == 0
    assert quality.score(none, quality.fit(none)).count() == 0
