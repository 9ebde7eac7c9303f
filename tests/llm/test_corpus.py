"""Corpus operators against direct versions of their definitions, on small rows made up for the tests."""
from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_root
from wxcast.llm import bpe, exact_dedup, jaccard_join, piece_counts, posting_lists, quality_rules, secret_scan
from wxcast.llm import source_mix, toxicity, url_filter
from wxcast.llm.components import connected_components
from wxcast.llm.pieces import PieceFile, plain_chunks

DOCS = "doc_id long, text string, source string, kept string, n int, component long"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with columns whose names clash with the operators' own."""
    rows = [(i, t, sources[i % len(sources)], "x", i, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    """Invented texts: copies, near copies, white space, empty, NULL and very long ones."""
    rng = random.Random(4)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 8, 40, 120]))) for _ in range(40)]
    texts = [None, "", " \t\n", "one", "One", "one  two", "long " * 30_000, *base, *base[:10]]
    for text in base:
        for _ in range(4):
            parts = text.split()
            for _ in range(rng.randrange(4)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append("  ".join(parts).upper())
    return texts


def linked(texts):
    """Smallest reachable index of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("frequent, block", [(32, 400_000), (2, 2_000)])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, monkeypatch, frequent, block):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", block)
    rows = jaccard_join.near_duplicates(documents(spark, odd_texts)).orderBy("doc_id").collect()
    root, sizes = linked(odd_texts)
    assert [r["component_id"] for r in rows] == root
    assert [r["n_shingles"] for r in rows] == sizes


def test_near_duplicates_of_texts_that_share_an_id(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    texts = [(5, one), (5, two), (7, one + " end"), (8, two + " end"), (3, two + " stop")]
    rows = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(3, 3), (5, 3), (5, 5), (7, 5), (8, 3)]


def test_pairs_of_frequent_tokens_find_similar_sets():
    rng = np.random.default_rng(1)
    for n in (2, 5, 20, 90, 700):
        base = rng.integers(0, 1 << 62, n)
        for _ in range(20):
            lost = rng.permutation(n)[: n // 10]
            other = np.delete(base, lost)
            both = [jaccard_join.index_entries(len(s), np.full(len(s), 99), np.sort(s)) for s in (base, other)]
            assert len(np.intersect1d(*both))


def test_components(spark):
    edges = [(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (20, 9)] + [(100, i) for i in range(101, 160)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {
        3: 3, 4: 3, 5: 3, 8: 8, 9: 8, 20: 8, **{i: 100 for i in range(100, 160)}
    }


def test_exact_groups(spark, odd_texts):
    rows = exact_dedup.exact_groups(documents(spark, odd_texts)).collect()
    solid = ["".join(c for c in t or "" if c not in exact_dedup.WHITE_SPACE) for t in odd_texts]
    for row in rows:
        same = [i for i, s in enumerate(solid) if s == solid[row["doc_id"]]]
        keep = min(same, key=lambda i: (-len(odd_texts[i] or ""), i))
        digest = hashlib.sha256(solid[row["doc_id"]].encode()).hexdigest()
        assert row[1:] == (keep, len(same), row["doc_id"] == keep, digest)
    assert len(rows) == len(odd_texts)


def test_copies_without_an_id_take_no_others_with_them(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a  b"), (1, "a b"), (2, "ab"), (None, "c")], "doc_id long, text string")
    assert corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path)).collect() == [(1, "a b")]


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, ["w " * rng.randrange(1, 30) for _ in range(3000)] + [None, ""], ("a", "b", "c", "d", None))
    mix = source_mix.mix_sources(docs)
    rows = mix.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted(rows) == sorted(mix.join(docs.select("doc_id", "source"), "doc_id").collect())
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)


def test_address_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("www.bad.com", "/x/", "allow")], "host string, path string, verdict string"
    )
    urls = {
        "http://BAD.com/x/1?q": ("bad.com/x/", "block"), "https://a.bad.com/x/": ("bad.com/x/", "block"),
        "https://www.bad.com/x/y": ("www.bad.com/x/", "allow"), "http://bad.com/x": ("com/", "allow"),
        "http://notbad.com/x/": ("com/", "allow"), "http://com": (None, "allow"), "bad.com/x/": (None, "allow"),
        "": (None, "allow"), None: (None, "allow"), "http://a.org/" + "x/" * 5000: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.judge_addresses(pages, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == list(urls.values())


def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = ["Don't <|endoftext|>we'll", "ΑΣ ΣΑΣ. İß é", "a\x1cb \x85 x　y", "日本語 🎉👩‍👧 ½", "a" * 3000, "", None]


def test_encoding_equals_the_library(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    library, texts = tokenizers.Tokenizer.from_file(vocabulary()), ODD + odd_texts
    encode, decode = bpe.bpe_functions(spark, vocabulary())
    rows = documents(spark, texts).select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_greedy_matching(spark, odd_texts):
    words = PieceFile.load(vocabulary())
    end = piece_counts.END
    known = {p.removesuffix(words.end) + end if p.endswith(words.end) else p for p in words.ids}

    def greedy(word):
        rest, n = word + end, 0
        while rest and rest != end:
            rest = rest[next(k for k in range(min(len(rest), 90), 0, -1) if rest[:k] in known) :]
            n += 1
        return n

    texts = ODD + odd_texts[:30]
    count = piece_counts.piece_count(spark, vocabulary())
    for row in documents(spark, texts).select("doc_id", count("text").alias("n")).collect():
        assert row["n"] == sum(greedy(w) for c in plain_chunks(texts[row["doc_id"]] or "") for w in words.words(c))


def test_secret_patterns_and_odd_rows(spark):
    # Made-up credentials.
    text = 'é Password: "abc123x" token=ab AKIA' + "Q" * 16 + " " + "0123456789abcdef" * 2
    docs = documents(spark, [text, None, "", "x " * 50_000])
    network = secret_scan.CharNetwork.new(np.random.default_rng(0))
    rows = secret_scan.scan_secrets(docs, network).select(secret_scan.span_text(F.col("found"))).collect()
    assert [r[0] for r in rows] == ["assign:2:20,access:31:51,hex:52:84", "", "", ""]


def test_network_tells_secrets_from_words():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(400)]
    keys = ["".join(rng.choices("ABCDEFGH0123456789", k=20)) for _ in range(400)]
    codes = np.stack([secret_scan.window(t, 0, len(t)) for t in words + keys])
    network = secret_scan.fit_network(codes, np.repeat([0.0, 1.0], 400))
    found = network.probabilities(codes) >= network.threshold
    assert found[400:].mean() > 0.95 and found[:400].mean() < 0.05


def test_network_learns_from_rare_findings(spark):
    # Made-up credentials in 40 of 4,000 texts, of which 200 are read for ordinary strings.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=12)) for _ in range(8)) for _ in range(4000)]
    for i in range(0, 4000, 100):
        texts[i] += " token=" + "".join(rng.choices("ABCDEFGH0123456789", k=20))
    network = secret_scan.train_network(documents(spark, texts), rows=200)
    assert network.threshold <= 1


def test_learned_scores_on_held_out_labels(spark):
    root = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    seen, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rules = quality_rules.train_rules(docs, seen.withColumnRenamed("quality", "label"))
    right = quality_rules.score_quality(docs, rules).join(held, "doc_id").select(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
    graded = toxicity.grade_documents(docs, toxicity.train_severity(docs, seen)).join(held.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    shares = dict(graded.groupBy("label").agg(F.avg(F.col("is_toxic").cast("int"))).collect())
    assert shares[1] > 0.85 and shares[0] < 0.02


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 8)).astype("float32")
    points[100:160] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = posting_lists.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    wide, hits = points.astype(float), 0
    assert set(got["query_id"]) == set(range(0, 3000, 100))
    for query, found in got.groupby("query_id"):
        apart = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(len(wide)), apart))[:10]
        hits += len(set(best) & set(found["vec_id"]))
        assert list(found["rank"]) == list(range(1, 11))
        assert np.allclose(found["score"], apart[found["vec_id"]], rtol=1e-12)
        if query in (0, 100):
            assert list(found["vec_id"]) == list(best)
    assert hits >= 0.9 * 10 * 30


def test_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int, toxic int")
    assert exact_dedup.exact_groups(docs).count() == 0
    assert jaccard_join.near_duplicates(docs).count() == 0
    assert source_mix.mix_sources(docs).count() == 0
    assert quality_rules.score_quality(docs, quality_rules.train_rules(docs, labels)).count() == 0
    assert toxicity.grade_documents(docs, toxicity.train_severity(docs, labels)).count() == 0
    assert secret_scan.scan_secrets(docs, secret_scan.train_network(docs)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert posting_lists.nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_very_long_words_encode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec, library = bpe.Codec(PieceFile.load(path)), Tokenizer.from_file(path)
    rng = random.Random(3)
    for text in ["a" * 3001, "ab" * 900, "é" * 500, "".join(rng.choices("aeinrst", k=4000))]:
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids
    assert len(codec.encode("a" * 300_000)) > 1000


def test_index_entries_come_from_arrays_of_numbers_and_few_sets_at_a_time():
    rng = np.random.default_rng(3)
    tokens = [np.unique(rng.integers(0, 1 << 60, 40)) for _ in range(1200)]
    holders = [rng.integers(2, 60, len(t)) for t in tokens]
    sets = pd.DataFrame({"id": range(1200), "n": [len(t) + 3 for t in tokens], "holders": holders, "tokens": tokens})
    parts = list(jaccard_join._entries(iter([sets])))
    assert max(map(len, parts)) <= jaccard_join.SETS_TOGETHER
    got = pd.concat(parts)
    assert got["id"].tolist() == list(range(1200)) and set(got["own"]) == {3}
    for n, h, t, entry in zip(sets["n"], holders, tokens, got["entry"]):
        assert entry.tolist() == jaccard_join.index_entries(n, h, t).tolist()
