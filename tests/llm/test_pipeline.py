"""Each stage of the corpus pipeline on rows made up for the tests, with NULLs, repeated rows and repeated ids."""
from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as cp
from tests.conftest import data_root
from wxcast.llm.queries import vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(12)
    return [" ".join("w%d" % rng.randrange(900) for _ in range(200)) for _ in range(12)]


def kept(df):
    return sorted((r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go_and_clean_ones_stay(spark):
    root = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    odd = frame(spark, [(-1, None, None), (-2, "", "a"), (-2, "", "a"), (None, "plain words", "a")])
    left = cp.reject_toxic(spark, docs.union(odd), root)
    assert left.schema == docs.schema
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    known = {r.doc_id: r.toxic for r in labels.collect()}
    assert {-1, -2, None} <= ids
    clean, toxic = ([i for i, label in known.items() if label == wanted] for wanted in (0, 1))
    assert sum(i in ids for i in clean) >= 0.98 * len(clean)
    assert sum(i not in ids for i in toxic) >= 0.85 * len(toxic)


def test_one_of_each_equal_text_stays(spark, prose):
    rows = [(1, prose[0], "a"), (2, prose[0] + " ", "a"), (3, None, None), (4, " ", "a"), (5, prose[1], "a"), (5, prose[1], "a"), (5, prose[2], "b"), (None, prose[3], "a")]
    assert kept(cp.drop_exact_copies(spark, frame(spark, rows), "")) == sorted([(2, prose[0] + " "), (4, " "), (5, prose[1]), (5, prose[2])])


def test_near_duplicates_are_told_apart_by_text_when_ids_repeat(spark, prose):
    near = prose[0].replace(" w", " W", 1) + " end"
    rows = [(3, prose[0], "a"), (7, near, "a"), (7, prose[1], "a"), (8, prose[1] + " end", "b"), (9, None, None), (10, "", "a"), (11, "one", "a"), (None, prose[4], "a")]
    left = kept(cp.drop_near_duplicates(spark, frame(spark, rows).where("text IS NOT NULL"), ""))
    assert left == sorted([(3, prose[0]), (7, prose[1]), (10, ""), (11, "one")])
    assert [r.doc_id for r in cp.drop_near_duplicates(spark, frame(spark, rows), "").where("text IS NULL").collect()] == [9]


def test_mix_repeats_whole_rows(spark, prose):
    rows = [(i, prose[i % 12], s) for i, s in enumerate(["a"] * 60 + ["b"] * 30 + [None] * 10)] + [(200, None, "a"), (201, "", "b")]
    docs = frame(spark, rows)
    mixed = cp.mix_by_source(spark, docs, "")
    assert mixed.schema == docs.schema
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 2 and sum(counts.values()) == pytest.approx(150, abs=8)
    assert mixed.join(docs, docs.columns[:2], "left_anti").where("text IS NOT NULL").count() == 0


def test_every_row_of_the_mix_is_encoded(spark, prose):
    texts = [prose[0], prose[0], None, "", prose[1], "x" * 70_000, prose[0]]
    found = cp.encode_texts(spark, frame(spark, [(i, t, "a") for i, t in enumerate(texts)]).coalesce(1), "")
    library = Tokenizer.from_file(vocabulary_path())
    got = {r.doc_id: r.token_ids for r in found.collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


@pytest.mark.parametrize("stage", [f for _, f in cp.STAGES[1:]])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, frame(spark, []), "").count() == 0
