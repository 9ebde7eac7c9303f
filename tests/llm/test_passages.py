"""Repeated passages against a direct version of their definition, on rows made up for the tests."""
from __future__ import annotations

import random

import numpy as np
import pytest

from wxcast.llm import repeated_passages as rp

DOCS = "doc_id long, text string, mark int, kept string, owner string"


def expected(rows, words):
    """(id, kept words) of every row that loses words; each window looks for itself in smaller ids."""
    least = {}
    for doc_id, text in rows:
        parts = (text or "").encode().split()
        for i in range(len(parts) - words + 1 if doc_id is not None else 0):
            window = tuple(parts[i : i + words])
            least[window] = min(doc_id, least.get(window, doc_id))
    found = set()
    for doc_id, text in rows:
        parts, gone = (text or "").encode().split(), set()
        for i in range(len(parts) - words + 1 if doc_id is not None else 0):
            if least[tuple(parts[i : i + words])] < doc_id:
                gone.update(range(i, i + words))
        if gone:
            found.add((doc_id, b" ".join(p for i, p in enumerate(parts) if i not in gone).decode()))
    return found


def kept(spark, rows, words):
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], DOCS)
    return {(r.doc_id, r.kept) for r in rp.without_repeats(docs, words).collect()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "w%d" % rng.randrange(3000)
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 75, 130, 400)]
    texts = [None, "", " \n ", "one", "é " * 60, "same " * 49, "same " * 50, "same " * 5000, "x y " * 55]
    for _ in range(60):
        parts = [word() for _ in range(rng.randrange(80))]
        for passage in rng.sample(passages, rng.randrange(3)):
            cut = rng.randrange(len(parts) + 1)
            parts[cut:cut] = passage[rng.randrange(3) :]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    texts += texts[5:30]  # exact copies
    rows = [*enumerate(texts), (None, texts[20]), (None, None), (3, "one"), (12, texts[12]), (40, texts[41])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("words", [2, 9, 50, 100])
def test_kept_words_equal_direct_search(spark, rows, words):
    assert kept(spark, rows, words) == expected(rows, words)


def test_windows_compared_in_many_chunks(spark, rows, monkeypatch):
    monkeypatch.setattr(rp, "CHUNK", 100)
    docs = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string").repartition(7)
    assert {(r.doc_id, r.kept) for r in rp.without_repeats(docs).collect()} == expected(rows, 50)


def test_no_documents(spark):
    assert kept(spark, [], 50) == set()


def test_words_keep_their_hash_across_blocks(monkeypatch):
    text = b" a bc\n" * 400 + b"long" * 300 + b" \xc3\xa9t\xc3\xa9"
    whole = rp.word_hashes(text)
    monkeypatch.setattr(rp, "TEXT_BLOCK", 7)
    assert (rp.word_hashes(text) == whole).all()
    assert len(set(whole.tolist())) == 4


def test_every_full_window_holds_a_chosen_one():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 2000, np.uint64)
    hashes[300:420] = hashes[300]
    chosen = rp.chosen_windows(hashes, 26)
    assert np.diff(np.r_[-1, chosen, len(hashes)]).max() <= 26
    # The choice depends on the neighbours alone.
    inner = range(525, 675)
    assert set(rp.chosen_windows(hashes[500:700], 26) + 500) & {*inner} == set(chosen.tolist()) & {*inner}
