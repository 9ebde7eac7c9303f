"""Passages that repeat across documents, found by doubling the length of the windows compared.

A passage counts when ``words`` consecutive words of one document also stand in another.
Comparing all such windows of a corpus would move one row per word.  Instead, levels of growing
length sort out most of them:

1. At the first level a few windows of every document are compared: those whose hash is the least
   among their neighbours.  The choice depends on the words alone, so that documents which share a
   whole passage also share a chosen window in it.
2. Only where a window repeats are windows of twice that length compared at the next level, until
   the full length is reached or no candidate is left.

At every level a task first compares its own documents.  What that settles needs no other task, and
of the windows with equal words one alone is sent on, so a passage that very many documents hold
reaches the shuffle at most once per chunk of a task.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Consecutive words that must agree, and the least length of a window worth comparing first.
WORDS, SHORTEST = 50, 16

#: Windows that a task compares among themselves at once.
CHUNK = 1_000_000

#: Bytes of a text that are hashed at once; words stay whole.
TEXT_BLOCK = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)
_LETTERS[_WHITE] = 0
_BASE, _SPREAD, _OTHER = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0xD6E8FEB86659FD93
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def lengths(words: int) -> list[int]:
    """Window lengths of the levels, each half of the next (rounded up), the last being ``words``."""
    levels = [words]
    while len(levels) < 2 or -(-levels[0] // 2) >= SHORTEST:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_SPREAD)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each; kept by the worker."""
    if len(_POWERS[0]) < n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, TEXT_BLOCK + 2), factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def word_hashes(text: bytes | np.ndarray) -> np.ndarray:
    """One hash per word of a text in UTF-8; words end at ASCII white space."""
    letters = np.frombuffer(text, np.uint8)
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(letters):
        end = start + TEXT_BLOCK
        while end < len(letters) and not _WHITE[letters[end]]:
            ahead = np.flatnonzero(_WHITE[letters[end : end + TEXT_BLOCK]])
            end += int(ahead[0]) if len(ahead) else TEXT_BLOCK
        block = letters[start:end]
        start = end
        edges = np.flatnonzero(np.diff(_WHITE[block], prepend=True, append=True))
        first, after = edges[::2], edges[1::2]
        powers, inverse = _powers(len(block) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[block] * powers[: len(block)])]
        parts.append(_mixed((sums[after] - sums[first]) * inverse[first]))
    return np.concatenate(parts)


def _slide(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every ``width`` neighbours, built by doubling; none where ``values`` are fewer."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = join(values[: max(0, len(values) - step)], values[step:])
        reach += step
    return values


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` words, each made of the hashes of two shorter windows."""
    return _slide(words, length, lambda a, b: _mixed(a * np.uint64(_BASE) + b))


def chosen_windows(hashes: np.ndarray, neighbours: int) -> np.ndarray:
    """Places of windows that have the least hash among some ``neighbours`` windows in a row."""
    if neighbours == 1 or len(hashes) < neighbours:
        return np.arange(len(hashes) if neighbours == 1 else 0)
    least = _slide(hashes, neighbours, np.minimum)
    beside = np.zeros(neighbours - 1, np.uint64)
    return np.flatnonzero(_slide(np.r_[beside, least, beside], neighbours, np.maximum) == hashes)


def _near(places: np.ndarray, length: int, words: int, n: int) -> np.ndarray:
    """Which of ``n`` full windows contain a window of ``length`` words at one of ``places``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(places - (words - length), 0), 1)
    np.add.at(change, np.minimum(places + 1, n), -1)
    return np.cumsum(change[:-1]) > 0


def _candidates(text: np.ndarray, words: int, level: int, places: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Windows of a text to compare at ``level``: two hashes and the first place of each distinct one.

    ``places`` are those of the windows that repeat at the level below, found in the same way.
    """
    hashes = word_hashes(text)
    length, full = lengths(words)[level], len(hashes) - words + 1
    if full < 1:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    found = window_hashes(hashes, length)
    at = chosen_windows(found, words - length + 1)
    if places is not None:
        # A window is of use inside a full one that contains a repeated shorter window.
        below = window_hashes(hashes, lengths(words)[level - 1])
        repeated = np.flatnonzero(np.isin(below, below[places]))
        use = np.flatnonzero(_near(repeated, lengths(words)[level - 1], words, full))
        at = at[np.searchsorted(use, at, "right") > np.searchsorted(use, at - (words - length))]
    _, first = np.unique(found[at], return_index=True)
    at = at[first]
    if length < words:
        return found[at], np.zeros(len(at), np.uint64), at
    # The last level decides, so it compares twice as many bits.
    return found[at], window_hashes(_mixed(hashes * np.uint64(_OTHER)), length)[at], at


_ROWS = ("hash", "more", "owner", "mark", "place", "alone")
_ROW_TYPE = ", ".join(f"{name} long" for name in _ROWS) + ", known boolean"


def _settled(parts: list[tuple[np.ndarray, ...]], last: bool) -> pa.RecordBatch:
    """Compare the windows of one chunk; rows that agree in ``hash``, ``more`` and ``alone`` remain to be compared.

    Of several equal windows those of the smallest owner go on with ``alone`` 0.  The others are
    ``known`` to repeat and get a number of their own there, which spreads them.
    """
    hashes, more, places, owners, marks = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((owners, more, hashes))
    a, b, by = hashes[order], more[order], owners[order]
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    sizes = np.diff(np.r_[starts, len(a)])
    later, known = np.empty(len(a), bool), np.empty(len(a), bool)
    later[order] = by != np.repeat(by[starts], sizes)
    # Below the last level the first window repeats as well, and other tasks must learn of it.
    known[order] = later[order] if last else np.repeat(by[starts] != by[starts + sizes - 1], sizes)
    alone = np.where(later, np.arange(1, len(later) + 1), 0)
    columns = [hashes.view(np.int64), more.view(np.int64), owners, marks, places, alone, known]
    return pa.record_batch([pa.array(c) for c in columns], names=[*_ROWS, "known"])


def _compare(words: int, level: int) -> Callable:
    """Function for ``mapInArrow`` from texts with an owner to the rows of their windows."""
    last, chunk = level == len(lengths(words)) - 1, CHUNK

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            owners, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("owner", "mark"))
            places = batch.column("places") if "places" in batch.schema.names else None
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                at = None if places is None else places[i].values.to_numpy(zero_copy_only=False)
                found = _candidates(text.as_buffer(), words, level, at)
                n = len(found[0])
                if n:
                    parts.append((*found, np.full(n, owners[i], np.int64), np.full(n, marks[i], np.int64)))
                    held += n
                if held >= chunk:
                    yield _settled(parts, last)
                    parts, held = [], 0
        if parts:
            yield _settled(parts, last)

    return compare


def _repeated(texts: DataFrame, words: int, level: int) -> DataFrame:
    """``owner``, ``mark`` and the ``places`` of their windows that repeat at ``level``.

    Below the last level a window repeats when two owners hold it, at the last one when a smaller
    owner holds it too.
    """
    rows = texts.mapInArrow(_compare(words, level), _ROW_TYPE)
    equal = Window.partitionBy("hash", "more", "alone")
    least, most = F.min("owner").over(equal), F.max("owner").over(equal)
    if level == len(lengths(words)) - 1:
        repeats = F.col("known") | (least < F.col("owner"))
    else:
        repeats = F.max("known").over(equal) | (least < most)
    found = rows.select("owner", "mark", "place", repeats.alias("repeats")).where("repeats")
    return found.groupBy("owner", "mark").agg(F.collect_set("place").alias("places"))


def kept_words(text: bytes, places: np.ndarray, words: int) -> bytes:
    """The words of a text outside all windows equal to those at ``places``, with one space between each two."""
    hashes = window_hashes(word_hashes(text), words)
    starts = np.flatnonzero(np.isin(hashes, hashes[places]))
    change = np.zeros(len(hashes) + words, np.int64)
    change[starts] += 1
    change[starts + words] -= 1
    gone = np.cumsum(change) > 0
    return b" ".join(word for word, out in zip(text.split(), gone) if not out)


def plain_words(text: Column) -> Column:
    """A text's words with one space between each two; none for NULL."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def count_words(plain: Column) -> Column:
    """Number of words of a text from ``plain_words``."""
    spaces = F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))
    return F.when(plain == "", 0).otherwise(spaces + 1).cast("long")


def text_mark(text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(text)


def without_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """What stays of the documents that lose words: ``doc_id``, ``mark`` (of the text) and ``kept``, a text.

    A word goes when it stands in a window of ``words`` words (2 at least) that a document with a
    smaller ``doc_id`` holds too, wherever there.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Documents that keep all their words have no row: those of fewer than
    ``words`` words, NULL or empty texts, and rows without an id, which take no words from others
    either.  Rows that repeat an id and a text are one document; rows that repeat an id with another
    text are judged each by itself, and neither takes words from the other.
    """
    docs = docs.where("doc_id IS NOT NULL AND length(text) > 0").select(
        "doc_id", "text", text_mark(F.col("text")).alias("mark")
    )
    # Of equal texts only the first is compared with others; its copies go as a whole.
    firsts = stored(
        docs.groupBy("mark", F.md5("text").alias("digest")).agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")),
        "first-copies",
    )
    copies = (
        docs.where(count_words(plain_words(F.col("text"))) >= words)
        .select("doc_id", "mark", F.md5("text").alias("digest"))
        .join(firsts.where("rows > 1"), ["mark", "digest"])
        .where("doc_id > first")
        .select("doc_id", "mark", F.lit("").alias("kept"))
        .distinct()
    )
    found = _repeated(docs.withColumn("owner", F.col("mark")), words, 0)
    suspects = found.join(firsts, "mark").select(F.col("first").alias("doc_id"), "mark", "places")
    texts, key = docs, ["doc_id", "mark"]
    for level in range(1, len(lengths(words))):
        texts = stored(texts.join(suspects, key).dropDuplicates(key), "repeated-passages")
        suspects = _repeated(texts.withColumnRenamed("doc_id", "owner"), words, level)
        suspects = suspects.withColumnRenamed("owner", "doc_id")
        texts = texts.drop("places")

    @F.pandas_udf("string")
    def keep(text: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([kept_words(t.encode(), p, words).decode() for t, p in zip(text, places)], dtype=object)

    return texts.join(suspects, key).select("doc_id", "mark", keep("text", "places").alias("kept")).unionByName(copies)
