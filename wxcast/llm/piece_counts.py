"""Token counts by greedy longest match in linear time.

Counting needs no pieces, only how many there are.  The vocabulary becomes a trie whose
nodes carry a failure link and the number of pieces that following the link completes, so
each character of a word is read once, whatever the length of the pieces.
"""
from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wxcast.llm.pieces import Memo, PieceFile, plain_chunks

#: Entries of a worker's memo of text chunks.
CHUNKS_KEPT = 300_000

#: Stands for the end of a word, as a character that no byte letter equals.
END = "\x00"


class LongestMatchCounter:
    """Number of pieces that greedy longest match cuts a word into."""

    def __init__(self, pieces: list[str]) -> None:
        """``pieces`` end with ``END`` where they can only end a word.

        Other pieces can stand anywhere: where one of them comes last, the end counts nothing.
        """
        self._next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in [*pieces, END]:
            node = 0
            for letter in piece:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    whole.append(False)
                node = self._next[node][letter]
            whole[node] = True
        self._link: list[int | None] = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, node in self._next[parent].items():
                queue.append(node)
                if whole[node]:
                    self._link[node], self._popped[node] = 0, int(parent != 0 or letter != END)
                    continue
                at, popped = self._link[parent], self._popped[parent]
                while at is not None and letter not in self._next[at]:
                    popped += self._popped[at]
                    at = self._link[at]
                if at is not None:
                    self._link[node], self._popped[node] = self._next[at][letter], popped

    def count(self, word: str) -> int:
        """Pieces of ``word`` with its end; 1 (an unknown piece) when no pieces spell it."""
        node, count = 0, 0
        for letter in word + END:
            while letter not in self._next[node]:
                if self._link[node] is None:
                    return 1
                count += self._popped[node]
                node = self._link[node]
            node = self._next[node][letter]
        while node:
            if self._link[node] is None:
                return 1
            count += self._popped[node]
            node = self._link[node]
        return count


#: A worker's counts by vocabulary file, so that its tasks share them.
_COUNTS: dict[str, Memo] = {}


def _counts(path: str, pieces) -> Memo:
    if path not in _COUNTS:
        words = pieces.value
        counter = LongestMatchCounter(
            [p.removesuffix(words.end) + END if p.endswith(words.end) else p for p in words.ids]
        )
        _COUNTS[path] = Memo(lambda chunk: sum(map(counter.count, words.words(chunk))), CHUNKS_KEPT)
    return _COUNTS[path]


def piece_count(spark: SparkSession, path: str):
    """Column function from text to its number of greedy longest-match pieces.

    ``path`` names the vocabulary file, read on the driver and broadcast (its size does not
    depend on the data).  NULL and empty texts have 0 pieces.
    """
    pieces = spark.sparkContext.broadcast(PieceFile.load(path))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _counts(path, pieces)
        for batch in texts:
            yield pd.Series([sum(map(counts.__getitem__, plain_chunks(t or ""))) for t in batch], dtype="int64")

    return count
