"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand side by side in no vocabulary piece can never end up in
one piece, so a cut between them is certain.  Words are cut at all such places, each
fragment is encoded on its own, and the ids are put together again.  Fragments are short
and repeat far more often than words do, so most are encoded once per worker.
"""
from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wxcast.llm.pieces import Memo, PieceFile, plain_chunks

#: Entries of a worker's memos of text chunks and of fragments.
CHUNKS_KEPT, FRAGMENTS_KEPT = 300_000, 200_000

#: Parts up to which looking at all pairs is quicker than a heap of them.
SHORT_FRAGMENT = 40

#: Encoded texts that a worker gathers before it passes them on.
TEXTS_TOGETHER = 500


class Codec:
    """Encodes texts to ids and back."""

    def __init__(self, pieces: PieceFile) -> None:
        self._pieces = pieces
        self._rank = {pair: i for i, pair in enumerate(pieces.merges)}
        self._joined = {
            t[i : i + 2] for t in (p.removesuffix(pieces.end) for p in pieces.ids) for i in range(len(t) - 1)
        }
        self._fragments = Memo(self._encode_fragment, FRAGMENTS_KEPT)
        self._chunks = Memo(self._encode_chunk, CHUNKS_KEPT)
        self._text_of = {i: p for p, i in (pieces.ids | pieces.special).items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, pieces.special)) + ")") if pieces.special else None

    def fragments(self, word: str) -> list[str]:
        """``word`` cut at every certain boundary."""
        joined = self._joined
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in joined]
        if not cuts:
            return [word]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode_fragment(self, text: str) -> tuple[int, ...]:
        """Ids of a fragment; one that ends its word is followed by a space."""
        parts = list(text)
        if parts[-1] == " ":
            parts.pop()
            parts[-1] += self._pieces.end
        merged = self._merge_short(parts) if len(parts) <= SHORT_FRAGMENT else self._merge_long(parts)
        return tuple(map(self._pieces.ids.__getitem__, merged))

    def _merge_short(self, parts: list[str]) -> list[str]:
        """Merge the pair of lowest rank, the first of equal ones, until none is left; looks at all pairs each time."""
        rank, never = self._rank.get, len(self._rank)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        ranks.append(never)  # behind the last part there is no pair
        while (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i + 1 < len(parts):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts

    def _merge_long(self, parts: list[str | None]) -> list[str]:
        """The same for long fragments: pairs wait in a heap and parts know their neighbours.

        A merge then costs about the same in a fragment of any length.
        """
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        rank = self._rank.get
        waiting = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            lowest, i = heappop(waiting)
            j = after[i]
            # Merges make waiting pairs out of date.
            if parts[i] is None or j == len(parts) or rank((parts[i], parts[j])) != lowest:
                continue
            parts[i] += parts[j]
            parts[j], after[i] = None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts) and (r := rank((parts[left], parts[after[left]]))) is not None:
                    heappush(waiting, (r, left))
        return [p for p in parts if p is not None]

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for word in self._pieces.words(chunk):
            *inner, last = self.fragments(word)
            for fragment in inner:
                ids += self._fragments[fragment]
            ids += self._fragments[last + " "]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if self._special and "<" in text and self._special.search(text):
            parts = self._special.split(text)
            return [i for p in parts for i in ([self._pieces.special[p]] if p in self._pieces.special else self.encode(p))]
        return list(chain.from_iterable(map(self._chunks.__getitem__, plain_chunks(text))))

    def decode(self, ids) -> str:
        """Pieces as the vocabulary writes them, one space between each two."""
        return " ".join(map(self._text_of.__getitem__, ids))


#: A worker's codecs by vocabulary file, so that its tasks share their memos.
_CODECS: dict[str, Codec] = {}


def _codec(path: str, pieces) -> Codec:
    if path not in _CODECS:
        _CODECS[path] = Codec(pieces.value)
    return _CODECS[path]


def bpe_functions(spark: SparkSession, path: str):
    """Column functions ``encode(text)`` to ``array<int>`` and ``decode(ids)`` to text.

    ``path`` names the vocabulary file, read on the driver and broadcast (its size does not
    depend on the data).  NULL and empty texts encode to no ids; no or NULL ids decode to an
    empty text.  Strings of special tokens inside a text become those tokens.
    """
    pieces = spark.sparkContext.broadcast(PieceFile.load(path))

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path, pieces)
        text, ids = None, np.empty(0, np.int32)
        for batch in texts:
            for start in range(0, len(batch), TEXTS_TOGETHER):
                found = []
                for t in batch[start : start + TEXTS_TOGETHER]:
                    # Repeated rows of a mix follow each other and are encoded once.
                    if t != text:
                        text, ids = t, np.array(codec.encode(t or ""), np.int32)
                    found.append(ids)
                yield pd.Series(found, dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path, pieces)
        for batch in ids:
            yield pd.Series(["" if i is None else codec.decode(i.tolist()) for i in batch], dtype=object)

    return encode, decode


def digest_function(spark: SparkSession, path: str):
    """Column function from text to ``n_tokens`` and the digests of its ids and of the text decoded from them.

    Both digests are SHA-256 in lower-case hexadecimal digits; ids are written in decimals with one
    space between each two.  Ids and decoded texts stay in the worker that made them.
    """
    pieces = spark.sparkContext.broadcast(PieceFile.load(path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(path, pieces)
        for batch in texts:
            rows = []
            for text in batch:
                ids = codec.encode(text or "")
                written, decoded = " ".join(map(str, ids)), codec.decode(ids)
                rows.append((len(ids), sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests
