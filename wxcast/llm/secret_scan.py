"""Secrets in text: three fixed patterns and a character network over further candidates.

The patterns find assignments to secret names, access keys and long hexadecimal strings.
The network reads every other key-like string with its surroundings.  It is trained on the
patterns' own findings against ordinary strings, half of them with the text before them
blanked so that it also learns the shape of a secret, and it reports a candidate when its
calibrated probability passes a threshold that keeps the wanted recall on held-out findings.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.llm.samples import sample_by_id

#: Pattern kinds in the order in which spans that start together are listed; the network's come last.
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")

#: Strings that may be a key: 16 or more characters, a digit and a letter among them.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
_ORDINARY = re.compile(r"[^\s]{8,}")

#: Characters read before and from the start of a candidate.
BEFORE, INSIDE = 24, 40

#: Documents read for ordinary strings, windows of each label in a fit, and the share of held-out
#: findings that the threshold keeps.
TRAIN_ROWS, TRAIN_WINDOWS, RECALL = 6_000, 6_000, 0.98

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns' findings, in code points, end exclusive."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Key-like strings that overlap none of the ``known`` spans (which are in order)."""
    found, at, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        if not (_LETTER.search(m[0]) and _DIGIT.search(m[0])):
            continue
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach <= m.start():
            found.append((m.start(), m.end()))
    return found


def window(text: str, start: int, end: int, blank: bool = False) -> np.ndarray:
    """Codes of the characters before and in a candidate: 0 for none, 1 to 95 printable, 96 other."""
    before = "" if blank else text[max(0, start - BEFORE) : start]
    codes = np.zeros(BEFORE + INSIDE, np.int64)
    for offset, part in ((BEFORE - len(before), before), (BEFORE, text[start : min(end, start + INSIDE)])):
        codes[offset : offset + len(part)] = [o - 31 if 32 <= (o := ord(c)) < 127 else 96 for c in part]
    return codes


@dataclass
class CharNetwork:
    """Character vectors, one convolution, the maximum over places, and a logistic output."""

    letters: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.1

    WIDTH = 5

    @classmethod
    def new(cls, rng: np.random.Generator, size: int = 8, count: int = 24) -> CharNetwork:
        return cls(
            rng.normal(0, 0.5, (97, size)), rng.normal(0, 0.2, (cls.WIDTH * size, count)), np.zeros(count),
            rng.normal(0, 0.2, count),
        )

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.letters[codes]
        places = codes.shape[1] - self.WIDTH + 1
        return np.concatenate([seen[:, i : i + places] for i in range(self.WIDTH)], 2), seen

    def logits(self, codes: np.ndarray) -> np.ndarray:
        wide, _ = self._read(codes)
        return np.maximum(wide @ self.filters + self.shift, 0).max(1) @ self.out + self.bias

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        return 1 / (1 + np.exp(-(self.slope * self.logits(codes) + self.offset)))

    def learn(self, codes: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One gradient step of the logistic loss."""
        wide, _ = self._read(codes)
        active = np.maximum(wide @ self.filters + self.shift, 0)
        place, top = active.argmax(1), active.max(1)
        error = (1 / (1 + np.exp(-(top @ self.out + self.bias))) - y) / len(y)
        back = error[:, None] * self.out * (top > 0)
        at = wide[np.arange(len(y))[:, None], place]
        step_letters = np.zeros_like(self.letters)
        from_filters = (back[:, :, None] * self.filters.T[None]).reshape(len(y), -1, self.WIDTH, self.letters.shape[1])
        for i in range(self.WIDTH):
            np.add.at(step_letters, codes[np.arange(len(y))[:, None], place + i], from_filters[:, :, i])
        self.out = self.out - rate * (error @ top)
        self.bias -= rate * error.sum()
        self.filters = self.filters - rate * np.einsum("nfd,nf->df", at, back)
        self.shift = self.shift - rate * back.sum(0)
        self.letters = self.letters - rate * step_letters


def fit_network(codes: np.ndarray, y: np.ndarray, recall: float = RECALL, seed: int = 3) -> CharNetwork:
    """Fit on four fifths of the windows; calibrate and choose the threshold on the others.

    Without findings or without ordinary strings the network reports nothing.
    """
    rng = np.random.default_rng(seed)
    network = CharNetwork.new(rng)
    if min(y.sum(), len(y) - y.sum()) < 10:
        return network
    order = rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    for epoch in range(30):
        rng.shuffle(train)
        for i in range(0, len(train), 64):
            network.learn(codes[train[i : i + 64]], y[train[i : i + 64]], 0.5 if epoch < 20 else 0.1)
    logits = network.logits(codes[held])
    for _ in range(500):
        error = 1 / (1 + np.exp(-(network.slope * logits + network.offset))) - y[held]
        network.slope -= 0.05 * float((error * logits).mean())
        network.offset -= 0.05 * float(error.mean())
    found = network.probabilities(codes[held])[y[held] == 1]
    # The highest threshold that keeps the wanted share of held-out findings, never below even odds.
    network.threshold = max(0.5, float(np.quantile(found, 1 - recall))) if len(found) else 1.1
    return network


def _secret_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows of the patterns' findings."""
    for batch in batches:
        rows = []
        for draw, text in zip(batch["draw"], batch["text"]):
            text = text or ""
            spans = pattern_spans(text)
            if not spans:
                continue
            values = [(m.end() - len(m[2]), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
            secrets = values + [(a, b) for a, b, kind in spans if kind != "assign"]
            rows += [(draw, window(text, a, b, blank=i % 2 == 1)) for i, (a, b) in enumerate(secrets)]
        yield pd.DataFrame(rows, columns=["draw", "codes"])


def _ordinary_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows of up to four ordinary strings a document."""
    for batch in batches:
        rows = []
        for draw, text in zip(batch["draw"], batch["text"]):
            text = text or ""
            plain = [
                m.span() for m in _ORDINARY.finditer(text)
                if not (_LETTER.search(m[0]) and _DIGIT.search(m[0])) or "@" in m[0] or "://" in m[0]
            ]
            step = max(1, len(plain) // 4)
            rows += [(draw, window(text, a, b, blank=i % 2 == 1)) for i, (a, b) in enumerate(plain[::step][:4])]
        yield pd.DataFrame(rows, columns=["draw", "codes"])


def train_network(docs: DataFrame, rows: int = TRAIN_ROWS, windows: int = TRAIN_WINDOWS) -> CharNetwork:
    """Fit on at most ``windows`` windows of each label.

    Findings are rare, so they are drawn from those of all documents; ordinary strings are in
    nearly every text, so ``rows`` documents give enough of them.
    """
    sources = [(docs, _secret_windows), (sample_by_id(docs.select("doc_id", "text"), docs.select("doc_id"), rows), _ordinary_windows)]
    secrets, ordinary = [
        source.select(F.xxhash64("doc_id").alias("draw"), "text")
        .mapInPandas(read, "draw long, codes array<long>")
        .orderBy(F.xxhash64("draw", "codes"))
        .limit(windows)
        .toPandas()["codes"].to_list()
        for source, read in sources
    ]
    if not secrets or not ordinary:
        return CharNetwork.new(np.random.default_rng(0))
    return fit_network(np.stack(ordinary + secrets), np.repeat([0.0, 1.0], [len(ordinary), len(secrets)]))


def scan_secrets(docs: DataFrame, network: CharNetwork) -> DataFrame:
    """Spans of secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``found``, an array of (start, end, kind) in code points, in order of
    start and then of ``KINDS``.  NULL and empty texts have none.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, unsure = [], []
            for row, text in enumerate(batch["text"]):
                text = text or ""
                found.append(pattern_spans(text))
                unsure += [(row, a, b, window(text, a, b)) for a, b in candidates(text, found[-1])]
            for i in range(0, len(unsure), 4096):
                part = unsure[i : i + 4096]
                chances = network.probabilities(np.stack([w for *_, w in part]))
                for (row, a, b, _), chance in zip(part, chances):
                    if chance >= network.threshold:
                        found[row].append((a, b, "model"))
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in in_order(f)] for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": spans})

    schema = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {schema}, found array<struct<start: int, end: int, kind: string>>"
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
