"""Severity of toxic language by cumulative-link ordinal regression.

Documents have ordered grades: 0 clean, 1 toxic, 2 severely toxic.  One weight per sparse
text feature is shared by all thresholds between grades, so P(grade > k) is the logistic
function of score minus threshold k.  Features are words and word beginnings, each at three
levels: present at all, or at least once in so many words.  The result is the expected grade.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxcast.llm.pieces import Memo
from wxcast.llm.samples import sample_by_id
from wxcast.llm.storage import stored

#: Labelled documents, features and gradient steps of a fit.
TRAIN_ROWS, FEATURES, STEPS = 8_000, 600, 400

#: A feature is dense when it occurs at least once in so many words.
DENSITIES = (200, 80)

#: Lengths of word beginnings that are features.
BEGINNINGS = (4, 5, 6, 7)

_WORD = re.compile(r"[^\W\d_]+")


def _parts(word: str) -> set[str]:
    return {word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)}


def _levels(count: int, words: int) -> int:
    """Highest level of a feature that occurs ``count`` times in ``words`` words."""
    return sum(count * d >= words for d in DENSITIES)


@dataclass
class SeverityModel:
    """Weights by feature part and level, and the thresholds between grades."""

    weights: dict[str, np.ndarray]
    thresholds: np.ndarray

    def parts(self, word: str) -> tuple[str, ...]:
        return tuple(p for p in _parts(word) if p in self.weights)

    def above(self, text: str, parts_of) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        words = _WORD.findall(text.lower())
        found: Counter = Counter()
        for word, n in Counter(words).items():
            for part in parts_of[word]:
                found[part] += n
        score = sum(self.weights[p][: _levels(n, len(words)) + 1].sum() for p, n in found.items())
        return 1 / (1 + np.exp(self.thresholds - score))


def text_features(text: str | None) -> set[tuple[str, int]]:
    """The parts of a text's words, at each level that they reach."""
    words = _WORD.findall((text or "").lower())
    found: Counter = Counter()
    for word, n in Counter(words).items():
        for part in _parts(word):
            found[part] += n
    return {(p, k) for p, n in found.items() for k in range(_levels(n, len(words)) + 1)}


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and how many clean texts have each feature, summed over some texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            counts: dict[tuple[str, int], list[int]] = {}
            some = batch.iloc[start : start + 200]
            for text, toxic in zip(some["text"], some["toxic"]):
                for feature in text_features(text):
                    counts.setdefault(feature, [0, 0])[toxic] += 1
            yield pd.DataFrame(
                [(p, k, clean, toxic) for (p, k), (clean, toxic) in counts.items()],
                columns=["part", "level", "clean", "toxic"],
            )


def telling_features(drawn: DataFrame, most: int = FEATURES) -> list[tuple[str, int]]:
    """The features that are most over-represented in toxic texts (``text``, ``toxic``)."""
    sizes = drawn.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return []
    counts = drawn.mapInPandas(_feature_counts, "part string, level int, clean long, toxic long")
    counts = counts.groupBy("part", "level").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    gap = (F.col("toxic") / sizes["toxic"] - F.col("clean") / sizes["clean"]) / F.sqrt(F.col("toxic") + F.col("clean") + 2)
    best = counts.where("toxic > 4").orderBy(gap.desc(), "part", "level").limit(most)
    return [(r["part"], r["level"]) for r in best.collect()]


def fit_severity(
    chosen: list[tuple[str, int]], x: np.ndarray, toxic: np.ndarray, penalty: float = 2e-4
) -> SeverityModel:
    """Fit the model on the presence ``x`` of the ``chosen`` features in texts labelled 0 or 1.

    Grades split the toxic texts at their median number of telling features.  Without texts of
    both labels no text is toxic.
    """
    if len(set(toxic.tolist())) < 2:
        return SeverityModel({}, np.array([20.0, 21.0]))
    richness = x.sum(1)
    grade = toxic * (1 + (richness > np.median(richness[toxic == 1])))
    w, low, gap = np.zeros(x.shape[1]), 2.0, 0.0
    slopes = np.zeros(x.shape[1] + 2), np.zeros(x.shape[1] + 2)
    for step in range(1, STEPS + 1):
        edges = np.array([low, low + np.exp(gap)])
        p = 1 / (1 + np.exp(edges - (x @ w)[:, None]))
        upper, lower = np.c_[np.ones(len(x)), p], np.c_[p, np.zeros(len(x))]
        rows = np.arange(len(x))
        chance = np.maximum(upper[rows, grade] - lower[rows, grade], 1e-9)
        d = p * (1 - p) / chance[:, None]
        # Slope of the loss in the score as seen from either threshold: its own grade lies above or below.
        by_edge = np.stack([np.where(grade == k + 1, -d[:, k], np.where(grade == k, d[:, k], 0)) for k in (0, 1)], 1)
        slope = np.r_[
            x.T @ by_edge.sum(1) / len(x) + penalty * w,
            -by_edge.sum() / len(x),
            -by_edge[:, 1].sum() / len(x) * np.exp(gap),
        ]
        slopes = 0.9 * slopes[0] + 0.1 * slope, 0.99 * slopes[1] + 0.01 * slope**2
        move = 0.1 * (slopes[0] / (1 - 0.9**step)) / (np.sqrt(slopes[1] / (1 - 0.99**step)) + 1e-8)
        w, low, gap = w - move[:-2], low - move[-2], gap - move[-1]
    weights: dict[str, np.ndarray] = {}
    for (part, level), value in zip(chosen, w):
        weights.setdefault(part, np.zeros(len(DENSITIES) + 1))[level] = value
    return SeverityModel(weights, np.array([low, low + np.exp(gap)]))


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents (``labels``: ``doc_id``, ``toxic``)."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = stored(sample_by_id(docs.select("doc_id", "text"), known, rows).select("text", "toxic"), "toxicity-sample")
    chosen = telling_features(drawn)
    place = {feature: i for i, feature in enumerate(chosen)}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [[place[f] for f in text_features(t) if f in place] for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": held})

    texts = drawn.mapInPandas(present, "toxic int, held array<int>").toPandas()
    x = np.zeros((len(texts), len(chosen)), np.float32)
    for row, held in enumerate(texts["held"]):
        x[row, np.asarray(held, int)] = 1
    return fit_severity(chosen, x, texts["toxic"].to_numpy(np.int64))


#: Documents that are at least so likely to be toxic count as toxic.
TOXIC_FROM = 0.2

#: A worker's memo of the telling parts of words.
MEMO_WORDS = 200_000


def severity_function(model: SeverityModel):
    """Column function from text to a struct of ``severity`` (expected grade, 0 to 2) and ``toxic`` (0 to 1).

    NULL and empty texts have no features and are judged like any text without them.
    """

    @F.pandas_udf("severity double, toxic double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts_of = Memo(model.parts, MEMO_WORDS)
        for batch in texts:
            above = np.array([model.above(t or "", parts_of) for t in batch]).reshape(-1, 2)
            yield pd.DataFrame({"severity": above.sum(1), "toxic": above[:, 0]})

    return grade


def grade_documents(docs: DataFrame, model: SeverityModel, at_least: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``severity``, ``toxic`` (probability) and ``is_toxic`` for every row of ``docs``."""
    graded = docs.select("doc_id", severity_function(model)("text").alias("g"))
    return graded.select("doc_id", "g.severity", "g.toxic", (F.col("g.toxic") >= at_least).alias("is_toxic"))
