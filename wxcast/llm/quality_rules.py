"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a root to a node
is a rule: a conjunction of comparisons.  A lasso logistic regression weighs the rules and
drops most of them; the rest is compiled into one Spark column expression, so scoring a
corpus is a single pass of built-in functions.
"""
from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.llm.samples import sample_by_id

#: Labelled documents of a fit.
TRAIN_ROWS = 20_000

#: Trees, their depth, and the weight of the lasso penalty.
TREES, DEPTH, PENALTY = 8, 3, 1e-3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
_SYMBOLS = "#$%&*|!@^~<>{}[]\\/=+_"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all are 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    count = F.greatest(F.size(words), F.lit(1))

    def share(letters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, letters, ""))) / chars

    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")) / count,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(count * F.lit(1.0)),
        "distinct_share": F.size(F.array_distinct(words)) / count,
        "repeats": F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++) \1(?![^\x20\x09-\x0D])")) / count,
        "upper_share": share(_UPPER),
        "symbol_share": share(_SYMBOLS),
        "digit_share": share("0123456789"),
        "stop_share": share(".,;:"),
        "line_share": share("\n"),
    }


@dataclass(frozen=True)
class Bound:
    """One comparison: the statistic is at most (or above) the bound."""

    name: str
    bound: float
    above: bool

    def column(self) -> Column:
        return self.holds(F.col(self.name))

    def holds(self, values):
        """The comparison on a Spark column or on an array."""
        return values > self.bound if self.above else values <= self.bound


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept."""

    rules: list[tuple[frozenset[Bound], float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over columns named as the statistics."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: frozenset[Bound]) -> Column:
    return reduce(and_, [t.column() for t in sorted(rule, key=lambda t: (t.name, t.bound, t.above))])


def _paths(node, names: list[str], path: frozenset[Bound] = frozenset()) -> set[frozenset[Bound]]:
    """The conjunctions that lead to each node below the root of a fitted tree."""
    found = {path} if path else set()
    if node.subtreeDepth():
        name, bound = names[node.split().featureIndex()], node.split().threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            # A later bound on the same side of the same statistic replaces a wider one.
            wider = {t for t in path if t.name == name and t.above == above}
            found |= _paths(child, names, path - wider | {Bound(name, bound, above)})
    return found


def fit_rules(known: DataFrame, names: list[str], seed: int = 5) -> RuleModel:
    """Fit on rows with the statistics ``names`` and ``label`` (0 or 1).

    With a single label, or none, the model has no rules and gives the share of good texts,
    kept off 0 and 1.
    """
    by_label = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    good, bad = by_label.get(1, 0), by_label.get(0, 0)
    if not good or not bad:
        return RuleModel([], math.log((good + 1) / (bad + 1)))
    vectors = VectorAssembler(inputCols=names, outputCol="_x").transform(known).select("label", "_x")
    forest = RandomForestClassifier(
        featuresCol="_x", numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=seed
    ).fit(vectors.coalesce(1))
    found = set().union(*(_paths(tree._java_obj.rootNode(), names) for tree in forest.trees))
    rules = sorted(found, key=lambda r: sorted((t.name, t.bound, t.above) for t in r))
    table = known.toPandas()
    held = np.array([np.logical_and.reduce([t.holds(table[t.name]) for t in r]) for r in rules], float)
    weights, intercept = lasso_logistic(held.reshape(len(rules), -1).T, table["label"].to_numpy(float), PENALTY)
    return RuleModel([(r, w) for r, w in zip(rules, weights) if w], intercept)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 2_000) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, the weights' absolute sum penalised.

    Accelerated proximal gradient steps; weights that the data do not need are exactly 0.
    """
    wide = np.c_[x, np.ones(len(x))]
    rate = 4 * len(x) / np.linalg.norm(wide, 2) ** 2
    free = np.r_[np.full(x.shape[1], penalty * rate), 0.0]
    w = ahead = np.zeros(wide.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = wide.T @ (1 / (1 + np.exp(-wide @ ahead)) - y) / len(y)
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - free, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    return w[:-1], float(w[-1])


def train_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> RuleModel:
    """Fit on at most ``rows`` labelled documents (``labels``: ``doc_id``, ``label``)."""
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    drawn = sample_by_id(docs.select("doc_id", "text"), known, rows)
    stats = text_statistics(F.col("text"))
    table = drawn.select(F.col("label").cast("int").alias("label"), *[c.cast("double").alias(n) for n, c in stats.items()])
    # At most ``rows`` rows of a dozen numbers: fitted from the driver's copy, not by reading texts again.
    local = docs.sparkSession.createDataFrame(table.toPandas(), table.schema)
    return fit_rules(local, list(stats))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    NULL and empty texts have all statistics at 0 and are scored like any other.
    """
    stats = text_statistics(F.col("text"))
    measured = docs.select("doc_id", *[c.cast("double").alias(n) for n, c in stats.items()])
    return measured.select("doc_id", model.score().alias("score"))
