"""Generic table reshaping used across jobs: tagged unions, unpivots, splits, user rules."""
from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tagged_union(frames: dict[str, DataFrame], tag_col: str = "origin") -> DataFrame:
    """Stack tables by column name, keeping duplicates and tagging each row's origin."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def metrics_unpivot(df: DataFrame, ids: list[str], values: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Wide score columns to (variable, value) rows."""
    return df.unpivot(ids, values, name, value)


def date_split(df: DataFrame, ranges: dict[str, tuple[str, str]], time_col: str = "forecast_time", col: str = "split") -> DataFrame:
    """Half-open time ranges to a split label; rows outside every range are dropped."""
    label = F.lit(None).cast("string")
    for name, (a, b) in ranges.items():
        inside = (F.col(time_col) >= F.to_timestamp(F.lit(a))) & (F.col(time_col) < F.to_timestamp(F.lit(b)))
        label = F.when(inside, F.lit(name)).otherwise(label)
    return df.withColumn(col, label).where(F.col(col).isNotNull())


# The default experiment split: train, validation and test run ranges.
DEFAULT_SPLIT = {
    "train": ("2019-01-01", "2020-07-01"),
    "validation": ("2020-07-01", "2020-12-01"),
    "test": ("2020-12-01", "2021-12-01"),
}


@dataclass(frozen=True)
class ColumnRule:
    """Rename-and-convert rule: ``output = conversion(input)``; a required rule drops rows without it."""

    input: str
    output: str
    conversion: Callable[[Column], Column] = lambda c: c
    required: bool = False


def apply_rules(df: DataFrame, rules: list[ColumnRule], keep: list[str] | None = None) -> DataFrame:
    """Compile user rules into one ``select``; inputs missing from ``df`` count as NULL."""
    present = set(df.columns)
    needed = F.lit(True)
    cols = [F.col(c) for c in (keep or [])]
    for r in rules:
        src = F.col(r.input) if r.input in present else F.lit(None).cast("double")
        cols.append(r.conversion(src).alias(r.output))
        if r.required:
            needed &= src.isNotNull()
    return df.where(needed).select(*cols)


def transform_chain(df: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply table transforms in order."""
    return reduce(lambda acc, f: acc.transform(f), steps, df)
