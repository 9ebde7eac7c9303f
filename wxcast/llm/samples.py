"""Bounded, repeatable samples for fitting models."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_id(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the ``rows`` ids of lowest hash in ``ids``.

    ``ids`` may carry further columns, such as labels, that the result keeps.  At most ``rows``
    small rows are broadcast, so the size of the tables does not matter.
    """
    drawn = ids.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id")
