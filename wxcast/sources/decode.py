"""Distributed decoding of raw grid files and archives with a caller-supplied decoder.

The decoder is a per-file helper (for example a GRIB library binding):
``decoder(path, data: bytes) -> iterable of dicts`` with the message fields
(``message_no, forecast_time, step_id, short_name, level_type, level,
units, geometry, values``).  Spark lists and reads the files
(``binaryFile``), spreads them over tasks and collects the decoded
messages; an optional ``selector(message) -> bool`` drops unwanted fields
before their values are kept, since the optimizer cannot look inside the
decoder.  Tar archives are streamed member by member without unpacking.
"""
from __future__ import annotations

import io
import tarfile
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.sources.grid import MESSAGES_SCHEMA

Decoder = Callable[[str, bytes], Iterable[dict]]
FIELDS = [f.name for f in MESSAGES_SCHEMA.fields]


def _rows(path: str, messages: Iterable[dict], selector) -> list[dict]:
    out = []
    for m in messages:
        if selector is not None and not selector(m):
            continue
        row = {k: m.get(k) for k in FIELDS}
        row["path"] = path
        out.append(row)
    return out


def decode_files(spark: SparkSession, pattern: str, decoder: Decoder, selector=None) -> DataFrame:
    """Decode every file matching ``pattern`` into message rows (one task per file batch)."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(_rows(path, decoder(path, bytes(content)), selector))
            yield pd.DataFrame(rows, columns=FIELDS)

    return files.mapInPandas(run, MESSAGES_SCHEMA)


def decode_archives(spark: SparkSession, pattern: str, decoder: Decoder, selector=None, member_filter=None) -> DataFrame:
    """Decode the members of tar archives; a message's path is ``archive::member``."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with tarfile.open(fileobj=io.BytesIO(bytes(content)), mode="r:*") as tar:
                    for member in tar:
                        if not member.isfile() or (member_filter is not None and not member_filter(member.name)):
                            continue
                        data = tar.extractfile(member).read()
                        name = f"{path}::{member.name}"
                        rows.extend(_rows(name, decoder(name, data), selector))
            yield pd.DataFrame(rows, columns=FIELDS)

    return files.mapInPandas(run, MESSAGES_SCHEMA)


def read_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """Whole text documents (one row per file) as (path, xml), for the XML observation jobs."""
    return spark.read.format("binaryFile").load(pattern).select("path", F.decode("content", "UTF-8").alias("xml"))
