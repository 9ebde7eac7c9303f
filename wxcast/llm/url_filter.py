"""Allow and block rules for page addresses, found through a blocked Bloom filter.

A rule is a host with all its subdomains and a path prefix that ends with a slash.  An
address can only match the canonical keys made of one of its host suffixes and one of its
path prefixes.  Each key is tested against a blocked Bloom filter of the listed rules: one
64-bit word per block, all bits of a key in one word.  Possible hits go to an exact hash
join with the rules, which removes the filter's false positives.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the filter; it is broadcast, so this bounds its size whatever the list holds.
BLOCKS = 1 << 16

#: Bits set for each key, all in one word.
BITS = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty when it is NULL or has no ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _ADDRESS, 1), _UPPER, _LOWER), F.regexp_extract(text, _ADDRESS, 2)


def _place(key: Column) -> tuple[Column, Column]:
    """The block of a key and the bits that it sets in the block's word."""
    code = F.xxhash64(key)
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(code, 16 + 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(code, F.lit(BLOCKS)).cast("int"), mask


def bloom_words(keys: DataFrame) -> DataFrame:
    """The filter's non-zero words (``block``, ``word``) for the listed ``key`` values."""
    block, mask = _place(F.col("key"))
    return keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("word"))


def _heads(parts: Column, most: int) -> Column:
    """The path up to and including each of its first ``most`` slashes."""
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(most))),
        lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")),
    )


def _tails(parts: Column, most: int) -> Column:
    """The host's last 1 to ``most`` labels."""
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most))),
        lambda i: F.array_join(F.slice(parts, -i, i), "."),
    )


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` (ending with a slash) and ``verdict``.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path of the rule, or NULL) and ``verdict``; an address
    that no rule fits gets ``otherwise``.  NULL addresses and those without ``://`` have an empty
    host and path.  Of equally long rules the first in code point order wins.  Repeated rows are
    judged alike; other columns are ignored.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict", "host", "path")
    # No key with more labels or slashes than any rule can be listed.
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("slashes")
    ).first()
    host, path = address_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = _tails(F.split("host", r"\."), depth["labels"] or 1)
    paths = _heads(F.split("path", "/"), depth["slashes"] or 1)
    keys = (
        judged.where(F.col("path").startswith("/") & (F.col("host") != ""))
        .select("page_id", "host", "path", F.explode(hosts).alias("tail"), paths.alias("heads"))
        .select("page_id", "host", "path", "tail", F.explode("heads").alias("head"))
        .select("page_id", "host", "path", F.concat("tail", "head").alias("key"))
    )
    block, mask = _place(F.col("key"))
    possible = (
        keys.withColumn("block", block)
        .withColumn("mask", mask)
        .join(F.broadcast(bloom_words(listed)), "block")
        .where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))
        .select("page_id", "host", "path", "key")
    )
    longest = F.struct((-F.length("key")).alias("shorter"), F.col("key").alias("rule"), "verdict")
    found = (
        possible.join(listed.select("key", "verdict"), "key")
        .groupBy("page_id", "host", "path")
        .agg(F.min(longest).alias("best"))
        .select(F.col("page_id").alias("_page"), F.col("host").alias("_host"), F.col("path").alias("_path"), "best")
    )
    same = (
        F.col("page_id").eqNullSafe(F.col("_page"))
        & (F.col("host") == F.col("_host"))
        & (F.col("path") == F.col("_path"))
    )
    return judged.join(found, same, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(otherwise)).alias("verdict"),
    )
