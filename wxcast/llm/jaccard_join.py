"""Near duplicates: an exact Jaccard join over sets of word shingles.

Two sets with a similarity of at least 0.8 differ in at most a fifth of either.  So if each
set lists its tokens in one common order, rare ones first, their first few (the prefixes)
must share a token.  Frequent tokens are poor evidence, so they count by pairs: prefixes are
extended until they must share either one rare token or two frequent ones of the same class.

1. Every document becomes a set of hashed shingles.  A fixed share of the hash range is
   compared across the corpus; a document whose tokens there are mostly its own has no partner.
2. The few that remain are indexed by prefix: single rare tokens and pairs of frequent ones.
3. The sets of one index entry join the group of its pivot, the set with the fewest tokens of
   its own.  Groups are cut into blocks of bounded size and compared exactly.  Sets that are
   linked to the pivot are connected through it; only the others meet the remaining blocks.
4. Links become connected components.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxcast.llm.components import connected_components
from wxcast.llm.storage import stored

#: Words in a shingle, and the least similarity of a link in hundredths.
WORDS, SIMILAR = 5, 80

#: Share of the hash range in which documents are compared first.
FIRST_LOOK = 0.3

#: Sets that hold a token before it counts as frequent.
FREQUENT = 32

#: Weight of a block; a set weighs its tokens and a fixed part, which bounds the sets of a block.
BLOCK_WEIGHT, SET_WEIGHT = 400_000, 200

#: Documents whose tokens a worker holds at a time, however many rows it is handed.
SETS_TOGETHER = 500

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20)
_LETTERS = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_STEP, _SPREAD, _FINISH = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _SPREAD
    x = (x ^ (x >> np.uint64(27))) * _FINISH
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    A-Z count as lower case and words end at ASCII white space.  A text of fewer words than a
    shingle is one shingle as a whole; one without words has none.
    """
    letters = np.frombuffer((text or "").encode().lower(), np.uint8)
    places = np.flatnonzero(~_WHITE[letters])
    if not len(places):
        return np.empty(0, np.uint64)
    starts = np.r_[0, np.flatnonzero(np.diff(places) > 1) + 1]
    lengths = np.diff(np.r_[starts, len(places)])
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(lengths.max() - 1, _STEP)])
    inside = np.arange(len(places)) - np.repeat(starts, lengths)
    words = _mixed(np.add.reduceat(_LETTERS[letters[places]] * powers[inside], starts))
    width = min(WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = _mixed(found * _STEP + words[i : len(words) - width + 1 + i])
    return np.unique(found)


def _may_differ(n):
    """Most tokens of a set of ``n`` that a similar set can lack."""
    return n - -(-SIMILAR * n // 100)


def _some_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), SETS_TOGETHER):
            yield batch.iloc[start : start + SETS_TOGETHER]


def _first_looks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's set: size, digest, and its tokens low in the hash range, once per distinct set of a task.

    At least one token more than a similar set can lack is given; ``extended`` tells when that
    takes tokens from beyond the first look.
    """
    seen: set[bytes] = set()
    limit = np.uint64(int(FIRST_LOOK * 2**64))
    for batch in _some_rows(batches):
        rows = []
        for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            tokens = shingle_set(text)
            n = len(tokens)
            digest = xxhash.xxh3_128_digest(tokens.tobytes()) if n else None
            own = int(np.searchsorted(tokens, limit))
            least = _may_differ(n) + 1
            new = n > 1 and digest not in seen
            if new:
                seen.add(digest)
            low = tokens[: max(own, least)].view(np.int64) if new else None
            rows.append((doc_id, text_key, n, digest, own < least, low))
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n", "digest", "extended", "low"])


def _token_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _some_rows(batches):
        tokens = [shingle_set(t).view(np.int64) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "n": [len(t) for t in tokens], "tokens": tokens})


def index_entries(n: int, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Index entries of a set of ``n`` tokens, given those that other sets hold too and how many hold them.

    Frequent tokens fall into classes, more of them for larger sets; a class counts from its second
    token on.  The number of classes follows from the smaller set of a pair, so a set that may be
    the larger one is also listed with the classes of smaller sizes.
    """
    need = _may_differ(n) + 1 - (n - len(tokens))
    order = np.lexsort((tokens, counts))
    counts, tokens = counts[order], tokens[order].view(np.uint64)
    rare = int(np.searchsorted(counts, FREQUENT, "right"))
    entries = [tokens[: min(rare, need)]]
    if rare < need:
        common = tokens[rare:]
        for level in {int(-(-SIMILAR * n // 100)).bit_length(), int(n).bit_length()}:
            classes = common % np.uint64(max(1, 1 << max(0, level - 5)))
            _, first = np.unique(classes, return_index=True)
            gain = np.ones(len(common), np.int64)
            gain[first] = 0
            taken = int(np.searchsorted(np.cumsum(gain), need - rare)) + 1
            by_class = np.argsort(classes[:taken], kind="stable")
            ordered, group = common[:taken][by_class], classes[:taken][by_class]
            for apart in range(1, taken):
                same = group[apart:] == group[:-apart]
                if not same.any():
                    break
                low, high = np.sort([ordered[:-apart][same], ordered[apart:][same]], 0)
                entries.append(_mixed(low * _STEP + _mixed(high + np.uint64(level))))
    return np.unique(np.concatenate(entries)).view(np.int64)


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _some_rows(batches):
        entries = [
            index_entries(n, np.asarray(holders), np.asarray(tokens, np.int64))
            for n, holders, tokens in zip(batch["n"], batch["holders"], batch["tokens"])
        ]
        own = batch["n"] - batch["tokens"].map(len)
        yield pd.DataFrame({"id": batch["id"], "n": batch["n"], "own": own, "entry": entries})


def block_components(sizes: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
    """For each set of a block, the first set that it is connected with by similar pairs."""
    count = len(sizes)
    every, owner = np.concatenate(tokens), np.repeat(np.arange(count), sizes)
    order = np.argsort(every, kind="stable")
    _, token, held = np.unique(every[order], return_inverse=True, return_counts=True)
    owner, times = owner[order], held[token]
    common = np.zeros((count, count), np.float32)
    # Tokens of few sets by their pairs, the others by products of incidence matrices.
    few = times <= 8
    some, whose = token[few], owner[few]
    for apart in range(1, 8):
        same = some[apart:] == some[:-apart]
        pairs = whose[:-apart][same] * count + whose[apart:][same]
        common += np.bincount(pairs, minlength=count * count).reshape(count, count).astype(np.float32)
    common += common.T
    _, place = np.unique(token[~few], return_inverse=True)
    for start in range(0, int(place.max(initial=-1)) + 1, 2048):
        here = (place >= start) & (place < start + 2048)
        incidence = np.zeros((count, 2048), np.float32)
        incidence[owner[~few][here], place[here] - start] = 1
        common += incidence @ incidence.T
    # The least number of common tokens, in whole numbers: pairs at exactly the least similarity are linked.
    sizes = sizes.astype(np.int32)
    linked = common >= -(-SIMILAR * (sizes[:, None] + sizes) // (100 + SIMILAR))
    root = np.full(count, -1)
    for i in range(count):
        if root[i] < 0:
            reached = edge = np.arange(count) == i
            while edge.any():
                edge = linked[edge].any(0) & ~reached
                reached = reached | edge
            root[reached] = i
    return root


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links of a block, and which of its sets are not connected with the pivot."""
    block = block.drop_duplicates("id").sort_values("id", ignore_index=True)
    root = block_components(block["n"].to_numpy(), [np.asarray(t) for t in block["tokens"]])
    pivot = np.flatnonzero(block["id"] == block["pivot"])
    loose = root != root[pivot[0]] if len(pivot) else np.ones(len(root), bool)
    return pd.DataFrame(
        {"pivot": block["pivot"], "a": block["id"], "b": block["id"].to_numpy()[root], "loose": loose}
    )


_LINKS = "pivot long, a long, b long, loose boolean"


def similar_links(sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets (``id``, ``n``, ``tokens``) linked by similarity."""
    holders = F.count("*").over(Window.partitionBy("token"))
    shared = (
        sets.select("id", "n", F.explode("tokens").alias("token"))
        .withColumn("holders", holders)
        .where("holders > 1")
        .groupBy("id", "n")
        .agg(F.collect_list(F.struct("holders", "token")).alias("shared"))
        .where(F.col("n") - F.size("shared") <= F.col("n") - F.ceil(F.col("n") * SIMILAR / 100))
    )
    # Two arrays of numbers: an array of structs would become a Python object for each token of a batch.
    counted = shared.select("id", "n", F.col("shared.holders").alias("holders"), F.col("shared.token").alias("tokens"))
    listed = counted.mapInPandas(_entries, "id long, n long, own long, entry array<long>")
    entry = Window.partitionBy("entry")
    members = stored(
        listed.select("id", "n", "own", F.explode("entry").alias("entry"))
        .select(
            "id", "n", F.min(F.struct("own", "id")).over(entry)["id"].alias("pivot"), F.count("*").over(entry).alias("sets")
        )
        .where("sets > 1")
        .select("pivot", "id", "n")
        .distinct(),
        "similar-groups",
    )
    weight = F.sum(F.col("n") + SET_WEIGHT)
    blocks = members.groupBy("pivot").agg(F.ceil(weight / BLOCK_WEIGHT).cast("int").alias("blocks"), F.count("*").alias("sets"))
    placed = (
        members.join(blocks.where("sets > 1"), "pivot")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        # The pivot stands in every block.
        .withColumn(
            "block",
            F.explode(F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))),
        )
        .select("pivot", "id", "blocks", "block")
    )
    filled = placed.join(sets, "id")
    first = stored(filled.groupBy("pivot", "block").applyInPandas(_compare, _LINKS), "block-links")

    # Sets that their own block does not connect with the pivot meet all blocks of their group.
    loose = first.where("loose").select("pivot", F.col("a").alias("id")).distinct()
    parted = blocks.where("blocks > 1").select("pivot", "blocks")
    loose = loose.join(parted, "pivot").join(sets, "id")
    chunks = loose.groupBy("pivot").agg(F.ceil(weight / BLOCK_WEIGHT).cast("int").alias("chunks"))
    rows = ("pivot", "block", "chunk", "id", "n", "tokens")
    guests = (
        loose.join(chunks, "pivot")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*rows)
    )
    hosts = (
        placed.join(chunks, "pivot")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .join(sets, "id")
        .select(*rows)
    )
    second = guests.union(hosts).groupBy("pivot", "block", "chunk").applyInPandas(_compare, _LINKS)
    return first.union(second).where("a <> b").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates among the rows of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links
    between sets with a similarity of at least 0.8.  NULL texts and texts without words have no
    shingles and stay alone.  Rows without an id are left out; rows that repeat an id are
    documents of their own with that id.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    looks = stored(
        docs.mapInPandas(
            _first_looks, "doc_id long, text_key long, n long, digest binary, extended boolean, low array<long>"
        ),
        "first-looks",
    )
    # Sets have numbers of their own, since documents with different sets may share an id.
    groups = stored(
        looks.where("n > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
        .select("digest", "first.*", F.monotonically_increasing_id().alias("id")),
        "equal-sets",
    )

    # Documents with enough tokens in the first look that others hold too.
    holders = F.count("*").over(Window.partitionBy("token"))
    seen = looks.where("low IS NOT NULL").select("doc_id", F.explode("low").alias("token"))
    shared = seen.withColumn("holders", holders).where("holders > 1").groupBy("doc_id").agg(F.count("*").alias("shared"))
    lacking = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100)
    possible = (
        looks.where("low IS NOT NULL")
        .select("doc_id", "n", "digest", "extended", F.size("low").alias("looked"))
        .join(shared, "doc_id")
        .where(F.col("extended") | (F.col("looked") - F.col("shared") <= lacking))
        .select("digest")
        .distinct()
    )
    kept = groups.join(possible, "digest").select("doc_id", "text_key", "id")
    texts = docs.join(kept, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select("id", "text")
    sets = stored(texts.mapInPandas(_token_sets, "id long, n long, tokens array<long>"), "token-sets")

    found = connected_components(similar_links(sets))
    linked = found.join(groups.select("id", "doc_id"), F.col("node") == F.col("id"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = found.join(least, "component").select("node", "component_id")
    named = groups.join(found, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return looks.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
