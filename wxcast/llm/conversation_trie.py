"""The prefix trie of a set of conversations, and what its shared prefixes save.

Conversations are sorted by their turns, so that those with a common beginning are neighbours, and
cut into shards.  A shard writes its trie as balanced parentheses: a node opens, its subtree
follows, it closes.  The excess of open over closed ones tells the depth; its least value per block,
and per two, four, ... blocks, leads to the matching parenthesis in few steps.  With that pair known,
everything about a subtree is a difference of two entries of a cumulative array.

Only nodes on the first and the last path of a shard can go on in another one.  These spines are a
few rows per shard; they are merged in one more trie, whose nodes carry what hangs on them in every shard.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Turns in a shard before it is closed, and conversation ids written to one piece of text.
SHARD_TURNS, IDS_TOGETHER = 500_000, 4096

#: Parentheses in a block of the excess.
BLOCK = 64

#: Digest for nodes at which no conversation ends.
NO_ENDS = sha256(b"").hexdigest()

_NONE = np.iinfo(np.int64).max


class Trie:
    """Nodes in preorder of a trie over sorted, distinct paths.

    ``turns`` holds the digests of all paths one after the other, two numbers each, and ``sizes`` the
    number of turns of each path.  Node 0 is the root.
    """

    def __init__(self, turns: np.ndarray, sizes: np.ndarray) -> None:
        starts = np.cumsum(sizes) - sizes
        path = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(turns)) - starts[path]
        # A turn is shared when the path before has it too, and all turns before it.
        same = (path > 0) & (place < sizes[path - 1])
        before = np.where(same, starts[path - 1] + place, 0)
        same &= (turns == turns[before]).all(axis=1)
        shared = sizes.copy()
        filled = np.flatnonzero(sizes)
        if len(filled):
            shared[filled] = np.minimum.reduceat(np.where(same, sizes[path], place), starts[filled])
        self.turn = np.r_[-1, np.flatnonzero(place >= shared[path])]
        self.depth = np.r_[0, place[self.turn[1:]] + 1]
        self.n = len(self.depth)
        self._last = np.cumsum(sizes - shared)  # the last node made by the time a path ends
        self._by_depth = np.sort(self.depth * self.n + np.arange(self.n))
        self.parent = self._latest(self.depth[1:] - 1, np.arange(1, self.n))
        self.size = self._subtree_sizes()

    def _latest(self, depth: np.ndarray, until: np.ndarray) -> np.ndarray:
        """The last node at ``depth`` among nodes up to number ``until``."""
        return self._by_depth[np.searchsorted(self._by_depth, depth * self.n + until, "right") - 1] % self.n

    def node(self, path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node at ``depth`` on a path."""
        return self._latest(depth, self._last[path])

    def _subtree_sizes(self) -> np.ndarray:
        opens = 2 * np.arange(self.n) - self.depth
        steps = np.full(2 * self.n, -1)
        steps[opens] = 1
        return (find_close(np.cumsum(steps), opens) - opens + 1) // 2

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node's subtree."""
        sums = np.r_[0, np.cumsum(values)]
        first = np.arange(self.n)
        return sums[first + self.size] - sums[first]

    def least(self, values: np.ndarray) -> np.ndarray:
        """Least of ``values`` over each node's subtree."""
        values = values.copy()
        levels = np.searchsorted(self._by_depth, np.arange(self.depth.max(initial=0) + 2) * self.n)
        for depth in range(len(levels) - 2, 0, -1):
            nodes = self._by_depth[levels[depth] : levels[depth + 1]] % self.n
            np.minimum.at(values, self.parent[nodes - 1], values[nodes])
        return values


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each parenthesis opened at ``opens`` closes: the first later place with less excess."""
    blocks = np.full(-(-len(excess) // BLOCK) * BLOCK, _NONE)
    blocks[: len(excess)] = excess
    blocks = blocks.reshape(-1, BLOCK)
    target, closes = excess[opens] - 1, np.full(len(opens), -1)

    # Most subtrees end in the block in which they begin.
    left = np.arange(len(opens))
    for step in range(1, BLOCK):
        left = left[opens[left] % BLOCK + step < BLOCK]
        at = opens[left] + step
        hit = (at < len(excess)) & (excess[np.minimum(at, len(excess) - 1)] <= target[left])
        closes[left[hit]] = at[hit]
        left = left[~hit]
    left = np.flatnonzero(closes < 0)

    # Least excess of single blocks, of pairs, of pairs of pairs, and so on.
    levels = [blocks.min(axis=1)]
    while len(levels[-1]) > 1:
        levels.append(np.append(levels[-1], [_NONE] * (len(levels[-1]) % 2)).reshape(-1, 2).min(axis=1))
    at, found, want = opens[left] // BLOCK + 1, np.full(len(left), -1), target[left]
    for height, least in enumerate(levels):
        # Of two neighbours under one roof, the first is left to the level above.
        look = np.flatnonzero((found < 0) & ((at % 2 == 1) | (height == len(levels) - 1)) & (at < len(least)))
        hit = least[at[look]] <= want[look]
        found[look[hit]] = height
        at = np.where(found < 0, (at + 1) // 2, at)
    for height in range(len(levels) - 2, -1, -1):
        down = np.flatnonzero(found > height)
        at[down] *= 2
        at[down] += levels[height][at[down]] > want[down]
    closes[left] = at * BLOCK + (blocks[at] <= want[:, None]).argmax(axis=1)
    return closes


def _totals(trie: Trie, own: dict[str, np.ndarray], chars: np.ndarray) -> dict[str, np.ndarray]:
    """Each node's values from what the nodes of its subtree have of their own."""
    children = np.bincount(trie.parent, minlength=trie.n) + own["n_children"]
    convs = trie.total(own["n_convs"])
    return {
        "conv_id": trie.least(own["conv_id"]),
        "n_convs": convs,
        "n_children": children,
        "n_leaves": trie.total((children == 0) + own["n_leaves"]),
        "saved_tokens": trie.total((convs - 1) * chars + own["saved_tokens"]),
    }


_VALUES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_ROW = (
    "shard long, side int, depth long, turn binary, chars long, parent_conv_id long, parent_side int, ends string, "
    + ", ".join(f"{v} long" for v in _VALUES)
)
_MERGED_ROW = (
    "shard long, side int, depth long, first boolean, parent_conv_id long, ends string, "
    + ", ".join(f"{v} long" for v in _VALUES)
)


def _shard_rows(shard: int, paths: list[tuple]) -> pa.RecordBatch:
    """Nodes of a shard: whole ones with ``side`` 0, those on the first path (1) and the last (2) with their own part."""
    turns = np.frombuffer(b"".join(p[0] for p in paths), np.uint64).reshape(-1, 2)
    lengths = np.concatenate([p[1] for p in paths])
    sizes = np.array([len(p[1]) for p in paths])
    trie = Trie(turns, sizes)
    chars = np.r_[0, lengths[trie.turn[1:]]].astype(np.int64)
    zero = np.zeros(trie.n, np.int64)
    own = {v: zero.copy() for v in _VALUES}
    own["conv_id"] += _NONE
    ends = np.full(trie.n, None, object)
    at = trie.node(np.arange(len(paths)), sizes)
    own["conv_id"][at], own["n_convs"][at] = [p[2] for p in paths], [p[3] for p in paths]
    ends[at] = [p[4] for p in paths]
    whole = _totals(trie, own, chars)

    spines = [trie.node(np.full(sizes[i] + 1, i), np.arange(sizes[i] + 1)) for i in {0, len(paths) - 1}]
    side = zero.copy()
    for number, spine in reversed([*enumerate(spines, 1)]):
        side[spine] = number
    hanging = np.flatnonzero((side[1:] == 0) & (side[trie.parent] > 0)) + 1
    above = trie.parent[hanging - 1]
    for value in ("n_convs", "n_leaves", "saved_tokens"):
        np.add.at(own[value], above, whole[value][hanging])
    np.add.at(own["n_children"], above, 1)
    np.minimum.at(own["conv_id"], above, whole["conv_id"][hanging])

    inner = np.flatnonzero(side == 0)
    up = trie.parent[inner - 1]
    nodes, sides = [inner], [np.zeros(len(inner), int)]
    for number, spine in enumerate(spines, 1):
        nodes.append(spine)
        sides.append(np.full(len(spine), number))
    # What two spines share counts for the first alone; the second keeps the turns, to be a whole path.
    node, sides = np.concatenate(nodes), np.concatenate(sides)
    twice = (sides > 0) & (side[node] != sides)
    spare = np.zeros(len(node) - len(inner), np.int64)
    values = []
    for value in _VALUES:
        mine = np.where(sides == 0, whole[value][node], own[value][node])
        values.append(pa.array(np.where(twice, _NONE if value == "conv_id" else 0, mine)))
    digests = [turns[i].tobytes() if i >= 0 and s else b"" for i, s in zip(trie.turn[node], sides)]
    return pa.record_batch(
        [
            pa.array(np.full(len(node), shard)),
            pa.array(sides.astype(np.int32)),
            pa.array(trie.depth[node]),
            pa.array(digests, pa.binary()),
            pa.array(chars[node]),
            pa.array(np.r_[whole["conv_id"][up], spare], mask=np.r_[side[up] > 0, spare == 0]),
            pa.array(np.r_[side[up], spare].astype(np.int32)),
            pa.array(np.where(twice, None, ends[node]), pa.string()),
            *values,
        ],
        names=[c.split()[0] for c in _SHARD_ROW.split(", ")],
    )


def _shards(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries over a task's sorted paths; the ids of one path arrive in pieces and are only hashed."""
    shard = TaskContext.get().partitionId() << 32
    paths, held, path, ids = [], 0, None, None
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("path", "chars", "least", "rows", "ids"))):
            key = row[0].as_py()
            if key != path:
                if path is not None:
                    paths[-1][4] = ids.hexdigest()
                if held >= shard_turns:
                    yield _shard_rows(shard, paths)
                    shard, paths, held = shard + 1, [], 0
                path, ids = key, sha256()
                paths.append([key, row[1].values.to_numpy(zero_copy_only=False), row[2].as_py(), 0, None])
                held += len(key) // 16 + 1
            else:
                ids.update(b",")
            paths[-1][3] += row[3].as_py()
            ids.update(row[4].as_buffer())
    if paths:
        paths[-1][4] = ids.hexdigest()
        yield _shard_rows(shard, paths)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One trie over the spines of all shards, which arrive in order; a row for every row given."""
    table = pa.Table.from_batches(batches)
    if not len(table):
        return
    number = {c: table[c].to_numpy() for c in ("shard", "side", "depth", "chars", *_VALUES)}
    depth = number["depth"]
    path = np.cumsum(depth == 0) - 1
    turns = np.frombuffer(b"".join(table["turn"].to_pylist()), np.uint64).reshape(-1, 2)
    trie = Trie(turns, np.bincount(path) - 1)
    node = trie.node(path, depth)
    own = {v: np.zeros(trie.n, np.int64) for v in _VALUES}
    own["conv_id"] += _NONE
    np.minimum.at(own["conv_id"], node, number["conv_id"])
    for value in _VALUES[1:]:
        np.add.at(own[value], node, number[value])
    chars = np.zeros(trie.n, np.int64)
    chars[node] = number["chars"]
    ends, given = np.full(trie.n, None, object), table["ends"].to_numpy()
    known = np.flatnonzero([e is not None for e in given])
    ends[node[known]] = given[known]
    whole = _totals(trie, own, chars)
    first = np.zeros(len(node), bool)
    first[np.unique(node, return_index=True)[1]] = True
    parent = np.r_[0, trie.parent][node]
    yield pa.record_batch(
        [
            pa.array(number["shard"]),
            pa.array(number["side"]),
            pa.array(depth),
            pa.array(first),
            pa.array(whole["conv_id"][parent], mask=depth == 0),
            pa.array(ends[node], pa.string()),
            *(pa.array(whole[v][node]) for v in _VALUES),
        ],
        names=[c.split()[0] for c in _MERGED_ROW.split(", ")],
    )


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with a digest (``key``) of role and text and the text's ``chars``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  A NULL role or text counts as empty, a NULL
    turn comes first, and rows without an id are left out.  Turns of equal number stand in the order
    of their digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    listed = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("chars")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    plain = F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars")))
    return listed.select("conv_id", plain.alias("turns"))


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations, the root included.

    ``conversations`` has a distinct ``conv_id`` and ``turns`` as ``turn_lists`` gives them; a
    conversation without turns ends at the root.  The turns of one conversation must fit a task.
    Returns, for the conversations that begin with a node's turns: ``conv_id``, the smallest;
    ``depth``; ``parent_conv_id``, the parent's smallest; ``n_convs``; ``n_children``; ``n_leaves``
    of the subtree; ``saved_tokens``, the characters that need not be read again when every prefix is
    read once, summed over the subtree; ``ends_sha256``, a digest of the ids of those that end here.
    Without conversations the result is empty.  A shard is closed at ``shard_turns`` turns.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    # The ids of equal conversations travel in pieces of text, however many there are.
    pieces = (
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["chars"].cast("long")).alias("chars"))
        .groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece"))
        .agg(F.first("chars").alias("chars"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select(
            "path", "piece", "chars", F.get("ids", F.lit(0)).alias("least"), F.size("ids").cast("long").alias("rows"),
            F.encode(F.array_join(F.col("ids").cast("array<string>"), ","), "UTF-8").alias("ids"),
        )
    )
    ordered = pieces.repartitionByRange("path").sortWithinPartitions("path", "piece")
    nodes = stored(ordered.mapInArrow(partial(_shards, shard_turns), _SHARD_ROW), "conversation-nodes")
    # Two paths per shard, whatever the number of conversations.
    spines = nodes.where("side > 0").repartition(1).sortWithinPartitions("shard", "side", "depth")
    merged = stored(spines.mapInArrow(_merge, _MERGED_ROW), "conversation-spines")

    above = merged.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    inner = nodes.where("side = 0").join(above, ["shard", "parent_side", "depth"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    found = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns)
    found = found.union(merged.where("first").select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).drop("ends")
