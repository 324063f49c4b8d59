"""The tree of shared conversation beginnings, with totals for every node.

A node stands for the conversations that begin with the same turns.  Each
conversation becomes a path: 16 bytes a turn, which hold the turn's digest and
length.  Paths are sorted and cut into shards, so that a shard holds all that
begins alike, except along its first and last path.  Every shard builds a
trie over its turns in two arrays, which hold each node's parent and turn.
Walking all paths through it finds the nodes and their totals.  The few upper
nodes that a shard shares with its neighbours are counted in parts, which are
added up afterwards.

Turns go by ``turn``, nulls first, and equal ones by a digest of their content.  A null role
or text counts as empty.  Rows without a ``conv_id`` belong to no conversation
and are left out.  Repeated rows are turns of their own.  An empty table gives no
nodes.  A task holds the path of the longest conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

TURN = 16
#: Turns in a shard, about, and conversation ids in one run of text.
SHARD = 1 << 20
RUN = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; ``conversations`` may add some that have no turns, with an empty path."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    listed = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", turn.alias("key")))).alias("turns"))
    found = listed.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"))
    if conversations is None:
        return found
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return every.join(found, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring equal paths into runs of text."""
    path, ids, rows = None, [], []
    for batch in batches:
        for conv_id, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (at != path or len(ids) == RUN):
                rows.append((path, ids[0], len(ids), ",".join(map(str, ids))))
                ids = []
            path = at
            ids.append(conv_id)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RUNS.types)], schema=RUNS)
            rows = []
    if ids:
        yield pa.RecordBatch.from_pylist([dict(zip(RUNS.names, (path, ids[0], len(ids), ",".join(map(str, ids)))))], RUNS)


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path: its shard, conversations, smallest id, and the hash of all its ids."""
    shard, held, rows = TaskContext.get().partitionId(), None, []
    for batch in batches:
        for path, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0] == path:
                held[3].update(b"," + ids.encode())
                held[1] += n
                continue
            if held:
                rows.append((shard, *held[:3], held[3].digest()))
            held = [path, n, first, hashlib.sha256(ids.encode())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PATHS.types)], schema=PATHS)
            rows = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(PATHS.names, (shard, *held[:3], held[3].digest())))], PATHS)


class DoubleArray:
    """A trie in two arrays, ``check`` and ``turn``: each node's parent, and the turn that leads from there to the node.

    Slot 0 is the root.  Levels are added from the top, so slots stay sorted by
    parent and turn, and a step is a binary search.  Every slot holds a node,
    however widely the numbers of a node's turns are scattered.
    """

    def __init__(self):
        self.size, self._edges = 1, np.full(1, -1, np.int64)  # parent and turn, 32 bits each

    @property
    def check(self) -> np.ndarray:
        return self._edges[: self.size] >> 32

    @property
    def turn(self) -> np.ndarray:
        return self._edges[: self.size] & 0xFFFFFFFF

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the next level: different pairs of a parent's slot and a turn."""
        end = self.size + len(parents)
        if end > len(self._edges):
            self._edges = np.concatenate([self._edges[: self.size], np.empty(max(len(parents), self.size), np.int64)])
        self._edges[self.size : end] = np.sort(parents.astype(np.int64) << 32 | turns)
        self.size = end

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Where the turns lead from the slots; -1 where no such child exists."""
        edges, wanted = self._edges[: self.size], slots.astype(np.int64) << 32 | turns
        to = np.minimum(np.searchsorted(edges, wanted), self.size - 1)
        return np.where(edges[to] == wanted, to, -1)


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    x, y = (np.frombuffer(p, f"V{TURN}") for p in (a, b))
    n = min(len(x), len(y))
    apart = np.flatnonzero(x[:n] != y[:n])
    return int(apart[0]) if len(apart) else n


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard, from its paths and how many turns its neighbours share with its first and last path.

    A node that a neighbour shares has a ``key``, and a node below such a node
    has its ``parent_key``.  What an earlier shard has counted is left out of the
    totals here, so that the parts of a node add up.
    """
    table = table.sort_by("path")
    every, n = table["path"].to_pylist(), len(table)
    before, after = table["before"][0].as_py(), table["after"][0].as_py()  # -1 where there is no neighbour
    sizes = np.array([len(p) // TURN for p in every], np.int64)
    start = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"".join(every), f"V{TURN}")
    text_length = joined.view(">u4").reshape(-1, TURN // 4)[:, -1].astype(np.int64) if len(joined) else np.zeros(0, np.int64)
    _, dense = np.unique(joined.view([("a", ">u8"), ("b", ">u8")]), return_inverse=True) if len(joined) else (None, np.zeros(0, np.int64))

    trie = DoubleArray()
    levels, at, going = [], np.zeros(n, np.int64), np.arange(n)
    levels.append((going, at))
    for depth in range(int(sizes.max(initial=0))):
        still = sizes[going] > depth
        going, at = going[still], at[still]
        turn = dense[start[going] + depth]
        new = np.concatenate([[True], (at[1:] != at[:-1]) | (turn[1:] != turn[:-1])])  # equal beginnings are neighbours
        trie.add(at[new], turn[new])
        at = trie.step(at, turn)
        levels.append((going, at))

    size, check = trie.size, trie.check
    count, smallest = table["n"].to_numpy(), table["first"].to_numpy()
    total = {name: np.zeros(size, np.int64) for name in (*TOTALS, "depth")}
    least, ends, inner, rows = np.full(size, np.iinfo(np.int64).max), np.full(size, -1), np.zeros(size, bool), []
    for depth in reversed(range(len(levels))):
        going, slots = levels[depth]
        firsts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
        nodes = slots[firsts]
        total["depth"][nodes] = depth
        total["n_convs"][nodes] = np.add.reduceat(count[going], firsts)
        least[nodes] = np.minimum.reduceat(smallest[going], firsts)
        done = sizes[going] == depth
        ends[slots[done]] = going[done]
        length = text_length[start[going[firsts]] + depth - 1] if depth else np.zeros(1, np.int64)
        counted = np.zeros(len(nodes), bool)
        counted[0] = going[0] == 0 and depth <= before  # an earlier shard has this node too
        total["saved_tokens"][nodes] += (total["n_convs"][nodes] - ~counted) * length
        leaf = ~inner[nodes]
        if depth == sizes[-1] == after:  # the next shard goes on from the last path
            leaf[-1] = False
        total["n_leaves"][nodes[leaf]] = 1
        if depth:
            parents = check[nodes]
            inner[parents] = True
            np.add.at(total["n_children"], parents, (~counted).astype(np.int64))
            np.add.at(total["n_leaves"], parents, total["n_leaves"][nodes])
            np.add.at(total["saved_tokens"], parents, total["saved_tokens"][nodes])
        rows.append(nodes)
    nodes = np.concatenate(rows)

    keys = {}
    for row, most in ((0, before), (n - 1, after)):
        digest = hashlib.md5()
        for depth in range(most + 1):
            digest.update(every[row][TURN * (depth - 1) : TURN * depth] if depth else b"")
            going, slots = levels[depth]
            keys[int(slots[0 if row == 0 else -1])] = digest.digest()
    above = np.where(total["depth"][nodes] > 0, check[nodes], -1).tolist()
    hashes = table["ends"].to_pylist()
    return pa.table([
        pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()), pa.array([keys.get(s) for s in above], pa.binary()),
        pa.array(least[nodes]), pa.array(total["depth"][nodes]), pa.array(least[above], mask=np.array(above) < 0),
        *(pa.array(total[name][nodes]) for name in TOTALS),
        pa.array([hashes[e] if e >= 0 else None for e in ends[nodes].tolist()], pa.binary())], schema=NODES)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may list further conversations, which have no turns.  Columns: ``conv_id``
    (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (characters that need not be computed again
    below the node, or in it) and ``ends_sha256``: the hash of the ids, in order,
    of the conversations that end there.
    """
    found = written(paths(turns, conversations), "paths")
    spread = found.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    runs = written(spread.mapInArrow(_id_runs, "path binary, first long, n long, ids string"), "id-runs")
    size = runs.agg(F.sum(F.length("path") / TURN + 1)).first()[0] or 0
    cut = runs.repartitionByRange(int(size // SHARD) + 1, "path").sortWithinPartitions("path", "first")
    shards = written(cut.mapInArrow(_closed, "shard int, path binary, n long, first long, ends binary"), "shards")

    by_shard = Window.orderBy("shard")  # one row for each shard
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    sharing = F.udf(lambda a, b: -1 if a is None or b is None else _shared(bytes(a), bytes(b)), "int")
    edges = edges.select("shard", sharing(F.lag("high").over(by_shard), "low").alias("before"), sharing("high", F.lead("low").over(by_shard)).alias("after"))
    nodes = written(shards.join(edges, "shard").groupBy("shard").applyInArrow(
        shard_nodes, "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
        + ", ".join(f"{c} long" for c in TOTALS) + ", ends binary"), "nodes")

    merged = written(nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in TOTALS), F.max("ends").alias("ends")), "shared-nodes")
    upper = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"))
    below = nodes.where("key is null and parent_key is not null").unionByName(merged).join(upper, "parent_key", "left")
    every = nodes.where("key is null and parent_key is null").withColumn("upper_conv_id", F.lit(None).cast("long")).unionByName(below)
    return every.select(
        "conv_id", "depth", F.coalesce("upper_conv_id", "parent_conv_id").alias("parent_conv_id"), *TOTALS,
        F.coalesce(F.lower(F.hex("ends")), F.lit(NO_ENDS)).alias("ends_sha256"))


RUNS = pa.schema([("path", pa.binary()), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
PATHS = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.binary())])
NODES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *TOTALS)),
                   ("ends", pa.binary())])
