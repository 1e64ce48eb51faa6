"""The tree of turn sequences that conversations begin with, as a prefix cache would hold them.

Sorted by their turns, the conversations that share a prefix stand together. The sorted list is all that is stored, with
the number of turns each entry shares with the one before it (its longest common prefix, LCP). The members of a prefix of d
turns reach left and right as far as the LCPs stay at d or more. Every prefix of every entry finds both ends by binary
search in a sparse table of range minima, independently of all others and without a stack; the prefix whose left end is its own
entry stands for the node. Sums over a node's members or subtree are then differences of running totals.

Equal conversations become one entry first, and turns travel as digests, not as text. The list is cut into blocks of
about ``BLOCK_TURNS`` turns, a task each. The sparse table has two levels: a search that reaches the edge of its block goes
on over the blocks' minima, two numbers a block. A node that spans blocks, as the root does, is added up from one part per
block, so no task ever holds all members of a common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.session import materialize, new_workspace

BLOCK_TURNS = 250_000
DIGEST_BYTES = 16
IDS_A_RUN_BITS = 12

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PARTS = (
    "block long, home long, depth long, low long, high long, spans boolean, own boolean, parent_home long, parent_conv_id long, "
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, path binary"
)


class SparseTable:
    """Minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def minimum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest value of each range from ``low`` to ``high``, both included."""
        out, level = np.empty(len(low), self.levels[0].dtype), np.frexp(high - low + 1)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - (1 << k) + 1])
        return out

    def last_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to ``start`` whose value is below ``bound``; -1 if there is none."""
        at = start + 1
        for k, level in reversed(list(enumerate(self.levels))):
            step = at - (1 << k)
            at = np.where((step >= 0) & (level[np.maximum(step, 0)] >= bound), step, at)
        return at - 1

    def first_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is below ``bound``; the number of values if there is none."""
        at = start
        for k, level in reversed(list(enumerate(self.levels))):
            at = np.where((at < len(level)) & (level[np.minimum(at, len(level) - 1)] >= bound), at + (1 << k), at)
        return at


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two digest sequences have in common from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST_BYTES : middle * DIGEST_BYTES] == b[low * DIGEST_BYTES : middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _sorted_blocks(entries: DataFrame, block_turns: int) -> DataFrame:
    """The entries in sorted order, with block, place in the block and LCP. Only a block's first and last entry keep their
    turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, held, before = TaskContext.get().partitionId() << 32, 0, 0, b""
        for batch, is_last in _marking_last(batches):
            rows = []
            for turns in batch["turns"].to_pylist():
                held += 1 + len(turns) // DIGEST_BYTES
                ends = held >= block_turns or (is_last and len(rows) == len(batch) - 1)
                rows.append((block, place, shared_turns(before, turns), turns if ends or not place else None))
                block, place, held = (block + 1, 0, 0) if ends else (block, place + 1, held)
                before = turns
            out = batch.drop_columns("turns")
            for name, kind, values in zip(("block", "place", "lcp", "edge"), (*[pa.int64()] * 3, pa.binary()), zip(*rows)):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    ordered = entries.repartitionByRange("turns").sortWithinPartitions("turns")
    return ordered.mapInArrow(run, f"{entries.drop('turns').schema.toDDL()}, block long, place long, lcp long, edge binary")


def _marking_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    held = None
    for batch in filter(len, batches):
        if held is not None:
            yield held, False
        held = batch
    if held is not None:
        yield held, True


@dataclass
class BlockIndex:
    """The upper level: the blocks in order, the entries before each, and in turn the LCP at each block's start and the
    least one inside it. Before the first block and after the last stands -1, which no prefix passes."""

    blocks: np.ndarray
    bases: np.ndarray
    minima: SparseTable

    @classmethod
    def of(cls, listed: DataFrame) -> BlockIndex:
        """Blocks are read one after the other, and only their numbers are kept."""
        summary = listed.groupBy("block").agg(
            F.count("*").alias("n"),
            F.min(F.when(F.col("place") > 0, F.col("lcp"))).alias("least"),
            F.min("edge").alias("first"),
            F.max("edge").alias("last"),
        )
        blocks, sizes, minima, before = [], [0], [], None
        for row in summary.orderBy("block").toLocalIterator():
            blocks.append(row.block)
            sizes.append(row.n)
            minima += [
                -1 if before is None else shared_turns(before, row["first"]), 2**31 - 1 if row.least is None else row.least
            ]
            before = row["last"]
        return cls(np.array(blocks, np.int64), np.cumsum(sizes), SparseTable(np.array([*minima, -1], np.int32)))


def _between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sums of the ranges from ``low`` to ``high``, both included."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return totals[high + 1] - totals[low]


def _node_parts(index: BlockIndex, table: pa.Table) -> pa.Table:
    """What one block holds of each node that has members in it.

    ``own`` marks the part with the node's first entry. The parts of a node that ``spans`` blocks have the same depth and
    ``home``, the block where it begins. ``parent_home`` is set where the parent spans blocks, so that its smallest member
    is not known yet.
    """
    table = table.sort_by("place").combine_chunks()
    block, n = int(np.searchsorted(index.blocks, table["block"][0].as_py())), len(table)
    copies, ids, sizes = table["copies"].to_numpy(), table["conv_id"].to_numpy(), table["sizes"].chunk(0)
    length = sizes.value_lengths().to_numpy().astype(np.int64)
    edges = index.minima.levels[0]
    lcp = np.concatenate([[edges[2 * block]], table["lcp"].to_numpy()[1:], [edges[2 * block + 2]]]).astype(np.int32)

    # Every prefix of every entry, and the bytes of its turns from its last one on.
    entry, start = np.repeat(np.arange(n), length + 1), np.cumsum(length + 1) - length - 1
    depth = np.arange(len(entry)) - start[entry]
    turn_bytes = np.zeros(len(entry), np.int64)
    turn_bytes[depth > 0] = sizes.flatten().to_numpy()
    onward = _between(turn_bytes, np.arange(len(entry)), (start + length)[entry])
    whole, own = onward[start], depth > lcp[entry]

    minima = SparseTable(lcp)
    left, right = minima.last_below(entry, depth), minima.first_below(entry + 1, depth) - 1
    spans = (left < 0) | (right >= n)
    low, high = np.maximum(left, 0), np.minimum(right, n - 1)
    home = np.full(len(entry), block)
    home[left < 0] = index.minima.last_below(np.full(np.count_nonzero(left < 0), 2 * block), depth[left < 0]) // 2
    smallest = SparseTable(ids).minimum(low, high)

    # A prefix is named by the same prefix of the first entry in its range; its parent is the prefix before it.
    name, parent = start[low] + depth, np.maximum(np.arange(len(entry)) - 1, 0)
    children = np.bincount(name[parent[own & (depth > 0)]], minlength=len(entry))
    members = _between(copies, low, high)
    # Bytes that the members say from the node's turn on, less those that the subtree holds once.
    said = _between(copies * whole, low, high) - members * (whole[entry] - onward)
    added = np.add.reduceat(turn_bytes * own, start)
    stored = np.where(own, onward, added[low]) + _between(added, low + 1, high)
    columns = {
        "block": np.full(len(entry), block),
        "home": home,
        "depth": depth,
        "low": index.bases[block] + low,
        "high": index.bases[block] + high,
        "spans": spans,
        "own": own,
        "parent_home": pa.array(home[parent], mask=(depth == 0) | ~spans[parent]),
        "parent_conv_id": pa.array(smallest[parent], mask=depth == 0),
        "conv_id": smallest,
        "n_convs": members,
        "n_children": children,
        "n_leaves": _between(lcp[1:] < length, low, high),
        "saved_bytes": said - stored,
        "path": table["path"].take(pa.array(entry, mask=depth < length[entry])),
    }
    return pa.table(columns).filter(low == entry)


@dataclass
class PrefixTrie:
    """``nodes`` has a row per node, ``members`` one per conversation: its conv_id and the ``path`` of the node where it ends."""

    nodes: DataFrame
    members: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """The trie of the conversations in ``turns``, and of those that ``conversations`` names by id, which may have no turn.

    Each distinct sequence of first d turns (role and text) is a node of depth d, and the conversations that begin with it
    are its members. A node has conv_id (its smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included), saved_bytes (text that its subtree spares by
    holding each turn once), first_entry and last_entry (its interval among the sorted distinct conversations) and, if
    conversations end there, their path.

    Null roles and texts count as empty. A null turn number comes first, and turns with equal numbers are ordered by their
    digests. Repeated rows are repeated turns, and rows without a conversation id are left out. Texts may have any length; a
    conversation takes 20 bytes a turn in one row. An empty table has no node, not even a root. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = new_workspace(spark, "prefix-trie")
    conv_id = F.col(id_column).cast("long").alias("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = lambda value: F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)
    turn = F.struct(
        F.col(turn_column).alias("number"),
        digest(F.concat_ws(":", F.octet_length(role), role, text)).alias("digest"),
        F.octet_length(text).alias("size"),
    )
    rows = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    said = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("said"))
    joined = F.unhex(F.array_join(F.transform("said", lambda t: F.hex(t["digest"])), ""))
    sequences = said.select(
        "conv_id", joined.alias("turns"), F.col("said.size").alias("sizes")
    ).withColumn("path", digest("turns"))
    sequences = materialize(sequences, f"{folder}/sequences")

    entries = sequences.groupBy("path", "turns", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    listed = materialize(_sorted_blocks(entries, block_turns), f"{folder}/sorted")
    index = spark.sparkContext.broadcast(BlockIndex.of(listed))
    parts = listed.drop("edge").groupBy("block").applyInArrow(lambda table: _node_parts(index.value, table), _PARTS)
    parts = materialize(parts, f"{folder}/parts")

    spanning, of_first = parts.where("spans"), lambda name: F.max(F.when(F.col("own"), F.col(name))).alias(name)
    merged = spanning.groupBy("home", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *(F.sum(name).alias(name) for name in _SUMS),
        *map(of_first, ("block", "parent_home", "parent_conv_id", "path")),
    )
    merged = materialize(merged, f"{folder}/spanning")
    nodes = parts.where("not spans").select(merged.columns).union(merged)
    # Each block gets its own row for a spanning parent, so that the root's children do not meet on one key.
    parents = spanning.select("block", "home", "depth").join(merged.select("home", "depth", "conv_id"), ["home", "depth"])
    parents = parents.select(
        "block", F.col("home").alias("parent_home"), F.expr("depth + 1 as depth"), F.col("conv_id").alias("found")
    )
    nodes = nodes.join(materialize(parents, f"{folder}/parents"), ["block", "parent_home", "depth"], "left").select(
        "conv_id",
        "depth",
        F.coalesce("found", "parent_conv_id").alias("parent_conv_id"),
        *_SUMS,
        F.col("low").alias("first_entry"),
        F.col("high").alias("last_entry"),
        "path",
    )
    return PrefixTrie(materialize(nodes, f"{folder}/nodes"), sequences.select("conv_id", "path"))


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are first joined in runs of up to 4,096, in parallel; the runs of a node then stream through its digest in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = digest = None
        for batch, is_last in _marking_last(batches):
            done = []
            for at, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
                if at == path:
                    digest.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = at, hashlib.sha256(ids.encode())
            if is_last:
                done.append((path, digest.hexdigest()))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "ends_sha256"])

    runs = trie.members.groupBy("path", F.shiftright("conv_id", IDS_A_RUN_BITS).alias("run"))
    runs = runs.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = runs.repartition("path").sortWithinPartitions("path", "run").mapInArrow(run, "path binary, ends_sha256 string")
    inner = trie.nodes.where("path is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return inner.unionByName(trie.nodes.join(digests, "path"))
