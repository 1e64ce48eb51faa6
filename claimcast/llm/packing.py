"""Packing documents into training sequences of a fixed length, for corpora of any size.

A length is at most the sequence length, so a histogram of lengths, of a few thousand rows at most, describes any
corpus. The plan is made on that histogram by a linear grouping scheme:

1. sort the large pieces by length, cut them into groups of equal cardinality, and round each length up to the
   largest of its group;
2. find the cheapest mix of configurations (how many pieces of each of these few sizes share a sequence) as a linear
   program, by column generation;
3. put actual pieces, by their rank, into the configurations' places, which frees the space that rounding had added;
4. keep the sequences that are then all but full, and put everything else, large pieces first, each into the fullest
   sequence that still has room (best fit).

The plan says for each length which ranks go to which sequences and offsets. Every task applies it to its own pieces:
neither texts nor ids are shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.tokens import encoder
from claimcast.session import materialize, new_workspace

GROUPS = 40
LARGE_SHARE = 0.125
FULL_SHARE = 0.995


@dataclass
class Run:
    """``count`` neighbouring sequences that hold pieces of the same lengths. Each entry of ``held`` is (length, first
    rank, pieces a sequence, offset): sequence ``i`` has the ranks from first + i * pieces on."""

    count: int
    room: int
    held: list[tuple[int, int, int, int]] = field(default_factory=list)

    def cut(self, n: int) -> tuple[Run, Run]:
        rest = [(length, rank + n * each, each, offset) for length, rank, each, offset in self.held]
        return Run(n, self.room, list(self.held)), Run(self.count - n, self.room, rest)


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, for the fewest sequences (fractions allowed) that meet the demand."""
    basis = np.diag(capacity // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(40 * len(sizes)):
        value = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            worth = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + value, -1.0)
            i = int(np.argmax(worth))
            best[room], last[room] = (worth[i], i) if worth[i] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, i].astype(int), float(amount[i])) for i in range(len(sizes))]


def _grouped(lengths: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int, int]]]:
    """Groups of equal cardinality of (length, first rank, count), largest lengths first."""
    each = -(-sum(n for _, n in lengths) // groups)
    out: list[list[tuple[int, int, int]]] = [[]]
    free = each
    for length, n in lengths:
        rank = 0
        while rank < n:
            if not free:
                out.append([])
                free = each
            taken = min(free, n - rank)
            out[-1].append((length, rank, taken))
            rank, free = rank + taken, free - taken
    return out


def _take(queue: list[tuple[int, int, int]], n: int) -> list[tuple[int, int, int]]:
    """Remove the first ``n`` pieces of a group."""
    out = []
    while n:
        length, rank, count = queue.pop(0)
        taken = min(n, count)
        out.append((length, rank, taken))
        if taken < count:
            queue.insert(0, (length, rank + taken, count - taken))
        n -= taken
    return out


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Runs of sequences that hold every piece of a histogram (length to number of pieces) once."""
    lengths = sorted(((k, n) for k, n in histogram.items() if n), reverse=True)
    large = [x for x in lengths if x[0] > LARGE_SHARE * capacity]
    left = [(k, 0, n) for k, n in lengths if k <= LARGE_SHARE * capacity]
    runs: list[Run] = []
    if large:
        by_size: dict[int, list[tuple[int, int, int]]] = {}
        for group in _grouped(large, GROUPS):
            by_size.setdefault(group[0][0], []).extend(group)
        sizes = np.array(list(by_size))
        demand = np.array([sum(n for *_, n in g) for g in by_size.values()], float)
        for used, amount in best_configurations(sizes, demand, capacity):
            count = int(amount + 1e-6)
            places = []
            for size, each in zip(sizes.tolist(), used.tolist()):
                queue = by_size[size]
                for _ in range(each):
                    if count and sum(n for *_, n in queue) >= count:
                        places.append(_take(queue, count))
            while places and places[0]:
                step = min(p[0][2] for p in places)
                run = Run(step, capacity)
                for p in places:
                    length, rank, _ = _take(p, step)[0]
                    run.held.append((length, rank, 1, capacity - run.room))
                    run.room -= length
                if run.room <= (1 - FULL_SHARE) * capacity:
                    runs.append(run)
                else:
                    left += [(length, rank, step) for length, rank, *_ in run.held]
        left += [x for queue in by_size.values() for x in queue]

    done: list[Run] = []
    open_runs = sorted(((r.room, i, r) for i, r in enumerate(runs)), key=lambda x: x[:2])
    serial = len(runs)
    for length, rank, n in sorted(left, reverse=True):
        while n:
            at = bisect_left(open_runs, length, key=lambda x: x[0])
            if at == len(open_runs):
                run = Run(-(-n // (capacity // length)), capacity)
            else:
                run = open_runs.pop(at)[2]
            each = min(run.room // length, n)
            count = min(run.count, n // each)
            if count < run.count:
                run, rest = run.cut(count)
                if rest.room < capacity:
                    insort(open_runs, (rest.room, serial, rest), key=lambda x: x[:2])
                    serial += 1
            run.held.append((length, rank, each, capacity - run.room))
            run.room -= each * length
            rank, n = rank + each * count, n - each * count
            if run.room:
                insort(open_runs, (run.room, serial, run), key=lambda x: x[:2])
                serial += 1
            else:
                done.append(run)
    return done + [r for *_, r in open_runs]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str, text_column: str, plain_specials: bool
) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``: only longer documents are cut, and the first of their
    pieces takes the remainder. ``part`` and ``nth`` number the pieces of equal length within each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer, plain_specials), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, out = [], []
            for r, ids in encode.rows(batch.column(1), end_id):
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    size = end - start
                    rows.append(r)
                    out.append((piece, start, size, zlib.crc32(ids[start:end].astype("<u4").tobytes()), part, int(seen[size])))
                    seen[size] += 1
                    start = end
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), columns[0].cast(pa.int32()), *columns[1:]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    plain_specials: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start (its document's ids before it), length, ids_crc32 (of its ids as little-endian
    32-bit integers), sequence_id and offset in that sequence. Offsets leave no gaps. Null and empty texts are
    their end id alone; repeated rows and null ids are packed like any others; an empty table gives no rows.
    """
    pieces = materialize(
        token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column, plain_specials),
        new_workspace(docs.sparkSession, "pieces"),
    )
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequence = [], 0
    for run in plan_sequences(histogram, capacity):
        places += [(length, rank, each, sequence, offset) for length, rank, each, offset in run.held]
        sequence += run.count
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            _, first, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            order = rank - first
            added = [pa.array(sequence + order // each), pa.array(offset + order % each * length)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *added],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
