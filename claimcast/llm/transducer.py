"""A vocabulary as minimal acyclic transducers that map each term to its place in byte order.

Terms that begin alike share their first states and terms that end alike their last ones. Every arc carries the number
of terms that sort before all terms behind it, so the sum along a term's path is its ordinal.

A vocabulary grows with its corpus. It is therefore cut into ranges of at most ``SHARD_TERMS`` terms, each built by
a task of its own and stored as one row of a table; a shard's ordinals start where those before it end.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.words import string_bytes
from claimcast.session import materialize

SHARD_TERMS = 100_000


@dataclass
class Transducer:
    """Arcs in ascending order of ``state * 256 + byte``, with the state each leads to and what it adds to the ordinal.
    The start state is the last one."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order. Only the path of the latest term is open: what the next term does not
        share of it can never change again, and is replaced by an equal state if there is one."""
        known: dict[tuple, int] = {}
        arcs, targets, outputs, final, below = [], [], [], [], []

        def close(ends_term: bool, leaving: list[tuple[int, int]]) -> int:
            state = known.setdefault((ends_term, *leaving), len(known))
            if state == len(final):
                before = int(ends_term)
                for byte, target in leaving:
                    arcs.append(state * 256 + byte)
                    targets.append(target)
                    outputs.append(before)
                    before += below[target]
                final.append(ends_term)
                below.append(before)
            return state

        path, last = [(False, [])], None

        def close_beyond(depth: int) -> None:
            while len(path) > depth + 1:
                state = close(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            shared = 0
            if last is not None:
                if term <= last:
                    raise ValueError("terms must be distinct and in ascending order")
                while shared < len(last) and term[shared] == last[shared]:
                    shared += 1
            close_beyond(shared)
            path += [(False, []) for _ in term[shared:]]
            path[-1], last = (True, []), term
        close_beyond(0)
        close(*path[0])
        return cls(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(outputs, np.int32), np.array(final, bool))

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """The ordinal of each string, -1 for unknown ones. All strings advance together, a byte at a time."""
        data, offsets = string_bytes(terms)
        found = np.full(len(terms), -1, np.int64)
        which, at, end = np.arange(len(terms)), offsets[:-1], offsets[1:]
        state, total = np.full(len(terms), len(self.final) - 1, np.int64), np.zeros(len(terms), np.int64)
        while len(which):
            going = at < end
            accepted = ~going & self.final[state]
            found[which[accepted]] = total[accepted]
            if not len(self.arcs):
                break
            wanted = state[going] * 256 + data[at[going]]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            exists = self.arcs[arc] == wanted
            keep, arc = np.flatnonzero(going)[exists], arc[exists]
            which, at, end = which[keep], at[keep] + 1, end[keep]
            state, total = self.targets[arc].astype(np.int64), total[keep] + self.outputs[arc]
        return found

    def terms(self) -> Iterator[bytes]:
        """All terms, in the order of their ordinals."""
        first = np.searchsorted(self.arcs, np.arange(len(self.final) + 1) * 256).tolist()
        labels, targets, final = (self.arcs & 255).tolist(), self.targets.tolist(), self.final.tolist()
        spelt, waiting = bytearray(), [(0, b"", len(final) - 1)]
        while waiting:
            depth, byte, state = waiting.pop()
            spelt[depth:] = byte
            if final[state]:
                yield bytes(spelt)
            waiting += [(len(spelt), bytes([labels[a]]), targets[a]) for a in reversed(range(first[state], first[state + 1]))]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> Transducer:
        return cls(**np.load(io.BytesIO(stored)))


def shard_of(terms: pa.Array, firsts: pa.Array) -> np.ndarray:
    """For each string the last shard whose first term is not above it; 0 for those before all."""
    order = pc.sort_indices(pa.concat_arrays([firsts, terms.cast(firsts.type)])).to_numpy()
    shards = np.empty(len(order), np.int64)
    shards[order] = np.maximum(np.cumsum(order < len(firsts)) - 1, 0)
    return shards[len(firsts) :]


@dataclass
class LoadedVocabulary:
    """All shards of a vocabulary that is small enough for a task's memory."""

    firsts: pa.Array
    bases: list[int]
    shards: list[Transducer]

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        found = np.full(len(terms), -1, np.int64)
        home = shard_of(terms, self.firsts)
        for number, (base, shard) in enumerate(zip(self.bases, self.shards)):
            at = np.flatnonzero(home == number)
            within = shard.ordinals(terms.take(at))
            found[at] = np.where(within < 0, -1, base + within)
        return found


@dataclass
class Vocabulary:
    """The stored shards (number, first, base, machine) and their size in bytes."""

    shards: DataFrame
    n_bytes: int

    @classmethod
    def build(cls, terms: DataFrame, folder: str, shard_terms: int = SHARD_TERMS) -> Vocabulary:
        """From the strings of a one-column table, in any order; repeats count once and nulls are left out."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stream = chain.from_iterable(batch.column(0).cast(pa.binary()).to_pylist() for batch in batches)
            while shard := list(islice(stream, shard_terms)):
                machine = Transducer.build(shard).to_bytes()
                row = {"first": pa.array(shard[:1]).view(pa.string()), "n_terms": [len(shard)], "n_bytes": [len(machine)]}
                yield pa.RecordBatch.from_pydict(row | {"machine": [machine]})

        ordered = terms.toDF("term").dropna().distinct().repartitionByRange("term").sortWithinPartitions("term")
        built = ordered.mapInArrow(run, "first string, n_terms long, n_bytes long, machine binary")
        built = materialize(built, f"{folder}/shards")
        # One row for each shard, without its machine.
        before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        places = built.select(
            "first",
            (F.count("*").over(before) - 1).alias("number"),
            (F.sum("n_terms").over(before) - F.col("n_terms")).alias("base"),
        )
        shards = built.join(materialize(places, f"{folder}/places"), "first").select("number", "first", "base", "machine")
        return cls(shards, built.agg(F.sum("n_bytes")).first()[0] or 0)

    def terms(self) -> DataFrame:
        """Rows (ordinal, term), spelt out from the transducers."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for base, machine in zip(batch.column(0).to_pylist(), batch.column(1)):
                    terms = pa.array(list(Transducer.from_bytes(machine.as_py()).terms()), pa.binary()).view(pa.string())
                    yield pa.RecordBatch.from_pydict({"ordinal": base + np.arange(len(terms)), "term": terms})

        return self.shards.select("base", "machine").mapInArrow(run, "ordinal long, term string")

    def load(self) -> LoadedVocabulary:
        """All shards on the driver, to be broadcast. Check ``n_bytes`` first."""
        rows = self.shards.toArrow().sort_by("number")
        machines = [Transducer.from_bytes(m.as_py()) for m in rows["machine"]]
        return LoadedVocabulary(rows["first"].combine_chunks(), rows["base"].to_pylist(), machines)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``term`` is known, with its ``ordinal`` in place of it, for a vocabulary of any size.

        The rows travel to their shard. Where there are fewer shards than shuffle partitions, each is used by several tasks.
        """
        spark, others = rows.sparkSession, [c for c in rows.columns if c != "term"]
        firsts = self.shards.select("first").toArrow()["first"].combine_chunks().sort()
        slices = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // max(len(firsts), 1))
        shared = spark.sparkContext.broadcast(firsts)

        def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(shared.value) else ():
                yield batch.append_column("number", pa.array(shard_of(batch.column("term"), shared.value)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                heads = np.flatnonzero(batch.column("machine").is_valid()).tolist()
                for low, high in zip([0, *(h + 1 for h in heads)], [*heads, len(batch)]):
                    if low < high:
                        within = shard.ordinals(batch.column("term")[low:high])
                        known = batch[low:high].select(others).filter(within >= 0)
                        yield known.append_column("ordinal", pa.array(base + within[within >= 0]))
                    if high < len(batch):
                        base, shard = batch["base"][high].as_py(), Transducer.from_bytes(batch["machine"][high].as_py())

        addressed = rows.dropna(subset="term").mapInArrow(address, f"{rows.schema.toDDL()}, number long")
        addressed = addressed.withColumn("slice", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)))
        copies = self.shards.drop("first").withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        met = addressed.unionByName(copies, allowMissingColumns=True).repartition("number", "slice")
        met = met.sortWithinPartitions("number", "slice", F.asc_nulls_last("base"))
        return met.mapInArrow(run, rows.select(*others, F.lit(0).cast("long").alias("ordinal")).schema)
