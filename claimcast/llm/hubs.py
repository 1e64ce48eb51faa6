"""Comparing documents with hub documents, text beside text, when a hub may have any number of members."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.llm.words import Block, text_blocks
from claimcast.session import materialize, new_workspace

MEMBERS_IN_A_SLICE = 500
SKETCH_BITS = 26
HOT_KEYS = 100_000
ROWS_IN_A_SLICE = 1000
EVERY_SLICE = "explode(sequence(0, slices - 1)) as slice"


def _slices(counts: DataFrame, least: int) -> Column:
    """Into how many slices each key is split, given its rows in column ``n``. A slice has ``least`` rows, or one ``HOT_KEYS``-th
    of all rows if that is more. So no more than ``HOT_KEYS`` keys are split, and their list is safe to broadcast."""
    most = max(least, -(-(counts.agg(F.sum("n")).first()[0] or 0) // HOT_KEYS))
    return F.ceil(F.col("n") / most).cast("int").alias("slices")


def _sliced(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``slice`` of their key that each falls into."""
    hot = F.broadcast(keys.where("slices > 1").select(key, "slices"))
    return rows.join(hot, key, "left").select(*rows.columns, F.coalesce(F.pmod(F.hash(*rows.columns), "slices"), F.lit(0)).alias("slice"))


def with_hubs(rows: DataFrame, folder: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` several ids have, with ``hub``, the smallest ``id`` of the key. ``rows`` is read twice,
    and very common keys are split."""
    keys = rows.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("n"))
    keys = materialize(keys.where("hub != last").drop("last"), folder)
    keys = keys.select("key", "hub", _slices(keys, ROWS_IN_A_SLICE))
    return _sliced(rows, keys, "key").join(keys.select("key", "hub", F.expr(EVERY_SLICE)), ["key", "slice"]).drop("slice")


def sketch(hashes: DataFrame) -> np.ndarray:
    """A sketch of 8 MB with a bit set for the upper bits of each hash (one column), whatever their number."""
    place = F.shiftrightunsigned("hash", 64 - SKETCH_BITS)
    words = (
        hashes.toDF("hash")
        .select(place.alias("at"))
        .groupBy(F.expr("shiftright(at, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (SKETCH_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def in_sketch(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the sketch. Those that are always count."""
    places = (hashes.view(np.uint64) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return (bits[places >> 6] >> (places & 63)) & 1 == 1


def likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose id is not in ``ids`` (one column), before a join shuffles them.

    The ids set bits of a sketch of 8 MB, whatever their number. No row whose id is listed is lost; the more ids, the more
    others stay.
    """
    shared = texts.sparkSession.sparkContext.broadcast(sketch(ids.toDF("id").select(F.xxhash64("id"))))

    @F.pandas_udf("boolean")
    def likely(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_sketch(shared.value, hashes.to_numpy()))

    return texts.where("id is not null").where(likely(F.xxhash64("id")))


def compare_with_hubs(
    pairs: DataFrame,
    texts: DataFrame,
    prepare: Callable[[Block], list],
    compare: Callable[[object, object], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Compare both documents of each of ``pairs`` (columns ``hub`` and ``member``).

    ``texts`` has columns ``id`` and ``text``. ``prepare`` turns each row of a text block into what ``compare(hub,
    member)`` needs; the result has hub, member and the tuples' fields, described by ``schema``. The members of a
    hub are split into slices of a few hundred or more, each of which gets its own copy of the hub's text. A task streams
    through its slices and holds one hub at a time. Where several texts have the hub's id, each is compared.
    """
    sizes = materialize(pairs.groupBy("hub").agg(F.count("*").alias("n")), new_workspace(pairs.sparkSession, "hubs"))
    sizes = sizes.select("hub", _slices(sizes, MEMBERS_IN_A_SLICE))
    members = _sliced(pairs, sizes, "hub").select("hub", "slice", "member")
    hubs = sizes.select("hub", F.expr(EVERY_SLICE), F.lit(None).cast("long"))
    placed = members.union(hubs).withColumn("id", F.coalesce("member", "hub"))
    rows = (
        placed.join(likely_among(texts, placed.select("id")), "id")
        .select("hub", "slice", "member", "text")
        .repartition("hub", "slice")
        .sortWithinPartitions("hub", "slice", F.asc_nulls_first("member"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(",")]
        current, texts = None, {}
        for batch in batches:
            out = []
            hubs, members = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for block in text_blocks(batch.column(3)):
                for at, ready in enumerate(prepare(block), block.low):
                    if hubs[at] != current:
                        current, texts = hubs[at], {}
                    if members[at] is None:
                        texts[batch.column(3)[at].as_py()] = ready
                    else:
                        out += [(current, members[at], *found) for hub in texts.values() for found in compare(hub, ready)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["hub", "member", *names])

    return rows.mapInArrow(run, f"hub long, member long, {schema}")


def rows_of(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The values of each row. They are copies, so that none keeps the whole block in memory."""
    return [values[a:b].copy() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
