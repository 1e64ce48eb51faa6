"""Near-duplicate documents: a similarity join on word shingles that scales with the text, not with pairs.

A document's set is its distinct 5-word shingles, with A-Z read as a-z. Two documents link when the Jaccard similarity
of their sets is 0.8 or more. The join finds which documents hang together through such links:

1. One pass over the texts gives each document a fingerprint of its whole set, a bitmap signature of 2,048 bits, and tile
   keys that sets of that similarity share (25 keys of 4 minimum hashes; two sets at exactly 0.8 have none in common
   with a chance of 2 in a million, and less above). Equal sets become one class, however many copies there are.
2. Every tile compares its classes with its smallest one, exactly. Large groups of near copies hang together then.
3. Only tiles that still hold several groups go on. Classes in bands of similar set size are compared through their
   bitmaps: the number of differing bits bounds the overlap from above.
4. What the bound lets through is decided by intersecting the sorted shingle arrays.

Pairs that are already in one group are never listed, so a group of thousands of near copies costs a multiple of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.graph import connected_components
from claimcast.llm.hubs import compare_with_hubs, rows_of
from claimcast.llm.words import distinct_sorted, mix, shingles, text_blocks, word_hashes
from claimcast.session import materialize, new_workspace

SHINGLE_WORDS = 5
PERCENT = 80
KEYS, HASHES_A_KEY = 25, 4
BITS = 2048
TILE_ROWS = 4096
_FACTORS = mix(np.arange(1, KEYS * HASHES_A_KEY + 1, dtype=np.uint64)) | np.uint64(1)


def similar(common, a, b):
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared members link."""
    return 100 * common >= PERCENT * (a + b - common)


def shingle_sets(block) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sorted distinct shingles and their offsets."""
    return distinct_sorted(*shingles(*word_hashes(block, fold_case=True), SHINGLE_WORDS))


def tile_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The tile keys of each non-empty row."""
    lows = np.stack([np.minimum.reduceat(values * f, offsets) for f in _FACTORS])
    keys = np.zeros((KEYS, len(offsets)), np.uint64)
    for i in range(HASHES_A_KEY):
        keys = mix(keys + lows[i::HASHES_A_KEY])
    return mix(keys + np.arange(KEYS, dtype=np.uint64)[:, None]).T.astype(np.int64)


def bitmap(values: np.ndarray) -> bytes:
    """Bit i is set when an odd number of shingles fall on it, so differing bits never outnumber differing shingles."""
    return np.packbits(np.bincount((values % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, fingerprint, tile keys and bitmap of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values, offsets = shingle_sets(block)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                sums = np.zeros((2, len(size)), np.uint64)
                keys, bits = [[]] * len(size), [b""] * len(size)
                if len(full):
                    at = offsets[:-1][full]
                    sums[0, full] = np.add.reduceat(values, at)
                    sums[1, full] = np.add.reduceat(mix(values), at)
                    for r, k in zip(full.tolist(), tile_keys(values, at)):
                        keys[r], bits[r] = k, bitmap(values[offsets[r] : offsets[r + 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.low, block.high - block.low),
                        pa.array(size),
                        *(pa.array(s.astype(np.int64)) for s in sums),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(bits, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "mark", "second_mark", "keys", "bits"],
                )

    return docs.mapInArrow(
        sign, "doc_id long, n_shingles long, mark long, second_mark long, keys array<long>, bits binary"
    )


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (hub, member) whose sets are similar, by exact intersection."""

    def compare(a: np.ndarray, b: np.ndarray) -> list[tuple]:
        small, large = (a, b) if len(a) <= len(b) else (b, a)
        if not len(small) or not similar(len(small), len(a), len(b)):
            return []
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        common = int(np.count_nonzero(large[at] == small))
        return [(common,)] if similar(common, len(a), len(b)) else []

    found = compare_with_hubs(pairs, texts, lambda block: rows_of(*shingle_sets(block)), compare, "common long")
    return found.select(F.col("hub").alias("a"), F.col("member").alias("b"))


def _tile_pairs(tile: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile from different groups whose bitmaps allow a link, going through it by set size."""
    order = np.argsort(tile["size"], kind="stable")
    size, group, part, ids = (tile[k][order] for k in ("size", "group", "part", "id"))
    bits = np.frombuffer(b"".join(tile["bits"][order]), np.uint64).reshape(len(order), -1)
    one_part = tile["low"][0] == tile["high"][0]
    out = []
    for i in range(len(order) - 1):
        end = int(np.searchsorted(size, size[i] * 100 // PERCENT, "right"))
        j = i + 1 + np.flatnonzero((group[i + 1 : end] != group[i]) & (one_part | (part[i + 1 : end] != part[i])))
        if len(j):
            differ = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)
            j = j[similar((size[i] + size[j] - differ) // 2, size[i], size[j])]
            out.append((np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def tile_candidates(members: DataFrame) -> DataFrame:
    """Candidate pairs within tiles: ``members`` has key, id, group, size and bits. A tile of more than a few thousand
    members is cut into parts, and each two parts meet in a task of their own."""
    parts = members.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    placed = members.join(parts, "key").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = ["key", "low", "high"]
    rows = placed.select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "group", "size", "bits"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            table = [x for x in (held, batch) if x is not None]
            held = pa.concat_tables([pa.Table.from_batches([x]) if isinstance(x, pa.RecordBatch) else x for x in table]) if table else None
            if held is None or not len(held):
                continue
            columns = {n: held[n].to_numpy() for n in held.column_names}
            change = np.zeros(len(held), bool)
            for n in tile:
                change[1:] |= columns[n][1:] != columns[n][:-1]
            cuts = [0, *np.flatnonzero(change).tolist()] + ([len(held)] if batch is None else [])
            found = [_tile_pairs({n: c[a:b] for n, c in columns.items()}) for a, b in zip(cuts[:-1], cuts[1:])]
            held = held.slice(cuts[-1])
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["hub", "member"])

    return rows.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "hub long, member long").distinct()


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and component_id, the smallest id it can reach through
    links, itself included.

    Documents without words (null and empty texts too) have an empty set and link with nothing. Rows that repeat an id
    are one document to the join and keep a row each. Documents with a null id take part in no link and have a null component. An
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = materialize(signatures(texts), f"{folder}/signatures")

    same = ["n_shingles", "mark", "second_mark"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classes = materialize(classes, f"{folder}/classes")
    heads = signed.join(classes, [*same]).where("doc_id = class_id").dropDuplicates(["class_id"])
    heads = materialize(heads.select("class_id", F.col("n_shingles").alias("size"), "keys", "bits"), f"{folder}/heads")

    in_tiles = heads.select(F.explode("keys").alias("key"), F.col("class_id").alias("id"))
    tiles = in_tiles.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    shared = materialize(in_tiles.join(tiles.select("key", "hub"), "key"), f"{folder}/tiles")
    first = materialize(shared.where("id != hub").select("hub", F.col("id").alias("member")).distinct(), f"{folder}/first")
    links = materialize(linked(first, texts), f"{folder}/links")
    groups = connected_components(links)

    grouped = shared.join(groups, shared.id == groups.node, "left")
    grouped = grouped.select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("key")
    members = grouped.join(mixed, "key").join(heads.select(F.col("class_id").alias("id"), "size", "bits"), "id")
    rest = tile_candidates(members).join(first, ["hub", "member"], "left_anti")
    more = materialize(linked(materialize(rest, f"{folder}/rest"), texts), f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(more))

    names = classes.join(groups, F.col("class_id") == F.col("node"), "left")
    names = names.select(*same, F.coalesce("component", "class_id").alias("component_id"))
    return signed.join(names, [*same], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
