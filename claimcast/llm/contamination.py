"""Benchmark items inside documents: containment search with MinHash over windows that fit the item's size.

A MinHash of a long document says little about a short item in it. Here the items are partitioned by size, and each
partition is searched in overlapping windows of about twice its items' size, so an item makes up a fifth or more of some
window and shares a minimum with it almost surely (64 hash functions; a miss has a chance below one in a million). The
minima of all window sizes come from those of blocks of 16 shingles, so that one pass serves every partition. Items of up to
16 shingles are looked up shingle by shingle. Every hit is verified: the share of the item's shingles in the document.

The items are indexed on the executors and stay in a table. The documents are scanned once, however many items there are, with
a sketch of fixed size that knows which shingles no item has. Only the other shingles, and the minima among them, leave the scan
to be joined with the index. The fuller the sketch, the more leave; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.hubs import in_sketch, sketch
from claimcast.llm.words import Block, distinct_sorted, grams, mix, shingles, text_blocks, word_hashes
from claimcast.session import materialize, new_workspace

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK = 16
HASHES = 64
_FACTORS = mix(np.arange(1000, 1000 + HASHES, dtype=np.uint64)) | np.uint64(1)
_INVERSES = np.array([pow(int(f), -1, 1 << 64) for f in _FACTORS], np.uint64)
_NO_MINIMUM = np.uint64(2**64 - 1)


def _window_blocks(size: int) -> int:
    """The partition of an item with ``size`` shingles: the blocks in its windows, or 0 if it is looked up by shingle."""
    return 0 if size <= BLOCK else 2 ** ((size - 1) // BLOCK).bit_length() + 2


def _key(minima: np.ndarray, function: int | np.ndarray, blocks: int) -> np.ndarray:
    return mix(minima + np.uint64(blocks * HASHES) + np.asarray(function, np.uint64))


def index_items(items: DataFrame) -> DataFrame:
    """Of each (item_id, text) that has words: the words in a shingle, its partition, its shingles and the keys that lead to
    it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, first = word_hashes(block, fold_case=True)
                values, offsets = distinct_sorted(*shingles(words, first, SHINGLE_WORDS))
                rows = np.flatnonzero(np.diff(offsets))
                sets = [values[offsets[r] : offsets[r + 1]] for r in rows]
                blocks = [_window_blocks(len(s)) for s in sets]
                keys = [
                    _key(np.array([(s * f).min() for f in _FACTORS]), np.arange(HASHES), b) if b else s
                    for s, b in zip(sets, blocks)
                ]
                lists = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (sets, keys)]
                widths = pa.array(np.minimum(np.diff(first)[rows], SHINGLE_WORDS))
                columns = [batch.column(0).take(block.low + rows), widths, pa.array(blocks, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "width", "blocks", "wanted", "keys"])

    return items.mapInArrow(run, "item_id long, width long, blocks long, wanted array<long>, keys array<long>")


def _window_keys(
    values: np.ndarray, row: np.ndarray, partitions: list[int], known: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and keys of the windows' minima, where the shingle that is the minimum may be an item's. A window begins at every
    block of a row and ends with the row at the latest."""
    starts = np.flatnonzero((np.arange(len(row)) - np.searchsorted(row, row)) % BLOCK == 0)
    row = row[starts]
    for function, factor in enumerate(_FACTORS):
        minima, width = np.minimum.reduceat(values * factor, starts), 1
        for blocks in partitions:
            while width < blocks:
                step = min(width, blocks - width)
                minima[:-step] = np.minimum(minima[:-step], np.where(row[step:] == row[:-step], minima[step:], _NO_MINIMUM))
                width += step
            likely = in_sketch(known, minima * _INVERSES[function])
            yield row[likely], _key(minima[likely], function, blocks)


def _lists(parts: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> pa.Array:
    """For each of ``rows`` the distinct values that ``parts`` (rows and values) have for it."""
    row, values = (np.concatenate(x) for x in zip(*parts))
    order = np.flatnonzero(np.isin(row, rows))
    order = order[np.argsort(row[order], kind="stable")]
    values, offsets = distinct_sorted(values[order], np.append(np.searchsorted(row[order], rows), len(order)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _suspects(
    block: Block, smallest: dict[tuple[int, int], int], known: np.ndarray
) -> tuple[np.ndarray, pa.Array, pa.Array] | None:
    """The rows of a block that may contain an item, their shingles that may be an item's, and their keys. ``smallest`` has the
    fewest shingles of an item by shingle width and partition."""
    words, first = word_hashes(block, fold_case=True)
    held, keys = [], []
    for width in {w for w, _ in smallest}:
        values, at = grams(words, first, width)
        row, likely = np.searchsorted(first, at, "right") - 1, in_sketch(known, values)
        hits = np.bincount(row[likely], minlength=len(first))[row]
        enough = {blocks: 100 * hits >= MIN_PERCENT * size for (w, blocks), size in smallest.items() if w == width}
        held.append((row[likely], values[likely]))
        if (small := enough.pop(0, None)) is not None:
            keys.append((row[likely & small], values[likely & small]))
        if np.any(searched := np.any(list(enough.values()), axis=0)):
            keys += _window_keys(values[searched], row[searched], sorted(enough), known)
    rows = np.unique(np.concatenate([row for row, _ in keys])) if keys else ()
    return (rows, _lists(held, rows), _lists(keys, rows)) if len(rows) else None


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that contain a benchmark item: rows (doc_id, item_id, containment), containment being the share of the
    item's distinct 5-word shingles (A-Z read as a-z) that the document has, 0.8 or more.

    An item of fewer than five words matches where all its words stand in a row. Null and empty items and documents match
    nothing. Repeated rows match as often as they occur, null ids are returned as they are, and an empty table on either
    side gives an empty result. Texts of any length are searched whole. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "contamination")
    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column).cast("string"))
    index = materialize(index_items(items).withColumn("item", F.monotonically_increasing_id()), f"{folder}/items")
    # One row for each width up to five and each power of two.
    smallest = {(w, b): n for w, b, n in index.groupBy("width", "blocks").agg(F.min(F.size("wanted"))).collect()}
    known = spark.sparkContext.broadcast(sketch(index.select(F.explode("wanted"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                if found := _suspects(block, smallest, known.value):
                    rows, held, keys = found
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(block.low + rows), held, keys], names=["doc_id", "held", "keys"]
                    )

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    suspects = texts.mapInArrow(run, "doc_id long, held array<long>, keys array<long>")
    suspects = materialize(suspects.withColumn("row", F.monotonically_increasing_id()), f"{folder}/suspects")
    by_key = lambda table, name: table.select(name, F.explode("keys").alias("key"))
    candidates = by_key(suspects, "row").join(by_key(index, "item"), "key").drop("key").distinct()
    pairs = candidates.join(index.drop("keys"), "item").join(suspects.drop("keys"), "row")
    common, size = F.size(F.array_intersect("wanted", "held")), F.size("wanted")
    return pairs.where(
        100 * common.cast("long") >= MIN_PERCENT * size.cast("long")
    ).select("doc_id", "item_id", (common / size).alias("containment"))
