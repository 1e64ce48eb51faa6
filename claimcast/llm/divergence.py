"""How far the sources of a language differ in their words, and which words set each one apart.

1. A first pass counts in how many documents of a language each term stands. Frequent enough terms are kept.
2. The kept terms, sorted, become a minimal acyclic transducer that gives each its ordinal in byte order.
3. A second pass streams the texts through the transducer and counts ordinals per language and source. Rare terms, which
   are most terms, never reach that shuffle, and all later steps handle integers. Ordinals also break ties.
4. Counts become smoothed integer shares, and two distributions differ by the sum of (p - q)^2 / (p + q) over all terms, their
   triangular discrimination. Every figure is an exact integer, so no result depends on partitioning.

Sources are compared in dense tiles of some dozen sources by some thousand terms. A task returns one sum for each two
sources of its tile, so nothing grows with terms times pairs, and a language or source of any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.transducer import SHARD_TERMS, Vocabulary
from claimcast.llm.words import Block, text_blocks, word_spans
from claimcast.session import materialize, new_workspace

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SMOOTHING = 2
MAX_BROADCAST_BYTES = 32 << 20
TILE_SOURCES, TILE_TERMS = 64, 4096
BLOCK_BYTES = 4 << 20

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _block_terms(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of a block and, for every occurrence, the term's index and the row in the batch."""
    starts, ends, first = word_spans(block.data, block.rows, _SEPARATORS)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = _LOWER[block.data[~_SEPARATORS[block.data]]]
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return terms.dictionary, terms.indices.to_numpy().astype(np.int64), np.repeat(
        np.arange(block.low, block.high), np.diff(first)
    )


def _tally(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of small numbers, and how often each occurs."""
    pairs, counts = np.unique((a << 32) | b, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _first_equal_row(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """For each row the first one with the same values in the named columns."""
    seen: dict[tuple, int] = {}
    return np.array([seen.setdefault(key, i) for i, key in enumerate(zip(*(batch[n].to_pylist() for n in names)))], np.int64)


def kept_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Rows (lang, term) of the terms that stand in ``min_documents`` texts of a language or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = _first_equal_row(batch, ["lang"])
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                terms, term, row = _block_terms(block)
                row, term, _ = _tally(row, term)
                row, term, n = _tally(language[row], term)
                yield pa.RecordBatch.from_pydict({"lang": batch["lang"].take(row), "term": terms.take(term), "n": n})

    counts = texts.select("lang", "text").mapInArrow(run, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).drop("n")


def recount(texts: DataFrame, vocabulary: Vocabulary, max_broadcast_bytes: int) -> DataFrame:
    """Occurrences of the vocabulary's terms: rows (lang, source, ordinal, n).

    A vocabulary of up to ``max_broadcast_bytes`` goes to the texts. A larger one stays where it is, and the texts' terms,
    counted beforehand, go to its shards. Equal terms of a block of text walk through the transducer once.
    """
    fits = vocabulary.n_bytes <= max_broadcast_bytes
    loaded = texts.sparkSession.sparkContext.broadcast(vocabulary.load()) if fits else None
    item, kind = ("ordinal", "long") if fits else ("term", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = _first_equal_row(batch, ["lang", "source"])
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                items, term, row = _block_terms(block)
                if loaded is not None:
                    ordinals = loaded.value.ordinals(items)
                    known = ordinals[term] >= 0
                    items, term, row = pa.array(ordinals), term[known], row[known]
                row, term, n = _tally(group[row], term)
                yield pa.RecordBatch.from_pydict(
                    {"lang": batch["lang"].take(row), "source": batch["source"].take(row), item: items.take(term), "n": n}
                )

    counts = texts.mapInArrow(run, f"lang string, source string, {item} {kind}, n long")
    counts = counts.groupBy("lang", "source", item).agg(F.sum("n").alias("n"))
    return counts if fits else vocabulary.look_up(counts)


def _share(count: str, total: str) -> Column:
    """A count's smoothed share of ``total`` in billionths, 1 at least. Decimals keep the product exact at any corpus size."""
    return F.expr(f"1 + cast({count} + {SMOOTHING} as decimal(20,0)) * {SCALE} div greatest({total} + {SMOOTHING} * n_terms, 1)")


def _tile_sums(key: tuple, tile: pa.Table) -> pa.Table:
    """For each two sources of a tile, what its terms add to the divergence of two sources that have no term at all.

    Every source has a row without ordinal, with its share ``p`` for a term that it lacks. The first block of terms also
    adds that baseline itself, once for each of the language's terms."""
    lang, block, low, high = (k.as_py() for k in key)
    sources, cells = tile.filter(tile["ordinal"].is_null()), tile.filter(tile["ordinal"].is_valid())
    names, absent, part = sources["source"].combine_chunks(), sources["p"].to_numpy(), sources["tile"].to_numpy()
    terms, column = np.unique(cells["ordinal"].to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[pc.index_in(cells["source"], names).to_numpy(), column] = cells["p"].to_numpy()
    baselines = (sources["n_terms"][0].as_py() if block == 0 else 0) - len(terms)
    a, b = np.triu_indices(len(names), 1)
    if low != high:
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    value = baselines * ((absent[a] - absent[b]) ** 2 // (absent[a] + absent[b]))
    for i in np.unique(a):
        others = shares[b[a == i]]
        value[a == i] += ((shares[i] - others) ** 2 // (shares[i] + others)).sum(axis=1)
    return pa.table(
        {
            "lang": pa.array([lang] * 2 * len(a), pa.string()),
            "source": names.take(np.concatenate([a, b])),
            "item": names.take(np.concatenate([b, a])),
            "value": np.tile(value, 2),
        }
    )


def _between_sources(shares: DataFrame, groups: DataFrame, tile_sources: int, tile_terms: int) -> DataFrame:
    """Rows (lang, source, item, value): each source's divergence from each other source of its language."""
    layout = {
        "tiles": F.ceil(F.col("n_sources") / tile_sources),
        "blocks": F.greatest(F.ceil(F.col("n_terms") / tile_terms), F.lit(1)),
    }
    cells = shares.withColumns(layout).withColumn("block", F.expr("pmod(xxhash64(ordinal), blocks)"))
    sources = groups.withColumns(layout).withColumns({"p": _share("0", "total"), "ordinal": F.lit(None).cast("long")})
    sources = sources.withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    columns = ["lang", "source", "block", "tiles", "n_terms", "ordinal", "p"]
    rows = cells.select(columns).union(sources.select(columns)).withColumn("tile", F.expr("pmod(xxhash64(source), tiles)"))
    rows = rows.withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
    rows = rows.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")
    sums = rows.groupBy("lang", "block", "low", "high").applyInArrow(
        _tile_sums, "lang string, source string, item string, value long"
    )
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, tie_break: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie_break)))


def source_divergence(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    shard_terms: int = SHARD_TERMS,
    tile: tuple[int, int] = (TILE_SOURCES, TILE_TERMS),
) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source that occur together.

    Terms are runs of letters A-Z, read as a-z, and of characters outside ASCII. A language keeps the V terms that
    ``min_documents`` of its documents have. A term that a source, or the whole language, has c times among N kept ones gets
    the share 1 + floor(10^9 (c + 2) / (N + 2V)), and two shares p and q differ by floor((p - q)^2 / (p + q)).

    Part ``pair`` lists every other source of the language with the sum of these differences. Part ``term`` lists the
    ``top_terms`` terms that the source has, and has more of than its language, with their difference. Ranks count from 1
    per source and part, by descending value and then by the item's bytes. The last three arguments size the work and
    change no result.

    Null texts, languages and sources count as empty strings. A source without terms is still compared, and in a language
    without kept terms all pairs have value 0. Repeated rows count each time, texts of any length are read whole, an empty
    table gives no rows, and other columns are ignored.
    """
    folder = new_workspace(docs.sparkSession, "divergence")
    named = {"lang": language_column, "source": source_column, "text": text_column}
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()))

    kept = materialize(kept_terms(texts, min_documents), f"{folder}/kept")
    vocabulary = Vocabulary.build(kept.select("term"), f"{folder}/vocabulary", shard_terms)
    kept = materialize(kept.join(vocabulary.terms(), "term"), f"{folder}/terms")
    counts = recount(texts, vocabulary, max_broadcast_bytes).join(
        kept.select("lang", "ordinal"), ["lang", "ordinal"], "left_semi"
    )
    counts = materialize(counts, f"{folder}/counts")

    present = texts.select("lang", "source").distinct().withColumn("n", F.lit(0))
    totals = counts.drop("ordinal").unionByName(present).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = materialize(totals, f"{folder}/totals")
    languages = totals.groupBy("lang").agg(F.sum("total").alias("language_total"), F.count("*").alias("n_sources"))
    languages = languages.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").fillna(0, "n_terms")
    groups = materialize(totals.join(languages, "lang"), f"{folder}/groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    pairs = _ranked(_between_sources(shares, groups, *tile), "item")
    overall = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("in_language"))
    above = shares.join(overall, ["lang", "ordinal"]).withColumn("q", _share("in_language", "language_total")).where("p > q")
    above = above.select("lang", "source", "ordinal", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    terms = _ranked(above, "ordinal").where(F.col("rank") <= top_terms).join(kept, ["lang", "ordinal"])
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        terms.select("lang", "source", F.lit("term"), "term", "value", "rank")
    )
