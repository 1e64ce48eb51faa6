"""A training mix in which every source has its target share of words, made of whole documents.

A source whose target is r times its size takes every document floor(r) times, and once more with probability r - floor(r).
Independent draws would miss the target by the square root of the number of documents. Pivotal rounding does not: two
undecided documents pass expected words between them, at random, until one of them is certainly in or certainly out. The sum of
expected words never changes, and neither does a document's chance. The other one goes on to the next pairing.

The pairings form a tree. Its leaves are hash buckets of a few thousand documents, so a source of any size spreads over many
tasks; each node passes one undecided document up. At the root that last one is rounded to the nearer side, so a source
misses its target by half a document at most. Buckets, order and draws all come from hashes of the seed and the documents:
reruns, retried tasks and other partitionings give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.words import mix
from claimcast.session import materialize, new_workspace

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 4096


def pivot(tickets: np.ndarray, words: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """``mass``, the expected extra words of each document, after pairing until at most one lies between 0 and its ``words``."""
    mass = mass.copy()
    waiting = np.flatnonzero((mass > 0) & (mass < words))
    while len(waiting) > 1:
        a, b = waiting[:-1:2], waiting[1::2]
        both = mass[a] + mass[b]
        most_a, most_b = np.minimum(words[a], both), np.minimum(words[b], both)
        least_a = both - most_b
        # Two documents meet once at most, so every draw is a new one.
        draw = (mix(mix(tickets[a]) + tickets[b]) >> np.uint64(11)) / 2.0**53
        to_a = draw * (most_a - least_a) < mass[a] - least_a
        mass[a], mass[b] = np.where(to_a, most_a, least_a), np.where(to_a, both - most_a, most_b)
        waiting = waiting[(mass[waiting] > 0) & (mass[waiting] < words[waiting])]
    return mass


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("ticket")
    mass = pivot(node["ticket"].to_numpy().view(np.uint64), node["words"].to_numpy(), node["mass"].to_numpy())
    return node.set_column(node.column_names.index("mass"), "mass", pa.array(mass))


def dependent_rounding(units: DataFrame, most_nodes: int, folder: str, fan_in: int) -> DataFrame:
    """Those of ``units`` (group, ticket, node, words, mass) that get the extra copy: rows (group, ticket).

    Every level of the tree is a grouped map whose result is written, so a lost executor costs part of one level.
    """
    levels, decided = [], (F.col("mass") <= 0) | (F.col("mass") >= F.col("words"))
    while True:
        rounded = materialize(units.groupBy("group", "node").applyInArrow(_round_node, units.schema), f"{folder}/{len(levels)}")
        levels.append(rounded.where(decided) if most_nodes > 1 else rounded)
        if most_nodes <= 1:
            return reduce(DataFrame.union, levels).where("2 * mass >= words").select("group", "ticket")
        units, most_nodes = rounded.where(~decided).withColumn("node", F.expr(f"node div {fan_in}")), -(-most_nodes // fan_in)


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (with source_size and weight) and their ``target``: ``share`` of all words, divided by weight.

    No target is above ``max_epochs`` times the source's size; the excess is shared again by weight until none is. Each
    round is one small aggregation, and the sources stay in their table.
    """
    limit, weight = F.col("source_size") * float(max_epochs), F.col("weight")
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (limit <= weight * level)
        found = sources.agg(
            F.sum("source_size"), F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))
        ).first()
        words, n_full, spent, open_weight = (x or 0 for x in found)
        if n_full == capped or not open_weight:
            return sources.withColumn("target", F.least(limit, weight * level))
        capped, level = n_full, max(level, (share * words - spent) / open_weight)


def repeating_weights(docs: DataFrame, weights: Sequence[float], source_column: str = "source") -> DataFrame:
    """Rows (source, weight): the sources in code point order, null last, take ``weights`` in turn.

    Sources are numbered within ranges and the ranges by running totals, so there may be any number of them."""
    order = F.asc_nulls_last("source")
    sources = docs.select(F.col(source_column).cast("string").alias("source")).distinct().repartitionByRange(order)
    placed = sources.sortWithinPartitions(order).select(
        "source", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("id")
    )
    placed = materialize(placed, f"{new_workspace(docs.sparkSession, 'weights')}/sources")
    ranges = placed.groupBy("range").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    ranges = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    turn = ((F.col("id") + F.col("shift")) % len(weights)).cast("int")
    return placed.join(ranges, "range").select("source", F.get(F.lit([float(w) for w in weights]), turn).alias("weight"))


def _ticket(seed: int, id_column: str, source_column: str, text_column: str) -> Column:
    """A row's place in the draw. The null flags keep a null source or text apart from an empty one."""
    parts = [F.col(id_column).cast("long"), F.col(source_column).cast("string"), F.col(text_column).cast("string")]
    return F.xxhash64(F.lit(seed), *parts, *(p.isNull() for p in parts))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """How often the mix takes each document: rows (doc_id, size, source_size, target, taken, source, copies, ticket).

    Sizes are words. The sources share ``share`` times all words by their ``weights`` (columns source and weight), and none gets
    more than ``max_epochs`` times its own; if that leaves too little, each gets its limit. ``taken`` is size times copies.

    A null source is a source like any other. Sources without a positive weight get nothing, and weights of one source add
    up. Null and empty texts have size 0 and no copy. Rows equal in id, source and text count each, but are taken or left
    together; otherwise repeated and null ids are rows like any other. An empty table gives no rows, and other columns are
    ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    folder = new_workspace(docs.sparkSession, "mixture")
    # An array is equal to itself also when it holds a null, so joins keep the null source.
    group = lambda column: F.array(F.col(column).cast("string")).alias("group")
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    ticket = _ticket(seed, id_column, source_column, text_column)
    sized = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), group(source_column), size.alias("size"), ticket.alias("ticket")
    )
    sized = materialize(sized, f"{folder}/sizes")

    given = weights.where("weight > 0 and not isnan(weight)").groupBy(group("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sized.groupBy("group").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / fan_in).alias("nodes"))
    sources = materialize(sources.join(given, "group", "left").fillna(0.0, "weight"), f"{folder}/sources")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = source_targets(sources, share, max_epochs).withColumns({"whole": F.floor(rate), "chance": rate - F.floor(rate)})

    units = sized.where("size > 0").groupBy("group", "ticket").agg(F.sum("size").alias("words")).join(
        sources.where("chance > 0"), "group"
    )
    units = units.select(
        "group", "ticket", F.pmod("ticket", "nodes").alias("node"), "words", (F.col("words") * F.col("chance")).alias("mass")
    )
    extra = dependent_rounding(units, sources.agg(F.max("nodes")).first()[0] or 1, f"{folder}/tree", fan_in)

    rows = sized.join(extra.withColumn("extra", F.lit(1)), ["group", "ticket"], "left").join(sources, "group")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        F.col("group")[0].alias("source"),
        copies.alias("copies"),
        "ticket",
    )


def mixed_documents(
    docs: DataFrame, plan: DataFrame, seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as ``plan`` says. Give the seed of the plan."""
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
        _ticket(seed, id_column, source_column, text_column).alias("ticket"),
    )
    wanted = plan.where("copies > 0").groupBy("ticket").agg(F.max("copies").alias("copies"))
    return rows.join(wanted, "ticket").select(
        F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")
    ).select("row.*")
