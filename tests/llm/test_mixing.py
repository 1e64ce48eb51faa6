"""Source mixing: targets against exact fractions, and the rounding against its promises."""

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from claimcast.llm.jobs import source_mixture
from claimcast.llm.mixing import mixed_documents, pivot, plan_mixture, repeating_weights
from claimcast.llm.words import mix

SCHEMA = "doc_id long, source string, text string, size string, ticket int, row int"


def plain_targets(sizes, weights, share, epochs):
    targets = {}
    while rest := [s for s in sizes if s not in targets and weights.get(s)]:
        level = (Fraction(share) * sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in rest)
        full = {s: epochs * sizes[s] for s in rest if level * weights[s] > epochs * sizes[s]}
        targets |= full or {s: level * weights[s] for s in rest}
    return {s: float(targets.get(s, 0)) for s in sizes}


def check_plan(plan, docs, weights, share, epochs):
    """``docs`` are (doc_id, source, text); rows that are all equal are one unit of the draw."""
    words = {d: len(re.findall(r"[^\x20\x09-\x0D]+", d[2] or "")) for d in docs}
    sizes, largest, taken = Counter(), defaultdict(int), Counter()
    for d, n in Counter(docs).items():
        sizes[d[1]] += n * words[d]
        largest[d[1]] = max(largest[d[1]], n * words[d])
    targets = plain_targets(sizes, weights, share, epochs)
    assert Counter((r.doc_id, r.source, r.size) for r in plan) == Counter((*d[:2], words[d]) for d in docs)
    for r in plan:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        assert r.taken == r.copies * r.size <= epochs * r.size
        assert abs(r.copies - r.target / r.source_size) < 1 if r.size else r.copies == 0
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def in_turn(sources):
    return {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(set(sources), key=lambda s: (s is None, s or "")))}


def test_pivoting_keeps_the_total_and_every_chance():
    words, chance = np.array([1, 3, 3, 10, 40, 7, 200]), np.array([0.3, 0.3, 0.9, 0.5, 0.1, 0.3, 0.6])
    runs = np.array([pivot(mix(np.arange(7 * i, 7 * i + 7)), words, words * chance) for i in range(6000)])
    assert np.allclose(runs.sum(axis=1), (words * chance).sum())
    assert ((runs > 0) & (runs < words)).sum(axis=1).max() == 1
    assert np.abs(runs.mean(axis=0) / words - chance).max() < 0.025


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(13)
    sources = ["big"] * 8 + ["b", "b", "é", "Ａ", "🙂", "Z", "", None, None]
    out = [(i, rng.choice(sources), "w " * rng.randrange(60)) for i in range(1500)]
    out += [
        (2000, "silent", None),
        (2001, "silent", " \t\n"),
        (2002, "b", "x y " * 100_000),
        (None, "big", "no id"),
        (None, "big", "none here"),
    ]
    return out + [(7, "big", "the same id"), *[(2003, "Z", "repeated row")] * 3]


@pytest.mark.parametrize("fan_in", [6, 4096])
def test_sources_meet_their_targets_in_any_partitioning(spark, docs, fan_in):
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], SCHEMA)
    weights = repeating_weights(table, (5, 2, 1))
    assert dict(map(tuple, weights.collect())) == in_turn(d[1] for d in docs)
    plan = plan_mixture(table, weights, 1.25, 2, fan_in=fan_in).collect()
    check_plan(plan, docs, in_turn(d[1] for d in docs), 1.25, 2)
    assert Counter(plan_mixture(table.repartition(11), weights, 1.25, 2, fan_in=fan_in).collect()) == Counter(plan)


def test_mix_holds_the_planned_copies_and_follows_the_seed(spark, docs):
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], SCHEMA)
    given = {"big": 3, None: 1, "Z": 1, "b": 0, "absent": 9}
    weights = spark.createDataFrame([*given.items(), ("é", None)], "source string, weight int")
    plan = plan_mixture(table, weights, 0.25, 3, seed=5)
    rows = plan.collect()
    check_plan(rows, docs, given, 0.25, 3)
    mixed, want = mixed_documents(table, plan, seed=5), Counter()
    for r in rows:
        want[r.doc_id, r.source] += r.copies
    assert mixed.columns == table.columns and Counter((r.doc_id, r.source) for r in mixed.collect()) == +want
    other = plan_mixture(table, weights, 0.25, 3, seed=6).collect()
    assert Counter((r.doc_id, r.copies) for r in other) != Counter((r.doc_id, r.copies) for r in rows)


def test_empty_table_and_a_share_beyond_all_limits(spark):
    table = spark.createDataFrame([(1, "a", "x y", None, None, None), (2, "b", "z", None, None, None)], SCHEMA)
    plan = plan_mixture(table, repeating_weights(table, (1,)), 9, 2)
    assert {(r.doc_id, r.target, r.taken) for r in plan.collect()} == {(1, 4, 4), (2, 2, 2)}
    assert plan_mixture(table.limit(0), repeating_weights(table.limit(0), (1,))).count() == 0


def test_job_on_the_table_with_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text").collect()]
    check_plan(source_mixture(spark, root).collect(), docs, in_turn(d[1] for d in docs), 1.5, 2)
