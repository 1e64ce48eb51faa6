"""The conversation trie against one built from dictionaries. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.prefix_trie import SparseTable, prefix_trie, with_ending_digests

SCHEMA = "conv_id long, turn long, role string, text string, path string, block int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def plain_trie(conversations):
    """One tuple of ``COLUMNS`` per node, from lists of (role, text) by id."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(ids) - 1) * len(node[-1][1].encode() if node else b"")
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(below),
                leaves[node],
                saved[node],
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out)


def nodes_of(trie):
    return sorted(map(tuple, with_ending_digests(trie).select(*COLUMNS).collect()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(0, 6))
def test_sparse_table_searches_and_minima(values, bound):
    table, places = SparseTable(np.array(values)), np.arange(len(values))
    below = [i for i, v in enumerate(values) if v < bound]
    assert table.last_below(places, bound).tolist() == [max((i for i in below if i <= p), default=-1) for p in places]
    assert table.first_below(places, bound).tolist() == [min((i for i in below if i >= p), default=len(values)) for p in places]
    assert table.minimum(places // 3, places).tolist() == [min(values[p // 3 : p + 1]) for p in places]


@pytest.mark.parametrize("block_turns", [1, 25, 250_000])
def test_trie_is_the_same_for_any_block_size(spark, block_turns):
    rng = random.Random(12)
    said = [("user", "hi"), ("user", "héllo 🙂"), ("assistant", "hi"), ("", ""), ("a:b", "c"), ("a", "b:c")]
    conversations = {i * 7 - 50: rng.choices(said, [5, 3, 2, 1, 1, 1], k=rng.randrange(7)) for i in range(250)}
    conversations |= {10_000 + 9 * i: [said[0], said[2]] for i in range(1200)}
    conversations |= {
        5: [said[0]] * 700 + [("user", "long " * 200_000)], 3: [said[0]] * 700 + [("user", "long " * 200_000), said[1]]
    }
    rows = [
        (c, 2 * n or None, role or None, text or None, "x", 1)
        for c, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", None, None)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(turns, ids, block_turns=block_turns)
    assert nodes_of(trie) == plain_trie(conversations)
    root = trie.nodes.where("depth = 0").first()
    assert (root.first_entry, root.last_entry + 1) == (0, len({tuple(t) for t in conversations.values()}))


def test_repeated_rows_are_turns_and_ties_have_one_order(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 4, "user", "x"),
        (2, 4, "user", "y"),
        (3, 9, "user", "y"),
        (3, 9, "user", "x"),
    ]
    got = nodes_of(prefix_trie(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)))
    assert got == plain_trie({1: [("user", "a")] * 2, 2: [("user", "x"), ("user", "y")], 3: [("user", "x"), ("user", "y")]})


def test_empty_table_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert nodes_of(prefix_trie(turns)) == []
    assert nodes_of(prefix_trie(turns, spark.range(2).toDF("conv_id"))) == plain_trie({0: [], 1: []})
