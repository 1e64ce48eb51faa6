"""The source audit and its vocabulary against plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.divergence import source_divergence
from claimcast.llm.jobs import source_divergence_audit
from claimcast.llm.transducer import Transducer

SCHEMA = "text string, lang string, source string, term string, n int, ordinal long"


def plain_audit(docs, min_documents=10):
    counts, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.encode().lower() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out, differ = [], lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = shares(sum(sources.values(), Counter())), {s: shares(found) for s, found in sources.items()}
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[r][t]) for t in kept), r.encode()) for r in sources if r != s]
            terms = [(-differ(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(out)


@settings(deadline=None, max_examples=150)
@given(st.sets(st.text("abé", max_size=6), max_size=40), st.lists(st.text("abcé", max_size=7), max_size=20))
def test_transducer_is_minimal_and_numbers_terms_in_byte_order(terms, asked):
    terms = sorted(t.encode() for t in terms)
    machine = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert list(machine.terms()) == terms
    asked += [t.decode() for t in terms]
    want = [terms.index(t.encode()) if t.encode() in terms else -1 for t in asked]
    assert machine.ordinals(pa.array(asked, pa.string())).tolist() == want
    prefixes = {t[:n] for t in terms for n in range(len(t) + 1)} | {b""}
    assert len(machine.final) == len({frozenset(t[len(p) :] for t in terms if t.startswith(p)) for p in prefixes})


def test_transducer_refuses_unsorted_terms():
    with pytest.raises(ValueError, match="ascending"):
        Transducer.build([b"b", b"a"])


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = [
        "a",
        "ab",
        "abc",
        "Über",
        "über",
        "ZEBRA",
        "zebra",
        "日本",
        "🙂",
        "Ａ",
        "x9y",
        "it's",
        *(f"w{c}{d}" for c in "abcdefg" for d in "xyz"),
    ]
    out = []
    for _ in range(160):
        source = rng.choice(["big"] * 4 + ["b", "é", "z", "Z", "", None])
        out.append(
            (
                " ".join(rng.choices(words[len(source or "") :], k=rng.randrange(25))),
                rng.choice(["en", "en", "de", None, ""]),
                source,
            )
        )
    out += [(None, "en", "silent"), ("", "en", "silent"), ("12 34", "fr", "p"), ("rare words", "fr", "q"), ("alone", "it", "p")]
    out += [(" ".join(f"t{c}" for c in "abcdefghijklmn"), "en", "tied")] * 10
    return out + [("zebra " * 900_000 + "q" * 5000, "en", "long")]


@pytest.mark.parametrize("sizes", [{}, {"max_broadcast_bytes": 0, "shard_terms": 4, "tile": (3, 7)}, {"shard_terms": 3}])
def test_audit_matches_plain_python_however_the_work_is_cut(spark, docs, sizes):
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], SCHEMA)
    assert sorted(map(tuple, source_divergence(table, **sizes).collect())) == plain_audit(docs)


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_tables_without_rows_or_kept_terms(spark, limit):
    table = spark.createDataFrame([("one", "en", "a", None, None, None), (None, "en", "b", None, None, None)], SCHEMA)
    got = sorted(map(tuple, source_divergence(table, max_broadcast_bytes=limit).collect()))
    assert got == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(table.limit(0), max_broadcast_bytes=limit).count() == 0


def test_job_on_the_table_with_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, source_divergence_audit(spark, root).collect())) == plain_audit(docs)
