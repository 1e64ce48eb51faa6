"""Corpus operators against plain Python on small made-up rows, with null, empty, repeated and very long texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimcast.llm.contamination import benchmark_matches
from claimcast.llm.jaccard import near_duplicates
from claimcast.llm.jobs import benchmark_leaks
from claimcast.llm.packing import pack_documents, plan_sequences
from claimcast.llm.passages import repeated_passages, without_passages
from claimcast.llm.quality import quality_verdicts
from claimcast.llm.token_files import read_token_files, write_token_files
from claimcast.llm.tokens import Encoder
from claimcast.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, hub long, hash string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("t", "sen", "dor", "vel", "gim", "", "x", "fu")]
#: Two words of 1,024 letters on which every polynomial hash modulo 2^64 collides.
THUE_MORSE = ["".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", "a", 7, "x") for i, t in texts], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 60, 200, 400, 6000)]
    out = [None, "", " \n ", *base, *base, base[2].upper()]
    out += [edited(rng, base[3], n) for n in (1, 2, 4, 8, 12, 20)]
    out += [prose(rng, 80) + " " + base[1] + " " + prose(rng, 80)]
    return list(enumerate(out + THUE_MORSE))


def test_near_duplicates_match_brute_force(spark, texts):
    sets, parent = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_empty_tables(spark):
    none = table(spark, [(1, "a")]).limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert benchmark_matches(none, none, item_column="doc_id").count() == 0
    assert pack_documents(none, tokenizer).count() == 0
    assert quality_verdicts(none).count() == 0


def test_shared_passage_is_found_and_cut(spark, texts):
    docs = table(
        spark,
        [(1, "first " + texts[4][1] + " end"), (2, prose(random.Random(1), 90) + " " + texts[4][1]), (3, None), (4, "few words")],
    )
    found = repeated_passages(docs).collect()
    assert [(r.doc_id, r.source_doc_id) for r in found] == [(2, 1)] and found[0].n_words >= 60
    left = {r.doc_id: r.text for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert set(left) == {1, 2, 3, 4} and texts[4][1] not in left[2] and texts[4][1] in left[1]


def test_benchmark_items_are_found_in_long_documents(spark, texts):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (3, 4, 8, 20, 21, 30, 150, 900)] + [prose(rng, rng.randrange(5, 90)) for _ in range(60)]
    docs = [(i, prose(rng, 3000) + " " + item + " " + prose(rng, 500)) for i, item in enumerate(items[:8])]
    docs += [(100 + i, prose(rng, i) + " " + edited(rng, item, i % 4).upper()) for i, item in enumerate(items)]
    docs += [(10, edited(rng, items[6], 3)), (11, None), (12, prose(rng, 100)), (None, items[2]), (13, items[0]), (13, items[0])]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " "), (None, items[5])], "item_id long, text string")
    got = Counter(map(tuple, benchmark_matches(table(spark, docs), benchmark).collect()))

    def containment(item, text):
        words, width = (text or "").lower().split(), min(5, len(item.split()))
        return len(shingles(item) & set(zip(*(words[i:] for i in range(width))))) / len(shingles(item))

    shares = [(d, i, containment(item, text)) for d, text in docs for i, item in [*enumerate(items), (None, items[5])]]
    assert got == Counter(s for s in shares if s[2] >= 0.8) and got[0, 0, 1.0] == 1 and len(got) > 35


def test_benchmark_leaks_of_the_tables_match_an_inverted_index(spark, data_dir):
    root, items_with = os.path.join(data_dir, "sf0.01"), {}
    items = {r.item_id: shingles(r.text.encode()) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    for item, own in items.items():
        for shingle in own:
            items_with.setdefault(shingle, []).append(item)
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    common = Counter((r.doc_id, item) for r in docs for s in shingles(r.text.encode()) for item in items_with.get(s, ()))
    want = {(d, item, n / len(items[item])) for (d, item), n in common.items() if 5 * n >= 4 * len(items[item])}
    assert want and set(map(tuple, benchmark_leaks(spark, root).collect())) == want


def tokens(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    return path, {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


ODD = [(100, "a  b\n\n c\t'll über… <|endoftext|> 12,5 \u2003x"), (101, "don't  STOP!!  \r\n"), (102, "日本語 text 🙂 x")]
ODD += [(103, "one <|endoftext|> two<|endoftext|><|padding|>, three"), (104, THUE_MORSE[0]), (105, THUE_MORSE[1])]


def test_encoder_trusts_bytes_not_hashes_and_can_keep_specials_plain(monkeypatch):
    monkeypatch.setattr("claimcast.llm.tokens.span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    path, want = tokens(ODD)
    encode = Encoder(path)
    for i, text in ODD * 2:
        assert [ids.tolist() for _, ids in encode.rows(pa.array([text, None]), 0)] == [want[i], [0]]
    assert 0 not in next(Encoder(path, plain_specials=True).rows(pa.array(["one <|endoftext|> two"])))[1]


def test_token_files_round_trip(spark, texts, scratch):
    texts = texts + ODD
    path, ids = tokens(texts)
    write_token_files(table(spark, texts), scratch, path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, scratch).collect()}
    start, want = 0, {}
    for i, own in sorted(ids.items()):
        want[i] = (start, len(own), crc(own))
        start += len(own)
    assert got == want


def test_repeated_and_null_ids(spark, texts, scratch):
    rows = [(5, "one two"), (5, "one two"), (None, texts[4][1]), (2, texts[4][1]), (9, texts[4][1]), (9, "something else")]
    docs, (path, ids) = table(spark, rows), tokens(enumerate(t for _, t in rows))
    want = Counter((i, len(ids[n]), crc(ids[n])) for n, (i, _) in enumerate(rows))
    write_token_files(docs, f"{scratch}/some", path)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/some").collect()) == want
    assert Counter((r.doc_id, r.length, r.ids_crc32) for r in pack_documents(docs, path).collect()) == want
    groups = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert groups == Counter([(5, 5), (5, 5), (None, None), (2, 2), (9, 2), (9, 9)])
    write_token_files(docs.limit(0), f"{scratch}/none", path)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_piece_once_without_gaps(spark, texts):
    texts = texts + ODD
    path, ids = tokens(texts)
    rows = pack_documents(table(spark, texts), path, capacity=256).collect()
    for i, own in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert all(r.ids_crc32 == crc(own[r.start : r.start + r.length]) for r in pieces)
        assert sum(r.length for r in pieces) == len(own) and all(r.length == 256 for r in pieces[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 256) * 1.1 + 1


def fewest_sequences(lengths, capacity):
    """The optimum, by the best (sequences, fill of the last) for every subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        before = [(*best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1]
        best.append(min((used, fill + n) if fill + n <= capacity else (used + 1, n) for used, fill, n in before))
    return best[-1][0]


def test_packing_is_within_one_sequence_of_the_optimum():
    rng = random.Random(2)
    cases = [[rng.randrange(1, 180) for _ in range(11)] for _ in range(40)]
    excess = [sum(run.count for run in plan_sequences(Counter(c), 256)) - fewest_sequences(c, 256) for c in cases]
    assert set(excess) <= {0, 1} and sum(excess) <= 4


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(3)
    docs = [(i, prose(rng, rng.randrange(80, 400))) for i in range(300)]
    odd = [(900, " ".join(w + "$#" for w in prose(rng, 200).split())), (901, None), (902, "a b c " * 40), (903, "x y\nx y\n\nz")]
    got = {r.doc_id: r for r in quality_verdicts(table(spark, docs + odd)).collect()}
    assert all(got[i].kept for i, _ in docs) and not any(got[i].kept for i, _ in odd)
    assert not got[900].base_failed and got[902].base_failed
    assert (got[902].n_words, got[902].n_repeat_words, got[903].n_dup_lines, got[900].n_symbols) == (120, 120, 1, 400)


def test_toxic_documents_are_told_apart(spark):
    rng = random.Random(4)
    # Made-up insult words stand for toxic content.
    toxic = lambda n: " ".join(
        w if rng.random() < 0.9 else rng.choice(("grobnik", "schmolt", "frundle")) for w in prose(rng, n).split()
    )
    rows = [(i, toxic(120) if i % 3 == 0 else prose(rng, 120), int(i % 3 == 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    new = [(i, toxic(300) if i % 2 else prose(rng, 300)) for i in range(40)] + [(90, None), (91, "")]
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, new), model).collect()}
    assert len(got) == 42 and all(0 <= s <= 1 for s in got.values()) and got[90] == got[91]
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(40)]) >= 0.95
