"""Passages that documents share, compared with what was put into them."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from claimcast.llm.passages import RunIndex, aligned, documents, repeated_passages, run_hashes, without_passages
from claimcast.llm.words import mix, text_blocks


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def compared(hub, member):
    """The word counts and texts of the passages that ``member`` shares with ``hub``."""
    (block,) = text_blocks(pa.array([" ".join(hub), " ".join(member)]))
    text = " ".join(member)
    return [text[found[0] : found[1]].split() for found in aligned(*documents(block))]


def test_run_index_gives_the_first_place_of_each_run():
    rng = random.Random(2)
    for width in (1, 2, 3, 4, 7, 50):
        for n in (0, width - 1, width, width + 1, 300):
            hub = [rng.randrange(3) for _ in range(n)]
            member = hub[n // 3 :] + [rng.randrange(4) for _ in range(60)]
            known, runs = ([tuple(x[i : i + width]) for i in range(len(x) - width + 1)] for x in (hub, member))
            hub_runs, member_runs = (run_hashes(mix(np.array(x, np.uint64) + 1), width) for x in (hub, member))
            found = list(zip(*RunIndex(hub_runs).find(member_runs)))
            assert found == [(i, known.index(run)) for i, run in enumerate(runs) if run in known]


def test_every_word_of_a_long_exact_match_is_covered_in_repetitive_text():
    """Both texts are made of the same few phrases, with letters of one to four bytes."""
    rng = random.Random(3)
    for _ in range(60):
        phrases = [[rng.choice("aé語🙂") + w for w in words(rng, rng.randrange(5, 40))] for _ in range(4)]
        hub, member = ([w for phrase in rng.choices(phrases, k=12) for w in phrase] for _ in range(2))
        (block,) = text_blocks(pa.array([" ".join(hub), text := " ".join(member)]))
        ranges = [(text[:start].count(" "), text[:end].count(" ") + 1) for start, end, *_ in aligned(*documents(block))]
        known = {tuple(hub[i : i + 50]) for i in range(len(hub) - 49)}
        wanted = {i + k for i in range(len(member) - 49) if tuple(member[i : i + 50]) in known for k in range(50)}
        assert wanted <= {i for low, high in ranges for i in range(low, high)}


def test_exact_passages_with_other_text_between_are_all_found():
    rng = random.Random(4)
    for length in (50, 60, 100):
        for apart in range(5, length + 10, 6):
            first, second = words(rng, length), words(rng, length)
            hub = words(rng, 30) + first + words(rng, apart) + second + words(rng, 30)
            member = words(rng, 30) + first + words(rng, apart) + second + words(rng, 30)
            covered = {w for passage in compared(hub, member) for w in passage}
            assert covered >= {*first, *second}, (length, apart)


def test_exact_passage_is_found_where_its_parts_also_stand_alone_in_the_same_document():
    rng = random.Random(5)
    first, second = words(rng, 30), words(rng, 30)
    hub = second + words(rng, 40) + first + words(rng, 40) + first + second
    assert {w for passage in compared(hub, words(rng, 9) + first + second) for w in passage} >= {*first, *second}


def test_changed_passages_are_paired_and_found(spark):
    """Each passage of 50 words has 10 others in place of its own, at random or at regular distances."""
    rng = random.Random(6)
    rows, planted = [], 400
    for i in range(planted):
        passage = words(rng, 50)
        changed = list(passage)
        for at in range(2, 50, 5) if i % 4 == 0 else rng.sample(range(1, 49), 10):
            changed[at] = f"other{rng.randrange(10**6)}"
        rows.append((2 * i, " ".join(words(rng, 40) + passage + words(rng, 40))))
        rows.append((2 * i + 1, " ".join(words(rng, 25) + changed + words(rng, 60))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.source_doc_id + 1 for r in found} == {r.doc_id for r in found}
    assert len({r.doc_id for r in found}) >= 0.99 * planted
    assert all(r.n_words >= 50 and r.similarity >= 0.8 for r in found)


def test_passage_leads_to_the_document_with_all_of_it(spark):
    """Documents before it have parts of the passage, each too short to be one."""
    rng = random.Random(7)
    for overlap in (0, 10, 30):
        passage = words(rng, 60)
        half = 30 + overlap // 2
        parts = [passage[:half], passage[-half:], passage, passage]
        rows = [(i, " ".join(words(rng, 20) + part + words(rng, 20))) for i, part in enumerate(parts, 1)]
        found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [(r.doc_id, r.source_doc_id, r.n_words) for r in found] == [(4, 3, 60)], overlap


def common_words(a, b):
    """The length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def edited(rng, passage, n):
    """``n`` replacements, insertions and deletions."""
    out = list(passage)
    for _ in range(n):
        at, kind = rng.randrange(1, len(out) - 1), rng.randrange(3)
        out[at : at + (kind != 1)] = words(rng, int(kind != 2))
    return out


def test_recall_with_insertions_and_deletions_against_plain_alignment(spark):
    rng, rows, wanted = random.Random(8), [], set()
    for i in range(0, 1000, 2):
        passage = words(rng, rng.randrange(52, 120))
        changed = edited(rng, passage, round(len(passage) * rng.uniform(0.02, 0.28)))
        if len(changed) >= 50 and common_words(passage, changed) >= 0.8 * max(len(passage), len(changed)):
            wanted.add(i + 1)
        rows += [
            (i, " ".join(words(rng, 30) + passage + words(rng, 30))), (i + 1, " ".join(words(rng, 9) + changed + words(rng, 50)))
        ]
    found, text = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect(), dict(rows)
    recall = len(wanted & {r.doc_id for r in found}) / len(wanted)
    assert len(wanted) > 400 and recall >= 0.95
    for r in found:
        a = text[r.doc_id][r.start_char : r.end_char].split()
        b = text[r.source_doc_id][r.source_start_char : r.source_end_char].split()
        assert len(a) == r.n_words >= 50 and common_words(a, b) / max(len(a), len(b)) >= r.similarity >= 0.8


def test_changed_passage_is_found_where_earlier_documents_have_its_pieces(spark):
    rng, rows = random.Random(9), []
    for i in range(0, 800, 4):
        passage, half = words(rng, 60), rng.choice((30, 36, 45))
        changed = list(passage)
        for at in rng.sample(range(1, 59), 3):
            changed[at] = "other"
        parts = [passage[:half], passage[-half:], passage, changed]
        rows += [(i + n, " ".join(words(rng, 20) + part + words(rng, 20))) for n, part in enumerate(parts)]
    found = {
        (r.doc_id, r.source_doc_id) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    }
    assert found <= {(i + 3, i + 2) for i in range(0, 800, 4)} and len(found) >= 190


def test_passage_goes_on_as_long_as_it_is_similar():
    """Past an exact core every fourth word differs, so no match is left to chain."""
    rng = random.Random(10)
    hub = words(rng, 1400)
    (found,) = compared(hub, [w if i < 1000 or i % 4 else "other" for i, w in enumerate(hub)])
    assert len(found) == 1400


def test_common_passage_long_text_repeated_ids_and_clashing_columns(spark):
    rng = random.Random(11)
    common, second, long = (" ".join(words(rng, n)) for n in (55, 60, 200_000))
    texts = [(i, f"own{i} {common}") for i in range(10, 1500)] + [
        (1, common), (1, second), (2, long), (3, f"é {long}"), (4, "la " * 90), (5, "la " * 70)
    ]
    texts += [
        (6, f"x {second}"), (6, "the same id with another text"), (7, second), (7, second), (None, common), (8, None), (9, "")
    ]
    docs = spark.createDataFrame([(*t, 1, 2, 3) for t in texts], "doc_id long, text string, spans int, row int, rest int")
    found = repeated_passages(docs)
    assert {r.source_doc_id for r in found.where("doc_id > 5").collect()} == {1}
    left = without_passages(docs, found)
    want = [(i, f"own{i} ") for i in range(10, 1500)] + [(1, common), (1, second), (2, long), (3, "é "), (4, "la " * 90)]
    want += [(6, "x "), (6, "the same id with another text"), (None, common), (8, None), (9, "")]
    assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter((*t, 1, 2, 3) for t in want)
