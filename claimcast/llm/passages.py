"""Passages that repeat across documents, found by seeds and collinear chains, small edits included.

1. Every document gives seeds: at each word, a hash of 5 of the 8 words from there on, if it is even. A passage that two
   documents share gives both the same seeds wherever it stands. The words left out let seeds survive changes that come at
   regular distances. Of 50 words with 10 changed at random, two seeds or more stay the same in 99.5% of cases.
2. A join on the seeds pairs each document with the first document (smallest id) that has the same seed, when two seeds
   near each other agree on it. A passage in a million documents makes a million pairs, not half a trillion.
3. Where the seeds of a passage have different first documents, each of those may have only a piece of it. Two such seeds,
   20 to 52 words apart, make a bridge, and a second join pairs the document with the first one that has the same bridge.
   A seed starts two bridges at most, and text copied from one place has none.
4. For each pair, a task lists the maximal exact matches of the two texts and chains those that follow the same order
   in both, with a cost for the words between them. A Fenwick tree over the places in the first document finds the best
   chain to continue in logarithmic time.
5. Chains are aligned word by word across their gaps and extended beyond their ends until similarity fails. What is
   long and similar enough is a passage.
   A chain that is not similar enough is split at its costliest gap, and each part is judged again.
6. Exact matches of 50 words that no such passage covers are passages of their own.

The first document keeps its copy; the passage is reported for the others. Every step ends in a written table and
frees its shuffle files, so the job needs the disk of one join on the seeds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.hubs import compare_with_hubs, with_hubs
from claimcast.llm.words import mix, span_hashes, text_blocks, word_spans
from claimcast.session import materialize, new_workspace, scratch, shuffles_freed

SEED_PLACES = (0, 1, 2, 5, 7)
MATCH_WORDS = 4
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
GAP_COST = 0.5
#: Every so many places have a seed, also in text so repetitive that none of its few hashes is even.
SEED_WINDOW = 16
LEAD_WORDS = 64
BRIDGE_BANDS = ((20, 36), (37, 52))
#: Gaps are aligned in strips of this many words, which bounds the memory of an alignment.
STRIP_WORDS = 2048
_FACTOR = 0xD6E8FEB86659FD93
#: Words to pass over in two texts to find the next equal ones, nearest first: up to five, with up to two more on
#: one side than on the other. An equal word further off is more likely chance than part of the passage.
_SKIPS = sorted(((i, j) for i in range(6) for j in range(6) if abs(i - j) <= 2), key=lambda s: (max(s) + abs(s[0] - s[1]), s))


def grams(words: np.ndarray, first: np.ndarray, places: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """At each word, the hash of the words at ``places`` from there on, where the last is still in the same row; and the
    word's index. ``first`` has the index of each row's first word."""
    n = max(len(words) - places[-1], 0)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.full(n, len(places), np.uint64)
    for i in places if n else ():
        total = total * np.uint64(_FACTOR) + words[i : i + n]
    at = np.flatnonzero(row[:n] == row[len(row) - n :])
    return mix(total[at]), at


def _chosen(values: np.ndarray) -> np.ndarray:
    """Which hashes are seeds: the even ones, and the smallest of every ``SEED_WINDOW`` in a row that are all odd."""
    chosen = values % np.uint64(2) == 0
    evens = np.concatenate([[0], np.cumsum(chosen)])
    bare = np.flatnonzero(evens[SEED_WINDOW:] == evens[: max(len(evens) - SEED_WINDOW, 0)])
    for some in np.array_split(bare, 1 + len(bare) // 100_000):
        chosen[some + values[some[:, None] + np.arange(SEED_WINDOW)].argmin(axis=1)] = True
    return chosen


def seeds(texts: DataFrame) -> DataFrame:
    """The seeds of every document: rows (key, id, at), ``at`` being the word where the seed begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(block.data, block.rows)
                values, at = grams(span_hashes(block.data, starts, ends), first, SEED_PLACES)
                chosen = _chosen(values)
                row = np.searchsorted(first, at[chosen], "right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": values[chosen].view(np.int64),
                        "id": batch.column(0).take(block.low + row),
                        "at": (at[chosen] - first[row]).astype(np.int32),
                    }
                )

    return texts.where("id is not null").mapInArrow(run, "key long, id long, at int")


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted rows (id, at, key, hub) as arrays that end between documents, without repeated rows."""
    held = np.zeros((4, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate([held, [column.to_numpy() for column in batch.columns]], axis=1)
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        last = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last]
        held = rows[:, last:]
    yield held


def _direct_leads(ids: np.ndarray, at: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    """The distinct (id, hub) with two seeds no more than ``LEAD_WORDS`` apart."""
    order = np.lexsort((hubs, ids))
    ids, at, hubs = ids[order], at[order], hubs[order]
    near = np.flatnonzero((ids[1:] == ids[:-1]) & (hubs[1:] == hubs[:-1]) & (np.diff(at) <= LEAD_WORDS) & (hubs[1:] != ids[1:]))
    pairs = np.stack([ids[near], hubs[near]])
    return pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))] if len(near) else pairs


def _bridges(ids: np.ndarray, at: np.ndarray, keys: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    """Rows (id, key): for each seed and band of distances, the smallest hash of it and a later seed that has another hub."""
    nothing = np.iinfo(np.int64).max
    best, keys = np.full((len(BRIDGE_BANDS), len(ids)), nothing), keys.view(np.uint64)
    for step in range(1, min(BRIDGE_BANDS[-1][1] + 1, len(ids))):
        a = np.flatnonzero((hubs[step:] != hubs[:-step]) & (ids[step:] == ids[:-step]))
        apart = at[a + step] - at[a]
        for band, (low, high) in enumerate(BRIDGE_BANDS):
            b = a[(apart >= low) & (apart <= high)]
            best[band, b] = np.minimum(best[band, b], mix(mix(keys[b]) + keys[b + step]).view(np.int64))
    band, row = np.nonzero(best != nothing)
    return np.stack([ids[row], best[band, row]])


def candidate_pairs(texts: DataFrame, folder: str) -> DataFrame:
    """The pairs (hub, member) that seeds or bridges lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at, keys, hubs in _whole_documents(batches):
            for bridge, (own, other) in enumerate([_direct_leads(ids, at, hubs), _bridges(ids, at, keys, hubs)]):
                if len(own):
                    yield pa.RecordBatch.from_pydict({"id": own, "other": other, "bridge": np.full(len(own), bool(bridge))})

    shared = with_hubs(seeds(texts), f"{folder}/seeds").select("id", "at", "key", "hub")
    leads = shared.repartition("id").sortWithinPartitions("id", "at", "key").mapInArrow(
        run, "id long, other long, bridge boolean"
    )
    leads = materialize(leads, f"{folder}/leads")
    bridged = with_hubs(leads.where("bridge").select(F.col("other").alias("key"), "id"), f"{folder}/bridges").where("id != hub")
    pairs = leads.where("not bridge").select("other", "id").union(bridged.select("hub", "id"))
    return materialize(pairs.toDF("hub", "member").distinct(), f"{folder}/pairs")


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, from those of its two halves."""
    if len(words) < width:
        return words[:0]
    if width == 1:
        return words
    half = width // 2
    halves = run_hashes(words, half)
    whole = halves[:-half] * np.uint64(pow(_FACTOR, half, 1 << 64)) + halves[half:]
    return whole[:-1] * np.uint64(_FACTOR) + words[width - 1 :] if width % 2 else whole


class RunIndex:
    """Where each run of words first stands in a document."""

    def __init__(self, runs: np.ndarray):
        order = np.argsort(runs)
        ordered = runs[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(runs)])
        self.known, self.first = ordered[heads], np.minimum.reduceat(order, heads)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of those ``runs`` that the document has, and the first place of each in the document."""
        if not len(self.known):
            return self.first, self.first
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == runs)
        return places, self.first[at[places]]


@dataclass
class Words:
    """One document: its bytes, its word hashes and their byte offsets. The rest is worked out on first use, so a hub is
    indexed once for all its members, and a member never."""

    data: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @cached_property
    def runs(self) -> np.ndarray:
        return run_hashes(self.hashes, MATCH_WORDS)

    @cached_property
    def index(self) -> RunIndex:
        return RunIndex(self.runs)

    @cached_property
    def long_index(self) -> RunIndex:
        return RunIndex(run_hashes(self.hashes, MIN_WORDS))

    @cached_property
    def crc32(self) -> int:
        return zlib.crc32(self.data)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def characters(self, low: int, high: int) -> list[int]:
        """The character offsets where the words from ``low`` up to ``high`` begin and end."""
        offsets = np.array([self.begin[low], self.end[high - 1]])
        return (offsets - np.searchsorted(self._continuation_bytes, offsets)).tolist()


def documents(block) -> list[Words]:
    """The rows of a text block. They are copies, so that none keeps the whole block in memory."""
    starts, ends, first = word_spans(block.data, block.rows)
    hashes = span_hashes(block.data, starts, ends)
    return [
        Words(block.data[low:high].copy(), hashes[a:b].copy(), starts[a:b] - low, ends[a:b] - low)
        for a, b, low, high in zip(first[:-1], first[1:], block.rows[:-1], block.rows[1:])
    ]


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start on."""
    done, step = 0, 64
    n = min(len(a), len(b))
    while done < n:
        end = min(n, done + step)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, step * 2
    return n


def exact_matches(hub: Words, member: Words, places: np.ndarray, sources: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal exact matches (place in member, place in hub, words), apart from each other in the member. ``places`` are the
    member's runs that the hub has, first at ``sources``. Where the hub has the words several times, a match goes on at the
    distance of the one before it if it can."""
    out, i, done, shift = [], 0, 0, 0
    while i < len(places):
        p = int(places[i])
        q = p + shift
        if not 0 <= q < len(hub.runs) or hub.runs[q] != member.runs[p]:
            q = int(sources[i])
        shift = q - p
        n = _equal_ahead(member.hashes[p:], hub.hashes[q:])
        back = _equal_ahead(member.hashes[done:p][::-1], hub.hashes[:q][::-1])
        out.append((p - back, q - back, n + back))
        done = p + n
        i = int(np.searchsorted(places, done))
    return out


def chains(matches: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Best chains of matches in the same order in both documents. A chain scores its matched words less ``GAP_COST`` for
    each word between matches."""
    ends = sorted({q + n for _, q, n in matches})
    rank = {q: i + 1 for i, q in enumerate(ends)}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    score, before = [], []
    starts = np.searchsorted(ends, [q for _, q, _ in matches], "right").tolist()
    for i, (p, q, n) in enumerate(matches):
        best, at = (-np.inf, -1), starts[i]
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (p + q)
        score.append(n + max(gained, 0.0))
        before.append(best[1] if gained > 0 else -1)
        entry, at = (score[i] + GAP_COST * (p + n + q + n), i), rank[q + n]
        while at <= len(ends):
            tree[at] = max(tree[at], entry)
            at += at & -at
    out, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _beyond(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a chain can end to reach ``MIN_WORDS``, going on from equal word to equal word. Three rows, each beginning with 0:
    the words taken of ``a``, those of ``b``, and how many are equal."""
    a, b, ends = a[:MIN_WORDS].tolist(), b[:MIN_WORDS].tolist(), [(0, 0, 0)]
    while True:
        p, q, equal = ends[-1]
        skip = next(((i, j) for i, j in _SKIPS if p + i < len(a) and q + j < len(b) and a[p + i] == b[q + j]), None)
        if skip is None:
            return np.array(ends).T
        ends.append((p + skip[0] + 1, q + skip[1] + 1, equal + 1))


def _extension(a: np.ndarray, b: np.ndarray, equal: int, length: int) -> tuple[int, int]:
    """How many words, and equal ones, a passage gains at one end: up to the place where equal words lead by most, before its
    similarity fails."""
    n, step = min(len(a), len(b)), MIN_WORDS
    while True:
        gained = np.concatenate([[0], np.cumsum(a[: min(n, step)] == b[: min(n, step)])])
        added = np.arange(len(gained))
        failed = np.flatnonzero((equal + gained) / (length + added) < MIN_SIMILARITY)
        if len(failed) or step >= n:
            best = int((2 * gained - added)[: failed[0] if len(failed) else None].argmax())
            return best, int(gained[best])
        step *= 4


def _between(a: np.ndarray, b: np.ndarray) -> int:
    """Equal words in a gap, insertions and deletions allowed: its longest common subsequence, with a bit for each word of
    ``a``."""
    if not len(a) or not len(b):
        return 0
    if (strips := -(-max(len(a), len(b)) // STRIP_WORDS)) > 1:
        return sum(map(_between, np.array_split(a, strips), np.array_split(b, strips)))
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    unmatched = everything = (1 << len(a)) - 1
    for word in b.tolist():
        hit = unmatched & places.get(word, 0)
        unmatched = ((unmatched + hit) | (unmatched - hit)) & everything
    return len(a) - unmatched.bit_count()


def long_matches(hub: Words, member: Words) -> list[tuple[int, int, int]]:
    """Exact matches of ``MIN_WORDS`` or more that together cover every word of the member that lies in one."""
    places, sources = hub.long_index.find(run_hashes(member.hashes, MIN_WORDS))
    out, i = [], 0
    while i < len(places):
        p, q = int(places[i]), int(sources[i])
        n = _equal_ahead(member.hashes[p:], hub.hashes[q:])
        out.append((p, q, n))
        i = int(np.searchsorted(places, p + max(n, MIN_WORDS) - MIN_WORDS + 1))
    return out


def _long_stretches(places: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of ``MIN_WORDS`` or more in which every run is among ``places``. Each long exact match lies in one."""
    breaks = np.flatnonzero(places[1:] - places[:-1] > 1)
    low, high = places[np.append(0, breaks + 1)], places[np.append(breaks, -1)] + MATCH_WORDS
    long = high - low >= MIN_WORDS
    return list(zip(low[long].tolist(), high[long].tolist()))


def aligned(hub: Words, member: Words) -> list[tuple]:
    """The passages that a document shares with its hub."""
    places, sources = hub.index.find(member.runs)
    if not len(places):
        return []
    found = []

    def covered(p: int, end_p: int) -> bool:
        return any(a <= p and end_p <= b for a, _, b, *_ in found)

    def add(p: int, q: int, end_p: int, end_q: int, similarity: float) -> None:
        if not covered(p, end_p):
            found.append((p, q, end_p, end_q, similarity))

    def add_extended(p: int, q: int, end_p: int, end_q: int, equal: int) -> None:
        length = max(end_p - p, end_q - q)
        far, more = _extension(member.hashes[end_p:], hub.hashes[end_q:], equal, length)
        back, less = _extension(member.hashes[:p][::-1], hub.hashes[:q][::-1], equal + more, length + far)
        add(p - back, q - back, end_p + far, end_q + far, (equal + more + less) / (length + far + back))

    for chain in chains(exact_matches(hub, member, places, sources)):
        gaps = [(member.hashes[a + n : c], hub.hashes[b + n : d]) for (a, b, n), (c, d, _) in zip(chain, chain[1:])]
        regained = np.array([_between(*gap) for gap in gaps], np.int64)
        costs = np.array([max(map(len, gap)) for gap in gaps], np.int64) - regained
        parts = [(0, len(chain))]
        while parts:
            low, high = parts.pop()
            (p, q, _), (end_p, end_q, n) = chain[low], chain[high - 1]
            end_p, end_q = end_p + n, end_q + n
            equal = sum(n for *_, n in chain[low:high]) + int(regained[low : high - 1].sum())
            far_p, far_q, more = _beyond(member.hashes[end_p:], hub.hashes[end_q:])
            back_p, back_q, less = _beyond(member.hashes[:p][::-1], hub.hashes[:q][::-1])
            if equal + more[-1] + less[-1] < MIN_SIMILARITY * MIN_WORDS:
                continue
            alike, own = equal + less[:, None] + more, end_p - p + back_p[:, None] + far_p
            longer = np.maximum(own, end_q - q + back_q[:, None] + far_q)
            fits = (alike / longer >= MIN_SIMILARITY) & (own >= MIN_WORDS)
            if fits.any():
                i, j = np.unravel_index(np.where(fits, 2 * alike - longer, -1).argmax(), fits.shape)
                add_extended(*map(int, (p - back_p[i], q - back_q[i], end_p + far_p[j], end_q + far_q[j], alike[i, j])))
            elif high - low > 1:
                cut = low + 1 + int(costs[low : high - 1].argmax())
                parts += [(low, cut), (cut, high)]
    if not all(covered(*stretch) for stretch in _long_stretches(places)):
        for p, q, n in long_matches(hub, member):
            add(p, q, p + n, q + n, 1.0)
    return [
        (*member.characters(p, end_p), *hub.characters(q, end_q), end_p - p, similarity, member.crc32)
        for p, q, end_p, end_q, similarity in found
    ]


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, with at least 0.8 of their words equal.

    Columns: doc_id, start_char, end_char, source_doc_id, source_start_char, source_end_char, n_words, similarity (aligned
    equal words by the longer side) and text_crc32, of the document's whole text; places are character offsets, ends
    exclusive. A document can have several rows, also overlapping ones from different sources, and of equal texts the
    smallest id is the source. Null, empty and short texts have no passages, an empty table gives no rows, and documents
    without an id are left out. Rows that repeat an id are each compared with other documents, not with each other. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    places = "start_char long, end_char long, source_start_char long, source_end_char long"
    with scratch(spark, "passage-seeds") as folder, shuffles_freed(spark):
        found = compare_with_hubs(
            candidate_pairs(texts, folder),
            texts,
            documents,
            aligned,
            f"{places}, n_words long, similarity double, text_crc32 long",
        )
        found = found.select(
            F.col("member").alias("doc_id"),
            "start_char",
            "end_char",
            F.col("hub").alias("source_doc_id"),
            "source_start_char",
            "source_end_char",
            "n_words",
            "similarity",
            "text_crc32",
        )
        return materialize(found, new_workspace(spark, "passages"))


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` of ``repeated_passages`` cut out of their texts. A document of which no word is left
    goes; all others stay with all their columns, those without passages unchanged. Of rows that repeat an id, each loses
    its own passages."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is not None:
                kept, done = [], 0
                for start, end in sorted((s["start_char"], s["end_char"]) for s in found):
                    kept.append(text[done : max(done, start)])
                    done = max(done, end)
                text = "".join([*kept, text[done:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = passages.groupBy("doc_id", "text_crc32").agg(F.collect_set(F.struct("start_char", "end_char")).alias("spans"))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.crc32(text_column).alias("text_crc32")
    )
    text, touched = F.col("row")[text_column], F.col("spans").isNotNull()
    # Only texts with passages go through Python.
    joined = rows.join(spans, ["doc_id", "text_crc32"], "left").withColumn(
        "rest", cut.asNondeterministic()(F.when(touched, text), F.col("spans"))
    )
    kept = joined.where(~touched | F.col("rest").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select([(F.coalesce("rest", text) if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])
