"""Toxicity scores of whole documents by a small recurrent network that reads words and their characters.

Every word gives the network seven inputs, learnt from labelled documents: how much more often the word itself, and its
character runs of three, four and five bytes (the strongest and the mean of each), stand in toxic documents. Runs carry the
signal over to spellings and endings never seen. A bidirectional gated recurrent network reads windows of 64 words, an attention
layer pools its states, and a logistic unit scores the window. Windows overlap by half and cover the whole text; a document
scores as its worst window.

Training is numpy in one executor task, over a sample bounded in documents and in bytes; only the weights reach the driver.
Labels belong to documents, not windows, so training picks every document's worst window, learns from those, and picks anew
from time to time. Scoring is one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import io
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.words import BLOCK_BYTES, FOLDED_BYTES, Block, span_hashes, string_bytes, text_blocks, word_spans

WINDOW, STRIDE = 64, 32
RUNS = (3, 4, 5)
TABLE_BITS = 18
INPUTS = 1 + 2 * len(RUNS)
STATES = 8
FOLDS = 4
PRIOR_DOCS = 8.0
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_BYTES = 16 << 20
TRAINING_STEPS = 600

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _pieces(data: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """One text in pieces of about ``size`` bytes that end between words, so that working arrays stay small."""
    low = 0
    while True:
        high = low + size
        while high < len(data) and not _SEPARATORS[data[high]]:
            ahead = _SEPARATORS[data[high : high + size]]
            high += int(ahead.argmax()) if ahead.any() else size
        yield Block(0, 1, data[low:high], np.array([0, min(high, len(data)) - low]))
        if (low := high) >= len(data):
            return


def _buckets(block) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Table places of a block's words and of the character runs inside them.

    Returns the words' places, the index of each row's first word and, for each run length, the places of all runs
    with the index of each word's first run."""
    starts, ends, first = word_spans(block.data, block.rows, _SEPARATORS)
    shift = np.uint64(64 - TABLE_BITS)
    words = (span_hashes(block.data, starts, ends, fold_case=True) >> shift).astype(np.int32)
    letters, sums, runs = FOLDED_BYTES[block.data], np.zeros(len(block.data), np.uint64), []
    for n in range(1, max(RUNS) + 1):
        sums = sums[: max(len(letters) - n + 1, 0)] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        if n in RUNS:
            counts = np.maximum(ends - starts - n + 1, 0)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
            places = (sums[at] * np.uint64(0xD6E8FEB86659FD93) >> shift).astype(np.int32)
            runs.append((places, offsets))
    return words, first, runs


def _inputs(tables: np.ndarray, words: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The network's inputs for each word; words too short for a run length have zeros there."""
    out = np.zeros((len(words), INPUTS), np.float32)
    out[:, 0] = tables[0][words]
    for i, (places, offsets) in enumerate(runs):
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            odds, at = tables[i + 1][places], offsets[:-1][some]
            out[some, 1 + 2 * i] = np.maximum.reduceat(odds, at)
            out[some, 2 + 2 * i] = np.add.reduceat(odds, at) / np.diff(offsets)[some]
    return out


def _text_inputs(tables: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The inputs of one text of any length."""
    return np.concatenate([_inputs(tables, words, runs) for words, _, runs in map(_buckets, _pieces(data))])


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window and the index of each row's first window. Every row has one window at least."""
    counts = np.maximum(np.ceil((np.diff(first) - WINDOW) / STRIDE).astype(np.int64), 0) + 1
    offsets = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    return np.repeat(first[:-1], counts) + STRIDE * within, offsets


def _window_inputs(inputs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Inputs by place and window, zero where the text ends before the window."""
    at = begin + np.arange(WINDOW)[:, None]
    if not len(inputs):
        return np.zeros((*at.shape, INPUTS), inputs.dtype)
    out = inputs[np.minimum(at, len(inputs) - 1)]
    out[at >= end] = 0
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers of opposite direction, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.zeros(1, np.float32)}
        for way in "ab":
            self.weights |= {f"in_{way}": draw(INPUTS, 3 * STATES), f"state_{way}": draw(STATES, 3 * STATES)}
            self.weights[f"gate_{way}"] = np.zeros(3 * STATES, np.float32)

    def _states(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States at all places, in reading order. ``keep`` gathers what the gradients need."""
        k = STATES
        given = x @ self.weights[f"in_{way}"] + self.weights[f"gate_{way}"]
        recur, state = self.weights[f"state_{way}"], np.zeros((x.shape[1], k), np.float32)
        out = np.empty((len(x), x.shape[1], k), np.float32)
        for t in range(len(x)):
            own = state @ recur
            gates = _logistic(given[t, :, : 2 * k] + own[:, : 2 * k])
            update, reset = gates[:, :k], gates[:, k:]
            new = np.tanh(given[t, :, 2 * k :] + reset * own[:, 2 * k :])
            if keep is not None:
                keep.append((state, own, update, reset, new))
            state = new + update * (state - new)
            out[t] = state
        return out

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; ``x`` has shape (place, window, input)."""
        steps = {"a": [], "b": []} if keep is not None else {"a": None, "b": None}
        both = [self._states(x, "a", steps["a"]), self._states(x[::-1], "b", steps["b"])[::-1]]
        states = np.concatenate(both, axis=2)
        energy = states @ self.weights["attend"]
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tw,twk->wk", share, states)
        if keep is not None:
            keep.update(x=x, steps=steps, states=states, share=share, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative ``error`` by each window's logit."""
        k, states, share = STATES, kept["states"], kept["share"]
        grads = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        worth = np.einsum("twk,wk->tw", states, to_pooled)
        to_energy = share * (worth - (share * worth).sum(axis=0))
        grads["attend"] = np.einsum("tw,twk->k", to_energy, states)
        to_states = share[:, :, None] * to_pooled + to_energy[:, :, None] * self.weights["attend"]
        for way, x, wanted in (
            ("a", kept["x"], to_states[:, :, :k]),
            ("b", kept["x"][::-1], to_states[::-1, :, k:]),
        ):
            recur, carried = self.weights[f"state_{way}"], np.zeros_like(wanted[0])
            to_in, to_recur = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(recur)
            to_gate = np.zeros(3 * k, np.float32)
            for t in range(len(x) - 1, -1, -1):
                state, own, update, reset, new = kept["steps"][way][t]
                total = wanted[t] + carried
                to_new = total * (1 - update) * (1 - new**2)
                to_update = total * (state - new) * update * (1 - update)
                to_reset = to_new * own[:, 2 * k :] * reset * (1 - reset)
                given = np.concatenate([to_update, to_reset, to_new], axis=1)
                own_part = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_in += x[t].T @ given
                to_gate += given.sum(axis=0)
                to_recur += state.T @ own_part
                carried = total * update + own_part @ recur.T
            grads |= {f"in_{way}": to_in, f"state_{way}": to_recur, f"gate_{way}": to_gate}
        return grads


class ToxicityModel:
    """Odds tables and network. ``fit`` learns them from whole labelled texts; without them every score is 0."""

    def __init__(self, tables: np.ndarray | None = None, network: Network | None = None):
        self.tables, self.network = tables, network

    @staticmethod
    def _odds(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Per table place, the log of how much more often toxic documents have it, held near zero where few have it.
        ``counts`` has the numbers of documents by label, table and place."""
        share = np.clip([1 - toxic.mean(), toxic.mean()] if len(toxic) else [0.5, 0.5], 0.01, 0.99)
        rates = [counts[label] / share[label] + PRIOR_DOCS for label in (0, 1)]
        return np.log(rates[1] / rates[0]).astype(np.float32)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int = TRAINING_STEPS) -> ToxicityModel:
        """Learn from whole texts, which are read twice: to count, then for the inputs. A document's inputs in training come from
        tables made without its own fold, as they will for new documents. Both labels count by their share among the texts."""
        (data, offsets), toxic, fold = string_bytes(texts), np.array(labels, np.int64), np.arange(len(texts)) % FOLDS
        docs = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        counts, first = np.zeros((FOLDS, 2, 1 + len(RUNS), 1 << TABLE_BITS), np.int32), np.zeros(len(docs) + 1, np.int64)
        for i, doc in enumerate(docs):
            seen = []
            for words, _, runs in map(_buckets, _pieces(doc)):
                first[i + 1] += len(words)
                seen += [np.unique(places) + (table << TABLE_BITS) for table, places in enumerate([words, *(p for p, _ in runs)])]
            counts[fold[i], toxic[i]].reshape(-1)[np.unique(np.concatenate(seen))] += 1
        first, total = np.cumsum(first), counts.sum(axis=0, dtype=np.int32)
        inputs = np.empty((first[-1], INPUTS), np.float32)
        for f in range(FOLDS):
            tables = cls._odds(total - counts[f], toxic[fold != f])
            for i in np.flatnonzero(fold == f):
                inputs[first[i] : first[i + 1]] = _text_inputs(tables, docs[i])
        del counts
        model = cls(cls._odds(total, toxic), Network())
        model._train(inputs, first, toxic, steps)
        return model

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, tables=self.tables, **self.network.weights)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> ToxicityModel:
        network = Network()
        network.weights = dict(np.load(io.BytesIO(stored)))
        return cls(network.weights.pop("tables"), network)

    def _train(self, flat: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int, batch: int = 128) -> None:
        begin, offsets = _windows(first)
        end = np.repeat(first[1:], np.diff(offsets))
        document = np.repeat(np.arange(len(toxic)), np.diff(offsets))
        strength = np.concatenate([[0], np.cumsum(sum(np.maximum(column, 0) for column in flat.T), dtype=np.float64)])
        score = strength[np.minimum(begin + WINDOW, end)] - strength[begin]
        rng, weights = np.random.default_rng(11), self.network.weights
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in weights.items()}
        for step in range(1, steps + 1):
            if step % (steps // 3) == 1:
                if step > 1:
                    score = self._logits(flat, begin, end)
                worst = np.lexsort((-score, document))[offsets[:-1]]
            docs, kept = rng.integers(0, len(toxic), batch), {}
            chosen = worst[docs]
            logits = self.network.forward(_window_inputs(flat, begin[chosen], end[chosen]), kept)
            error = ((_logistic(logits) - toxic[docs]) / batch).astype(np.float32)
            rate = 0.01 * (1 - step / steps) + 0.0005
            for k, g in self.network.gradients(kept, error).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                weights[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _logits(self, inputs: np.ndarray, begin: np.ndarray, end: np.ndarray, rows: int = 2000) -> np.ndarray:
        parts = [slice(i, i + rows) for i in range(0, len(begin), rows)]
        return np.concatenate([self.network.forward(_window_inputs(inputs, begin[p], end[p])) for p in parts])

    def scores(self, block) -> np.ndarray:
        """The score of each text of a block, that of its worst window."""
        if self.network is None:
            return np.zeros(block.high - block.low)
        if block.high - block.low == 1:
            inputs = _text_inputs(self.tables, block.data)
            first = np.array([0, len(inputs)])
        else:
            words, first, runs = _buckets(block)
            inputs = _inputs(self.tables, words, runs)
        begin, offsets = _windows(first)
        logits = self._logits(inputs, begin, np.repeat(first[1:], np.diff(offsets)))
        return _logistic(np.maximum.reduceat(logits, offsets[:-1]).astype(np.float64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
    strict: bool = False,
) -> ToxicityModel:
    """Train on at most ``max_docs`` distinct texts of ``docs`` that ``labels`` names by id, those with the smallest hashes,
    so that the same tables give the same model; texts that would take the sample over ``max_bytes`` are passed over. A text
    counts once however often it occurs, as toxic if any labelled copy is. Rows without a label or id are left out; null
    texts count as empty.

    Nothing can be learnt unless the sample has both labels, as with an empty table. The model then scores every text 0
    and a warning says so; with ``strict`` that is a ValueError.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    distinct = hashed.join(known, "id").groupBy("hash", "size").agg(F.max("label").alias("label"))
    chosen, room = {}, max_bytes
    for row in distinct.orderBy("hash").limit(max_docs).collect():
        if row.size <= room:
            chosen[row.hash], room = row.label, room - row.size
    if set(chosen.values()) != {0, 1}:
        if strict:
            raise ValueError("toxicity needs labelled texts of both kinds")
        warnings.warn("no labelled texts of both kinds: no document will be called toxic", stacklevel=2)
        return ToxicityModel()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(list(batches)).sort_by("hash")
        model = ToxicityModel.fit(sample["text"].combine_chunks(), sample["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"model": [model.to_bytes()]})

    # At most max_docs hashes, so every task can have them all.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"hash": list(chosen), "label": list(chosen.values())})))
    texts = docs.select(F.xxhash64(text).alias("hash"), text.alias("text")).join(wanted, "hash")
    sample = texts.groupBy("hash", "label").agg(F.min("text").alias("text")).repartition(1)
    return ToxicityModel.from_bytes(sample.mapInArrow(train, "model binary").collect()[0].model)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, score) for every document, score from 0 to 1. Null and empty texts score as a text without words,
    repeated rows keep a row each, null ids are returned as they are, and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays([ids, pa.array(shared.value.scores(block))], names=["doc_id", "score"])

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double")
