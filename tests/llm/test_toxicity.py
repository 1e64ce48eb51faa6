"""The toxicity network against numerical gradients and a plain window scorer, and its training sample."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from claimcast.llm import toxicity as T
from claimcast.llm.jobs import toxicity_scores
from claimcast.llm.words import text_blocks


def text(rng, n, toxic=False):
    """Made-up words, with made-up insults for toxic content."""
    return " ".join(
        rng.choice(("grobnik", "schmolt")) if toxic and rng.random() < 0.1 else "".join(rng.choices("aeiklmnu", k=4))
        for _ in range(n)
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return T.ToxicityModel.fit(pa.array([text(rng, 100, i % 3 == 0) for i in range(120)]), np.arange(120) % 3 == 0, steps=90)


def scores(model, texts):
    return np.concatenate([model.scores(block) for block in text_blocks(pa.array(texts, pa.string()))])


def test_gradients_match_finite_differences():
    rng, network = np.random.default_rng(0), T.Network()
    x, error, kept = rng.normal(size=(9, 3, T.INPUTS)).astype(np.float32), rng.normal(size=3).astype(np.float32), {}
    network.forward(x, kept)
    for name, gradient in network.gradients(kept, error).items():
        weights, direction = network.weights[name], rng.normal(size=gradient.shape).astype(np.float32)
        losses = []
        for step in (0.003, -0.003):
            network.weights[name] = weights + step * direction
            losses.append(float(network.forward(x) @ error))
        network.weights[name] = weights
        assert (losses[0] - losses[1]) / 0.006 == pytest.approx(float((gradient * direction).sum()), rel=0.02, abs=0.002), name


def test_a_text_scores_as_its_worst_window(model):
    rng = random.Random(2)
    texts = [text(rng, n, toxic) for n in (1, 63, 64, 65, 97, 400) for toxic in (False, True)] + ["", "a"]
    for whole, got in zip(texts, scores(T.ToxicityModel.from_bytes(model.to_bytes()), texts)):
        words = whole.split()
        windows = [" ".join(words[at : at + T.WINDOW]) for at in range(0, max(len(words) - T.STRIDE, 1), T.STRIDE)]
        assert got == pytest.approx(max(scores(model, [w])[0] for w in windows), abs=1e-5)


def test_long_text_is_read_to_its_end_in_pieces(model):
    rng = random.Random(3)
    clean = text(rng, 64) + " "
    calm, alarmed = scores(model, [clean * 9000, clean * 9000 + text(rng, 64, True) + " grobnik"])
    assert calm == pytest.approx(scores(model, [clean * 3])[0], abs=1e-5) and calm < 0.5 < alarmed
    data = np.frombuffer(b"ab cdefghijk  l", np.uint8)
    assert [piece.data.tobytes() for piece in T._pieces(data, 2)] == [b"ab", b" cdefghijk", b"  l"]


def test_without_both_labels_nothing_is_called_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, "c"), (3, "long " * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 0)], "doc_id long, toxic int")
    for given, settings in ((labels.limit(0), {}), (labels.where("toxic = 1"), {}), (labels, {"max_bytes": 100})):
        with pytest.warns(UserWarning, match="both kinds"):
            neutral = T.fit_toxicity(docs, given, **settings)
    assert [r.score for r in T.score_toxicity(docs, neutral).collect()] == [0.0] * 5
    assert T.score_toxicity(docs.limit(0), neutral).count() == 0
    with pytest.raises(ValueError, match="both kinds"):
        T.fit_toxicity(docs.limit(0), labels, strict=True)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = toxicity_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 500 and np.mean([r.predicted == r.toxic for r in rows]) >= 0.985
