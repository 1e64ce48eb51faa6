"""The corpus pipeline on a small made-up corpus with one planted case for each stage."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long, spans string, count int"


def prose(rng, n, toxic=False):
    """Made-up words, with made-up insults for toxic content."""
    return " ".join(
        rng.choice(("grobnik", "schmolt")) if toxic and rng.random() < 0.12 else "".join(rng.choices("aeiklmnu", k=4))
        for _ in range(n)
    )


def write_tables(spark, root, texts, labels, items):
    spark.createDataFrame([(i, t, len(t or ""), "x", 1) for i, t in texts], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect_and_a_stopped_run_resumes(spark, scratch, monkeypatch):
    rng = random.Random(1)
    texts = [(i, prose(rng, 150, i % 4 == 0)) for i in range(160)]
    item, own = prose(rng, 30), prose(rng, 200)
    texts += [(200, texts[1][1]), (201, texts[2][1] + " more"), (202, own + " " + " ".join(texts[3][1].split()[:70]))]
    texts += [
        (203, f"{prose(rng, 90)} {item}"), (204, None), (205, ""), (None, prose(rng, 60)), texts[5], (206, prose(rng, 30_000))
    ]
    write_tables(spark, scratch, texts, [(i, int(i % 4 == 0)) for i in range(120)], [(1, item), (2, None)])
    calls, stop = [], ["benchmark leaks"]

    def watched(name, stage):
        def call(spark, docs, root):
            if name in stop:
                raise InterruptedError(stop.pop())
            calls.append((name, docs))
            return stage(spark, docs, root)

        return name, call

    monkeypatch.setattr(pipeline, "STAGES", [watched(*s) for s in pipeline.STAGES])
    with pytest.raises(InterruptedError):
        pipeline.run(spark, scratch, f"{scratch}/run")
    packed = pipeline.run(spark, scratch, f"{scratch}/run")
    assert [name for name, _ in calls] == [name for name, _ in pipeline.STAGES]
    assert all(docs.columns == calls[0][1].columns for _, docs in calls)
    clean = [i for i in range(160) if i % 4]
    ids = [sorted(r.doc_id for r in docs.collect()) for _, docs in calls[1:]]
    assert ids == [sorted([*clean, 5, *range(200, 207)]), *[[*clean, *range(202, 207)]] * 2, [*clean, 202, 204, 205, 206]]
    cut = calls[3][1].where("doc_id = 202").first()
    assert (cut.text, cut.n_chars) == (own + " ", len(own) + 1)
    assert sorted({r.doc_id for r in packed.collect()}) == ids[-1]


def test_empty_tables_pass_through_every_stage(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    with pytest.warns(UserWarning, match="both kinds"):
        assert pipeline.run(spark, scratch).count() == 0
