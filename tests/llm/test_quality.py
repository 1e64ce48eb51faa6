"""Quality statistics against plain Python, and the robust distances against a plain numpy estimate."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from claimcast.llm import quality as Q

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FLOORS = np.array([floor for _, floor in Q.FEATURES.values()])


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(map(text.count, Q.SYMBOLS)), len(lines) - len(set(lines)), len(repeated)


def plain_distances(groups):
    """Concentration steps with exact ranks for the groups of one language."""

    def blended(own, language):
        return (len(own) * np.mean(own, axis=0) + Q.PRIOR_DOCS * np.mean(language, axis=0)) / (len(own) + Q.PRIOR_DOCS)

    products, cores = lambda x: x[:, :, None] * x[:, None, :], groups
    for _ in range(30):
        pooled, distances = np.concatenate(cores), []
        for rows, core in zip(groups, cores):
            mean = blended(core, pooled)
            covariance = blended(products(core), products(pooled)) - np.outer(mean, mean) + np.diag(FLOORS**2)
            distances.append(((rows - mean) @ np.linalg.inv(covariance) * (rows - mean)).sum(axis=1))
        cores = [rows[np.argsort(d)[: int(np.ceil(Q.CORE_SHARE * len(d)))]] for rows, d in zip(groups, distances)]
    usual = np.log(np.median(np.concatenate(distances)))
    return [d * min(1, Q.MEDIAN_DISTANCE / np.exp(blended([np.log(np.median(d))] * len(d), [usual]))) for d in distances]


def test_statistics_of_odd_and_very_long_texts(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).limit(300).collect()]
    texts += [None, "", "a a a a", "🙂 é\n🙂 é\n \n ", " ".join(f"w{i % 70_000}" for i in range(100_000))]
    table = spark.createDataFrame(
        [(i, t, -1, "kept") for i, t in enumerate(texts)], "id int, text string, n_words int, _words string"
    )
    got = Q.text_statistics(table).orderBy("id").collect()
    assert [tuple(r[c] for c in STATISTICS) for r in got] == [plain_statistics(t or "") for t in texts]
    assert got[0]["_words"] == "kept"


def test_distances_match_numpy_for_groups_of_any_size_and_languages_stay_apart(spark, scratch):
    rng = np.random.default_rng(9)
    draw = lambda n, centre: (rng.normal(size=(n, 5)) * 0.8 + centre + 12 * (np.arange(n) % 10 == 9)[:, None]) * FLOORS
    languages = {"en": [draw(600, 0), draw(40, 1), draw(2, 0)], "de": [draw(99, 30), draw(100, 30)]}
    rows = [
        (lang, f"{lang}{g}", i, *map(float, x))
        for lang, groups in languages.items()
        for g, xs in enumerate(groups)
        for i, x in enumerate(xs)
    ]
    table = spark.createDataFrame(rows, ["language", "group", "place", *Q.FEATURES])
    got = Q.robust_distances(table, scratch).orderBy("place").collect()
    for lang, groups in languages.items():
        for g, want in enumerate(plain_distances(groups)):
            found = np.array([r.distance for r in got if r.group == f"{lang}{g}"])
            assert found == pytest.approx(want, rel=0.1, abs=0.3)
            assert ((found > Q.MAX_DISTANCE) == (np.arange(len(found)) % 10 == 9)).all()
