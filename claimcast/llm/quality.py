"""Quality rules for text: fixed limits first, then outliers among what is left, all in Spark's own column functions.

Every document gets a vector of transformed statistics: length, mean word length, symbols, repeated lines and repeated
phrases. What is usual differs by language and source, so each such group has its own centre and covariance, estimated
by minimum covariance determinant: find the three quarters of a group that lie closest together, and measure everyone from there.
Junk can then not shift the yardstick it is measured with. The estimate starts from two points and moves by concentration steps:
measure all, keep the closest three quarters, estimate anew, until no determinant falls any more. The start that ends in the
smaller determinant counts.

A handful of documents cannot fix a covariance, so every group's estimate also takes in ``PRIOR_DOCS`` documents' worth of its
language's. That decides for a tiny source and vanishes for a large one, with no threshold between, and languages never mix.

A step is two small aggregations over the statistics; texts are read once. The closest share is found on a histogram
of distances, and the estimates are broadcast, so no group's rows are ever sorted or gathered in one task. With too many groups
for that, they are joined, and adaptive execution splits the large ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.session import materialize, new_workspace

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Transformed statistics with the smallest spread that counts: a group cannot be so uniform that less is an outlier.
FEATURES = {
    "length": ("log1p(n_words)", 1.0),
    "word_length": ("log1p(word_chars / n_words)", 0.1),
    "symbols": ("n_symbols / n_words", 0.05),
    "repeated_lines": ("log1p(n_dup_lines)", 1.0),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}
CORE_SHARE = 0.75
PRIOR_DOCS = 50
#: A step that shrinks no group's volume by this share is the last.
TOLERANCE = 0.005
#: Up to so many groups, at about 600 bytes each, the estimates are broadcast.
MAX_BROADCAST_GROUPS = 50_000
BINS_A_DOUBLING = 64
#: Of the squared distance of a normal vector with five parts: its median, and what one in a hundred thousand exceeds.
MEDIAN_DISTANCE, MAX_DISTANCE = 4.351, 30.86
GROUP = ["language", "group"]
BY = [*GROUP, "start"]


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with word and line counts of its whole texts in place of the text.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words that lie in a three-word window found twice or more in the text). Zero for null and empty texts.
    Columns that have one of these names already are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kept = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    passed_on = [c for c in docs.columns if c not in (text_column, *kept, "n_repeat_words")]
    words = F.array_remove(F.split(text, SEPARATORS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in passed_on)).alias("others"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        words.alias("_words"),
    )
    # windows by hash and place; equal ones stand side by side once sorted
    windows = F.transform(
        F.arrays_zip("_words", F.expr("slice(_words, 2, size(_words))"), F.expr("slice(_words, 3, size(_words))")),
        lambda window, at: F.struct(F.xxhash64(window).alias("hash"), at.alias("at")),
    )
    found = split.select(
        "others",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > 3, F.sort_array(F.slice(windows, 1, F.size("_words") - 2))).alias("_windows"),
    )
    twice = F.expr(
        "filter(zip_with(_windows, slice(_windows, 2, size(_windows)), (a, b) -> if(a.hash = b.hash, array(a.at, b.at), null)), x -> x is not null)"
    )
    places = found.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(twice))))
    covered = F.expr(
        "aggregate(zip_with(_places, slice(_places, 2, size(_places)), (a, b) -> least(3, coalesce(b - a, 3))), 0L, (n, x) -> n + x)"
    )
    return places.select("others.*", *kept, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def _estimates(rows: DataFrame, weight: Column) -> DataFrame:
    """Mean and Cholesky factor of the covariance of the features per group and start, from the rows by their ``weight`` and
    ``PRIOR_DOCS`` of the language's average. The spread floors are added to the diagonal."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    moments = {f"mean_{a}": F.col(a) for a in names} | {f"product_{a}_{b}": F.col(a) * F.col(b) for a, b in pairs}
    totals = [F.sum(name).alias(f"all_{name}") for name in ("n", *moments)]
    own = rows.groupBy(*BY).agg(F.sum(weight).alias("n"), *(F.sum(weight * m).alias(name) for name, m in moments.items()))
    sums = own.join(own.groupBy("language", "start").agg(*totals), ["language", "start"]).select(
        *BY, *(F.expr(f"({m} + {PRIOR_DOCS} * all_{m} / all_n) / (n + {PRIOR_DOCS})").alias(m) for m in moments)
    )
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            cell = F.expr(f"product_{a}_{b} - mean_{a} * mean_{b}") + (FEATURES[a][1] ** 2 if i == j else 0)
            cell = reduce(lambda x, k: x - F.col(f"root_{a}_{k}") * F.col(f"root_{b}_{k}"), names[:j], cell)
            sums = sums.withColumn(f"root_{a}_{b}", F.sqrt(cell) if i == j else cell / F.col(f"root_{b}_{b}"))
    volume = reduce(lambda x, y: x + y, (F.log(f"root_{a}_{a}") for a in names))
    roots = [f"root_{a}_{b}" for a, b in pairs]
    return sums.select(*BY, *(f"mean_{a}" for a in names), *roots, volume.alias("volume"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row that is joined with its group's estimates."""
    parts: dict[str, Column] = {}
    for a in FEATURES:
        rest = reduce(lambda x, b: x - F.col(f"root_{a}_{b}") * parts[b], parts, F.col(a) - F.col(f"mean_{a}"))
        parts[a] = rest / F.col(f"root_{a}_{a}")
    return reduce(lambda x, y: x + y, (p * p for p in parts.values()))


def _closest(measured: DataFrame, by: list[str], share: float) -> DataFrame:
    """Per group, the upper end of the histogram bin that completes the closest ``share`` of its ``n`` rows."""
    nearer = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = measured.groupBy(*by, "bin").agg(F.count("*").alias("n"))
    bins = bins.withColumn("so_far", F.sum("n").over(nearer)).withColumn("all", F.sum("n").over(Window.partitionBy(*by)))
    return bins.where(F.col("so_far") >= share * F.col("all")).groupBy(*by).agg(
        F.min("bin").alias("last_bin"), F.max("all").alias("n")
    )


def _measured(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    binned = F.floor(F.log2(F.col("distance") + 2**-20) * BINS_A_DOUBLING)
    return rows.join(estimates, GROUP).withColumn("distance", _distance()).withColumn("bin", binned)


def robust_distances(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``distance``: the squared Mahalanobis distance from the core of the row's group, scaled down where
    the core is so tight that the median exceeds that of normal data. ``rows`` has language, group and the columns of
    ``FEATURES``; ``folder`` takes the steps' results."""
    features = rows.select(*GROUP, *FEATURES)
    middle = features.groupBy(*GROUP).agg(*(F.percentile_approx(a, [0.2, 0.8], 1000).alias(f"range_{a}") for a in FEATURES))
    middle = materialize(middle, f"{folder}/ranges")
    per_group = F.broadcast if middle.count() <= MAX_BROADCAST_GROUPS else lambda table: table
    central = reduce(lambda x, y: x & y, (F.col(a).between(F.col(f"range_{a}")[0], F.col(f"range_{a}")[1]) for a in FEATURES))
    starts = features.join(per_group(middle), GROUP).withColumn("start", F.explode(F.lit([0, 1])))
    # The second start all but ignores rows outside the middle, so it is defined also where no row lies within.
    found = _estimates(starts, F.when((F.col("start") == 0) | central, 1.0).otherwise(1e-6))
    found = materialize(found.withColumn("least", F.lit(float("inf"))), f"{folder}/0")
    for step in count(1):
        limits = found.join(_closest(_measured(features, per_group(found)), BY, CORE_SHARE), BY)
        limits = materialize(limits, f"{folder}/{step}-limits")
        core = _measured(features, per_group(limits)).where("bin <= last_bin")
        found = _estimates(core, F.lit(1.0)).join(limits.select(*BY, "least"), BY)
        found = found.withColumns({"falling": F.col("volume") < F.col("least") - TOLERANCE, "least": F.least("least", "volume")})
        found = materialize(found, f"{folder}/{step}")
        if found.where("falling").isEmpty():
            break
    best = Window.partitionBy(*GROUP).orderBy("volume", "start")
    found = materialize(found.withColumn("nth", F.row_number().over(best)).where("nth = 1"), f"{folder}/best")
    measured = _measured(features, per_group(found))
    usual = _closest(measured, ["language"], 0.5).select("language", F.col("last_bin").alias("usual_bin"))
    half = _closest(measured, GROUP, 0.5).join(usual, "language")
    median = F.pow(
        F.lit(2.0), F.expr(f"((n * last_bin + {PRIOR_DOCS} * usual_bin) / (n + {PRIOR_DOCS}) + 1) / {BINS_A_DOUBLING}")
    )
    found = materialize(found.join(half.select(*GROUP, median.alias("median")), GROUP), f"{folder}/scaled")
    scale = F.least(F.lit(1.0), MEDIAN_DISTANCE / F.col("median"))
    return _measured(rows, per_group(found)).select(*rows.columns, (F.col("distance") * scale).alias("distance"))


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """One row per document: its statistics, ``base_failed`` (under 50 words, or over half of them in repeated phrases),
    ``distance`` from its group's core, and ``kept``.

    Only documents that pass the fixed limits enter the estimates and have a distance. The first of ``group_columns`` is the
    language; null is a group value like any other. Null and empty texts fail the limits. Repeated rows are judged
    alike, each by itself, and an empty table gives an empty result. Other columns are ignored.
    """
    folder = new_workspace(docs.sparkSession, "quality")
    key = lambda columns: F.to_json(F.array(*(F.col(c).cast("string") for c in columns)))
    named = docs.select(
        F.col(id_column).alias("doc_id"),
        key(group_columns[:1]).alias("language"),
        key(group_columns).alias("group"),
        F.col(text_column).alias("text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = materialize(text_statistics(named).withColumn("base_failed", failed), f"{folder}/statistics")
    passed = stats.where("not base_failed").select("*", *(F.expr(f).alias(name) for name, (f, _) in FEATURES.items()))
    judged = robust_distances(passed, folder).drop(*GROUP, *FEATURES)
    rest = stats.where("base_failed").drop(*GROUP).withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return judged.unionByName(rest).withColumn("kept", F.coalesce(kept, F.lit(False)))
