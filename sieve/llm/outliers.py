"""Quality rules for texts: fixed limits, then robust multivariate outliers.

Texts that pass the fixed limits are described by a vector of transformed statistics.  For each
language and source, the minimum covariance determinant estimates where ordinary texts lie: of
all subsets of three quarters of the texts, it looks for the one whose covariance has the
smallest determinant.  The search starts from two estimates, medians with quartile ranges and
plain means with covariances, and repeats the usual step: measure all distances, keep the nearest
three quarters, estimate anew.  Texts whose Mahalanobis distance from the better result exceeds
a limit are rejected.

Every text counts in the estimates.  A spread has a floor, so that a group of few or of equal
texts rejects nothing ordinary.  Null texts have no words and fail the limits; a null language
or source forms a group like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.text import SPACES, filled, without, words
from sieve.session import cut_lineage

SYMBOLS = "#*$%&|<>"
_SUBSET = 0.75
#: Makes the covariance of the nearest three quarters of normal data in four dimensions that of all.
_CONSISTENCY = 1.485


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Three-word windows are compared by 64-bit hashes within one text."""
    text = docs[text_col]
    lines = F.filter(F.split(filled(text), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    stats = docs.select(
        "*",
        F.char_length(without(text, SPACES)).cast("long").alias("word_chars"),
        (F.char_length(filled(text)) - F.char_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words(text).alias("_words"),
    )
    hashed = stats.withColumn("n_words", F.size("_words").cast("long")).withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = hashed.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    # Only texts with a repeated window need their windows in order.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    ordered = hashed.withColumn("_placed", F.when(repeats, placed))

    def repeated(x: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("_placed", j)["w"] == x["w"], F.lit(False)) for j in (i - 1, i + 1)]
        return same[0] | same[1]

    covered = F.flatten(F.transform(F.filter("_placed", repeated), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    counted = ordered.withColumn("n_repeat_words", F.when(F.col("_placed").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long"))
    return counted.drop("_words", "_windows", "_placed")


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


#: The transformed statistics: expression and least spread (standard deviation).
VECTOR = {
    "word_length": (lambda c: F.log(_share(c("word_chars"), c("n_words")) + 1), 0.1),
    "symbols": (lambda c: F.sqrt(_share(c("n_symbols"), c("word_chars"))), 0.03),
    "repeated_lines": (lambda c: F.log1p(c("n_dup_lines")), 0.25),
    "repeated_words": (lambda c: F.sqrt(_share(c("n_repeat_words"), c("n_words"))), 0.08),
}
_NAMES = list(VECTOR)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _moments(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and covariance by group, with the floor added to each variance."""
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(_NAMES)]
    scatter = [F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c{i}{j}") for i, j in _PAIRS]
    moments = vectors.groupBy(*keys).agg(*means, *scatter)
    return _with_floor(moments)


def _with_floor(moments: DataFrame) -> DataFrame:
    return moments.withColumns({f"c{i}{i}": F.col(f"c{i}{i}") * _CONSISTENCY + floor**2 for i, (_, floor) in enumerate(VECTOR.values())})


def _quartile_start(vectors: DataFrame, keys: list[str]) -> DataFrame:
    quartiles = vectors.groupBy(*keys).agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(_NAMES)))
    spread = lambda i: ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2
    return _with_floor(quartiles.select(*keys, *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(_NAMES))), *((spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS)))


def _factor(moments: DataFrame) -> DataFrame:
    """The Cholesky factor l of each covariance, and its determinant's logarithm."""
    out = moments
    for i, j in _PAIRS_BY_COLUMN:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.withColumn("log_det", 2 * sum(F.log(f"l{i}{i}") for i in range(len(_NAMES))))


_PAIRS_BY_COLUMN = sorted(_PAIRS, key=lambda x: (x[1], x[0]))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        solved.append((F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return sum(x * x for x in solved)


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(renamed, reduce(Column.__and__, (left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys))).drop(*(f"_{k}" for k in keys))


def robust_estimates(vectors: DataFrame, keys: list[str], steps: int = 3) -> DataFrame:
    """One row for each group: centre and factored covariance of its least determinant."""
    started = vectors.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    state = _quartile_start(vectors, keys).withColumn("start", F.lit(0)).unionByName(_moments(vectors, keys).withColumn("start", F.lit(1)))
    by_start = [*keys, "start"]
    for _ in range(steps):
        state = cut_lineage(_factor(state), "robust_estimates")
        measured = _match(started, state, by_start).select(*by_start, *_NAMES, _distance().alias("distance"))
        limits = measured.groupBy(*by_start).agg(F.percentile_approx("distance", _SUBSET, 1000).alias("limit"))
        state = _moments(_match(measured, limits, by_start).where("distance <= limit"), by_start)
    state = _factor(state)
    best = state.groupBy(*keys).agg(F.min_by(F.struct(*(c for c in state.columns if c not in keys)), F.struct("log_det", "start")).alias("best"))
    return cut_lineage(best.select(*keys, "best.*"), "robust_estimates")


def judge_texts(docs: DataFrame, limit: float = 64.0, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang, source): its statistics, base_failed,
    distance (squared, null for texts that fail the fixed limits) and kept."""
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumn("base_failed", base)
    stats = cut_lineage(stats.withColumns({name: of(F.col) for name, (of, _) in VECTOR.items()}), "text_statistics")
    passed = stats.where("not base_failed")
    estimates = robust_estimates(passed.select("lang", "source", *_NAMES), ["lang", "source"])
    judged = _match(passed, estimates, ["lang", "source"]).select(*stats.columns, _distance().alias("distance"))
    judged = judged.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
