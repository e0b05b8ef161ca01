"""Exact quantiles of many columns without gathering their values in one task.

A first pass sketches each column (Greenwald-Khanna, bounded memory) and so finds a narrow band
of values around each wanted rank.  A second pass counts the values inside the bands, with all
smaller ones folded into a single count, and reads the value at the exact rank.
"""

from __future__ import annotations

from math import ceil, floor, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1000
_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, values: dict[str, Column], probabilities: list[float]) -> dict[str, list[float] | None]:
    """For each name in ``values`` the quantiles of its non-null values, interpolated linearly;
    None where there are no values.  The expressions must give null for NaN."""
    names = list(values)
    columns = df.select(*[values[c].cast("double").alias(f"x{i}") for i, c in enumerate(names)])
    stacked = columns.select(F.inline(F.array(*[F.struct(F.lit(i).alias("nth"), F.col(f"x{i}").alias("x")) for i in range(len(names))])))
    grid = [i / _STEPS for i in range(_STEPS + 1)]
    sketches = stacked.where("x is not null").groupBy("nth").agg(F.count("x").alias("n"), F.percentile_approx("x", grid, _ACCURACY).alias("grid"))

    positions, bands = {}, []
    for nth, n, found in sketches.collect():  # one row for each column
        for k, p in enumerate(probabilities):
            margin = 4 / n + 2 / _ACCURACY
            low, high = floor((p - margin) * _STEPS), ceil((p + margin) * _STEPS)
            x, least, most = F.col(f"x{nth}"), found[low] if low > 0 else -inf, found[high] if high < _STEPS else inf
            bands.append(F.when(x <= most, F.struct(F.lit(nth).alias("nth"), F.lit(k).alias("k"), F.when(x >= least, x).alias("x"))))
            positions[nth, k] = p * (n - 1)
    if not bands:
        return dict.fromkeys(names)

    counts = columns.select(F.inline(F.array_compact(F.array(*bands)))).groupBy("nth", "k", "x").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("nth", "k").orderBy(F.col("x").asc_nulls_first()))
    wanted = F.create_map(*[F.lit(v) for (nth, k), h in positions.items() for v in (f"{nth} {k}", h)])
    placed = counts.select("nth", "k", "x", "n", upto.alias("upto"), F.element_at(wanted, F.concat_ws(" ", "nth", "k")).alias("h"))
    at = lambda rank: F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("x")))
    picked = placed.groupBy("nth", "k").agg(at(F.floor("h")).alias("lower"), at(F.ceil("h")).alias("upper")).collect()

    result: dict[str, list[float] | None] = {c: None for c in names}
    for nth, k, lower, upper in sorted(picked):
        h = positions[nth, k]
        exact = lower if lower == upper else (ceil(h) - h) * lower + (h - floor(h)) * upper
        result[names[nth]] = [*(result[names[nth]] or []), exact]
    return result
