"""Near-duplicate rows by token-sorted text similarity, at scale.

Similarity of two texts: split on white space, sort the tokens, join with one space, then
``1 - (insertions + deletions) / (len_a + len_b)`` = ``2 * LCS / (len_a + len_b)``.

All-pairs comparison is quadratic, so candidates come from MinHash locality-sensitive
hashing:

1. distinct texts are shingled into character 3-grams within tokens; each shingle weighs the
   more the fewer texts have it, so that shingles of very many texts seldom decide a bucket
   and none has to be dropped.  Frequencies are counted in a fixed number of hash cells, which
   bounds what is sent to the tasks;
2. ``bands`` x ``rows_per_band`` seeded, weighted minimum hashes give one signature per band;
   texts sharing a signature are compared;
3. each signature carries a sketch of its text's characters.  An inserted or deleted character
   changes one bit of it, so the join itself drops pairs whose sketches or lengths differ by
   more than the allowed edits, and only pairs that are nearly alike leave it;
4. these are verified exactly with a bit-parallel LCS inside an Arrow-batched pandas UDF.

Texts that are identical pair with similarity 1 through an equi-join on the text.  Every
reported pair is verified exactly; recall is that of the LSH banding (about 0.95 of all pairs
among contacts with the defaults).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sieve.functions.text import WS, strip

# Hash cells in which shingle frequencies are counted.
SHINGLE_CELLS = 65_536


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, one pass over ``b``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def indel_similarity(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 1.0 if total == 0 else 2.0 * lcs_length(a, b) / total


def indel_similarity_udf():
    """Arrow-batched similarity UDF.  The helpers are defined inside so that the function
    ships to Python workers by value and needs no import of this package there."""

    def similarity(a: str, b: str) -> float:
        total = len(a) + len(b)
        if not a or not b:
            return 1.0 if total == 0 else 0.0
        masks: dict[str, int] = {}
        for i, ch in enumerate(a):
            masks[ch] = masks.get(ch, 0) | (1 << i)
        full = (1 << len(a)) - 1
        v = full
        for ch in b:
            u = v & masks.get(ch, 0)
            v = ((v + u) | (v - u)) & full
        return 2.0 * (len(a) - bin(v).count("1")) / total

    def batch(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")

    return pandas_udf(batch, T.DoubleType())


def signer(frequency: np.ndarray, texts: int, bands: int, rows_per_band: int):
    """Function for ``mapInPandas`` from (tid, s, shingles) to one row per text and band: tid,
    length, signature and the text's sketch (x, y).  ``frequency`` holds the number of shingles,
    over all ``texts``, in each hash cell."""

    def mixed(numbers: np.ndarray) -> np.ndarray:
        numbers = numbers * np.uint64(0xBF58476D1CE4E5B9)
        return (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)

    def signatures(shingles: pd.Series) -> np.ndarray:
        sizes = shingles.str.len().to_numpy()
        starts = np.cumsum(sizes) - sizes
        hashes = np.concatenate(shingles.to_numpy())
        weight = np.log1p(texts / frequency[hashes % len(frequency)])
        hashes = hashes.view("uint64")
        signed = np.empty((len(sizes), bands), dtype="uint64")
        for band in range(bands):
            signature = np.full(len(sizes), band, dtype="uint64")
            for row in range(rows_per_band):
                draw = mixed(hashes ^ np.uint64(band * rows_per_band + row + 1))
                # exponential waiting time: the heavier a shingle, the likelier it comes first
                arrival = -np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / weight
                signature = mixed(signature ^ np.minimum.reduceat(arrival, starts).view("uint64"))
                signature ^= signature >> np.uint64(32)
            signed[:, band] = signature
        return signed.view("int64")

    def sketches(s: pd.Series) -> np.ndarray:
        """128 bits of a text's characters in any order.  Each occurrence of a character flips one
        bit, so two sketches differ in at most as many bits as characters have to be inserted or
        deleted to turn one text into the other."""
        points = np.frombuffer("".join(s).encode("utf-32-le"), dtype="uint32").astype("int64")
        chars = np.sort(np.repeat(np.arange(len(s)), s.str.len()) << 21 | points)
        place = np.arange(len(chars))
        first = np.r_[True, chars[1:] != chars[:-1]]
        occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
        bit = mixed((((chars & 0x1FFFFF) << 32) + occurrence + 1).view("uint64")) >> np.uint64(57)
        flips = np.bincount((chars >> 21) * 128 + bit.astype("int64"), minlength=len(s) * 128)
        return np.packbits(flips % 2 == 1).view("int64").reshape(-1, 2)

    def sign(frames):
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at:at + 2000]
                x, y = sketches(part["s"]).T
                rows = {"tid": part["tid"].to_numpy(), "length": part["s"].str.len().to_numpy(), "x": x, "y": y}
                yield pd.DataFrame({c: np.repeat(v, bands) for c, v in rows.items()} | {"signature": signatures(part["shingles"]).ravel()})

    return sign


def token_sorted(text: Column) -> Column:
    return F.array_join(F.array_sort(F.split(strip(text), rf"(?U){WS}+")), " ")


def candidate_pairs(distinct: DataFrame, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """(ta, tb) of texts ``s`` that share a signature and whose characters and lengths allow a
    similarity >= ``threshold``; each text is named by its 64-bit hash."""
    # 3-grams inside each token (a shorter token is its own shingle), so separators between
    # tokens never form shingles shared by every text
    shingles = F.expr("""array_distinct(flatten(transform(filter(split(s, ' '), w -> length(w) > 0),
        w -> transform(sequence(1, greatest(length(w) - 2, 1)), i -> xxhash64(substr(w, i, 3))))))""")
    shingled = distinct.select("s", shingles.alias("shingles")).where(F.size("shingles") > 0)
    cells = shingled.select(F.explode("shingles").alias("g")).groupBy(F.pmod("g", F.lit(SHINGLE_CELLS)).alias("cell")).count().toPandas()
    frequency = np.ones(SHINGLE_CELLS)  # at most SHINGLE_CELLS rows
    frequency[cells["cell"]] = cells["count"]

    signed = shingled.select(F.xxhash64("s").alias("tid"), "s", "shingles").mapInPandas(
        signer(frequency, distinct.count(), bands, rows_per_band), "tid long, length int, x long, y long, signature long")
    budget = F.floor((1 - threshold) * (F.col("l.length") + F.col("r.length")) + 1e-9)
    flipped = sum(F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))) for c in "xy")
    # the signatures outgrow a broadcast long before the planner's estimate of them does
    cand = signed.alias("l").join(signed.alias("r").hint("merge"), "signature").where(
        (F.col("l.tid") < F.col("r.tid")) & (F.abs(F.col("l.length") - F.col("r.length")) <= budget) & (flipped <= budget))
    return cand.select(F.col("l.tid").alias("ta"), F.col("r.tid").alias("tb")).distinct()


def near_duplicate_pairs(rows: DataFrame, id_col: str, text: Column, threshold: float = 0.92, bands: int = 40,
                         rows_per_band: int = 4) -> DataFrame:
    """Pairs (id_a < id_b) of row ids whose token-sorted texts have similarity >= ``threshold``,
    with the highest similarity per id pair."""
    texts = rows.select(F.col(id_col).alias("id"), token_sorted(text).alias("s")).where("id is not null").distinct()
    distinct = texts.select("s").distinct()
    cand = candidate_pairs(distinct, threshold, bands, rows_per_band)

    st = distinct.select(F.xxhash64("s").alias("tid"), "s")
    pairs = cand.join(st.withColumnRenamed("tid", "ta").withColumnRenamed("s", "sa"), "ta").join(
        st.withColumnRenamed("tid", "tb").withColumnRenamed("s", "sb"), "tb")
    scored = pairs.select("sa", "sb", indel_similarity_udf()("sa", "sb").alias("similarity")).where(F.col("similarity") >= threshold)

    a, b = texts.alias("a"), texts.alias("b")
    via_texts = scored.join(a, F.col("a.s") == F.col("sa")).join(b, F.col("b.s") == F.col("sb")).select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), "similarity"
    ).where(F.col("id_a") != F.col("id_b"))
    same_text = a.join(b, F.col("a.s") == F.col("b.s")).where(F.col("a.id") < F.col("b.id")).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("similarity")
    )
    return via_texts.unionByName(same_text).groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))
