"""Exact and near-duplicate answer texts.

Near duplicates use MinHash locality-sensitive hashing on 5-code-point shingle
sets: texts that agree on every hash of at least one band become candidates by
an equi-join on (band, band value), candidate pairs are deduplicated, and every
reported pair carries its exact Jaccard similarity computed from the two shingle
sets. With 24 hashes in 6 bands of 4, a pair with similarity 0.9 becomes a
candidate with probability above 0.999; 0.7 about 0.84; 0.5 about 0.32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qa_analytics.sources.storage import checkpoint_root

SHINGLE = 5
BANDS = 6
ROWS_PER_BAND = 4


def answer_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def exact_duplicates(records: DataFrame, text: str = "qus_answer") -> DataFrame:
    """Texts held by two or more rows: rows, distinct doctors, first and last day, hash."""
    rows = records.where(F.col(text).isNotNull() & (F.length(text) > 0)).select(
        answer_hash(F.col(text)).alias("answer_hash"), "qus_doc_id", "std_day"
    )
    g = rows.groupBy("answer_hash").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("qus_doc_id").alias("n_doctors"),
        F.min("std_day").alias("first_day"),
        F.max("std_day").alias("last_day"),
    )
    return g.where(F.col("n_rows") >= 2)


def shingles(text: Column, k: int = SHINGLE) -> Column:
    """Distinct k-code-point substrings of the text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - k + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, k)))


def _min_hash(sh: Column, seed: int) -> Column:
    return F.array_min(F.transform(sh, lambda s: F.xxhash64(F.lit(seed), s)))


def _signature(sh: Column, n: int) -> Column:
    return F.array(*[_min_hash(sh, seed) for seed in range(n)])


def near_duplicates(texts: DataFrame, min_length: int = 50, threshold: float = 0.8) -> DataFrame:
    """Pairs (hash_a < hash_b) of distinct texts with exact shingle Jaccard >= ``threshold``."""
    docs = (
        texts.where(F.length("text") >= min_length)
        .select("text")
        .distinct()
        .select(answer_hash(F.col("text")).alias("h"), "text", shingles(F.col("text")).alias("sh"))
    )
    # Signatures are the costly step and feed both sides of the band join, so they
    # are computed once and checkpointed. The shingles, several times the size of
    # their text, are not kept: candidates are scored from the texts.
    checkpoint_root(texts.sparkSession)
    docs = docs.select(
        "h", "text", F.size("sh").alias("n"), _signature(F.col("sh"), BANDS * ROWS_PER_BAND).alias("sig")
    ).checkpoint()
    bands = docs.select(
        "h",
        "n",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(F.slice(F.col("sig"), b * ROWS_PER_BAND + 1, ROWS_PER_BAND)),
            )
        ).alias("band", "bucket"),
    )
    a = bands.select(F.col("h").alias("hash_a"), F.col("n").alias("na"), "band", "bucket")
    b = bands.select(F.col("h").alias("hash_b"), F.col("n").alias("nb"), "band", "bucket")
    # Sets can't be more alike than their sizes are.
    alike = F.least("na", "nb") >= F.greatest("na", "nb") * F.lit(threshold)
    candidates = a.join(b, ["band", "bucket"]).where((F.col("hash_a") < F.col("hash_b")) & alike).select("hash_a", "hash_b").distinct()
    left = docs.select(F.col("h").alias("hash_a"), F.col("text").alias("ta"))
    right = docs.select(F.col("h").alias("hash_b"), F.col("text").alias("tb"))
    scored = candidates.join(left, "hash_a").join(right, "hash_b").select(
        "hash_a", "hash_b", shingles(F.col("ta")).alias("sa"), shingles(F.col("tb")).alias("sb")
    )
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    out = scored.select("hash_a", "hash_b", (inter / union).cast("double").alias("similarity"))
    return out.where(F.col("similarity") >= F.lit(threshold))
