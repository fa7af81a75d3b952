"""Approximate and sampled statistics that stay bounded per task.

Distinct doctors use mergeable HLL sketches (exact at small counts, a few
percent at large ones), quantiles use Spark's bounded-size percentile summaries,
and sampling decides each row from a seeded hash of its content, so the same
seed gives the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qa_analytics.functions.text import nfc, strip_white

# log2 of HLL buckets: 4096 buckets, about 1.6% standard error at large counts.
HLL_LG_K = 12
# Relative accuracy parameter of percentile_approx: rank error about 1/10000.
QUANTILE_ACCURACY = 10_000


def category(col: Column) -> Column:
    """Board category with surrounding white space removed; NULL stays NULL."""
    return strip_white(col)


def distinct_doctors_by_day(records: DataFrame) -> DataFrame:
    """Estimated distinct doctors per day and category, plus category 'ALL' per day.

    The per-day total merges the per-category sketches, so the records are read
    and shuffled once, as small sketches.
    """
    rows = records.where(F.col("qus_doc_id").isNotNull()).select(
        "std_day", category(F.col("qus_dir")).alias("category"), "qus_doc_id"
    )
    per_cat = rows.groupBy("std_day", "category").agg(F.hll_sketch_agg("qus_doc_id", HLL_LG_K).alias("sk"))
    per_day = per_cat.groupBy("std_day").agg(F.hll_union_agg("sk").alias("sk")).select(
        "std_day", F.lit("ALL").alias("category"), "sk"
    )
    both = per_cat.unionByName(per_day)
    return both.select("std_day", "category", F.hll_sketch_estimate("sk").cast("bigint").alias("est_doctors"))


def answer_length_quantiles(records: DataFrame) -> DataFrame:
    """Per category: exact row count and approximate p50, p90, p99 of answer length in code points (NFC)."""
    rows = records.where(F.col("qus_answer").isNotNull()).select(
        category(F.col("qus_dir")).alias("category"), F.length(nfc(F.col("qus_answer"))).alias("len")
    )
    q = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "category", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )


def _unit_hash(seed: int, cols: list[Column]) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def stratified_sample(population: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction`` per stratum, decided by a seeded hash.

    A stratum whose draw keeps nothing keeps its row with the smallest hash, so
    every non-empty stratum is represented. Only one small row per stratum is
    aggregated for that guarantee.
    """
    u = _unit_hash(seed, [F.col(c) for c in population.columns])
    scored = population.withColumn("_u", u)
    per = scored.groupBy(stratum).agg(
        F.min("_u").alias("_min_u"), F.count_if(F.col("_u") < F.lit(fraction)).alias("_kept")
    )
    joined = scored.join(per, stratum)
    keep = (F.col("_u") < F.lit(fraction)) | ((F.col("_kept") == 0) & (F.col("_u") == F.col("_min_u")))
    return joined.where(keep).drop("_u", "_min_u", "_kept")
