"""Words of patients' questions: which department they point to, and which questions are alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qa_analytics.functions.text import NO_CONTENT
from qa_analytics.operators.departments import Department, mentions
from qa_analytics.operators.text_stats import terms


def question_terms(*texts: Column) -> Column:
    """Distinct terms of the texts; null texts and the sentinel for a missing question give none."""
    none = F.array().cast("array<string>")
    found = [F.when(t.isNull() | (t == F.lit(NO_CONTENT)), none).otherwise(terms(t)) for t in texts]
    return F.array_distinct(F.concat(*found))


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def department_terms(records: DataFrame, depts: list[Department], min_score: float = 6.63) -> DataFrame:
    """Terms over-represented in questions whose answers mention a department, by log-likelihood ratio.

    ``min_score`` 6.63 is the 1 % level of a chi-squared test with one degree of
    freedom. Each question emits its terms once; the counts of all departments come
    from one aggregation per term.
    """
    rows = records.select(
        question_terms(F.col("qus_title"), F.col("qus_content")).alias("terms"), mentions(F.col("qus_answer"), depts).alias("depts")
    )

    def per_department(name: str) -> list[Column]:
        return [F.count_if(F.array_contains("depts", d.code)).alias(f"{name}_{i}") for i, d in enumerate(depts)]

    # One row.
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), *per_department("dept"))
    counts = rows.select(F.explode("terms").alias("term"), "depts").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"), *per_department("both")
    )
    cells = F.array(*[
        F.struct(F.lit(d.code).alias("dept_code"), F.col(f"both_{i}").alias("n_both"), F.col(f"dept_{i}").alias("n_dept"))
        for i, d in enumerate(depts)
    ])
    long = counts.join(F.broadcast(sizes)).select("term", "n_term", "n", F.inline(cells))
    both, term, dept, n = F.col("n_both"), F.col("n_term"), F.col("n_dept"), F.col("n")
    score = 2 * (
        _cell(both, term, dept, n) + _cell(term - both, term, n - dept, n)
        + _cell(dept - both, n - term, dept, n) + _cell(n - term - dept + both, n - term, n - dept, n)
    )
    return long.where(both * n > term * dept).select("dept_code", "term", "n_term", "n_both", score.alias("score")).where(
        F.col("score") >= min_score
    )


def _rarest(sets: DataFrame, frequency: DataFrame, threshold: float) -> DataFrame:
    """``(key, size, term)`` with the rarest terms of each set: alike sets share at least one of them."""
    ranked = (
        sets.select("key", F.explode("terms").alias("term")).join(frequency, "term", "left")
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("ranked"))
    )
    size = F.size("ranked")
    # A set as alike as the threshold shares this many terms at least; one of them is outside the others.
    shared = F.ceil(size * threshold - 1e-9).cast("int")
    return ranked.select("key", size.alias("size"), F.explode(F.slice("ranked", F.lit(1), size - shared + 1)).alias("t")).select(
        "key", "size", "t.term"
    )


def most_similar(new: DataFrame, known: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each term set of ``new(key, terms)`` the most similar one of ``known(key, terms)``.

    Returns ``(key, match, similarity)`` for sets that have a match whose shared terms
    make up at least ``threshold`` of all terms of both. Keys must be unique and term
    sets not empty. The search is exact: sets this alike always share one of their
    rarest terms, so only sets that meet on such a term are compared.
    """
    frequency = known.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    a = _rarest(new, frequency, threshold)
    b = _rarest(known, frequency, threshold).select(F.col("key").alias("match"), F.col("size").alias("match_size"), "term")
    fits = F.least("size", "match_size") >= F.greatest("size", "match_size") * F.lit(threshold)
    pairs = a.join(b, "term").where(fits).select("key", "match").distinct()
    both = pairs.join(new, "key").join(known.select(F.col("key").alias("match"), F.col("terms").alias("match_terms")), "match")
    shared = F.size(F.array_intersect("terms", "match_terms"))
    scored = both.select("key", "match", (shared / (F.size("terms") + F.size("match_terms") - shared)).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold).groupBy("key").agg(
        F.max(F.struct("similarity", "match")).alias("best")
    ).select("key", "best.match", "best.similarity")
