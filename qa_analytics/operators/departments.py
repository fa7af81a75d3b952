"""Department tagging and department-level counts.

A record mentions a department when its answer contains the department keyword as
a literal substring: exact code points, no case folding, trimming or Unicode
normalization. A record may mention several departments or none.

The keyword list is a small fixed table. Operators inline it as native
``contains`` tests, so tagging, daily counts and co-occurrence each read the
records once, with no join and with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Department:
    dept_id: int
    code: str
    keyword: str


def load_departments(keywords: DataFrame) -> list[Department]:
    """The keyword table, a row per hospital department, as a list ordered by dept_id."""
    rows = keywords.select("dept_id", "dept_code", "keyword").collect()
    return sorted((Department(r.dept_id, r.dept_code, r.keyword) for r in rows), key=lambda d: d.dept_id)


def mentions(answer: Column, depts: list[Department]) -> Column:
    """Array of the dept codes whose keyword the answer contains (empty for a NULL answer)."""
    hits = F.array(*[F.when(answer.contains(F.lit(d.keyword)), F.lit(d.code)) for d in depts])
    return F.filter(hits, lambda c: c.isNotNull())


def keywords_only(answer: Column, depts: list[Department]) -> Column:
    """The keywords that the answer contains, a line each: a short text with the same mentions."""
    return F.array_join(F.array_compact(F.array(*[F.when(answer.contains(F.lit(d.keyword)), F.lit(d.keyword)) for d in depts])), "\n")


def mentions_any(answer: Column, depts: list[Department]) -> Column:
    """True when the answer contains any keyword; NULL answers give false."""
    test = F.lit(False)
    for d in depts:
        test = test | F.coalesce(answer.contains(F.lit(d.keyword)), F.lit(False))
    return test


def tag_departments(records: DataFrame, keywords: DataFrame, answer: str = "qus_answer") -> DataFrame:
    """One row per record and department it mentions, with a ``dept_code`` column added.

    Records without a match give no row; repeated records give repeated rows.
    """
    depts = load_departments(keywords)
    return records.withColumn("dept_code", F.explode(mentions(F.col(answer), depts)))


def filter_department(records: DataFrame, keyword: str, answer: str = "qus_answer") -> DataFrame:
    """Records whose answer contains ``keyword`` literally; NULL answers are excluded."""
    return records.where(F.col(answer).contains(F.lit(keyword)))


def _stack(df: DataFrame, keep: list[str], items: list[tuple[str, Column]], name: str, value: str) -> DataFrame:
    structs = [F.struct(F.lit(label).alias(name), col.alias(value)) for label, col in items]
    return df.select(*keep, F.inline(F.array(*structs)))


def daily_counts(records: DataFrame, depts: list[Department], day: str = "std_day") -> DataFrame:
    """Per day: ``total`` rows and one ``n_<code>`` count per department, in one aggregation."""
    answer = F.col("qus_answer")
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(answer.contains(F.lit(d.keyword))).alias(f"n_{d.dept_id}") for d in depts]
    return records.groupBy(day).agg(*aggs)


def department_daily_counts(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per day and department: matching rows ``n`` and their ``share`` of the day's rows."""
    depts = load_departments(keywords)
    daily = daily_counts(records, depts)
    out = _stack(daily, ["std_day", "total"], [(d.code, F.col(f"n_{d.dept_id}")) for d in depts], "dept_code", "n")
    return out.select(
        "std_day", "dept_code", "n", (F.col("n") / F.col("total")).cast("double").alias("share")
    )


def department_weekly_trend(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Seven-day trailing mention counts and shares per calendar day and department.

    Days between the first and last record day with no records count as zero.
    The window runs over the per-day aggregate (one row per day and
    department), so its size grows with the number of days, not of records.
    """
    depts = load_departments(keywords)
    daily = daily_counts(records, depts)
    calendar = daily.agg(F.min("std_day").alias("lo"), F.max("std_day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("std_day")
    )
    dense = calendar.join(daily, "std_day", "left").fillna(0)
    long = _stack(dense, ["std_day", "total"], [(d.code, F.col(f"n_{d.dept_id}")) for d in depts], "dept_code", "n")
    w = Window.partitionBy("dept_code").orderBy(F.unix_date("std_day")).rangeBetween(-6, 0)
    out = long.select(
        "std_day",
        "dept_code",
        F.sum("n").over(w).cast("bigint").alias("n_7d"),
        F.sum("total").over(w).cast("bigint").alias("total_7d"),
    )
    return out.withColumn(
        "share_7d", F.when(F.col("total_7d") > 0, F.col("n_7d") / F.col("total_7d")).cast("double")
    )


def department_cooccurrence(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows whose answer mentions both departments, for every pair dept_a <= dept_b (by code)."""
    depts = sorted(load_departments(keywords), key=lambda d: d.code)
    answer = F.col("qus_answer")
    has = {d.code: answer.contains(F.lit(d.keyword)) for d in depts}
    pairs = list(combinations_with_replacement(depts, 2))
    aggs = [F.count_if(has[a.code] & has[b.code]).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    totals = records.agg(*aggs)
    structs = [
        F.struct(F.lit(a.code).alias("dept_a"), F.lit(b.code).alias("dept_b"), F.col(f"p{i}").alias("n"))
        for i, (a, b) in enumerate(pairs)
    ]
    return totals.select(F.inline(F.array(*structs)))


def top_doctors(tagged: DataFrame, k: int = 10) -> DataFrame:
    """Per department, the ``k`` doctors with most tagged rows (ties by id), ranked 1..k."""
    counts = tagged.where(F.col("qus_doc_id").isNotNull()).groupBy("dept_code", "qus_doc_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("dept_code").orderBy(F.col("n").desc(), F.col("qus_doc_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dept_code", F.col("rank").cast("int"), "qus_doc_id", "n")
