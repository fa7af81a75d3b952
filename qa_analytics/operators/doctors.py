"""Doctor-level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qa_analytics.operators.departments import Department, mentions_any


def doctor_answer_counts(records: DataFrame, depts: list[Department]) -> DataFrame:
    """Per doctor id: answers, active days, first and last day, department mentions and usual name.

    The name is the most frequent non-null ``qus_doc`` (ties: smallest by code
    point). All aggregates are partial, so a doctor holding a large share of the
    rows is combined map-side rather than in one task.
    """
    rows = records.where(F.col("qus_doc_id").isNotNull())
    return rows.groupBy("qus_doc_id").agg(
        F.mode("qus_doc", True).alias("name"),
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("std_day").alias("days"),
        F.min("std_day").alias("first_day"),
        F.max("std_day").alias("last_day"),
        F.count_if(mentions_any(F.col("qus_answer"), depts)).alias("dept_mentions"),
    )


def doctor_first_seen_daily(records: DataFrame) -> DataFrame:
    """Per day: distinct active doctors, those first seen that day, and returning ones."""
    pairs = records.where(F.col("qus_doc_id").isNotNull()).select("std_day", "qus_doc_id").distinct()
    first = pairs.groupBy("qus_doc_id").agg(F.min("std_day").alias("first_day"))
    joined = pairs.join(first, "qus_doc_id")
    out = joined.groupBy("std_day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("std_day") == F.col("first_day")).alias("new"),
    )
    return out.withColumn("returning", F.col("active") - F.col("new"))


def activity_streaks(records: DataFrame) -> DataFrame:
    """Per doctor id: active days and the longest run of consecutive active days.

    Runs are found on the distinct (doctor, day) pairs: within a doctor, a day
    minus its rank is constant along a run. The window holds one row per active
    day of one doctor, so it grows with the calendar, not with the answers.
    Ties between equally long runs go to the earliest.
    """
    pairs = records.where(F.col("qus_doc_id").isNotNull()).select("qus_doc_id", "std_day").distinct()
    rank = F.row_number().over(Window.partitionBy("qus_doc_id").orderBy("std_day"))
    runs = pairs.withColumn("_run", F.date_sub("std_day", rank)).groupBy("qus_doc_id", "_run").agg(
        F.count(F.lit(1)).alias("length"), F.min("std_day").alias("start"), F.max("std_day").alias("end")
    )
    best = F.struct(F.col("length"), F.negative(F.unix_date("start")).alias("_early"), "start", "end")
    out = runs.groupBy("qus_doc_id").agg(
        F.sum("length").cast("bigint").alias("active_days"),
        F.count(F.lit(1)).alias("runs"),
        F.max(best).alias("_best"),
    )
    return out.select(
        "qus_doc_id", "active_days", "runs",
        F.col("_best.length").cast("bigint").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"), F.col("_best.end").alias("streak_end"),
    )
