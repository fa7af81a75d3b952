import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from qa_analytics.operators.warehouse import warehouse_dedup, warehouse_dedup_for_counts
from qa_analytics.plans import warehouse_reports as W

CASES = [
    (W.tag_departments, W.TAG_DEPARTMENTS_SQL),
    (W.filter_department, W.FILTER_DEPARTMENT_SQL),
    (W.select_qa_text, W.SELECT_QA_TEXT_SQL),
    (W.department_daily_counts, W.DEPARTMENT_DAILY_COUNTS_SQL),
    (W.warehouse_dedup_job, W.WAREHOUSE_DEDUP_SQL),
    (W.department_weekly_trend, W.DEPARTMENT_WEEKLY_TREND_SQL),
    (W.doctor_answer_counts, W.DOCTOR_ANSWER_COUNTS_SQL),
    (W.top_doctors_per_department, W.TOP_DOCTORS_PER_DEPARTMENT_SQL),
    (W.department_cooccurrence, W.DEPARTMENT_COOCCURRENCE_SQL),
    (W.doctor_first_seen_daily, W.DOCTOR_FIRST_SEEN_DAILY_SQL),
    (W.category_daily_counts, W.CATEGORY_DAILY_COUNTS_SQL),
    (W.keyword_search, W.KEYWORD_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def test_count_reports_shuffle_no_texts(spark, data_dir):
    reports = [
        W.department_weekly_trend, W.doctor_answer_counts, W.doctor_activity_streaks, W.top_doctors_per_department,
        W.category_daily_counts, W.department_cooccurrence,
    ]
    for report in reports:
        plan = spark._jvm.PythonSQLUtils.explainString(report(spark, f"{data_dir}/odd")._jdf.queryExecution(), "formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert shuffled and not any("qus_title" in columns for columns in shuffled), report


def test_repeats_are_told_apart_from_rows_with_nulls_elsewhere(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(at.date(), "x", None, 1, at), (at.date(), None, "x", 1, at), (at.date(), "x", None, 1, at)]
    table = spark.createDataFrame(rows, "std_day date, a string, b string, load_id long, loaded_at timestamp_ntz")
    assert warehouse_dedup_for_counts(table, day=F.col("std_day")).count() == warehouse_dedup(table).count() == 2
