"""Jobs that run again into the same place, and pages that are hard to parse."""

import datetime as dt

import pytest

from qa_analytics.functions import html
from qa_analytics.operators import registry as G
from qa_analytics.plans import crawl_jobs, warehouse_jobs
from qa_analytics.sources import warehouse as WH
from qa_analytics.sources.storage import path_exists, work_dir


def test_extraction_adds_days_and_refuses_written_ones(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", work_dir(spark, "days") + "/"
    days = sorted({r.std_day for r in crawl_jobs.extract(spark, root)[0].collect()})
    one = crawl_jobs.daily_qa_extraction(spark, root, out, days=days[:1])
    assert {r.std_day for r in one.collect()} == {days[0]}
    with pytest.raises(FileExistsError):
        crawl_jobs.daily_qa_extraction(spark, root, out, days=days[:2])
    assert not path_exists(spark, f"{out}qus_ans_{days[1]}.json")
    crawl_jobs.daily_qa_extraction(spark, root, out, days=days[1:2])
    assert path_exists(spark, f"{out}qus_ans_{days[1]}.json")


def _warehouse(spark, name):
    # Made-up records of two days.
    target = WH.FileTable(work_dir(spark, name) + "/warehouse")
    rows = [(dt.date(2022, 1, d), *["x"] * 6, 1, dt.datetime(2022, 2, 1)) for d in (1, 1, 2)]
    fields = ", ".join(f"{c} string" for c in warehouse_jobs.COLUMNS[1:7])
    table = spark.createDataFrame(rows, f"std_day date, {fields}, load_id long, loaded_at timestamp_ntz")
    table.write.partitionBy("std_day").parquet(target.path)
    return target, table


def test_an_empty_envelope_empties_its_day(spark):
    target, _ = _warehouse(spark, "empty-day")
    content = '{"meta": {"desc": "", "cols": {}, "std_day": "2022-01-01"}, "data": []}'
    files = spark.createDataFrame([(1, "/p", None, content)], "file_id long, path string, landed_at timestamp_ntz, content string")
    warehouse_jobs.upsert_envelope_days(spark, target, files)
    assert [r.std_day for r in WH.read(spark, target).collect()] == [dt.date(2022, 1, 2)]


def test_overwrite_is_exact_whatever_the_session_says(spark):
    target, table = _warehouse(spark, "overwrite")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        WH.overwrite(spark, table.where("std_day = '2022-01-02'"), target, work_dir(spark, "staged"))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert WH.read(spark, target).count() == 1


def test_loads_of_one_second_have_their_own_ids(spark):
    ids = {WH.with_new_load(spark.range(1)).first().load_id for _ in range(3)}
    assert len(ids) == 3


def test_hard_pages_are_parsed():
    assert html.text(html.parse("<p>" * 3000 + "deep")) == "deep"
    assert "after" in html.text(html.parse("<p>before</p><![foo[ x ]]><p>after</p>"))


def test_a_response_without_status_has_no_body(spark):
    rows = spark.createDataFrame([(None, '{"AsembyStus": []}')], "status int, body string")
    assert G.parse_payloads(rows).first().outcome == "no_body"


def test_every_board_is_planned(spark):
    pages = spark.range(12000).selectExpr("date'2022-10-17' std_day", "concat('/l?dirId=', id, '&page=1') url")
    assert crawl_jobs.request_plan(pages, pages=1).count() == 12000
