"""What a job can't use is reported, superseded pages are not parsed, and many days are replaced by one write."""

import datetime as dt
import re
from pyspark.sql import functions as F

from qa_analytics.operators.envelopes import build_envelopes
from qa_analytics.plans import crawl_jobs
from qa_analytics.schemas import LISTING_PAGES
from qa_analytics.sources import responses as R
from qa_analytics.sources.storage import work_dir

DAY = dt.date(2023, 1, 2)


def listing(spark, *bodies):
    """A folder of tables with one made-up listing page for each body."""
    rows = [(i, DAY, i, f"/l?page={i}", 200, dt.datetime(2023, 1, 2), body) for i, body in enumerate(bodies, 1)]
    names = ["response_id", "std_day", "page_no", "url", "status", "fetched_at", "body"]
    types = {field.name: field.dataType.simpleString() for field in LISTING_PAGES}
    root = work_dir(spark, "tables")
    table = spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names))
    table.select(*LISTING_PAGES.names).write.parquet(f"{root}/listing_pages.parquet")
    return root


def row(time, doctor="/p?u=D1"):
    cell = f'<td class="t_num">{time}</td>' if time is not None else ""
    link = f'<td class="questioner"><a href="{doctor}">Kim</a></td>'
    return f'<tr><td class="title"><a href="/q">Q</a></td><td class="field"><a>eyes</a></td>{link}{cell}</tr>'


def page(*rows):
    return f'<table><tbody id="au_board_list">{"".join(rows)}</tbody></table>'


def test_pages_without_the_table_are_reported(spark):
    root, out = listing(spark, page(row("1")), "<p>moved</p>", page()), work_dir(spark, "out")
    assert [r.page_no for r in crawl_jobs.listing_rows(spark, root, out).collect()] == [1]
    assert [(r.page_no, r.reason) for r in spark.read.parquet(out).collect()] == [(2, "no_listing_table")]


def test_rows_without_a_time_or_a_doctor_id_are_reported(spark):
    rows = [row("3 min"), row(None), row("", "/p"), row("2022.10.16."), row("2022.10.16.", "/p")]
    root, out = listing(spark, page(*rows)), work_dir(spark, "out")
    kept = {r.row_no: r.qus_doc_id for r in crawl_jobs.recent_listing_rows(spark, root, out).collect()}
    assert kept == {0: "D1", 2: None}
    reported = {r.row_no: r.reason for r in spark.read.parquet(out).collect()}
    assert reported == {1: "no_answer_time", 2: "bad_doctor_link"}


def test_superseded_pages_are_not_parsed_and_bodies_not_shuffled(spark):
    def fetched(url, hour, status, body):
        return (hour, url, status, dt.datetime(2023, 1, 2, hour), body)

    rows = [fetched("a", 1, 200, "old"), fetched("a", 2, 200, "new"), fetched("a", 3, 500, None), fetched("b", 4, 200, "only")]
    pages = spark.createDataFrame(rows + rows[1:2], "response_id long, url string, status int, fetched_at timestamp_ntz, body string")
    parse = F.when(F.col("body") == "old", F.raise_error(F.lit("parsed"))).otherwise(F.upper("body"))
    found = R.usable(R.without_superseded(pages, ["url"]), ["url"], parse, "text")
    assert {(r.url, r.text) for r in found.collect()} == {("a", "NEW"), ("b", "ONLY")}
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any("body" in columns for columns in shuffled)
