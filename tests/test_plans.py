"""Physical plans: Python only where pages are parsed, pruned scans, partial aggregation."""

import contextlib
import io

from qa_analytics.operators import listing as L
from qa_analytics.plans import crawl_jobs as C
from qa_analytics.plans import registry_jobs as G
from qa_analytics.plans import warehouse_reports as W
from qa_analytics.sources.tables import load


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_one_python_pass_per_page_kind(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    # The formatted plan lists every node again below the tree; count in the tree only.
    listing = _plan(L.parsed_listings(load(spark, root, "listing_pages"))).split("\n\n")[0]
    detail = _plan(L.detail_parts(load(spark, root, "detail_pages"))).split("\n\n")[0]
    assert listing.count("ArrowEvalPython") == 1
    assert detail.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in listing + detail


def test_registry_payloads_are_unwrapped_once(spark, data_dir):
    plan = _plan(G.registry_column_discovery(spark, f"{data_dir}/sf0.01")).split("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_reports_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for job in (W.department_daily_counts, W.department_weekly_trend, W.doctor_answer_counts,
                W.top_doctors_per_department, W.department_cooccurrence, C.fetch_health_daily):
        df = job(spark, root)
        df.collect()  # the final adaptive plan, with its codegen stages, exists once the query ran
        plan = _plan(df)
        assert "EvalPython" not in plan, job.__name__
        assert "[codegen id" in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(W.select_qa_text(spark, f"{data_dir}/sf0.01"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "qus_answer" in read_schema and "loaded_at" not in read_schema and "qus_doc_id" not in read_schema


def test_counts_aggregate_before_the_shuffle(spark, data_dir):
    plan = _plan(W.department_daily_counts(spark, f"{data_dir}/sf0.01"))
    assert "partial_count" in plan
    status = _plan(L.parsed_listings(load(spark, f"{data_dir}/sf0.01", "listing_pages")))
    assert "partial_max_by" in status and "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in status
