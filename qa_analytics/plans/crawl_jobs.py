"""Jobs over fetched listing and detail pages: planning, fetch health, extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.functions import dates
from qa_analytics.functions import text as tx
from qa_analytics.functions.html import extract_detail
from qa_analytics.functions.text import SITE_ROOT
from qa_analytics.operators import extraction as X
from qa_analytics.operators import listing as L
from qa_analytics.operators.envelopes import build_envelopes
from qa_analytics.operators.graph import connected_components, star_edges
from qa_analytics.sources import responses as R
from qa_analytics.sources.envelopes import write_envelopes
from qa_analytics.sources.storage import path_exists, set_aside, staged, work_dir
from qa_analytics.sources.tables import load

PAGES = 99
# Query suffix of every listing URL: the fixed time 14:51:20, percent-encoded, then the page parameter.
LISTING_SUFFIX = "%2014%3A51%3A20&page="
LISTING_BASE = SITE_ROOT + "qna/expertAnswerList?dirId="


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "listing_pages")


def _details(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "detail_pages")


def board_of(url) -> F.Column:
    return F.regexp_extract(url, r"[?&]dirId=(\d+)", 1).try_cast("int")


def request_plan(listing_pages: DataFrame, pages: int = PAGES) -> DataFrame:
    """One planned URL per board, crawl day and page 1..pages.

    Boards grow with the crawl and stay a distributed table. The days are those of
    the calendar, so their list is short; each board is expanded with it.
    """
    days = sorted(r.std_day for r in listing_pages.select("std_day").where("std_day IS NOT NULL").distinct().collect())
    boards = listing_pages.select(board_of(F.col("url")).alias("board")).where("board IS NOT NULL").distinct()
    plan = boards.select(
        "board", F.explode(F.lit(days).cast("array<date>")).alias("std_day"),
    ).select("board", "std_day", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page_no"))
    url = F.concat(
        F.lit(LISTING_BASE), F.col("board").cast("string"), F.lit("&queryTime="),
        F.date_format("std_day", "yyyy-MM-dd"), F.lit(LISTING_SUFFIX), F.col("page_no").cast("string"),
    )
    return plan.select(F.col("board").cast("int"), "std_day", F.col("page_no").cast("int"), url.alias("url"))


def listing_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Listing URLs to fetch: one per board, crawl day and page 1..99."""
    return request_plan(_listings(spark, root))


def listing_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per planned page: landed responses, the usable one, the last status and an outcome."""
    pages = _listings(spark, root)
    landed = pages.groupBy("std_day", "url").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max_by(F.when(F.col("status") == R.OK, F.col("response_id")), F.when(F.col("status") == R.OK, F.struct("fetched_at", "response_id"))).alias("usable_id"),
        F.max_by(F.col("status"), F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    plan = request_plan(pages)
    out = plan.join(landed, ["std_day", "url"], "left")
    outcome = (
        F.when(F.col("n_responses").isNull(), F.lit("missing"))
        .when(F.col("usable_id").isNull(), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "std_day", "page_no", "url",
        F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
        "usable_id", "last_status", outcome.alias("outcome"),
    )


def response_status_check(spark: SparkSession, root: str, mode: str = "quarantine") -> DataFrame:
    """All responses of the three fetch tables, accepted (status 200) or rejected with a reason."""
    parts = []
    for name, id_col in [("listing_pages", "response_id"), ("detail_pages", "response_id"), ("registry_responses", "request_id")]:
        t = load(spark, root, name)
        parts.append(t.select(F.lit(name).alias("source"), F.col(id_col).alias("id"), "std_day", "url", "status"))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return R.check_status(union, mode)


def listing_rows(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Every row of every usable listing page with its raw cells.

    Usable pages that hold no listing table are written to ``rejects_out``, or else to
    a shared folder that the log names.
    """
    parsed = staged(L.parsed_listings(_listings(spark, root)), "listing_rows")
    set_aside(L.pages_without_table(parsed).withColumn("reason", F.lit("no_listing_table")), "listing_rows", rejects_out)
    return L.listing_rows(parsed).select(
        "std_day", "page_no", "url", "row_no", "href", "qus_title", "qus_dir", "doctor_href", "qus_doc", "answered_text"
    )


def recent_listing_rows(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Listing rows passing the recency test, with detail URL and doctor id.

    Rows without a time cell, which are not kept, and kept rows whose doctor link has no
    '=' are written to ``rejects_out`` with the reason, or else to a shared folder that
    the log names.
    """
    rows = staged(L.with_recency(L.listing_rows(L.parsed_listings(_listings(spark, root)))), "recent_listing_rows")
    no_id = F.col("recent") & F.col("doctor_href").isNotNull() & F.col("qus_doc_id").isNull()
    reason = F.when(F.col("answered_text").isNull(), "no_answer_time").when(no_id, "bad_doctor_link")
    rejects = rows.withColumn("reason", reason).where("reason IS NOT NULL")
    set_aside(rejects.select(*L.LISTING_KEYS, "row_no", "reason", "doctor_href"), "recent_listing_rows", rejects_out)
    return rows.where("recent").select(
        "std_day", "page_no", "url", "row_no", "qus_title", "qus_dir", "qus_doc_id", "qus_doc", "answered_text", "detail_url"
    )


def detail_parts(spark: SparkSession, root: str) -> DataFrame:
    """Question and both answer layouts of every usable detail page."""
    return L.detail_parts(_details(spark, root))


def attach_detail(spark: SparkSession, root: str) -> DataFrame:
    """Recent listing rows paired with their detail page parts."""
    recent = L.recent_rows(L.listing_rows(L.parsed_listings(_listings(spark, root))))
    joined = L.attach_detail(recent, L.detail_parts(_details(spark, root)))
    return joined.select("std_day", "page_no", "row_no", "detail_url", "matched", "question", "editor", "legacy")


def answer_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned question and answer text of every usable detail page."""
    return L.assemble(L.detail_parts(_details(spark, root)))


def repeated_question_listings(spark: SparkSession, root: str) -> DataFrame:
    """Questions listed on two or more rows of one day."""
    return L.repeated_questions(L.listing_rows(L.parsed_listings(_listings(spark, root))))


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Listing and detail responses fetched after the end of their crawl day."""
    a = R.late(_listings(spark, root)).withColumn("source", F.lit("listing"))
    b = R.late(_details(spark, root)).withColumn("source", F.lit("detail"))
    return a.unionByName(b).select("source", "response_id", "std_day", "url", "fetched_at", "days_late")


def fetch_health(responses: DataFrame, id_col: str) -> DataFrame:
    """Per crawl day: responses, ok, failed, urls, recovered and unusable urls."""
    ok = F.col("status") == R.OK
    distinct = responses.select(id_col, "std_day", "url", "status", "fetched_at").dropDuplicates([id_col])
    per_url = distinct.groupBy("std_day", "url").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.min(F.when(~F.coalesce(ok, F.lit(False)), F.col("fetched_at"))).alias("first_fail"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok"),
    )
    return per_url.groupBy("std_day").agg(
        F.sum("responses").cast("bigint").alias("responses"),
        F.sum("ok").cast("bigint").alias("ok"),
        (F.sum("responses") - F.sum("ok")).cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("first_fail") < F.col("last_ok")).alias("recovered"),
        F.count_if(F.col("ok") == 0).alias("unusable"),
    )


def fetch_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fetch health per response kind and crawl day."""
    parts = [
        fetch_health(_listings(spark, root), "response_id").withColumn("kind", F.lit("listing")),
        fetch_health(_details(spark, root), "response_id").withColumn("kind", F.lit("detail")),
        fetch_health(load(spark, root, "registry_responses"), "request_id").withColumn("kind", F.lit("registry")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("kind", "std_day", "responses", "ok", "failed", "urls", "recovered", "unusable")


def dated_output_paths(spark: SparkSession, root: str, qa_root: str = "/qa/", registry_root: str = "/registry/") -> DataFrame:
    """Run day and dated output paths for each crawl day and offsets 0, 1 and 7 days."""
    days = _listings(spark, root).select(F.col("std_day").alias("as_of")).distinct()
    out = days.select("as_of", F.explode(F.array(F.lit(0), F.lit(1), F.lit(7))).alias("offset"))
    out = out.withColumn("day", dates.day_text(F.col("as_of"), F.col("offset")))
    return out.select(
        "as_of", F.col("offset").cast("int"), "day",
        dates.qa_path(qa_root, F.col("day")).alias("qa_path"),
        dates.registry_path(registry_root, F.col("day")).alias("registry_path"),
    )


def _on_days(table: DataFrame, days: list | None) -> DataFrame:
    return table if days is None else table.where(F.col("std_day").isin([F.lit(d).cast("date") for d in days]))


def extract(
    spark: SparkSession, root: str, stage: str | None = None, days: list | None = None
) -> tuple[DataFrame, DataFrame]:
    """Records and rejects of the Q&A extraction over all crawled days, or over ``days``."""
    return extract_pages(_on_days(_listings(spark, root), days), _on_days(_details(spark, root), days), stage)


def extract_pages(listings: DataFrame, details: DataFrame, stage: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Records and rejects of the given listing and detail responses, staged once.

    Parsed listings and classified rows are written to the shared folder, so
    records, quarantine and envelopes all come from one parse.
    """
    spark = listings.sparkSession
    stage = stage or work_dir(spark, "qa_extraction")
    L.parsed_listings(listings).write.parquet(f"{stage}/listings")
    parsed = spark.read.parquet(f"{stage}/listings")
    X.classify(parsed, details).write.parquet(f"{stage}/classified")
    classified = spark.read.parquet(f"{stage}/classified")
    rejects = X.row_rejects(classified).unionByName(X.page_rejects(listings, parsed))
    return X.records(classified), rejects


def daily_qa_extraction(
    spark: SparkSession, root: str, out_root: str | None = None, on_error: str = "quarantine", days: list | None = None
) -> DataFrame:
    """Extract each day's records, write them as dated envelopes and the rejects as a quarantine table.

    ``days`` names the crawl days to extract (dates or 'YYYY-MM-DD'), all of them if
    left out. Envelopes go to '<out_root>qus_ans_<day>.json', one envelope per
    listing page in row order. If any of the days has been written
    before, the job is refused and nothing changes. With ``on_error='fail'`` it
    stops at the first rejected page or row, before any envelope or quarantine is
    written. Returns the records.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"unknown on_error {on_error!r}")
    out_root = out_root or work_dir(spark, "daily_qa_extraction") + "/"
    recs, rejects = extract(spark, root, days=days)
    written = [
        r.std_day.isoformat() for r in recs.select("std_day").distinct().collect()
        if path_exists(spark, dates.qa_path_for(out_root, r.std_day.isoformat()))
    ]
    if written:
        raise FileExistsError(f"already written under {out_root}: {', '.join(sorted(written))}")
    if on_error == "fail":
        first = rejects.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"extraction failed on {r.std_day} page {r.page_no} row {r.row_no}: {r.reason} ({r.url})")
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("std_day").parquet(
        out_root + "quarantine"
    )
    # The URL names board and page, so an envelope stays as small as a page however many boards there are.
    write_envelopes(build_envelopes(recs, chunk_by=["url"], order_by=["row_no"]), out_root)
    return recs.select(*X.OUTPUT)


def extraction_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and reason, rejected listing pages and rows."""
    _, rejects = extract(spark, root)
    return X.quarantine_report(rejects)


def detail_answer_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages fetched successfully more than once on a day whose assembled answer changed.

    Every distinct status-200 fetch is parsed and assembled where it is scanned.
    Only its answer travels to the per-page aggregation, which is partial, so a
    page fetched very often is combined map-side. A fetch with no assemblable
    answer counts as its own answer version.
    """
    fetches = _details(spark, root).where(F.col("status") == R.OK)
    parts = fetches.select("std_day", "url", "response_id", "fetched_at", extract_detail(F.col("body")).alias("d"))
    answer = tx.assemble_answer(tx.choose_paragraphs(F.col("d.editor"), F.col("d.legacy")))
    # Rows landed twice are dropped after parsing, so page bodies are not shuffled.
    answers = parts.select("std_day", "url", "response_id", "fetched_at", answer.alias("qus_answer")).dropDuplicates(["response_id"])
    order = F.struct("fetched_at", "response_id")
    revisions = answers.groupBy("std_day", "url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.coalesce(F.sha2("qus_answer", 256), F.lit("none"))).alias("n_answers"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("qus_answer", order).alias("first_answer"),
        F.max_by("qus_answer", order).alias("last_answer"),
    )
    return revisions.where(F.col("n_answers") > 1)


def doctor_shared_question_groups(spark: SparkSession, root: str) -> DataFrame:
    """Doctors grouped by answering the same listed question on the same day, transitively."""
    rows = L.with_recency(L.listing_rows(L.parsed_listings(_listings(spark, root))))
    members = rows.where(F.col("href").isNotNull() & F.col("qus_doc_id").isNotNull()).select(
        "std_day", "href", "qus_doc_id"
    ).distinct()
    edges = star_edges(members, ["std_day", "href"], "qus_doc_id")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("qus_doc_id"), F.col("component").alias("group_id"), "group_size"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs
# above return; tests compare each job with it.

_PLAN_SQL = r"""
plan AS (
  SELECT b.board, d.std_day, CAST(p.page_no AS INTEGER) AS page_no,
    'https://qa.example/qna/expertAnswerList?dirId=' || b.board || '&queryTime=' || strftime(d.std_day, '%Y-%m-%d')
      || '%2014%3A51%3A20&page=' || p.page_no AS url
  FROM (SELECT DISTINCT CAST(regexp_extract(url, '[?&]dirId=(\d+)', 1) AS INTEGER) AS board FROM listing_pages
        WHERE regexp_extract(url, '[?&]dirId=(\d+)', 1) <> '') b,
       (SELECT DISTINCT std_day FROM listing_pages) d,
       generate_series(1, 99) p(page_no))
"""

LISTING_REQUEST_PLAN_SQL = f"WITH {_PLAN_SQL} SELECT * FROM plan"

LISTING_FETCH_COVERAGE_SQL = f"""
WITH {_PLAN_SQL},
landed AS (
  SELECT std_day, url, count(*) AS n_responses,
    arg_max(response_id, {{'f': fetched_at, 'r': response_id}}) FILTER (WHERE status = 200) AS usable_id,
    arg_max_null(status, {{'f': fetched_at, 'r': response_id}}) AS last_status
  FROM listing_pages GROUP BY std_day, url)
SELECT p.std_day, p.page_no, p.url, coalesce(l.n_responses, 0) AS n_responses, l.usable_id, l.last_status,
  CASE WHEN l.n_responses IS NULL THEN 'missing' WHEN l.usable_id IS NULL THEN 'failed' ELSE 'ok' END AS outcome
FROM plan p LEFT JOIN landed l USING (std_day, url)
"""

RESPONSE_STATUS_CHECK_SQL = """
SELECT source, id, std_day, url, status, coalesce(status = 200, false) AS accepted,
  CASE WHEN status = 200 THEN NULL WHEN status IS NULL THEN 'no status' ELSE 'status ' || status END AS reason
FROM (SELECT 'listing_pages' AS source, response_id AS id, std_day, url, status FROM listing_pages
      UNION ALL SELECT 'detail_pages', response_id, std_day, url, status FROM detail_pages
      UNION ALL SELECT 'registry_responses', request_id, std_day, url, status FROM registry_responses)
"""

LATE_RESPONSES_SQL = """
SELECT DISTINCT ON (source, response_id) source, response_id, std_day, url, fetched_at,
  CAST(date_diff('day', std_day, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT 'listing' AS source, response_id, std_day, url, fetched_at FROM listing_pages
      UNION ALL SELECT 'detail', response_id, std_day, url, fetched_at FROM detail_pages)
WHERE fetched_at >= CAST(std_day + 1 AS TIMESTAMP)
"""

FETCH_HEALTH_DAILY_SQL = """
WITH src AS (
  SELECT 'listing' AS kind, response_id AS id, std_day, url, status, fetched_at FROM listing_pages
  UNION ALL SELECT 'detail', response_id, std_day, url, status, fetched_at FROM detail_pages
  UNION ALL SELECT 'registry', request_id, std_day, url, status, fetched_at FROM registry_responses),
d AS (SELECT DISTINCT ON (kind, id) * FROM src),
per_url AS (
  SELECT kind, std_day, url, count(*) AS responses, count(*) FILTER (WHERE status = 200) AS ok,
    min(fetched_at) FILTER (WHERE status IS DISTINCT FROM 200) AS first_fail,
    max(fetched_at) FILTER (WHERE status = 200) AS last_ok
  FROM d GROUP BY kind, std_day, url)
SELECT kind, std_day, CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(ok) AS BIGINT) AS ok,
  CAST(sum(responses) - sum(ok) AS BIGINT) AS failed, count(*) AS urls,
  count(*) FILTER (WHERE first_fail < last_ok) AS recovered, count(*) FILTER (WHERE ok = 0) AS unusable
FROM per_url GROUP BY kind, std_day
"""

DATED_OUTPUT_PATHS_SQL = """
SELECT as_of, CAST(o AS INTEGER) AS "offset", strftime(as_of - CAST(o AS INTEGER), '%Y-%m-%d') AS day,
  '/qa/qus_ans_' || strftime(as_of - CAST(o AS INTEGER), '%Y-%m-%d') || '.json' AS qa_path,
  '/registry/hospital_code' || strftime(as_of - CAST(o AS INTEGER), '%Y-%m-%d') || '.csv' AS registry_path
FROM (SELECT DISTINCT std_day AS as_of FROM listing_pages), (VALUES (0), (1), (7)) t(o)
"""
