"""Jobs over facility registry API responses (``registry_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qa_analytics.operators import registry as G
from qa_analytics.sources.registry_csv import read_daily_csv
from qa_analytics.sources.responses import usable
from qa_analytics.sources.storage import work_dir
from qa_analytics.sources.tables import load, rebalanced_by

DEFAULT_BASE = "https://registry.example/FacilityStatus"


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "registry_responses")


def registry_request_plan(spark: SparkSession, root: str, base: str = DEFAULT_BASE, page_size: int = 5, pages: int = 1) -> DataFrame:
    """Registry requests of each snapshot day: page index 1..pages of the given size (no API key)."""
    days = _responses(spark, root).select("std_day").distinct()
    plan = days.select("std_day", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page_index"))
    url = F.concat(F.lit(base + "?Type=json&pIndex="), F.col("page_index").cast("string"), F.lit(f"&pSize={page_size}"))
    return plan.select("std_day", F.col("page_index").cast("int"), url.alias("url"))


def registry_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every response classified as parsed, empty or bad, with its row count and announced total."""
    return G.parse_payloads(_responses(spark, root)).select("request_id", "std_day", "status", "outcome", "n_rows", "total")


def registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per facility entry of every payload with rows, fields kept as a map."""
    return G.registry_rows(G.parse_payloads(_responses(spark, root)), ["request_id", "std_day"])


def registry_column_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Registry keys in first-seen order, with first location and frequency."""
    rows = registry_rows(spark, root)
    return G.discover_columns(rows, ["request_id", "pos"]).select(
        "key_name", "ordinal", "first_request_id", "first_pos", "n_rows"
    )


def _latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parsed payload of the latest successful response per day and URL."""
    responses = _responses(spark, root)
    best = usable(responses, ["std_day", "url"], F.lit(True), "_u", "request_id").select("request_id")
    latest = responses.join(best, "request_id", "left_semi")
    return G.parse_payloads(latest).withColumn("page_index", G.page_index(F.col("url")))


def _usable_rows(spark: SparkSession, root: str) -> DataFrame:
    return G.registry_rows(_latest_payloads(spark, root), ["request_id", "std_day", "page_index"])


def registry_snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per day and request series, whether all announced facilities arrived, and the pages that did not.

    A series is one request with its page number left out. Missing pages would
    otherwise look like closed facilities in the change report.
    """
    return G.completeness(_responses(spark, root), _latest_payloads(spark, root))


def registry_table(spark: SparkSession, root: str) -> DataFrame:
    """Flat registry table of the latest successful response per day and URL."""
    names = G.column_names(registry_column_discovery(spark, root))
    return G.flatten_rows(_usable_rows(spark, root), ["std_day", "page_index", "pos"], names)


def registry_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest entry of every facility code."""
    table = registry_table(spark, root)
    last_day = table.agg(F.max("std_day")).first()[0]
    return G.latest_snapshot(table, last_day)


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Facilities added, removed or changed between consecutive snapshots."""
    return G.changes(G.snapshots(registry_table(spark, root)))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each facility's attribute versions."""
    return G.history(G.snapshots(registry_table(spark, root)))


def registry_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Facilities and beds per city and snapshot day."""
    return G.city_summary(G.snapshots(registry_table(spark, root))).select(
        "std_day", "CITY_NM", "facilities", "with_beds", "beds"
    )


def registry_extraction(spark: SparkSession, root: str, out_root: str | None = None,
                        root_key: str = G.ROOT_KEY, on_error: str = "quarantine") -> DataFrame:
    """Each day's usable registry responses to one flat table, a dated CSV per day and a quarantine.

    Columns follow the keys' first appearance in these rows. Payloads that do not
    parse or lack ``root_key`` are written to '<out_root>quarantine'; with
    ``on_error='fail'`` the job stops at the first of them, before any CSV or
    quarantine is written.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"unknown on_error {on_error!r}")
    out_root = out_root or work_dir(spark, "registry_extraction") + "/"
    responses = _responses(spark, root)
    best = usable(responses, ["std_day", "url"], F.lit(True), "_u", "request_id").select("request_id")
    latest = responses.join(best, "request_id", "left_semi")
    parsed = G.parse_payloads(latest, root_key).withColumn("page_index", G.page_index(F.col("url")))
    stage = work_dir(spark, "registry_parsed")
    rebalanced_by(parsed, "std_day").write.partitionBy("std_day").parquet(stage)
    parsed = spark.read.parquet(stage)
    bad = parsed.where(F.col("outcome").isin("unparsable", "no_root")).select(
        "request_id", "std_day", "url", F.col("outcome").alias("reason")
    )
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"registry extraction failed on request {r.request_id} ({r.std_day}): {r.reason}")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("std_day").parquet(
        out_root + "quarantine"
    )
    rows = G.registry_rows(parsed, ["request_id", "std_day", "page_index"]).withColumnRenamed("pos", "row_no")
    names = G.column_names(G.discover_columns(rows, ["request_id", "row_no"]).withColumnRenamed("first_row_no", "first_pos"))
    table = G.flatten_rows(rows, ["std_day", "page_index", "row_no"], names)
    return table


# Reference SQL (DuckDB, tables as views under their names) for the default request plan.
REGISTRY_REQUEST_PLAN_SQL = """
SELECT DISTINCT std_day, CAST(1 AS INTEGER) AS page_index,
  'https://registry.example/FacilityStatus?Type=json&pIndex=1&pSize=5' AS url
FROM registry_responses
"""
