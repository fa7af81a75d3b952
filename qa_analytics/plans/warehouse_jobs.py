"""Loading the Q&A warehouse: append, replace, merge by day, crawl loads and parallel reads.

Each job takes the warehouse as a ``Table`` (JDBC or file table) and the new
inputs as DataFrames; the folder for staged contents comes from the caller or
the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.operators import envelopes as E
from qa_analytics.plans.crawl_jobs import extract
from qa_analytics.plans.envelope_jobs import first_copies
from qa_analytics.schemas import RECORD_FIELDS
from qa_analytics.sources import warehouse as WH
from qa_analytics.sources.storage import work_dir
from qa_analytics.sources.tables import load

COLUMNS = ["std_day", *RECORD_FIELDS, "load_id", "loaded_at"]


def envelope_records(files: DataFrame) -> DataFrame:
    """Records of all parsable envelope files, with std_day = meta.std_day."""
    return E.flatten(E.parse_envelopes(files)).select("std_day", *RECORD_FIELDS)


def append_envelopes(spark: SparkSession, target: WH.Table, files: DataFrame) -> None:
    """Append every parsable file's records as one new load; equal files are appended again."""
    WH.append(WH.with_new_load(envelope_records(files)).select(*COLUMNS), target)


def overwrite_with_envelopes(spark: SparkSession, target: WH.Table, files: DataFrame, before_day: str,
                             staging: str | None = None) -> None:
    """Replace the table by its rows before ``before_day`` plus all envelope records as one new load."""
    staging = staging or work_dir(spark, "warehouse_overwrite")
    kept = WH.read(spark, target).where(F.col("std_day") < F.lit(before_day).cast("date")).select(*COLUMNS)
    new = WH.with_new_load(envelope_records(files)).select(*COLUMNS)
    WH.overwrite(spark, kept.unionByName(new), target, staging)


def upsert_envelope_days(spark: SparkSession, target: WH.Table, files: DataFrame, staging: str | None = None) -> None:
    """Replace each day present in the parsable envelopes by their records, identical files counted once.

    A day whose envelopes hold no record ends up empty.
    """
    staging = staging or work_dir(spark, "warehouse_day_upsert")
    new = WH.with_new_load(envelope_records(first_copies(files))).select(*COLUMNS)
    days = E.parse_envelopes(files).where("ok").select(F.col("meta_day").alias("std_day"))
    WH.replace_days(spark, target, new, staging, keep="latest_load", days=days)


def load_crawl(spark: SparkSession, root: str, target: WH.Table, staging: str | None = None) -> DataFrame:
    """Extract every crawled day from the fetched pages and replace those days in the warehouse.

    Rejected rows are written to '<staging>/stage/quarantine'. Other days keep
    their deduplicated rows. Returns the quarantine.
    """
    staging = staging or work_dir(spark, "crawl_to_warehouse_load")
    records, rejects = extract(spark, root, staging + "/stage")
    rejects.write.parquet(staging + "/stage/quarantine")
    new = WH.with_new_load(records.select("std_day", *RECORD_FIELDS)).select(*COLUMNS)
    WH.replace_days(spark, target, new, staging + "/merged", keep="dedup")
    return spark.read.parquet(staging + "/stage/quarantine")


def warehouse_parallel_read(
    spark: SparkSession, root: str, columns: tuple[str, ...] = ("qus_doc_id", "std_day"), ranges: int = 8,
    source: WH.JdbcTable | None = None,
) -> DataFrame:
    """The whole warehouse table, over JDBC in ``ranges`` parallel ranges of doctor and day.

    The day splits the answers of a doctor who holds many. Without ``source``, the
    landed copy in ``root`` is scanned, which Spark splits by size.
    """
    if source is None:
        return load(spark, root, "qa_archive").select(*COLUMNS)
    return WH.read_ranges(spark, source, list(columns), ranges).select(*COLUMNS)


# Reference SQL (DuckDB, tables as views under their names): a range read returns the table as it is.
WAREHOUSE_PARALLEL_READ_SQL = f"SELECT {', '.join(COLUMNS)} FROM qa_archive"
