"""Envelope files read as a stream of landed files.

Landed files arrive in a landing folder as Parquet files of rows
``(file_id, path, landed_at, content)``, one file per landing batch; the file
source processes them in arrival order and records each file it has taken in
the checkpoint, so every landed file is processed exactly once across stops and
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.operators import departments as dep
from qa_analytics.operators import envelopes as E
from qa_analytics.schemas import ENVELOPE_FILES, RECORD_FIELDS
from qa_analytics.sources.tables import rebalanced_by
from qa_analytics.streaming.snapshots import current_values, write_snapshots


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, folders are listed in four tasks a core at most; Spark's default is a task for each of up to 10,000."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def landed_files(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed envelope files, read with the declared schema."""
    reader = spark.readStream.schema(ENVELOPE_FILES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _ingest(files: DataFrame, key: list[str], about: list[str], table: str, rejects: str, checkpoint: str) -> None:
    """Parse each micro-batch of ``files`` once and write its records and its rejects.

    Each output of a batch has its own ``batch_id=<n>`` folder. A batch that stopped
    after one output, or halfway through it, runs again as a whole and replaces both
    folders, so nothing is lost or repeated. Runs until all that has landed is processed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = E.parse_envelopes(batch).drop("content").persist()
        records = E.flatten(parsed, keep=key).select(*key, "pos", "std_day", *RECORD_FIELDS)
        bad = parsed.where(~F.col("ok")).select(*about, "reason")
        try:
            for rows, path, days in ((rebalanced_by(records, "std_day"), table, ["std_day"]), (bad, rejects, [])):
                rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*days).parquet(
                    f"{path}/batch_id={batch_id}"
                )
        finally:
            parsed.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_envelopes(spark: SparkSession, landing: str, table: str, rejects: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Flatten each newly landed file once into a table partitioned by std_day; record rejects with their reason."""
    files = landed_files(spark, landing, max_files)
    _ingest(files, ["file_id"], ["file_id", "path", "landed_at"], table, rejects, checkpoint)


def envelope_json_lines(spark: SparkSession, landing: str, max_files: int | None = None,
                        max_bytes: int | None = None) -> DataFrame:
    """Streaming rows ``(path, line, content)``: every non-empty line of the files landing under ``landing``.

    Files are found at any depth, such as the dated ``qus_ans_<day>.json``
    folders the envelope writer produces, and each line is one envelope. A file
    is read whole, which is safe because every file is one writer task's output.
    A micro-batch takes up to ``max_files`` files or ``max_bytes`` bytes of them. Each
    batch has a fixed cost, so prefer ``max_bytes`` where many small files land.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    files = reader.load(landing).select(F.col("_metadata.file_path").alias("path"), "value")
    lines = files.select("path", F.posexplode(F.split("value", "\n")).alias("line", "content"))
    return lines.where(F.length(F.trim("content")) > 0).withColumn("line", F.col("line").cast("int"))


def ingest_envelope_json(spark: SparkSession, landing: str, table: str, rejects: str, checkpoint: str,
                         max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Flatten each newly landed envelope JSON file once into a table partitioned by std_day.

    Rows are keyed by ``(path, line, pos)``. Lines that do not parse go to
    ``rejects`` with the reason.
    """
    with few_listing_tasks(spark):
        lines = envelope_json_lines(spark, landing, max_files, max_bytes)
        _ingest(lines, ["path", "line"], ["path", "line"], table, rejects, checkpoint)


def _ingested(spark: SparkSession, table: str, key: str) -> DataFrame:
    fields = ", ".join(f"{name} string" for name in RECORD_FIELDS)
    rows = spark.read.schema(f"{key}, pos int, std_day date, {fields}, batch_id long").parquet(table)
    return rows.drop("batch_id")


def read_ingested_json(spark: SparkSession, table: str) -> DataFrame:
    """Records ingested from JSON files so far."""
    return _ingested(spark, table, "path string, line int").select("path", "line", "pos", "std_day", *RECORD_FIELDS)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Records ingested from landed rows so far."""
    return _ingested(spark, table, "file_id long").select("file_id", "pos", "std_day", *RECORD_FIELDS)


def update_daily_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep per-day record and file counts of parsable files; late files update their own day."""
    parsed = E.parse_envelopes(landed_files(spark, landing, max_files)).where("ok")
    counts = parsed.groupBy(F.col("meta_day").alias("std_day")).agg(
        F.sum(F.size("env.data")).cast("bigint").alias("n"), F.count(F.lit(1)).alias("files")
    )
    write_snapshots(counts, out, checkpoint).awaitTermination()


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, ["std_day"]).select("std_day", "n", "files")


def update_department_counts(spark: SparkSession, landing: str, keywords: DataFrame, out: str, checkpoint: str,
                             max_files: int | None = None) -> None:
    """Keep per-day department mention counts; a file equal to an earlier one is skipped.

    Skipping equal files keeps one content hash per distinct file in the state
    store, which grows with the number of distinct files, never with records.
    """
    depts = dep.load_departments(keywords)
    files = landed_files(spark, landing, max_files).withColumn("_h", F.sha2("content", 256)).dropDuplicates(["_h"])
    records = E.flatten(E.parse_envelopes(files))
    tagged = records.select("std_day", F.explode(dep.mentions(F.col("qus_answer"), depts)).alias("dept_code"))
    counts = tagged.groupBy("std_day", "dept_code").agg(F.count(F.lit(1)).alias("n"))
    write_snapshots(counts, out, checkpoint).awaitTermination()


def department_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, ["std_day", "dept_code"]).select("std_day", "dept_code", "n")
