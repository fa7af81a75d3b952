"""One stream with two outputs: input is read once, and a stop between the outputs loses and repeats nothing."""

import datetime as dt
import json
import threading
from collections import Counter

import pytest
from pyspark.sql.streaming import StreamingQueryListener

from qa_analytics.schemas import RECORD_FIELDS
from qa_analytics.sources.storage import names_in, work_dir
from qa_analytics.streaming import envelope_stream as ES

SCHEMA = "file_id long, path string, landed_at timestamp_ntz, content string"


def envelopes(spark, ids):
    """Made-up envelope files: every fifth is broken, the others hold one record for each day of a week."""
    rows = []
    for i in ids:
        day = f"2024-01-{i % 7 + 1:02d}"
        data = [dict.fromkeys(RECORD_FIELDS, f"{i}-{k}") for k in range(i % 4)]
        content = "{" if i % 5 == 0 else json.dumps({"meta": {"desc": "", "cols": {}, "std_day": day}, "data": data})
        rows.append((i, f"/f{i}.json", dt.datetime(2024, 1, 1), content))
    return spark.createDataFrame(rows, SCHEMA)


def test_a_stop_between_the_outputs_loses_and_repeats_nothing(spark):
    folder = work_dir(spark, "two-outputs")
    landing, table, checkpoint = (f"{folder}/{name}" for name in ("landing", "table", "checkpoint"))
    envelopes(spark, range(1, 40)).repartition(4).write.parquet(landing)
    # The rejects can't be written below a file, so the first batch stops after its records.
    blocked = next(row.path for row in spark.read.parquet(landing).selectExpr("_metadata.file_path path").take(1))
    with pytest.raises(Exception):
        ES.ingest_envelopes(spark, landing, table, f"{blocked}/rejects", checkpoint, max_files=2)
    assert ES.read_ingested(spark, table).count() > 0
    ES.ingest_envelopes(spark, landing, table, f"{folder}/rejects", checkpoint, max_files=2)
    envelopes(spark, range(40, 60)).write.mode("append").parquet(landing)
    for _ in range(2):
        ES.ingest_envelopes(spark, landing, table, f"{folder}/rejects", checkpoint, max_files=2)
    got = Counter(r.file_id for r in ES.read_ingested(spark, table).collect())
    assert got == Counter({i: i % 4 for i in range(1, 60) if i % 5 and i % 4})
    rejects = spark.read.parquet(f"{folder}/rejects").collect()
    assert sorted((r.file_id, r.reason) for r in rejects) == [(i, "unparsable") for i in range(5, 60, 5)]


class Progress(StreamingQueryListener):
    """Counts the rows that streams report as read."""

    def __init__(self):
        self.rows, self.ended = 0, threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.rows += event.progress.numInputRows

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def test_each_landed_row_is_read_once(spark):
    folder = work_dir(spark, "read-once")
    envelopes(spark, range(1, 40)).repartition(3).write.parquet(f"{folder}/landing")
    progress = Progress()
    spark.streams.addListener(progress)
    try:
        ES.ingest_envelopes(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/rejects", f"{folder}/checkpoint")
        assert progress.ended.wait(30)
    finally:
        spark.streams.removeListener(progress)
    assert progress.rows == 39


def test_small_json_files_share_a_batch(spark):
    folder = work_dir(spark, "small-files")
    files = envelopes(spark, range(1, 80)).select("file_id", "content")
    files.repartition(4).write.partitionBy("file_id").text(f"{folder}/landing")
    want = Counter({f"{i}-{k}": 1 for i in range(1, 80) if i % 5 for k in range(i % 4)})
    for max_bytes, batches in ((1 << 20, range(1, 2)), (4000, range(2, 20))):
        table, rejects, checkpoint = (f"{folder}/{max_bytes}/{name}" for name in ("table", "rejects", "checkpoint"))
        ES.ingest_envelope_json(spark, f"{folder}/landing", table, rejects, checkpoint, max_bytes=max_bytes)
        assert Counter(r.qus_title for r in ES.read_ingested_json(spark, table).collect()) == want
        assert spark.read.parquet(rejects).count() == 15
        assert len([name for name in names_in(spark, table) if name.startswith("batch_id=")]) in batches
