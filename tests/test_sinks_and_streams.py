"""Round trips through every file sink, and exactly-once streaming across restarts."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from pyspark.sql import types as T
from qa_analytics.schemas import RECORD_FIELDS
from qa_analytics.sources import warehouse as WH
from qa_analytics.streaming import envelope_stream as ES

COLUMNS = ["std_day", *RECORD_FIELDS, "load_id", "loaded_at"]
SCHEMA = "std_day date, " + ", ".join(f"{f} string" for f in RECORD_FIELDS) + ", load_id bigint, loaded_at timestamp_ntz"


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def _rows(day, load_id, n, tag="x"):
    d = dt.date.fromisoformat(day)
    at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=load_id)
    return [(d, f"t{i}", "dir", f"D{i}", "doc", None if i == 0 else "q", f"{tag}{i}", load_id, at) for i in range(n)]


def _bag(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_append_twice_then_overwrite(spark):
    folder = _fresh("wh-")
    target = WH.FileTable(folder + "/t")
    two = spark.createDataFrame(_rows("2024-01-01", 1, 2), SCHEMA)
    WH.append(two, target)
    WH.append(two, target)
    assert WH.read(spark, target).count() == 4
    WH.overwrite(spark, WH.read(spark, target).dropDuplicates(), target, folder + "/stage")
    assert WH.read(spark, target).count() == 2


def test_replace_days_is_idempotent_and_keeps_other_days(spark):
    folder = _fresh("wh-")
    target = WH.FileTable(folder + "/t")
    first = _rows("2024-01-01", 1, 3) + _rows("2024-01-02", 1, 2)
    WH.append(spark.createDataFrame(first, SCHEMA), target)
    WH.append(spark.createDataFrame(_rows("2024-01-02", 2, 2), SCHEMA), target)  # a rerun of day 2
    new = spark.createDataFrame(_rows("2024-01-03", 3, 4, tag="n"), SCHEMA)
    WH.replace_days(spark, target, new, folder + "/s1")
    once = _bag(WH.read(spark, target))
    WH.replace_days(spark, target, new, folder + "/s2")
    assert _bag(WH.read(spark, target)) == once
    want = Counter(_rows("2024-01-01", 1, 3) + _rows("2024-01-02", 2, 2) + _rows("2024-01-03", 3, 4, tag="n"))
    assert once == want


def test_ranges_cover_each_row_once_and_split_a_hot_doctor(spark):
    # Made-up rows: one doctor holds two thirds of them, some have no doctor or no day.
    day = dt.date(2024, 1, 1)
    ids = [("hot", day + dt.timedelta(days=i % 90) if i % 7 else None) for i in range(600)]
    ids += [(None, day), (None, None), ("c'x", day)] + [(f"k{i:03d}", day) for i in range(300)]
    rows = [(d, "t", "d", i, "doc", "q", "a", 1, dt.datetime(2024, 1, 1)) for i, d in ids]
    table = spark.createDataFrame(rows, SCHEMA).cache()
    given = [("hot", None), ("hot", day), ("hot", dt.date(2024, 2, 1)), ("k100", None)]
    for columns, bounds in [(["qus_doc_id", "std_day"], None), (["qus_doc_id", "std_day"], given), (["qus_doc_id"], [("a",), ("k1",)])]:
        clauses = WH.range_predicates(table, columns, 9, bounds)
        parts = [table.where(c).select("qus_doc_id", "std_day").collect() for c in clauses]
        assert Counter(tuple(r) for part in parts for r in part) == Counter(ids)
        if len(columns) == 2:
            assert max(sum(r.qus_doc_id == "hot" for r in part) for part in parts) < 400


def _envelope_file(file_id, day, n):
    env = {"meta": {"desc": "d", "cols": {}, "std_day": day},
           "data": [{f: f"{f}{file_id}-{i}" for f in RECORD_FIELDS} for i in range(n)]}
    return (file_id, f"/landing/std_day={day}/f{file_id}.json", dt.datetime(2024, 1, 1, file_id), json.dumps(env))


def test_stream_ingests_each_file_once_across_restarts(spark):
    folder = _fresh("stream-")
    landing, table = f"{folder}/landing", f"{folder}/table"
    schema = "file_id long, path string, landed_at timestamp, content string"

    def land(files):
        spark.createDataFrame(files, schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        ES.ingest_envelopes(spark, landing, table, f"{folder}/rejects", f"{folder}/ck", max_files=1)

    land([_envelope_file(1, "2024-01-01", 3), _envelope_file(2, "2024-01-02", 2)])
    run()
    run()  # a restart with nothing new adds nothing
    land([_envelope_file(3, "2024-01-01", 4), (4, "/landing/bad.json", dt.datetime(2024, 1, 1, 4), "{oops")])
    run()
    got = ES.read_ingested(spark, table)
    assert Counter(r.file_id for r in got.collect()) == Counter({1: 3, 2: 2, 3: 4})
    assert [r.file_id for r in spark.read.parquet(f"{folder}/rejects").collect()] == [4]
