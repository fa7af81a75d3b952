"""File tables change in whole versions: failures change nothing, and only changed days are written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qa_analytics.sources import versions
from qa_analytics.sources import warehouse as WH
from qa_analytics.sources.storage import work_dir

# Made-up records.
SCHEMA = "std_day date, text string, load_id long, loaded_at timestamp_ntz"


def days(spark, *numbers, load=1, text="x", times=1):
    rows = [(dt.date(2024, 1, d), f"{text}{d}", load, dt.datetime(2024, 1, load)) for d in numbers] * times
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark, table):
    return sorted(r.text for r in WH.read(spark, table).collect())


def parts(spark, table):
    return {WH._day_of(p): p for p in versions.latest(spark, table.path, table.partition_by).parts}


@pytest.fixture(params=["own", "taken over"])
def table(request, spark):
    """A table of three days, written by the library or before it had versions."""
    target = WH.FileTable(work_dir(spark, "versions") + "/t")
    if request.param == "own":
        WH.append(days(spark, 1, 2, 3), target)
    else:
        days(spark, 1, 2, 3).write.partitionBy("std_day").parquet(target.path)
    return target


def test_a_write_that_fails_midway_leaves_the_old_table(spark, table):
    broken = days(spark, 1, 2, text="new").withColumn(
        "text", F.when(F.col("text") == "new2", F.raise_error(F.lit("lost source"))).otherwise(F.col("text"))
    )
    stage = work_dir(spark, "stage")
    for write in (
        lambda: WH.overwrite(spark, broken, table, stage),
        lambda: WH.replace_days(spark, table, broken, stage),
        lambda: WH.append(broken, table),
    ):
        with pytest.raises(Exception, match="lost source"):
            write()
        assert texts(spark, table) == ["x1", "x2", "x3"]


def test_an_emptied_day_goes_and_the_others_keep_their_files(spark, table):
    before = parts(spark, table)
    none = days(spark, 2).limit(0)
    WH.replace_days(spark, table, none, "", days=days(spark, 2).select("std_day"))
    after = parts(spark, table)
    assert texts(spark, table) == ["x1", "x3"]
    assert after == {day: part for day, part in before.items() if day != "2024-01-02"}


@pytest.mark.parametrize("keep", ["latest_load", "dedup"])
def test_only_changed_and_unclean_days_are_written(spark, table, keep):
    WH.append(days(spark, 3, load=2, text="again", times=2), table)
    before = parts(spark, table)
    for _ in range(2):
        WH.replace_days(spark, table, days(spark, 1, load=3, text="new"), "", keep=keep)
        assert texts(spark, table) == ["again3"] * (1 if keep == "dedup" else 2) + ["new1", "x2"]
    assert parts(spark, table)["2024-01-02"] == before["2024-01-02"]


def test_a_reader_keeps_its_version(spark, table):
    seen = WH.read(spark, table)
    WH.overwrite(spark, seen.where("text = 'x1'"), table, "")
    assert (seen.count(), WH.read(spark, table).count()) == (3, 1)


def test_two_writers_cannot_both_publish(spark, table):
    before = versions.latest(spark, table.path, table.partition_by)
    WH.append(days(spark, 4), table)
    with pytest.raises(RuntimeError, match="in the meantime"):
        versions.publish(spark, table.path, before, before.schema, [])
    assert texts(spark, table) == ["x1", "x2", "x3", "x4"]


def test_a_table_can_become_empty(spark, table):
    WH.overwrite(spark, days(spark, 1).limit(0), table, "")
    assert texts(spark, table) == []
    WH.append(days(spark, 1), table)
    assert texts(spark, table) == ["x1"]
