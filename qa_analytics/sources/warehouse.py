"""The Q&A warehouse table, over JDBC or as a day-partitioned file table.

Connection details always come from the caller.

- ``append`` adds rows and leaves existing ones untouched (a rerun duplicates);
- ``overwrite`` replaces the whole table;
- ``replace_days`` replaces whole days, and removes those without new rows;
- ``read_ranges`` reads a JDBC table in parallel ranges of its columns, so that no
  row is lost or repeated and a value that holds many rows is split. A file table
  is one scan, which Spark splits by size.

A file table changes by publishing a complete new version: until then, and after a
write that fails midway, its old rows are read. Only the files of changed days are
written. Over JDBC, Spark's writer replaces whole tables only. The new contents are
staged first, so that they can be computed from the table itself.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.operators.warehouse import keep_latest_load, warehouse_dedup
from qa_analytics.sources import versions as V


@dataclass(frozen=True)
class JdbcTable:
    url: str
    table: str
    properties: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTable:
    path: str
    partition_by: tuple = ("std_day",)


Table = JdbcTable | FileTable


def read(spark: SparkSession, target: Table) -> DataFrame:
    """The table's rows as they are now; later writes don't change what this returns."""
    if isinstance(target, JdbcTable):
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    version = V.latest(spark, target.path, target.partition_by)
    if version is None:
        raise FileNotFoundError(f"no table at {target.path}")
    return V.read(spark, target.path, version)


def with_new_load(records: DataFrame, load_id: int | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stamp records with one new load id and load time shared by the whole write."""
    loaded_at = loaded_at or dt.datetime.now()
    # Nanoseconds at the call, not the stated load time: two loads of one second stay apart.
    load_id = load_id if load_id is not None else time.time_ns()
    return records.withColumn("load_id", F.lit(load_id).cast("bigint")).withColumn(
        "loaded_at", F.lit(loaded_at).cast("timestamp_ntz")
    )


def append(records: DataFrame, target: Table) -> None:
    """Append in one write; nothing is deduplicated."""
    if isinstance(target, JdbcTable):
        records.write.jdbc(target.url, target.table, mode="append", properties=target.properties)
        return
    spark = records.sparkSession
    before = V.latest(spark, target.path, target.partition_by)
    if before:
        records = records.select(*before.schema.names)
    parts = V.add_files(records, target.path, target.partition_by)
    V.publish(spark, target.path, before, before.schema if before else records.schema, [*(before.parts if before else ()), *parts])


def overwrite(spark: SparkSession, contents: DataFrame, target: Table, staging: str) -> None:
    """Replace the whole table by ``contents``, which may be computed from it. Only JDBC uses ``staging``."""
    if isinstance(target, JdbcTable):
        contents.write.mode("errorifexists").parquet(staging)
        staged = spark.read.parquet(staging)
        staged.write.jdbc(target.url, target.table, mode="overwrite", properties=target.properties)
        return
    before = V.latest(spark, target.path, target.partition_by)
    V.publish(spark, target.path, before, contents.schema, V.add_files(contents, target.path, target.partition_by))


def replace_days(spark: SparkSession, target: Table, new_records: DataFrame, staging: str, keep: str = "latest_load",
                 days: DataFrame | None = None) -> None:
    """Replace every day in ``days(std_day)``, and every day with new records, by exactly its new records.

    A given day without new records is gone afterwards. Other days keep their rows;
    with ``keep='latest_load'`` a day appended more than once keeps only its latest
    load, with ``keep='dedup'`` exact repeats are dropped as well. Days that need
    neither keep their files. Running the same replacement again leaves the same rows.
    """
    current = read(spark, target)
    clean = warehouse_dedup if keep == "dedup" else keep_latest_load
    new_records = new_records.select(*current.columns)
    if isinstance(target, JdbcTable):
        new_days = new_records.select("std_day")
        new_days = (new_days if days is None else new_days.unionByName(days.select("std_day"))).distinct()
        overwrite(spark, clean(current.join(new_days, "std_day", "left_anti")).unionByName(new_records), target, staging)
        return
    if target.partition_by != ("std_day",):
        raise ValueError("days can be replaced only in a table partitioned by std_day")
    before = V.latest(spark, target.path, target.partition_by)
    parts = V.add_files(new_records, target.path, target.partition_by)
    # One value per calendar day.
    gone = {_day_of(part) for part in parts}
    if days is not None:
        gone |= {str(r.std_day) for r in days.select("std_day").where("std_day IS NOT NULL").distinct().collect()}
    unclean = [r.std_day for r in _unclean_days(current, keep).collect() if str(r.std_day) not in gone]
    if unclean:
        parts += V.add_files(clean(current.where(F.col("std_day").isin(unclean))), target.path, target.partition_by)
        gone |= {str(day) for day in unclean}
    kept = [part for part in before.parts if _day_of(part) not in gone]
    V.publish(spark, target.path, before, before.schema, [*kept, *parts])


def _day_of(part: str) -> str:
    """The day of a part named '...std_day=2022-01-31'."""
    return part.rsplit("std_day=", 1)[1]


def _unclean_days(records: DataFrame, keep: str) -> DataFrame:
    """Days that hold more than one load or, with ``keep='dedup'``, an exact repeat."""
    if keep != "dedup":
        loads = records.groupBy("std_day").agg(F.min("load_id").alias("a"), F.max("load_id").alias("b"))
        return loads.where("std_day IS NOT NULL AND a <> b").select("std_day")
    # Rows are compared by hash; a chance match only cleans a day that was clean.
    rows = records.groupBy("std_day", F.xxhash64(*records.columns).alias("row")).agg(
        F.count("*").alias("n"), F.min("load_id").alias("load_id")
    )
    of_day = rows.groupBy("std_day").agg(F.max("n").alias("n"), F.min("load_id").alias("a"), F.max("load_id").alias("b"))
    return of_day.where("std_day IS NOT NULL AND (n > 1 OR a <> b)").select("std_day")


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return repr(value)


def range_predicates(
    sample: DataFrame, columns: list[str], ranges: int, bounds: list[tuple] | None = None, sample_size: int = 10_000,
    seed: int = 7,
) -> list[str]:
    """WHERE clauses splitting a table into ``ranges`` ranges of its columns, plus one for NULLs in the first.

    Rows are in order of the first column, those with the same value in order of the
    second, and so on; so a value that holds many rows is split by the next column.
    A NULL in a later column comes first. ``bounds`` gives the boundaries, one value
    for each column, in the table's own order; nothing is read then. Otherwise they are
    quantiles of about ``sample_size`` random rows. The clauses cover every row once.
    """
    if bounds is None:
        if ranges <= 1:
            return ["1 = 1"]
        known = sample.select(*columns).where(F.col(columns[0]).isNotNull())
        total = known.count()
        picked = known.sample(False, min(1.0, sample_size / total), seed).collect() if total else []
        picked = sorted((tuple(r) for r in picked), key=lambda row: [(v is not None, v) for v in row])
        bounds = [picked[i * len(picked) // ranges] for i in range(1, ranges)] if picked else []
    bounds = list(dict.fromkeys(bounds))
    if not bounds:
        return [f"{columns[0]} IS NOT NULL", f"{columns[0]} IS NULL"]
    inner = [f"({_from(columns, low)}) AND ({_below(columns, high)})" for low, high in zip(bounds, bounds[1:])]
    return [_below(columns, bounds[0]), *inner, _from(columns, bounds[-1]), f"{columns[0]} IS NULL"]


def _below(columns: list[str], bound: tuple) -> str:
    """True for rows that come before ``bound``, if their first column is not NULL."""
    column, value = columns[0], bound[0]
    if value is None:
        # Only a later column can be NULL here, and nothing comes before that but NULL itself.
        return f"{column} IS NULL AND ({_below(columns[1:], bound[1:])})" if columns[1:] else "1 = 0"
    later = f" OR ({column} = {_literal(value)} AND ({_below_or_null(columns[1:], bound[1:])}))" if columns[1:] else ""
    return f"{column} < {_literal(value)}{later}"


def _below_or_null(columns: list[str], bound: tuple) -> str:
    before = _below(columns, bound)
    return before if bound[0] is None else f"{columns[0]} IS NULL OR {before}"


def _from(columns: list[str], bound: tuple) -> str:
    """True for rows at ``bound`` or after it, if their first column is not NULL."""
    column, value = columns[0], bound[0]
    if not columns[1:]:
        return "1 = 1" if value is None else f"{column} >= {_literal(value)}"
    rest = _from(columns[1:], bound[1:])
    if value is None:
        return f"{column} IS NOT NULL OR ({rest})"
    return f"{column} > {_literal(value)} OR ({column} = {_literal(value)} AND ({rest}))"


def read_ranges(
    spark: SparkSession, target: Table, columns: list[str], ranges: int = 8, bounds: list[tuple] | None = None
) -> DataFrame:
    """The whole table read in parallel: one task per range of ``columns`` over JDBC, one scan of a file table."""
    if isinstance(target, FileTable):
        return read(spark, target)
    preds = range_predicates(read(spark, target), columns, ranges, bounds)
    return spark.read.jdbc(target.url, target.table, predicates=preds, properties=target.properties)
