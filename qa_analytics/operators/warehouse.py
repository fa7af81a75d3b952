"""Warehouse record hygiene: rerun removal and exact-repeat removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_loads(records: DataFrame) -> DataFrame:
    """Per std_day, the load_id with the latest loaded_at (ties: larger load_id).

    Works on the per-(day, load) aggregate, which is tiny next to the records.
    """
    loads = records.groupBy("std_day", "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    w = Window.partitionBy("std_day").orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
    return loads.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("std_day", "load_id")


def keep_latest_load(records: DataFrame) -> DataFrame:
    """Drop days appended again by a rerun: keep each day's rows of its latest load only.

    The latest loads hold one row per calendar day, so they are broadcast and the
    records stay where they are.
    """
    return records.join(F.broadcast(latest_loads(records)), ["std_day", "load_id"], "left_semi")


def warehouse_dedup(records: DataFrame) -> DataFrame:
    """Latest load per day, then exact repeats over all columns removed (NULLs equal)."""
    return keep_latest_load(records).dropDuplicates()


def warehouse_dedup_for_counts(records: DataFrame, **columns: Column) -> DataFrame:
    """The rows of ``warehouse_dedup`` with the given columns only, for reports that need little of each row.

    Repeats are told by a 128-bit hash of the whole row, taken where it is read, so
    that texts don't cross the network. Which columns are NULL is hashed as well, since
    the hash function passes over NULLs.
    """
    row = [*[F.col(c).isNull() for c in records.columns], *[F.col(c) for c in records.columns]]
    hashes = {"_row": F.xxhash64(*row), "_row_again": F.xxhash64(F.lit(1), *row)}
    latest = keep_latest_load(records).withColumns(hashes)
    return latest.select(*[value.alias(name) for name, value in columns.items()], *hashes).dropDuplicates().drop(*hashes)
