"""Load the named input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qa_analytics.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``; known tables use their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def rebalanced_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` arranged for a write partitioned by ``columns``.

    Written straight after a shuffle, every task would write one file per value
    it holds, so thousands of tasks times hundreds of days give millions of
    small files. The rebalance hint groups rows by those columns, and adaptive
    execution splits a value too large for one task and merges small ones, so
    the file count follows the data size and a hot day is still spread.
    """
    return df.hint("rebalance", *columns)
