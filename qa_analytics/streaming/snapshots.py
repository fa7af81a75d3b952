"""Exactly-once output of streaming aggregates as per-batch snapshots.

A stateful aggregation in update mode emits, each micro-batch, the keys whose
value changed. Each batch is written to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure rewrites the same folder. The
current value of a key is its row in the highest batch that touched it. State
and progress live in the checkpoint folder, so a restart continues where the
last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshots(updates: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the streaming query; with ``available_now`` it processes what has landed and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_values(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Latest value of every key across the written snapshots."""
    snaps = spark.read.parquet(out)
    values = [c for c in snaps.columns if c not in keys and c != "batch_id"]
    latest = snaps.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
