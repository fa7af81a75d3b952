"""Landed HTTP responses: status checks, usable-response selection and lateness.

Responses are tables of ``(key..., response_id, status, fetched_at, body)``. The
usable response of a key is its status-200 row with the latest ``fetched_at``;
exact copies (same ``response_id``) are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = 200
#: Pages fetched successfully more than once that are sent to every task, some 40 MB of keys.
MOST_RETRIED = 200_000


def accepted(status: Column) -> Column:
    """True exactly when the status is 200; a NULL status is rejected."""
    return F.coalesce(status == F.lit(OK), F.lit(False))


def rejection_reason(status: Column) -> Column:
    return (
        F.when(accepted(status), F.lit(None).cast("string"))
        .when(status.isNull(), F.lit("no status"))
        .otherwise(F.concat(F.lit("status "), status.cast("string")))
    )


def check_status(responses: DataFrame, mode: str = "quarantine") -> DataFrame:
    """Adds ``accepted`` and ``reason``; under ``mode='strict'`` the job fails at the first rejected row."""
    out = responses.withColumn("accepted", accepted(F.col("status"))).withColumn(
        "reason", rejection_reason(F.col("status"))
    )
    if mode == "strict":
        out = out.where(
            F.when(F.col("accepted"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("rejected response: "), F.col("reason")))
            )
        )
    elif mode != "quarantine":
        raise ValueError(f"unknown mode {mode!r}")
    return out


def without_superseded(responses: DataFrame, keys: list[str], id_col: str = "response_id") -> DataFrame:
    """Status-200 responses without those that a later one of their key replaces, so that only the rest is parsed.

    The choice reads the small columns alone, and bodies stay where they are: only the
    keys with several successful fetches, which are few, are sent to the tasks. If they
    are more than ``MOST_RETRIED``, all responses are returned; ``usable`` then chooses
    among their parsed values, with the same result.
    """
    ok = responses.where(F.col("status") == F.lit(OK))
    fetch = F.struct("fetched_at", F.col(id_col).alias("response_id"))
    several = ok.groupBy(*keys).agg(F.max(fetch).alias("_last"), F.min(fetch).alias("_first")).where("_last <> _first")
    if not 0 < several.limit(MOST_RETRIED + 1).count() <= MOST_RETRIED:
        return ok
    last = F.broadcast(several.select(*keys, "_last"))
    kept = ok.join(last, keys, "left").where(F.col("_last").isNull() | (fetch == F.col("_last")))
    return kept.select(*responses.columns)


def usable(responses: DataFrame, keys: list[str], value: Column, name: str, id_col: str = "response_id") -> DataFrame:
    """Per key, ``value`` computed on the usable response, with its ``response_id``.

    ``value`` is evaluated where the responses are scanned, before any shuffle, so
    raw bodies never cross the network; the per-key choice is a partial
    aggregation that keeps one candidate per key and task.
    """
    ok = responses.where(F.col("status") == F.lit(OK))
    prepared = ok.select(*keys, F.col(id_col).alias("response_id"), "fetched_at", value.alias(name))
    best = prepared.groupBy(*keys).agg(
        F.max_by(F.struct("response_id", name), F.struct("fetched_at", "response_id")).alias("_best")
    )
    return best.select(*keys, F.col("_best.response_id").alias(id_col), F.col(f"_best.{name}").alias(name))


def late(responses: DataFrame) -> DataFrame:
    """Distinct responses fetched on or after the midnight following their crawl day."""
    days_late = F.datediff(F.to_date("fetched_at"), F.col("std_day"))
    return (
        responses.select("response_id", "std_day", "url", "fetched_at")
        .where(F.col("fetched_at") >= F.date_add("std_day", 1).cast("timestamp_ntz"))
        .dropDuplicates(["response_id"])
        .withColumn("days_late", days_late.cast("int"))
    )
