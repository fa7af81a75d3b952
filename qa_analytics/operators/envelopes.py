"""Daily envelopes: ``{meta: {desc, cols, std_day}, data: [record, ...]}``.

Parsing always uses the declared envelope schema. A file that does not parse,
whose ``meta.std_day`` is not a YYYY-MM-DD date or whose ``data`` is not a list
is set aside, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qa_analytics.schemas import ENVELOPE, RECORD_FIELDS

# Description and column labels of the envelopes when the caller gives none.
DEFAULT_DESC = "Questions and expert answers of one day"
DEFAULT_LABELS = {
    "qus_title": "Question title",
    "qus_dir": "Board category",
    "qus_doc_id": "Doctor id",
    "qus_doc": "Doctor name",
    "qus_content": "Question text",
    "qus_answer": "Answer text",
}


def day_in_path(path: Column) -> Column:
    """The date of the path's 'std_day=YYYY-MM-DD' segment, NULL when absent."""
    return F.try_to_date(F.regexp_extract(path, r"std_day=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def _strict_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_envelopes(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``env`` (the parsed envelope), ``ok``, ``meta_day`` and ``reason`` to each file row.

    A file must be one JSON object and nothing else. The parser stops after the
    first value, so the content is read as an array with an empty object behind
    it: only a single object gives an array of two.
    """
    listed = F.from_json(
        F.concat(F.lit("["), F.col(content), F.lit(",{}]")), T.ArrayType(ENVELOPE), {"allowSingleQuotes": "false"}
    )
    parsed = files.withColumn("_listed", listed).withColumn("_env", F.when(F.size("_listed") == 2, F.col("_listed")[0]))
    meta_day = _strict_date(F.col("_env.meta.std_day"))
    reason = (
        F.when(F.col("_env").isNull(), F.lit("unparsable"))
        .when(F.col("_env.data").isNull(), F.lit("data_not_a_list"))
        .when(meta_day.isNull(), F.lit("bad_meta_std_day"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("ok", F.col("reason").isNull())
        .withColumn("meta_day", F.when(F.col("ok"), meta_day))
        .withColumn("env", F.when(F.col("ok"), F.col("_env")))
        .drop("_env", "_listed")
    )


def envelope_summary(parsed: DataFrame) -> DataFrame:
    """Per file: ok, meta_day, path_day, record and label counts."""
    return parsed.select(
        "file_id",
        "path",
        "ok",
        "meta_day",
        day_in_path(F.col("path")).alias("path_day"),
        F.when(F.col("ok"), F.size("env.data")).cast("int").alias("n_records"),
        F.when(F.col("ok") & F.col("env.meta.cols").isNotNull(), F.size("env.meta.cols")).cast("int").alias("n_labels"),
        "reason",
    )


def flatten(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data element of each parsable envelope, with ``pos`` and ``std_day`` = meta.std_day.

    Runs per row with ``posexplode``: no data passes through the driver and an
    envelope with ``data: []`` gives no rows.
    """
    keep = keep or ["file_id"]
    rows = parsed.where(F.col("ok")).select(
        *keep, F.col("meta_day").alias("std_day"), F.posexplode("env.data").alias("pos", "rec")
    )
    return rows.select(*keep, F.col("pos").cast("int"), "std_day", *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS])


def build_envelopes(
    records: DataFrame,
    desc: str = DEFAULT_DESC,
    labels: dict[str, str] | None = None,
    chunk_by: list[str] | None = None,
    order_by: list[str] | None = None,
    max_records: int = 5000,
    days: DataFrame | None = None,
) -> DataFrame:
    """Nest each day's records into envelopes ``(std_day, chunk, meta, data)``.

    One envelope per day is one unbounded value, so a day is split into chunks:
    by ``chunk_by`` columns when given (for example the listing page, which bounds
    the chunk), else into runs of at most ``max_records`` consecutive rows of one
    input partition. The row ids behind those runs are taken as the records are
    read, before any shuffle, so a retried task rebuilds the same chunks, and no
    per-day count or day-wide ordering is needed.
    Within an envelope, records follow ``order_by`` when given. Flattening the
    envelopes of a day gives back exactly its records as a bag.

    Days without records get no envelope, unless ``days(std_day)`` names them: then
    they get one with an empty ``data``.
    """
    labels = labels or DEFAULT_LABELS
    order_by = order_by or []
    rec = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    if chunk_by:
        chunked = records.withColumn("chunk", F.xxhash64(*[F.col(c) for c in chunk_by]))
    else:
        chunked = records.withColumn("chunk", F.expr(f"monotonically_increasing_id() div {int(max_records)}"))
    if order_by:
        item = F.struct(F.struct(*[F.col(c) for c in order_by]).alias("k"), rec.alias("r"))
        data = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["r"])
    else:
        data = F.collect_list(rec)
    cols = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    nested = chunked.groupBy("std_day", "chunk").agg(data.alias("data"))
    if days is not None:
        empty = days.select("std_day").distinct().join(records.select("std_day").distinct(), "std_day", "left_anti")
        nested = nested.unionByName(
            empty.select("std_day", F.lit(0).cast("long").alias("chunk"), F.array().cast(nested.schema["data"].dataType).alias("data"))
        )
    return nested.select(
        "std_day",
        "chunk",
        F.struct(
            F.lit(desc).alias("desc"), cols.alias("cols"), F.date_format("std_day", "yyyy-MM-dd").alias("std_day")
        ).alias("meta"),
        "data",
    )


def envelope_rows(envelopes: DataFrame) -> DataFrame:
    """Elements of built envelopes as rows: std_day, 0-based position within the day, the six fields.

    A day's envelopes are numbered one after another; the offsets come from a
    window over one small row per envelope, never over the records.
    """
    sizes = envelopes.select("std_day", "chunk", F.size("data").alias("_n"))
    w = Window.partitionBy("std_day").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("std_day", "chunk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    rows = envelopes.join(offsets, ["std_day", "chunk"]).select(
        "std_day", "_offset", F.posexplode("data").alias("pos", "rec")
    )
    return rows.select(
        "std_day", (F.col("_offset") + F.col("pos")).cast("int").alias("pos"), *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS]
    )
