"""Facility registry: API payloads to rows, a flat table, snapshots, changes and history.

A payload is ``{"AsembyStus": [{"head": [...]}, {"row": [{field: value}, ...]}]}``;
only element 1's ``row`` list holds facilities. Rows are kept as string maps
(values rendered as JSON text, integers never as floats) until the caller flattens
them into one column per discovered key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qa_analytics.functions.html import unwrap_payload
from qa_analytics.sources.responses import OK

ROOT_KEY = "AsembyStus"
ATTRIBUTES = ["INST_NM", "CITY_NM", "ADDR", "TEL_NO", "BED_CNT", "OPEN_DE"]
COMPARED = ATTRIBUTES + ["LAT", "LON"]

_CORRUPT = "_corrupt_record"


def _root_schema(root_key: str) -> T.StructType:
    return T.StructType([
        T.StructField(root_key, T.ArrayType(T.StringType()), True),
        T.StructField(_CORRUPT, T.StringType(), True),
    ])

_ROWS = T.StructType([T.StructField("row", T.ArrayType(T.MapType(T.StringType(), T.StringType())), True)])
_HEAD = T.StructType([T.StructField("head", T.ArrayType(T.MapType(T.StringType(), T.StringType())), True)])
_OPTS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "true"}


def page_index(url: Column) -> Column:
    return F.regexp_extract(url, r"[?&]pIndex=(\d+)", 1).try_cast("int")


def parse_payloads(responses: DataFrame, root_key: str = ROOT_KEY) -> DataFrame:
    """Adds ``payload``, ``outcome`` (no_body, unparsable, no_root, empty, rows), ``rows``, ``n_rows``, ``total``.

    ``root_key`` names the top-level array whose element 1 holds the ``row`` list.
    """
    has_body = F.coalesce(F.col("status") == F.lit(OK), F.lit(False)) & F.col("body").isNotNull()
    # Filters on what is parsed here would otherwise be moved below it and unwrap every body a second time.
    unwrap_once = unwrap_payload.asNondeterministic()
    out = responses.withColumn("payload", F.when(has_body, unwrap_once(F.col("body"))))
    out = out.withColumn("_root", F.from_json("payload", _root_schema(root_key), _OPTS))
    root = F.col("_root").getField(root_key)
    parsed_ok = F.col("_root").isNotNull() & F.col(f"_root.{_CORRUPT}").isNull()
    rows = F.from_json(F.get(root, 1), _ROWS, {"allowSingleQuotes": "true"})["row"]
    head = F.from_json(F.get(root, 0), _HEAD, {"allowSingleQuotes": "true"})["head"]
    out = out.withColumn("rows", F.when(parsed_ok, rows))
    outcome = (
        F.when(~has_body, F.lit("no_body"))
        .when(~parsed_ok | F.col("payload").isNull(), F.lit("unparsable"))
        .when(F.col("rows").isNull(), F.lit("no_root"))
        .when(F.size("rows") == 0, F.lit("empty"))
        .otherwise(F.lit("rows"))
    )
    with_total = F.filter(head, lambda m: F.map_contains_key(m, "list_total_count"))
    total = F.try_element_at(F.get(with_total, 0), F.lit("list_total_count"))
    return (
        out.withColumn("outcome", outcome)
        .withColumn("n_rows", F.when(F.col("outcome").isin("rows", "empty"), F.size("rows")).cast("int"))
        .withColumn("total", F.when(parsed_ok, total.try_cast("bigint")))
        .drop("_root")
    )


def completeness(responses: DataFrame, latest: DataFrame) -> DataFrame:
    """Per (std_day, series): facilities announced and received, missing pages, and whether all arrived.

    ``latest`` holds the parsed payload that counts for each day and URL. URLs
    without a page number and page size of at least one are left out.
    """
    def paged(df: DataFrame) -> DataFrame:
        number = {c: F.regexp_extract("url", rf"[?&]{c}=(\d+)(?:&|$)", 1).try_cast("int") for c in ("pIndex", "pSize")}
        return df.withColumns({
            "page": number["pIndex"], "page_size": number["pSize"],
            "series": F.regexp_replace("url", r"&pIndex=\d+(?=&|$)", ""),
        }).where((F.col("page") >= 1) & (F.col("page_size") >= 1))

    requested = paged(responses.select("std_day", "url")).select("std_day", "series").distinct()
    arrived = paged(latest).groupBy("std_day", "series").agg(
        F.max("total").alias("expected"),
        F.sum("n_rows").alias("received"),
        F.max("page_size").alias("page_size"),
        F.collect_set(F.when(F.col("n_rows") > 0, F.col("page"))).alias("pages"),
    )
    last = F.ceil(F.col("expected") / F.col("page_size")).cast("int")
    planned = F.when(last >= 1, F.sequence(F.lit(1), last)).when(last < 1, F.array().cast("array<int>"))
    received = F.coalesce("received", F.lit(0))
    return requested.join(arrived, ["std_day", "series"], "left").select(
        "std_day", "series", "expected", received.alias("received"),
        F.array_except(planned, "pages").alias("missing_pages"),
        F.coalesce(received == F.col("expected"), F.lit(False)).alias("complete"),
    )


def registry_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per facility entry of payloads with rows: ``pos`` 0-based and ``fields`` map."""
    return parsed.where(F.col("outcome") == "rows").select(
        *keep, F.posexplode("rows").alias("pos", "fields")
    ).withColumn("pos", F.col("pos").cast("int"))


def discover_columns(rows: DataFrame, order: list[str]) -> DataFrame:
    """Distinct keys with their first appearance (``order`` then key position) and ordinal."""
    keys = rows.select(*order, F.posexplode(F.map_keys("fields")).alias("kpos", "key_name"))
    first = keys.groupBy("key_name").agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col("kpos"))).alias("first"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    # One row per distinct key, so the ordering window stays tiny.
    w = Window.orderBy(F.col("first"))
    return first.select(
        "key_name",
        F.row_number().over(w).cast("int").alias("ordinal"),
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in order],
        "n_rows",
    )


def column_names(discovered: DataFrame) -> list[str]:
    return [r.key_name for r in discovered.orderBy("ordinal").collect()]


def flatten_rows(rows: DataFrame, keep: list[str], names: list[str]) -> DataFrame:
    """One text column per key; a key missing from a row gives NULL."""
    return rows.select(*keep, *[F.try_element_at("fields", F.lit(k)).alias(k) for k in names])


def snapshots(table: DataFrame) -> DataFrame:
    """One row per (std_day, INST_CD): the entry with the largest page_index, then pos."""
    rows = table.where(F.col("INST_CD").isNotNull())
    cols = [c for c in table.columns if c not in ("std_day", "INST_CD")]
    best = rows.groupBy("std_day", "INST_CD").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("page_index", "pos")).alias("r")
    )
    return best.select("std_day", "INST_CD", "r.*")


def latest_snapshot(table: DataFrame, last_day) -> DataFrame:
    """Latest entry of every facility code, and whether it is present on the registry's last day."""
    rows = table.where(F.col("INST_CD").isNotNull())
    cols = [c for c in ATTRIBUTES if c in table.columns]
    best = rows.groupBy("INST_CD").agg(
        F.max_by(F.struct("std_day", *[F.col(c) for c in cols]), F.struct("std_day", "page_index", "pos")).alias("r")
    )
    return best.select(
        "INST_CD", F.col("r.std_day").alias("last_day"), *[F.col(f"r.{c}").alias(c) for c in cols],
        (F.col("r.std_day") == F.lit(last_day)).alias("present_on_last"),
    )


def _day_steps(snap: DataFrame) -> DataFrame:
    """Snapshot days with their index and the next snapshot day (one row per day)."""
    days = snap.select("std_day").distinct()
    w = Window.orderBy("std_day")
    return days.select(
        "std_day", F.row_number().over(w).alias("day_idx"), F.lead("std_day").over(w).alias("next_day")
    )


def changes(snap: DataFrame) -> DataFrame:
    """Codes added, removed or changed (one row per differing column) between consecutive snapshots."""
    steps = _day_steps(snap)
    cols = [c for c in COMPARED if c in snap.columns]
    cur = snap.select("std_day", "INST_CD", F.struct(*[F.col(c) for c in cols]).alias("new"))
    prev = snap.join(steps.select("std_day", "next_day"), "std_day").where(F.col("next_day").isNotNull()).select(
        F.col("next_day").alias("std_day"), "INST_CD", F.struct(*[F.col(c) for c in cols]).alias("old")
    )
    pairs = steps.select(F.col("next_day").alias("std_day"), F.col("std_day").alias("prev_day")).where(
        F.col("std_day").isNotNull()
    )
    cur = cur.join(pairs, "std_day")
    prev = prev.join(pairs, "std_day")
    joined = cur.join(prev, ["std_day", "prev_day", "INST_CD"], "full_outer")
    diffs = F.filter(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
            for c in cols
        ]),
        lambda d: ~d["old_value"].eqNullSafe(d["new_value"]),
    )
    none = F.array(F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    ))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    out = joined.withColumn("change", change).where(F.col("change").isNotNull())
    out = out.withColumn("d", F.explode(F.when(F.col("change") == "changed", diffs).otherwise(none)))
    return out.select("prev_day", "std_day", "INST_CD", "change", "d.column_name", "d.old_value", "d.new_value")


def history(snap: DataFrame) -> DataFrame:
    """Validity intervals of each code's attribute versions over consecutive snapshots."""
    steps = _day_steps(snap)
    cols = [c for c in ATTRIBUTES if c in snap.columns]
    attrs = F.struct(*[F.col(c) for c in cols])
    s = snap.join(steps.select("std_day", "day_idx"), "std_day").withColumn("attrs", attrs)
    w = Window.partitionBy("INST_CD").orderBy("day_idx")
    s = s.withColumn(
        "new_version",
        F.when(
            F.lag("day_idx").over(w).isNull()
            | (F.lag("day_idx").over(w) != F.col("day_idx") - 1)
            | ~F.lag("attrs").over(w).eqNullSafe(F.col("attrs")),
            1,
        ).otherwise(0),
    )
    s = s.withColumn("version", F.sum("new_version").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = s.groupBy("INST_CD", "version").agg(
        F.min("std_day").alias("valid_from"), F.max("day_idx").alias("last_idx"), F.first("attrs").alias("attrs")
    )
    ends = steps.select((F.col("day_idx") - 1).alias("last_idx"), F.col("std_day").alias("valid_to"))
    out = versions.join(ends, "last_idx", "left")
    return out.select("INST_CD", "valid_from", "valid_to", *[F.col(f"attrs.{c}").alias(c) for c in cols])


def city_summary(snap: DataFrame) -> DataFrame:
    """Per snapshot day and city: facilities, facilities with an integer bed count, and beds."""
    beds_ok = F.col("BED_CNT").rlike(r"^-?\d+$")
    return snap.groupBy("std_day", "CITY_NM").agg(
        F.count_distinct("INST_CD").alias("facilities"),
        F.count_if(beds_ok).alias("with_beds"),
        F.coalesce(F.sum(F.when(beds_ok, F.col("BED_CNT").cast("bigint"))), F.lit(0)).cast("bigint").alias("beds"),
    )
