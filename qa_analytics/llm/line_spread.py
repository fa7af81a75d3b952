"""Cross-site boilerplate lines, found by how many distinct sites carry them.

A line that many sites repeat (a licence notice, a share button, a syndicated
passage) is boilerplate; a line that one site repeats is that site's own. Each
line is hashed, and a HyperLogLog sketch of its sites is merged per hash, so the
spread of every line costs one small aggregate. Where an estimate lies too near
the threshold to be trusted, the distinct sites are counted exactly. Boilerplate
lines are then removed from every document but the first that has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.sources.tables import load

MIN_SITES = 3
#: Lines of fewer characters ("Yes.", headings, list numbers) recur by chance, so more sites must carry them.
SHORT_CHARS = 20
SHORT_TIMES = 3
#: 2 ** 10 registers: a standard error of about 3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold are counted exactly: over six standard errors.
UNSURE = 0.25
#: Each boilerplate line meets its documents in so many parts, as one line can be in a third of them.
SALTS = 32


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    """Hash of a line without surrounding white space, odd just for short lines; null for blank ones."""
    clean = F.trim(line)
    short = F.when(F.length(clean) < SHORT_CHARS, 1).otherwise(0)
    return F.when(F.length(clean) > 0, F.shiftleft(F.shiftright(F.xxhash64(clean), 1), 1) + short)


def boilerplate_lines(marks: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``marks(line, site, doc_id, mark)`` -> ``(line, keeper)`` of the lines that enough distinct sites carry.

    That is ``min_sites``, and ``SHORT_TIMES`` as many for short lines. Null sites are
    not counted. ``keeper`` is the mark of the document with the smallest id.
    """
    least = F.when(F.col("line") % 2 == 0, min_sites).otherwise(min_sites * SHORT_TIMES)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "mark")
    spread = marks.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min(order).alias("first")
    )
    wide = stored(spread.where(F.col("sites") >= least * (1 - UNSURE)), "line-spread")
    sure = F.col("sites") > least * (1 + UNSURE)
    # One row for each line and site, so that a frequent line is no longer a large group.
    carried = marks.select("line", "site").where("site IS NOT NULL").distinct()
    exact = (
        carried.join(wide.where(~sure).select("line"), "line", "left_semi").groupBy("line")
        .agg(F.count("*").alias("n")).where(F.col("n") >= least)
    )
    near = wide.where(~sure).join(exact, "line", "left_semi")
    return wide.where(sure).unionByName(near).select("line", F.col("first.mark").alias("keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the lines that ``min_sites`` or more distinct sites carry removed from ``text``.

    Short lines need ``SHORT_TIMES`` as many sites; blank lines always stay.
    The document with the smallest ``doc_id`` keeps such a line, so no content is
    lost to the whole collection; every other document loses it wherever it
    stands, and its other lines keep their order. All other columns are kept,
    ``n_chars`` (when present) becomes that of the new text, and ``removed_lines``
    counts what went. Documents without such lines, and null and empty texts, are
    unchanged. Rows with a null site lose boilerplate but do not count towards a
    line's spread. Repeated rows are treated alike.
    """
    hashes = F.transform(_lines(F.col("text")), _line_hash)
    # A decision depends on id and text alone, so it is looked up by their hash and repeated rows agree.
    marks = stored(docs.select(
        "doc_id", F.col(site).cast("string").alias("site"), F.xxhash64("doc_id", "text").alias("mark"),
        F.explode(F.array_distinct(F.filter(hashes, lambda h: h.isNotNull()))).alias("line"),
    ), "line-marks")
    found = boilerplate_lines(marks, min_sites).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    gone = (
        marks.select("mark", "line", F.pmod("mark", F.lit(SALTS)).cast("int").alias("salt")).join(found, ["line", "salt"])
        .where(F.col("mark") != F.col("keeper")).groupBy("mark").agg(F.collect_set("line").alias("gone"))
    )
    row = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("mark"))
    text = F.col("doc.text")
    kept = F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains("gone", _line_hash(x)), F.lit(False)))
    new = row.join(gone, "mark", "left").withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    changed = {
        "text": F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n")),
        "removed_lines": F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines(text)) - F.size("kept")),
    }
    if "n_chars" in docs.columns:
        length = F.length(F.array_join("kept", "\n")).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("kept").isNull(), F.col("doc.n_chars")).otherwise(length)
    names = dict.fromkeys([*docs.columns, "removed_lines"])
    return new.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in names])


def cross_site_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its cross-site boilerplate lines, with the number removed."""
    return remove_boilerplate(load(spark, sf_dir, "documents"))
