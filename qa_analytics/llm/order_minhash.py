"""Order MinHash fingerprints: likeness of texts that follows their edit distance.

A plain MinHash compares sets of k-mers and cannot see their order. Here the
k-mers (runs of words, or of characters in very long words) are numbered by occurrence, so that repeats count, and
hashed into bins. From each bin the two smallest are taken, put back into text
order and hashed together. Two texts agree in a bin only if they share both
k-mers in the same order; the share of agreeing bins is their likeness.

Everything is an array expression on the text's own row, linear in its length but
for two sorts, and runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.sources.tables import load

#: Words in a k-mer.
WORDS = 2
#: Words of more bytes, as in scripts without spaces, are read as runs of so many characters.
LONG_WORD_BYTES = 48
RUN_CHARS = 4
#: Of each k-mer's 64-bit hash, the top five bits name its bin: 32 bins.
BIN_SHIFT = 59
#: The lowest 24 bits of a k-mer's number hold its place in the text, the others its hash.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
#: Documents in a run of consecutive ids that is laid out together.
RUN_DOCS = 500


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _starts(items: Column, bits: int) -> Column:
    """Places in a sorted array where the value above the lowest ``bits`` changes."""
    places = F.sequence(F.lit(0), F.size(items) - 1)
    return F.filter(places, lambda j: (j == 0) | (
        F.shiftright(items[j], bits) != F.shiftright(F.get(items, j - 1), bits)
    ))


def _placed(value: Column, place: Column) -> Column:
    """A hash with its lowest bits replaced by a place in the text: one number that sorts by hash."""
    return value.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place)


def _character_runs(word: Column) -> Column:
    """Every run of ``RUN_CHARS`` neighbouring characters of a word."""
    return _let(F.split(word, ""), lambda c: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(c) - RUN_CHARS, F.lit(0))),
        lambda i: F.concat_ws("", *[F.get(c, i + k) for k in range(RUN_CHARS)]),
    ))


def _cut_long(words: Column) -> Column:
    """Words with each long one replaced by its character runs, so that an edit changes only a part of them."""
    def is_long(w: Column) -> Column:
        return F.octet_length(w) > LONG_WORD_BYTES

    return F.when(F.exists(words, is_long), F.flatten(
        F.transform(words, lambda w: F.when(is_long(w), _character_runs(w)).otherwise(F.array(w)))
    )).otherwise(words)


def _kmers(words: Column, size: int) -> Column:
    """Every run of ``size`` words as a placed hash; a shorter text is one k-mer."""
    last = F.greatest(F.size(words) - size, F.lit(0)).cast("long")
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: _placed(
        F.xxhash64(*[F.get(words, (i + k).cast("int")) for k in range(size)]), i
    ))


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers hashed once more with their occurrence number; earlier places are numbered first."""

    def run(starts: Column) -> Column:
        def number(first: Column, b: Column) -> Column:
            end = F.coalesce(F.get(starts, b + 1), F.size(kmers)) - 1
            return F.transform(F.sequence(first, end), lambda j: _placed(
                F.xxhash64(F.shiftright(kmers[j], PLACE_BITS), j - first), kmers[j].bitwiseAND(F.lit(PLACES))
            ))

        return F.flatten(F.transform(starts, number))

    return _let(_starts(kmers, PLACE_BITS), run)


def _signature(kmers: Column) -> Column:
    """Sorted numbered k-mers -> one hash per filled bin."""

    def pair(s: Column) -> Column:
        a, b = kmers[s], F.get(kmers, s + 1)
        x, y = F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS)
        together = F.when(a.bitwiseAND(F.lit(PLACES)) < b.bitwiseAND(F.lit(PLACES)), F.xxhash64(x, y)).otherwise(F.xxhash64(y, x))
        return F.when(F.shiftright(a, BIN_SHIFT) == F.shiftright(b, BIN_SHIFT), together).otherwise(F.xxhash64(x))

    return F.transform(_starts(kmers, BIN_SHIFT), pair)


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """Order MinHash of a text as an array of at most 32 hashes; a null text counts as empty."""
    split = F.split(F.coalesce(text, F.lit("")), r"\s+")
    kmers = _let(_let(split, _cut_long), lambda w: F.sort_array(_kmers(w, words)))
    numbered = _let(kmers, lambda k: F.sort_array(_numbered(k)))
    return _let(numbered, _signature)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _run_before(heads: DataFrame, block: int) -> DataFrame:
    """``heads(_run, _first)`` with ``_run`` replaced by the run before it; the last run is before the first.

    Runs are put in order within blocks of ``block`` neighbouring numbers, and only the
    blocks' last runs all together: with as many blocks as runs in a block, no task
    orders more than about the square root of all runs.
    """
    heads = heads.withColumn("_block", F.floor(F.col("_run") / block))
    blocks = heads.groupBy("_block").agg(F.max("_run").alias("_last"))
    last_before = F.coalesce(F.lag("_last").over(Window.orderBy("_block")), F.max("_last").over(Window.partitionBy()))
    blocks = blocks.select("_block", last_before.alias("_last"))
    before = F.coalesce(F.lag("_run").over(Window.partitionBy("_block").orderBy("_run")), F.col("_last"))
    return heads.join(blocks, "_block").select("_first", before.alias("_run"))


def with_next(docs: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """``docs`` with the ``added`` columns, and ``next_<column>`` taken from the next row by ``doc_id``.

    The last row is followed by the first.

    Rows are dealt out in runs of neighbouring ids, so no task orders the whole
    table. The first row of each run is also placed at the end of the run before.
    Repeated ids follow one another, by a hash of their rows; null ids come first.
    """
    span = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, high, rows = span[0] or 0, span[1] or 0, span[2]
    width = max(1, (high - low + 1) * RUN_DOCS // max(rows, 1))
    run = F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1))
    dealt = docs.withColumns({"_run": run, "_end": F.lit(False)})
    heads = docs.groupBy(run.alias("_run")).agg(F.min("doc_id").alias("_first"))
    # Written first, so that its size is known when the join with the documents is planned.
    heads = stored(_run_before(stored(heads, "run-heads"), math.isqrt(rows // RUN_DOCS) + 1), "run-ends")
    ends = docs.join(heads, F.col("doc_id").eqNullSafe(F.col("_first"))).select(
        *docs.columns, "_run", F.lit(True).alias("_end")
    )
    line = Window.partitionBy("_run").orderBy("_end", "doc_id", F.xxhash64(*docs.columns))
    out = dealt.unionByName(ends).withColumns(added).select(
        *docs.columns, *added, "_end", *[F.lead(c).over(line).alias(f"next_{c}") for c in columns]
    )
    return out.where(~F.col("_end")).drop("_end")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every ``docs(doc_id, text)`` and of an edited copy, with their likeness.

    The edited copy has its last quarter replaced by the beginning of the next
    document. ``near_next`` is the likeness to that next document. Null texts
    count as empty; equal texts have equal fingerprints.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows, ["text", "print"], {"print": fingerprint(F.col("text"))})
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = rows.withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order MinHash of every document, of its edited copy, and their likeness."""
    return edit_fingerprints(load(spark, sf_dir, "documents"))
