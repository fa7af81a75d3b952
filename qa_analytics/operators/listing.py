"""Listing and detail pages to Q&A parts: rows, recency, detail parts and their pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qa_analytics.functions import text as tx
from qa_analytics.functions.html import extract_detail, extract_listing
from qa_analytics.sources.responses import OK, usable, without_superseded

LISTING_KEYS = ["std_day", "page_no", "url"]
DETAIL_KEYS = ["std_day", "url"]
CELLS = ["href", "qus_title", "qus_dir", "doctor_href", "qus_doc", "answered_text"]


def with_parsed_bodies(pages: DataFrame, name: str) -> DataFrame:
    """Responses with the parsed page as column ``name`` ("listing" or "detail") in place of ``body``.

    For jobs that choose among the responses several times. Failed responses have nothing parsed.
    """
    parse = {"listing": extract_listing, "detail": extract_detail}[name]
    ok = F.col("status") == F.lit(OK)
    parsed = F.when(ok, parse(F.when(ok, F.col("body"))))
    return pages.select(*[c for c in pages.columns if c != "body"], parsed.alias(name))


def parsed_listings(listing_pages: DataFrame) -> DataFrame:
    """Usable listing pages with their parsed table: (std_day, page_no, url, response_id, listing).

    Takes responses with their ``body`` or already parsed.
    """
    if "listing" in listing_pages.columns:
        return usable(listing_pages, LISTING_KEYS, F.col("listing"), "listing")
    last = without_superseded(listing_pages, LISTING_KEYS)
    return usable(last, LISTING_KEYS, extract_listing(F.col("body")), "listing")


def listing_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of each usable page's table, ``row_no`` 0-based in document order."""
    return parsed.select(
        *LISTING_KEYS, F.posexplode("listing.rows").alias("row_no", "cells")
    ).select(*LISTING_KEYS, F.col("row_no").cast("int"), *[F.col(f"cells.{c}").alias(c) for c in CELLS])


def pages_without_table(parsed: DataFrame) -> DataFrame:
    """Usable listing pages that hold no listing table."""
    return parsed.where(~F.col("listing.has_table")).select(*LISTING_KEYS, "response_id")


def with_recency(rows: DataFrame) -> DataFrame:
    """Adds ``recent`` (the '202' prefix test; NULL for a missing time cell), ``detail_url`` and ``qus_doc_id``."""
    return rows.withColumns({
        "recent": tx.answer_time_is_recent(F.col("answered_text")),
        "detail_url": tx.detail_url(F.col("href")),
        "qus_doc_id": tx.doctor_id(F.col("doctor_href")),
    })


def recent_rows(rows: DataFrame) -> DataFrame:
    """Listing rows that pass the recency test; rows without a time cell are not kept."""
    return with_recency(rows).where(F.col("recent"))


def detail_parts(detail_pages: DataFrame) -> DataFrame:
    """One row per usable detail page: question, editor paragraphs and legacy paragraphs.

    Takes responses with their ``body`` or already parsed.
    """
    if "detail" in detail_pages.columns:
        parts = usable(detail_pages, DETAIL_KEYS, F.col("detail"), "detail")
    else:
        last = without_superseded(detail_pages, DETAIL_KEYS)
        parts = usable(last, DETAIL_KEYS, extract_detail(F.col("body")), "detail")
    return parts.select(*DETAIL_KEYS, "detail.question", "detail.editor", "detail.legacy")


def assemble(parts: DataFrame) -> DataFrame:
    """Stored question and answer text of each detail page; ``error`` when no answer can be built."""
    paragraphs = tx.choose_paragraphs(F.col("editor"), F.col("legacy"))
    answer = tx.assemble_answer(paragraphs)
    return parts.select(
        *DETAIL_KEYS,
        tx.question_content(F.col("question")).alias("qus_content"),
        answer.alias("qus_answer"),
        answer.isNull().alias("error"),
    )


def attach_detail(recent: DataFrame, parts: DataFrame) -> DataFrame:
    """Each recent listing row with its detail page of the same day (many rows to one page).

    ``parts`` is unique per (std_day, url), so the left join never multiplies rows.
    """
    right = parts.withColumnRenamed("url", "detail_url").withColumn("matched", F.lit(True))
    joined = recent.join(right, ["std_day", "detail_url"], "left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def repeated_questions(rows: DataFrame) -> DataFrame:
    """(std_day, href) pairs listed on two or more rows, with the distinct doctor links, sorted."""
    return (
        rows.where(F.col("href").isNotNull())
        .groupBy("std_day", "href")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("doctor_href")).alias("doctors"))
        .where(F.col("n_rows") >= 2)
    )
