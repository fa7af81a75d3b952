"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes the table that the stage before it kept, as (spark, docs, folder
of tables), and is written to the shared checkpoint folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm import line_spread, packing, pseudonyms, simhash, toxicity
from qa_analytics.llm.common import stored
from qa_analytics.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labelled ones, does not reject.

    Null and empty texts stay, repeated rows are judged alike, and an empty table stays empty.
    """
    score = toxicity.fit_toxicity(docs, toxicity.learnable(load(spark, sf_dir, "labels")))
    return docs.where(toxicity.score_column(score) < toxicity.THRESHOLD)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that several sites share.

    No row goes. Null and empty texts are unchanged; a null source counts as no site.
    """
    return line_spread.remove_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents are told apart by id and text, so different texts that share an id, or
    have none, are judged each on its own. Of repeated rows one stays, and so does one
    of all null, empty and blank texts.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.simhash_groups(docs.select(key.alias("doc_id"), "text")).distinct()
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = (
        ids.join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
        .groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    )
    kept = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(first, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms. No row goes; null and empty texts are unchanged."""
    return pseudonyms.pseudonymise(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens. A null or empty text is an end mark alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
