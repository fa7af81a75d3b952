"""Declared schemas of every input and of the Q&A record.

Inputs are always read with these schemas, never inferred, so that a day with no
records, a reordered JSON object or a missing field cannot change column types.
"""

from pyspark.sql import types as T

# The six fields of a Q&A record, in the order the envelopes declare them.
RECORD_FIELDS = ["qus_title", "qus_dir", "qus_doc_id", "qus_doc", "qus_content", "qus_answer"]

RECORD = T.StructType([T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS])

ENVELOPE = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("desc", T.StringType(), True),
        T.StructField("cols", T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("std_day", T.StringType(), True),
    ]), True),
    T.StructField("data", T.ArrayType(RECORD, True), True),
])

LISTING_PAGES = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("std_day", T.DateType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

DETAIL_PAGES = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("std_day", T.DateType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

ENVELOPE_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("content", T.StringType(), True),
])

QA_ARCHIVE = T.StructType([
    T.StructField("std_day", T.DateType(), True),
    *[T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS],
    T.StructField("load_id", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
])

REGISTRY_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("std_day", T.DateType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

DEPARTMENT_KEYWORDS = T.StructType([
    T.StructField("dept_id", T.LongType(), True),
    T.StructField("dept_code", T.StringType(), True),
    T.StructField("keyword", T.StringType(), True),
])

TABLES = {
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "envelope_files": ENVELOPE_FILES,
    "qa_archive": QA_ARCHIVE,
    "registry_responses": REGISTRY_RESPONSES,
    "department_keywords": DEPARTMENT_KEYWORDS,
}
