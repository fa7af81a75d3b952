"""Registry CSV export: one UTF-8 CSV with a header per day, written in one write.

Empty strings are written quoted (``""``) and NULLs as nothing, so both survive
a round trip; values with commas, quotes, newlines or leading spaces are quoted
and kept exactly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: an unquoted empty field is NULL, a quoted one is ''. The NULL
# marker is a control character that never occurs in the data.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0001", "emptyValue": ""}


def read_daily_csv(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(paths)
