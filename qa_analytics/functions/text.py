"""Text cleaning as Column expressions.

Everything here is a native Spark expression except Unicode normalization, which
Spark SQL has no function for; that one step runs as an Arrow-batched pandas UDF
with the standard library's ``unicodedata`` and is combined with the other
Python-side string work it always accompanies, so each string crosses to Python
once.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters the answers carry that add nothing visible: zero-width space and
# no-break space.
ZWSP = "\u200b"
NBSP = "\u00a0"
INVISIBLE = ZWSP + NBSP

# The sentinel stored when a detail page has no question element.
NO_CONTENT = "No Content"

# Site root that listing hrefs are appended to, by plain concatenation.
SITE_ROOT = "https://qa.example/"


def _nfc(value: str) -> str:
    if unicodedata.is_normalized("NFC", value):
        return value
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(_nfc, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_case(values: pd.Series) -> pd.Series:
    """NFC form, then Unicode lower case: the form used to compare search terms."""
    return values.map(lambda v: _nfc(v).lower(), na_action="ignore")


@F.pandas_udf(T.StringType())
def clean_label(values: pd.Series) -> pd.Series:
    """Surrounding Unicode white space removed, then NFC: the form of a category label."""
    return values.map(lambda v: _nfc(v.strip()), na_action="ignore")


def fold_text(text: str) -> str:
    """Python twin of ``fold_case`` for values known on the driver, such as a search term."""
    return _nfc(text).lower()


def strip_white(col: Column) -> Column:
    """Remove leading and trailing Unicode white space natively (no NFC)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def normalize_text(col: Column) -> Column:
    """Analysis form: NFC, no U+200B, NBSP/tab/CR/LF as spaces, runs of spaces collapsed, trimmed.

    Idempotent, and NFD and NFC inputs give the same output. NULL stays NULL.
    """
    text = F.translate(nfc(col), ZWSP, "")
    text = F.regexp_replace(text, "[\u00a0\t\n\r]", " ")
    text = F.regexp_replace(text, " {2,}", " ")
    return F.trim(text)


def strip_layout_chars(col: Column) -> Column:
    """Delete (not replace) newlines and tabs; carriage returns stay."""
    return F.translate(col, "\n\t", "")


def question_content(question: Column) -> Column:
    """Stored question text: layout characters deleted, the sentinel when the element is absent."""
    return F.coalesce(strip_layout_chars(question), F.lit(NO_CONTENT))


def choose_paragraphs(editor: Column, legacy: Column) -> Column:
    """Answer paragraphs from the two layouts.

    Legacy when there is no editor block; the editor paragraphs when none lacks its
    span; otherwise the editor paragraphs before the first one without a span
    followed by all legacy paragraphs. NULL when that needs a legacy block that is
    absent.
    """
    first_gap = F.array_position(F.transform(editor, lambda p: p.isNull()), True)
    return (
        F.when(editor.isNull(), legacy)
        .when(first_gap == 0, editor)
        .otherwise(F.concat(F.slice(editor, F.lit(1), first_gap - 1), legacy))
    )


def assemble_answer(paragraphs: Column) -> Column:
    """Drop paragraphs equal to one space, delete invisible characters, join with one space."""
    kept = F.filter(paragraphs, lambda p: p != F.lit(" "))
    cleaned = F.transform(kept, lambda p: F.translate(p, INVISIBLE, ""))
    return F.array_join(cleaned, " ")


def detail_url(href: Column, root: str = SITE_ROOT) -> Column:
    """Detail page URL: the site root and the listing href, concatenated as they are."""
    return F.concat(F.lit(root), href)


def doctor_id(href: Column) -> Column:
    """Piece between the first and second '=' of a profile link; NULL when there is no '='."""
    return F.get(F.split(href, "=", -1), 1)


def answer_time_is_recent(answered_text: Column, old_prefix: str = "202") -> Column:
    """The recency test on the untrimmed answer time: its first three characters are not '202'."""
    return F.substring(answered_text, 1, len(old_prefix)) != F.lit(old_prefix)


# UDFs above must reach Python workers that cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
