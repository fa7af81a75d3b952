"""Counts tokens exactly, also in documents too long to encode in one piece.

A huge document is encoded in overlapping chunks, each token with its place in the
text. The ends of a chunk can be tokenised wrongly, since the text beyond is not
seen. So neighbouring chunks are spliced at a boundary that both have in their
overlap and that is proven to be stable: a place where the tokenizer ends a token
whatever surrounds it, so that the tokens on either side never depend on the other.
If an overlap has no such boundary, it is widened until one is found or the
document begins.

Memory is bounded by the chunk, except in texts without any stable boundary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.encoders import ByteLevelEncoder, PieceEncoder, encoder
from qa_analytics.sources.tables import load

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
#: Characters encoded at a time, and by how many two chunks overlap at first.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class _Chunk:
    """The tokens of ``text[start:end]``, with the place in the chunk's bytes where each ends."""

    def __init__(self, encode: ByteLevelEncoder | PieceEncoder, text: str, start: int, end: int) -> None:
        self.start, self.end, self.text = start, end, text[start:end]
        self.ends = np.cumsum(encode.sizes[encode.ids(self.text)], dtype=np.int64) - encode.lead
        # A text that the tokenizer rewrites has no reliable places.
        self.placed = len(self.ends) > 0 and int(self.ends[-1]) == len(self.text.encode())

    def tokens_before(self, place: int) -> int | None:
        """Tokens that end up to ``place``, a position in the whole text; none if it is inside a token."""
        at = len(self.text[: place - self.start].encode())
        k = int(np.searchsorted(self.ends, at, "right"))
        return k if at == 0 or (k and self.ends[k - 1] == at) else None


def _splice(encode, text: str, left: _Chunk, right: _Chunk, after: int) -> tuple[int, int, int] | None:
    """The last stable boundary that both chunks have beyond ``after``, and the tokens of each before it."""
    if left.placed and right.placed:
        low = max(right.start, after)
        # Stability is judged by the characters on both sides, so neither may be cut off.
        for place in reversed(encode.stable(text[low : left.end])):
            before, skipped = left.tokens_before(low + place), right.tokens_before(low + place)
            if before is not None and skipped is not None:
                return low + place, before, skipped
    return None


def count_tokens(encode, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoded ``chunk`` characters at a time."""
    text = encode.plain(text)
    left = _Chunk(encode, text, 0, min(chunk, len(text)))
    # Tokens up to the last splice; its place; tokens of the left chunk that lie before it.
    total, spliced, passed = 0, 0, 0
    while left.end < len(text):
        shared, found = overlap, None
        while not found:
            start = max(left.end - shared, spliced)
            # A wider overlap comes with a longer chunk, so the work stays in proportion to the text.
            end = min(left.end + max(chunk, shared), len(text))
            right = _Chunk(encode, text, start, end)
            found = _splice(encode, text, left, right, spliced)
            if start == spliced:
                break
            shared *= 2
        if found:
            spliced, before, skipped = found
            total += before - passed
            left, passed = right, skipped
        else:
            # No boundary since the last splice: go on with one longer chunk.
            left = _Chunk(encode, text, left.start, end)
    return total + len(left.ends) - passed


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with the columns ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text`` added.

    Counts equal those of the tokenizer's own library over the whole text, without
    begin or end marks. A null text counts as empty, which has no tokens. Repeated
    rows are counted each, and an empty table gives no rows. Existing columns with
    the new names are replaced.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer_path)
        for texts in batches:
            yield pd.Series([count_tokens(encode, text) if text else 0 for text in texts], dtype="int64")

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": counted("text")})


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = token_counts(load(spark, sf_dir, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
