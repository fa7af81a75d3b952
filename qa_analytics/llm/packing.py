"""Packs tokenised documents into training sequences with almost no padding and few cuts.

Every document is tokenised and closed with an end id. Its full windows become
sequences of their own; what remains of it, shorter than a window, is combined
with other remainders. Per shard of documents:

1. list shallow combinations: two or three lengths that fill a window exactly;
2. solve non-negative least squares for how often each combination should be
   used, so that together they use up the histogram of remainder lengths;
3. round the counts down and take them, then greedily take combinations that
   the remaining lengths still allow;
4. lay the residual remainders end to end, cutting at window borders.

Only the last sequence of a shard can need padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.sources.tables import load

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Crawled text can hold this mark; the vocabulary gives it an id of its own, beside the ranked tokens.
TEXT_END, TEXT_END_ID = "<|endoftext|>", 50256
#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Documents packed together. Their remainders are the most that one task holds.
SHARD_DOCS = 32768
#: Triples combine lengths a, a + gap and the rest of the window.
TRIPLE_GAPS = (1, 64, 256)
SWEEPS = 20
#: Distinct word encodings that a worker remembers.
CACHE_WORDS = 400_000

# The tokenizer never merges across these boundaries: a word with at most one space before it, or white space.
_SPACE = r"\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class WordCachingEncoder(dict):
    """Encodes whole texts, tokenising each distinct word once. Ids must fit 16 bits.

    ``ranks_path`` names a file of base64-coded tokens and their ids, one a line.
    """

    def __init__(self, ranks_path: str, cache_words: int = CACHE_WORDS) -> None:
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("the vocabulary must fit 16-bit ids")
        self._encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._most = cache_words
        self._text_end = np.uint16(TEXT_END_ID).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = np.array(self._encoding.encode_ordinary(chunk), dtype=np.uint16).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > self._most:
            self.clear()
        sections = [b"".join(map(self.__getitem__, _CHUNK.findall(part))) for part in text.split(TEXT_END)]
        return np.frombuffer(self._text_end.join(sections), dtype=np.uint16)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def combinations(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Pairs and triples of the given lengths that fill the window exactly."""
    have = set(lengths.tolist())
    out: list[tuple[int, ...]] = [(a, window - a) for a in have if 2 * a <= window and window - a in have]
    for gap in TRIPLE_GAPS:
        for a in have:
            rest = window - 2 * a - gap
            if rest > 0 and a + gap in have and rest in have:
                out.append((a, a + gap, rest))
    return out


def repeat_counts(histogram: np.ndarray, combos: list[tuple[int, ...]], sweeps: int = SWEEPS) -> list[float]:
    """Non-negative least squares by coordinate descent: how often to use each combination."""
    rest = histogram.astype(float).tolist()
    counts = [0.0] * len(combos)
    squares = [sum(c.count(a) for a in c) for c in combos]
    for _ in range(sweeps):
        for k, combo in enumerate(combos):
            step = max(sum([rest[a] for a in combo]) / squares[k], -counts[k])
            if step:
                counts[k] += step
                for a in combo:
                    rest[a] -= step
    return counts


def plan(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of items that fill a window exactly, and the items left over."""
    histogram = np.bincount(lengths, minlength=window)
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        waiting.setdefault(n, []).append(i)
    combos = combinations(np.nonzero(histogram)[0], window)
    groups: list[list[int]] = []

    def take(combo: tuple[int, ...], times: float) -> None:
        possible = min(len(waiting[a]) // combo.count(a) for a in combo)
        for _ in range(min(possible, int(times))):
            groups.append([waiting[a].pop() for a in combo])

    for combo, count in zip(combos, repeat_counts(histogram, combos)):
        take(combo, count + 1e-6)
    for combo in combos:
        take(combo, len(lengths))
    return groups, [i for n in sorted(waiting, reverse=True) for i in waiting[n]]


def _tokenised(tokenizer_path: str, window: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordCachingEncoder(tokenizer_path)
        end = np.array([end_id], dtype=np.uint16)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = np.concatenate([encoder.encode(text or ""), end])
                full = len(ids) // window * window
                crcs = [ids_crc32(ids[a : a + window]) for a in range(0, full, window)]
                rows.append((doc_id, len(ids), crcs, ids[full:].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "crcs", "rest"])
            yield out.astype({"doc_id": "Int64"})

    return run


def _packed(window: int):
    columns = ["doc", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        docs = pd.concat(parts, ignore_index=True)
        sequence = TaskContext.get().partitionId() << 40
        rows = []
        for doc, crcs in enumerate(docs["crcs"]):
            for k, crc in enumerate(crcs):
                rows.append((doc, k * window, window, int(crc), sequence, 0))
                sequence += 1
        tails = [np.frombuffer(x, dtype=np.uint16) for x in docs["rest"]]
        starts = (docs["doc_tokens"] // window * window).tolist()
        owner = [i for i, x in enumerate(tails) if len(x)]
        groups, left = plan(np.array([len(tails[i]) for i in owner], dtype=np.int64), window)
        for group in groups:
            offset = 0
            for i in (owner[g] for g in group):
                rows.append((i, starts[i], len(tails[i]), ids_crc32(tails[i]), sequence, offset))
                offset += len(tails[i])
            sequence += 1
        offset = 0
        for i in (owner[g] for g in left):
            at = 0
            while at < len(tails[i]):
                part = tails[i][at : at + window - offset]
                rows.append((i, starts[i] + at, len(part), ids_crc32(part), sequence, offset))
                at += len(part)
                offset += len(part)
                if offset == window:
                    sequence, offset = sequence + 1, 0
        for a in range(0, len(rows), 100_000):
            out = pd.DataFrame(rows[a : a + 100_000], columns=columns)
            doc = out.pop("doc").to_numpy()
            out["doc_id"] = docs["doc_id"].to_numpy()[doc]
            out["doc_tokens"] = docs["doc_tokens"].to_numpy()[doc]
            yield out.astype({"doc_id": "Int64"})

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, shard_docs: int = SHARD_DOCS
) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece and ``offset`` the ids
    before it in its sequence; ``doc_tokens`` includes the end id. A null or empty
    text is a document of the end id alone. Repeated rows are packed once each. An
    empty table gives no pieces.
    """
    shards = max(1, -(-docs.count() // shard_docs))
    tokenised = docs.select("doc_id", "text").mapInPandas(
        _tokenised(tokenizer_path, window, end_id), "doc_id long, doc_tokens long, crcs array<long>, rest binary"
    )
    dealt = tokenised.repartition(shards, F.xxhash64("doc_id", "doc_tokens"))
    return dealt.mapInPandas(
        _packed(window),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(load(spark, sf_dir, "documents"), path)
