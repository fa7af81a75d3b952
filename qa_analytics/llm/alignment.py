"""Aligns the tokens that two tokenizers give the same text.

Both token sequences cover the same bytes, so each token is an interval. Sorted by
start, with the running maximum of their ends, the intervals coalesce into groups: a
new group begins where a start reaches that maximum, which is where both tokenizers
end a token. Within a group, the pairs of overlapping tokens are expanded. A model
can then be taught from one with another vocabulary, group by group.

How often two ids are linked in the whole corpus shows which id of one vocabulary
best stands for an id of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.llm.encoders import encoder
from qa_analytics.sources.tables import load

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text aligned at a time; a longer text is aligned alone.
SLICE_CHARS = 250_000
#: Distinct words that a worker remembers beside the tokens of a slice.
CACHE_WORDS = 100_000
Batches = Iterator[pa.RecordBatch]
ALIGNED = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, "
    "a_links array<int>, b_links array<int>"
)


def coalesced(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A token and of each B token, given the tokens' lengths in bytes."""
    size = np.concatenate([a_sizes, b_sizes])
    end = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    start = end - size
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.ones(len(order), dtype=np.int64)
    breaks[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(breaks) - 1
    return group[: len(a_sizes)], group[len(a_sizes) :]


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as positions in A and in B, and whether they end together."""
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_end, a_end - a_sizes, "right")
    count = np.searchsorted(b_end - b_sizes, a_end, "left") - first
    a = np.repeat(np.arange(len(a_end)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)
    return a, b, a_end[a] == b_end[b]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_CHARS:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _aligner(a_path: str, b_path: str, ending_together: bool):
    def encoded(encode, lead: str, text: str | None) -> np.ndarray:
        """Ids of ``text`` after ``lead``, or none if they do not give back its bytes."""
        if not text:
            return np.empty(0, dtype=np.uint32)
        ids = encode.ids(lead[encode.lead :] + text)
        whole = b"".join(map(encode.tokens.__getitem__, ids.tolist())) == (lead + text).encode()
        return ids if whole else ids[:0]

    def run(batches: Batches) -> Batches:
        a, b = (encoder(path, marks=False, cache_words=CACHE_WORDS) for path in (a_path, b_path))
        lead = " " * max(a.lead, b.lead)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in _slices(texts):
                pairs = [(encoded(a, lead, t), encoded(b, lead, t)) for t in texts[low:high]]
                pairs = [(x, y) if len(x) and len(y) else (x[:0], y[:0]) for x, y in pairs]
                a_n, b_n = (np.array([len(p[side]) for p in pairs]) for side in (0, 1))
                a_ids, b_ids = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
                # Both sides of a document have the same bytes, so documents end to end never overlap.
                a_group, b_group = coalesced(a.sizes[a_ids], b.sizes[b_ids])
                a_links, b_links, together = overlaps(a.sizes[a_ids], b.sizes[b_ids])
                if ending_together:
                    a_links, b_links = a_links[together], b_links[together]
                a_first, b_first = np.cumsum(a_n) - a_n, np.cumsum(b_n) - b_n
                doc_of_a = np.repeat(np.arange(len(pairs)), a_n)
                doc_of_link = doc_of_a[a_links]
                n_links = np.bincount(doc_of_link, minlength=len(pairs))
                starts = np.ones(len(a_group), dtype=bool)
                starts[1:] = a_group[1:] != a_group[:-1]
                n_groups = np.bincount(doc_of_a[starts], minlength=len(pairs))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        _lists(a_ids, a_n), _lists(b_ids, b_n),
                        _lists(np.bincount(a_group), n_groups), _lists(np.bincount(b_group), n_groups),
                        _lists(a_links - a_first[doc_of_link], n_links), _lists(b_links - b_first[doc_of_link], n_links),
                    ],
                    names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes", "a_links", "b_links"],
                )

    return run


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    ending_together: bool = False,
    then: Callable[[Batches], Batches] | None = None,
    schema: str = ALIGNED,
) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per document with its tokens by both tokenizers, aligned.

    ``a_ids`` and ``b_ids`` are the ids, ``a_sizes`` and ``b_sizes`` the number of tokens
    of each group in order. ``a_links`` and ``b_links`` pair the positions of tokens that
    overlap, or only of those whose bytes end together. If either tokenizer puts a space
    before a text, the other one is given it too. Entries added by hand count as plain text.
    ``then`` takes these rows on to rows of ``schema`` in the same task, so that what is
    only summed up does not leave it.

    A text that is null or empty, or that a tokenizer does not give back byte for byte,
    has no tokens. Repeated rows are aligned each; an empty table gives no rows.
    """
    align = _aligner(a_path, b_path, ending_together)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: then(align(batches)) if then else align(batches), schema)


def _digested(batches: Batches) -> Batches:
    """Per document: numbers of tokens, groups and links, a digest of its groups, and each link's two ids."""
    text_of = _Texts()
    for batch in batches:
        out = []
        for row in range(len(batch)):
            a, b, a_sizes, b_sizes, a_links, b_links = (
                batch.column(name)[row].values.to_numpy().astype(np.int64)
                for name in ("a_ids", "b_ids", "a_sizes", "b_sizes", "a_links", "b_links")
            )
            # Groups are written as "a1,a2|b1;a3|b2,b3": every id after the sign that comes before it.
            a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
            a_signs, b_signs = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
            a_signs[a_first], b_signs[b_first] = 1, 2
            written = np.empty(len(a) + len(b), dtype=np.int64)
            written[np.arange(len(a)) + np.repeat(b_first, a_sizes)] = a * 3 + a_signs
            written[np.arange(len(b)) + np.repeat(a_first + a_sizes, b_sizes)] = b * 3 + b_signs
            text = "".join(map(text_of.__getitem__, written.tolist()))[1:]
            digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
            out.append((len(a), len(b), len(a_sizes), len(a_links), digest, a[a_links] << 32 | b[b_links]))
        n_a, n_b, n_groups, n_links, digests, links = zip(*out) if out else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), *[pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)],
                pa.array(digests, pa.string()), pa.array(links, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
        )


class _Texts(dict):
    """An id in decimal after ',', ';' or '|', by id * 3 + sign."""

    def __missing__(self, code: int) -> str:
        text = self[code] = ",;|"[code % 3] + str(code // 3)
        return text


def link_counts(links: DataFrame) -> pd.DataFrame:
    """How often each pair of ids is linked: (link, n, best), ``best`` if no other has more with its B id.

    Tokens that end together are such that one's bytes end with the other's. So there
    are at most as many pairs as both vocabularies have bytes, whatever the corpus,
    and the table can be held in memory.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = counts.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")).toPandas()


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of every document's tokens by two vocabularies, and how typical its links are.

    ``n_best`` counts the links that are their B id's most frequent one in the corpus;
    ``count_sum`` adds up how often each link's pair of ids is linked in the corpus.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        load(spark, sf_dir, "documents"),
        os.path.join(folder, TOKENIZER_A),
        os.path.join(folder, TOKENIZER_B),
        ending_together=True,
        then=_digested,
        schema="doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>",
    )
    docs = stored(aligned, "aligned")
    counts = link_counts(docs).sort_values("link")
    table = spark.sparkContext.broadcast(
        (counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), counts["best"].to_numpy(np.int64))
    )

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def typical(batches: Batches) -> Batches:
        known, n, best = table.value
        for batch in (part for whole in batches for part in _parts(whole)):
            links = batch.column("links")
            ends = links.offsets.to_numpy()
            at = np.searchsorted(known, links.values.to_numpy()[ends[0] : ends[-1]])
            sums = {"n_best": best, "count_sum": n}
            for name, values in sums.items():
                before = np.concatenate([[0], np.cumsum(values[at])])
                sums[name] = pa.array(np.diff(before[ends - ends[0]]), pa.int64())
            yield pa.RecordBatch.from_arrays([sums[c] if c in sums else batch.column(c) for c in columns], names=columns)

    kinds = ["string" if c == "groups_sha256" else "long" for c in columns]
    return docs.mapInArrow(typical, ", ".join(map(" ".join, zip(columns, kinds))))


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, to hold little beside it in memory."""
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))
