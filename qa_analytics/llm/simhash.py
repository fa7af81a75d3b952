"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes of
its word shingles. Documents whose fingerprints differ in at most four bits are
linked, and links are followed transitively.

Finding those pairs without comparing all of them: the fingerprint is cut into
segments of 22, 21 and 21 bits, each read as a word of the perfect [23, 12]
Golay code. Two words that differ in at most two bits always share a codeword
within distance four of both, and a word has at most six such codewords. With
at most four differing bits in all, one of these holds:

* every segment differs in at most two bits: the documents share a triple of
  codewords (a 36-bit key);
* one segment differs in three or four bits: of the two others one is equal and
  one differs in at most a bit, so they share a segment and a codeword (a 33- or
  34-bit key).

Fingerprints meet by key and every meeting is verified on all 64 bits, so the
result is exact. Unrelated fingerprints rarely share keys this long, which keeps
the number of comparisons close to linear in the number of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.operators.graph import connected_components
from qa_analytics.sources.tables import load

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the [23, 12] Golay code.
GENERATOR = 0b110001110101
#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Hashes whose bits are counted at a time, so that memory does not follow the text's length.
HASHES_AT_ONCE = 1 << 16

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends + 1 - lengths
    size = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        part = spans[at : at + HASHES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def _syndromes() -> np.ndarray:
    """Remainder of each single bit of a 23-bit word modulo the generator."""
    out = np.zeros(23, dtype=np.int64)
    for i in range(23):
        r = 1 << i
        for top in range(i, 10, -1):
            if r >> top & 1:
                r ^= GENERATOR << (top - 11)
        out[i] = r
    return out


def _linear(columns: np.ndarray) -> np.ndarray:
    """XOR of the columns picked by each number below 2 ** len(columns)."""
    table = np.zeros(1, dtype=np.int64)
    for c in columns:
        table = np.concatenate([table, table ^ c])
    return table


class GolayNeighbours:
    """The codewords within distance four of any 23-bit word: one or six of them."""

    def __init__(self) -> None:
        single = _syndromes()
        self._low, self._high = _linear(single[:12]), _linear(single[12:])
        errors: dict[int, list[int]] = {s: [] for s in range(2048)}
        patterns = [(0, 0)]
        for weight in range(5):
            for e, s in patterns:
                errors[s].append(e)
            patterns = [
                (e | 1 << i, s ^ int(single[i])) for e, s in patterns for i in range(e.bit_length(), 23)
            ]
        self.errors = np.full((2048, 6), -1, dtype=np.int64)
        for s, found in errors.items():
            self.errors[s, : len(found)] = found

    def indices(self, words: np.ndarray) -> np.ndarray:
        """12-bit codeword indices, one row of six per word, -1 where there are fewer."""
        syndrome = self._low[words & 0xFFF] ^ self._high[words >> 12]
        error = self.errors[syndrome]
        return np.where(error < 0, -1, (words[:, None] ^ error) >> 11)


def _segments(fps: np.ndarray) -> list[np.ndarray]:
    return [((fps >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]


def _pair_tag(i: int, j: int) -> int:
    return 1 + 2 * i + (j if j < i else j - 1)


def _pair_key(i: int, j: int, exact: np.ndarray, code: np.ndarray) -> np.ndarray:
    return (_pair_tag(i, j) << 40) | (exact << 12) | code


def bucket_keys(fps: np.ndarray, golay: GolayNeighbours) -> tuple[np.ndarray, np.ndarray]:
    """(row number, key) of every key of each fingerprint."""
    seg = _segments(fps)
    near = [golay.indices(s) for s in seg]
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    triple = np.where((a < 0) | (b < 0) | (c < 0), -1, (a << 24) | (b << 12) | c).reshape(len(fps), -1)
    pairs = [
        np.where(near[j] < 0, -1, _pair_key(i, j, seg[i][:, None], near[j]))
        for i in range(3) for j in range(3) if i != j
    ]
    keys = np.concatenate([triple, *pairs], axis=1)
    row, col = np.nonzero(keys >= 0)
    return row, keys[row, col]


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per row the first codeword of ``x`` that is also in ``y``; -1 if there is none."""
    shared = ((x[:, :, None] == y[:, None, :]) & (x[:, :, None] >= 0)).any(axis=2)
    return np.where(shared.any(axis=1), x[np.arange(len(x)), shared.argmax(axis=1)], -1)


def meeting_key(low: np.ndarray, high: np.ndarray, golay: GolayNeighbours) -> np.ndarray:
    """The one shared key under which a linked pair is reported, though it meets under many."""
    sl, sh = _segments(low), _segments(high)
    wrong = [np.bitwise_count(x ^ y) for x, y in zip(sl, sh)]
    code = [_first_shared(golay.indices(x), golay.indices(y)) for x, y in zip(sl, sh)]
    key = np.full(len(low), -1, dtype=np.int64)
    for i in range(3):
        for j in range(3):
            if i != j:
                fits = (key < 0) & (wrong[i] == 0) & (wrong[j] <= 1)
                key = np.where(fits, _pair_key(i, j, sl[i], code[j]), key)
    even = (wrong[0] <= 2) & (wrong[1] <= 2) & (wrong[2] <= 2)
    return np.where(even, (code[0] << 24) | (code[1] << 12) | code[2], key)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fps.view(np.int64)})

    return run


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    golay = GolayNeighbours()
    for b in batches:
        for at in range(0, len(b), 4096):
            fps = b["fp"].to_numpy()[at : at + 4096]
            row, key = bucket_keys(fps.view(np.uint64), golay)
            yield pd.DataFrame({"key": key, "fp": fps[row]})


def _verified(max_bits: int):
    """Links among fingerprints that arrive sorted by key, each reported once."""

    def links(key: np.ndarray, fp: np.ndarray, golay: GolayNeighbours) -> Iterator[pd.DataFrame]:
        left = np.arange(len(key))
        step = 1
        while True:
            left = left[left + step < len(key)]
            left = left[key[left] == key[left + step]]
            if not len(left):
                return
            close = left[np.bitwise_count(fp[left] ^ fp[left + step]) <= max_bits]
            if len(close):
                a, b = fp[close], fp[close + step]
                low, high = np.minimum(a, b), np.maximum(a, b)
                mine = meeting_key(low, high, golay) == key[close]
                if mine.any():
                    yield pd.DataFrame({"src": low[mine].view(np.int64), "dst": high[mine].view(np.int64)})
            step += 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        golay = GolayNeighbours()
        key, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            key = np.concatenate([key, b["key"].to_numpy()])
            fp = np.concatenate([fp, b["fp"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole:
                yield from links(key[:whole], fp[:whole], golay)
                key, fp = key[whole:], fp[whole:]
        yield from links(key, fp, golay)

    return run


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, fingerprint, component_id)``, one row per input row.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest ``doc_id`` that links reach, the row's own included. Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows share a fingerprint and so a component; a null ``doc_id`` is
    kept and never chosen as ``component_id`` unless all of its component are null.
    ``max_bits`` may be 0 to 4, the distance that the keys cover.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    prints = stored(
        docs.select("doc_id", "text").mapInPandas(_fingerprints(shingle), "doc_id long, fp long"), "simhash"
    )
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select("fp").mapInPandas(_keyed, "key long, fp long")
    edges = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(
        _verified(max_bits), "src long, dst long"
    )
    linked = connected_components(edges).select(F.col("node").alias("fp"), F.col("component").alias("group"))
    groups = distinct.join(linked, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    first = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    label = groups.join(first, "group").select("fp", "component_id")
    return prints.join(label, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_groups(load(spark, sf_dir, "documents"))
