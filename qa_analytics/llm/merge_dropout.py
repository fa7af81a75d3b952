"""Subword encoding with seeded merge-dropout, and its lossless decoding.

A merge-type vocabulary builds a word from characters by merging, best score
first. Here each merge is skipped with a given probability when its turn comes.
The skips are drawn anew for every occurrence of a word, from a hash of the seed,
the document, the word's place in it and the turn. So a word is split in ever
different ways, within a document too, which makes a model robust to segmentation,
while the same seed always gives the same ids again.

The words of many texts take their turns side by side, as rows of arrays. The few
words that are long or hold characters outside the vocabulary are merged one by one.

Text is not normalised: decoding the ids gives back the exact text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession

from qa_analytics.sources.tables import load

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
#: Words of at most this many characters are merged side by side, so many at a time; below 32.
SHORT_CHARS = 16
WORDS_AT_ONCE = 1 << 13
#: Characters of texts that are encoded together.
CHARS_AT_ONCE = 1 << 20
SPACE = "▁"
#: Number of no piece, and the turn of a pair that never merges.
NONE = (1 << 16) - 1
NEVER = NONE << 5

# Runs of letters and runs of other characters, each with the spaces before it.
_LETTERS = re.compile(r"[^\W\d_²]+")
_RUN = re.compile(r" *(?:[^\W\d_²]+|(?:(?! )[\W\d_²])+|)")


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64: the next well-mixed 64-bit number after each of ``x``."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class MergeDropout:
    """Encoder and decoder over the pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.raw: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.raw.append(bytes([int(piece[3:5], 16)]))
                self.ids[piece] = i
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                self.raw.append(piece.replace(SPACE, " ").encode())
                self.ids[piece.replace(SPACE, " ")] = i
                self.rank[piece.replace(SPACE, " ")] = -model.get_score(i)
        if len(self.raw) > NONE:
            raise ValueError(f"the vocabulary may hold at most {NONE} pieces")
        # Pieces numbered in the order in which they are merged, and what each two of them merge into.
        order = sorted(self.rank, key=self.rank.__getitem__)
        place = {piece: i for i, piece in enumerate(order)}
        self._by_place = np.array([self.ids[piece] for piece in order], dtype=np.uint16)
        merges = sorted(
            (place[piece[:i]] << 16 | place[piece[i:]], place[piece])
            for piece in order for i in range(1, len(piece)) if piece[:i] in place and piece[i:] in place
        )
        self._pairs, self._merged = np.array([*merges, (NONE << 16 | NONE, NONE)], dtype=np.uint32).T.copy()
        # By code point: the number of a character's piece, and its kind: 0 space, 1 letter, 2 other.
        self._char = np.full(0x110000, NONE, dtype=np.uint16)
        for piece in filter(lambda p: len(p) == 1, order):
            self._char[ord(piece)] = place[piece]
        self._kind = np.full(0x110000, 2, dtype=np.uint8)
        # Texts may be cut where no piece of the vocabulary reaches across; shorter cuts merge faster.
        if all(map(_RUN.fullmatch, order)):
            for run in _LETTERS.finditer("".join(map(chr, range(0x110000)))):
                self._kind[run.start() : run.end()] = 1
        self._kind[ord(" ")] = 0
        self._seed = seed
        self._bound = np.uint64(min(int(dropout * 2**64), 2**64 - 1))

    def _turn(self, left: np.ndarray, right: np.ndarray, row: np.ndarray | int) -> np.ndarray:
        """When two neighbours merge: the number of the merged piece, then the row of the left one."""
        pair = left << np.uint32(16) | right
        at = np.searchsorted(self._pairs, pair)
        merged = np.where(self._pairs[at] == pair, self._merged[at], np.uint32(NONE))
        return np.where(merged == NONE, NEVER, merged.astype(np.int32) << 5 | row)

    def _merge(self, chars: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray) -> None:
        """Merges the words at ``start``; ``chars`` then holds each piece where it begins, and no piece elsewhere.

        Row r of the arrays holds what begins at the r-th character of each word; one row more stays empty.
        """
        n, rows = len(start), int(length.max()) + 1
        row = np.arange(rows)[:, None]
        inside = row < length
        source = np.where(inside, start + row, 0)
        parts = np.where(inside, chars[source], NONE).astype(np.uint32)
        turns = np.full((rows, n), NEVER, dtype=np.int32)
        turns[:-1] = self._turn(parts[:-1], parts[1:], row[:-1])
        grid, parts, flat = parts, parts.ravel(), turns.ravel()
        cells = np.arange(rows * n)
        after, before = cells + n, cells - n
        before[:n] += rows * n
        for number in range(3 * rows):
            best = turns.min(axis=0)
            word = np.flatnonzero(best < NEVER)
            if not len(word):
                break
            best = best[word]
            here = (best & 31) * n + word
            flat[here] = NEVER
            kept = _mixed(state[word] + np.uint64(number)) >= self._bound
            here, merged = here[kept], (best[kept] >> 5).astype(np.uint32)
            gone, left = after[here], before[here]
            right = after[gone]
            after[here] = right
            # The last part of the longest words has nothing after it but the empty row.
            right = np.where(right < rows * n, right, right - n)
            before[right] = here
            parts[here], parts[gone], flat[gone] = merged, NONE, NEVER
            flat[here] = self._turn(merged, parts[right], here // n)
            flat[left] = self._turn(parts[left], merged, left // n)
        chars[source[inside]] = grid[inside]

    def _long(self, word: str, state: np.ndarray) -> list[int]:
        """Ids of any word, with the same skips; its time is nearly linear in its length."""
        rank, size, turn = self.rank, len(word), 0
        # Every merge adds at most two candidates to the first ones.
        skipped = (_mixed(state + np.arange(3 * size, dtype=np.uint64)) < self._bound).tolist()
        parts: list[str] = list(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(rank[word[a : a + 2]], a, word[a : a + 2]) for a in range(size - 1) if word[a : a + 2] in rank]
        heapq.heapify(agenda)
        while agenda:
            _, a, both = heapq.heappop(agenda)
            b = after[a]
            if b >= size or not parts[a] or parts[a] + parts[b] != both:
                continue
            turn += 1
            if skipped[turn - 1]:
                continue
            parts[a], parts[b] = both, ""
            c = after[a] = after[b]
            if c < size:
                before[c] = a
            for left, right in ((a, c), (before[a], a)):
                if left >= 0 and right < size and (both := parts[left] + parts[right]) in rank:
                    heapq.heappush(agenda, (rank[both], left, both))
        return self._spelled([p for p in parts if p])

    def _spelled(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            # A literal word-boundary sign is kept apart from a space by spelling it in bytes.
            known = self.ids.get(piece)
            if known is None:
                out.extend(self.ids[f"<0x{b:02X}>"] for b in piece.encode("utf-8", "surrogatepass"))
            else:
                out.append(known)
        return out

    def encode_all(self, texts: Sequence[str], documents: Sequence[object]) -> list[np.ndarray]:
        """Ids of each text, which is given a leading space as every word has one.

        ``documents`` name the texts: another name gives other skips.
        """
        if not len(texts):
            return []
        joined = " " + " ".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        begin = np.cumsum(size) - size
        kind = self._kind[points]
        starts = np.ones(len(points), dtype=bool)
        starts[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != 0)
        starts[begin] = True
        start = np.flatnonzero(starts)
        length = np.diff(start, append=len(points))
        first = np.searchsorted(start, begin)
        text = np.repeat(np.arange(len(texts)), np.diff(first, append=len(start)))
        seeds = np.array([xxhash.xxh64_intdigest(str(d), self._seed) for d in documents], dtype=np.uint64)
        state = _mixed(_mixed((np.arange(len(start)) - first[text]).astype(np.uint64)) ^ seeds[text])

        chars = self._char[points]
        alone = (length > SHORT_CHARS) | np.logical_or.reduceat(chars == NONE, start)
        together = np.flatnonzero(~alone)
        together = together[np.argsort(length[together], kind="stable")]
        for at in range(0, len(together), WORDS_AT_ONCE):
            some = together[at : at + WORDS_AT_ONCE]
            self._merge(chars, start[some], length[some], state[some])
        alone = np.flatnonzero(alone)
        chars[_ranges(start[alone], length[alone])] = NONE
        begins = chars != NONE
        ids = self._by_place[chars[begins]]
        ends = np.cumsum(np.add.reduceat(begins, begin, dtype=np.int64))
        if len(alone):
            spelled = [
                self._long(joined[a : a + n], state[w : w + 1])
                for w, a, n in zip(alone.tolist(), start[alone].tolist(), length[alone].tolist())
            ]
            sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
            place = np.cumsum(begins)[start[alone]]
            ids = np.insert(ids, np.repeat(place, sizes), np.concatenate(spelled).astype(np.uint16))
            ends += np.cumsum(np.bincount(text[alone], sizes, len(texts))).astype(np.int64)
        return np.split(ids, ends[:-1])

    def encode(self, text: str, document: object = None) -> np.ndarray:
        """Ids of one text; ``document`` names it."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


@lru_cache(maxsize=1)
def _coder(model_path: str, dropout: float, seed: int) -> MergeDropout:
    """One encoder for all tasks of a worker, so that its tables are built once."""
    return MergeDropout(model_path, dropout, seed)


def encode_documents(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_ids, ids, lossless)``, one row per input row.

    ``lossless`` says that the ids decode to the exact text. Null texts are encoded
    as empty ones; repeated rows get the same ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(model_path, dropout, seed)
        for b in batches:
            # Encoded together up to a total length, so that memory follows the longest text only.
            reached = np.cumsum([len(t or "") for t in b["text"]]) // CHARS_AT_ONCE
            for _, part in b.groupby(reached):
                texts = [t or "" for t in part["text"]]
                ids = coder.encode_all(texts, part["doc_id"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_ids": [len(i) for i in ids],
                    "ids": [i.astype(np.int32) for i in ids],
                    "lossless": [coder.decode(i.tolist()) == t for i, t in zip(ids, texts)],
                }).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_ids long, ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded(doc_id, ids)`` -> ``(doc_id, text)``; null ids give a null text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = MergeDropout(model_path)
        for b in batches:
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "text": [None if i is None else coder.decode(i) for i in b["ids"]]
            })

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def dropout_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded with merge-dropout and decoded again."""
    return encode_documents(load(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
