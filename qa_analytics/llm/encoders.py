"""Encodes text by public tokenizer files, with the bytes that each token stands for."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from qa_analytics.llm.packing import SPLIT_PATTERN

#: Distinct words whose tokens a worker remembers.
CACHE_WORDS = 400_000

# White space by the Unicode property, and a word with the white space before it.
_WHITE = r"\t-\r \x85\xa0  -     　"
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Letters of scripts that every version of Unicode knows, before a space or common punctuation.
_AFTER_LETTER = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ʯΑ-Ωα-ωА-яぁ-ゔァ-ヺ一-龥가-힣])(?=[\t-\r !-/:-@\[-`{-~、。])")


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes are
    numbered from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _library_encoder(path: str) -> Callable[[str], list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda word: tokenizer.encode(word, add_special_tokens=False).ids


def _merge_order_encoder(model: dict, tokens: dict[int, bytes]) -> Callable[[str], list[int]] | None:
    """A faster encoder with the same ids, if the vocabulary is numbered in the order of its merges."""
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    numbers = [model["vocab"][token] for token in merged]
    if numbers != sorted(set(numbers)) or sum(len(token) == 1 for token in tokens.values()) < 256:
        return None
    kept = {*numbers, *(i for i, token in tokens.items() if len(token) == 1)}
    ranks = {tokens[i]: i for i in kept}
    return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class ByteLevelEncoder(dict):
    """A byte-level tokenizer file (``.json``), remembering the tokens of each distinct word.

    ``marks`` says whether entries added by hand, such as an end-of-text mark, get
    their own ids where a text holds them, as is the library's default.

    The split pattern never joins a letter to a space or punctuation after it, and
    what it does from there on depends only on the text that follows. So every such
    place is a stable boundary, unless an entry added by hand could reach across.
    """

    #: Bytes that the tokenizer puts before a text.
    lead = 0

    def __init__(self, path: str, marks: bool = True, cache_words: int = CACHE_WORDS) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        byte_of = _byte_characters()
        tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in parts["model"]["vocab"].items()}
        self._encode = _merge_order_encoder(parts["model"], tokens) or _library_encoder(path)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]} if marks else {}
        tokens |= {i: content.encode() for content, i in added.items()}
        #: The bytes of each id, and their number.
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array(list(map(len, self.tokens)), dtype=np.int64)
        self._added = {content: np.uint32(i).tobytes() for content, i in added.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self._within_added = {pair for content in added for pair in pairwise(content)}
        self._most = cache_words

    def __missing__(self, word: str) -> bytes:
        coded = self[word] = np.array(self._encode(word), dtype=np.uint32).tobytes()
        return coded

    def plain(self, text: str) -> str:
        """``text`` as the tokenizer sees it."""
        return text

    def ids(self, text: str) -> np.ndarray:
        if len(self) > self._most:
            self.clear()
        # Text on either side of an added entry is split into words on its own, as the tokenizer does.
        coded = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self._added:
                coded.append(self._added[part])
            else:
                coded.extend(map(self.__getitem__, _WORD.findall(part)))
        return np.frombuffer(b"".join(coded), dtype=np.uint32)

    def stable(self, text: str) -> list[int]:
        """Places in ``text`` where a token ends whatever stands around it."""
        places = [m.start() for m in _AFTER_LETTER.finditer(text)]
        return [i for i in places if (text[i - 1], text[i]) not in self._within_added]


class PieceEncoder:
    """A SentencePiece model file (``.model``) of the merge type.

    A merge joins two characters only if some piece holds them side by side. Between
    any other two characters there is a stable boundary. The model can't tell a space
    from the mark that stands for it.
    """

    lead = 1

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i).replace("▁", " ") for i in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)
        ]
        self.sizes = np.array(list(map(len, self.tokens)), dtype=np.int64)
        self._joined = {pair for piece in pieces for pair in pairwise(piece)}

    def plain(self, text: str) -> str:
        """``text`` as the tokenizer sees it."""
        return text.replace("▁", " ")

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), dtype=np.uint32)

    def stable(self, text: str) -> list[int]:
        """Places in ``text`` where a token ends whatever stands around it."""
        return [i for i, pair in enumerate(pairwise(text), 1) if pair not in self._joined]


def encoder(path: str, marks: bool = True, cache_words: int = CACHE_WORDS) -> ByteLevelEncoder | PieceEncoder:
    """The encoder for a tokenizer file, by its ending."""
    return ByteLevelEncoder(path, marks, cache_words) if path.endswith(".json") else PieceEncoder(path)
