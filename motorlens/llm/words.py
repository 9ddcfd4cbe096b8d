"""Token ids of whole texts with one tokenizer call per distinct word.

Tokenizers that drop white space (word-end BPE vocabularies) encode every blank-separated
word on its own, so a batch of texts needs each distinct word only once. Splitting, finding
the distinct words and putting the ids back in order are Arrow and numpy array operations;
the tokenizers library is asked for the words that no earlier batch held.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters that normalization leaves alone but for their case, then at most one mark.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
BLANK = re.compile(rb"[\x20\x09-\x0D]")
SLICE_BYTES = 2 << 20
WORD_BYTES = 230  # what one stored word takes in Python


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """One tokenizer for each Python worker; Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with at most ``most_bytes`` of text, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, stop
        start = stop


def text_parts(text: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cuts the one text of an array at white space, so that the parts have the same words.

    Parts have about ``most_bytes``, or as many as a longer word needs.
    """
    if pc.binary_length(text)[0].as_py() <= most_bytes:
        yield text
        return
    whole, start = text[0].as_buffer().to_pybytes(), 0
    while start < len(whole):
        blank = BLANK.search(whole, start + most_bytes)
        stop = blank.end() if blank else len(whole)
        yield pa.array([whole[start:stop]], pa.large_binary()).cast(pa.large_string())
        start = stop


class WordEncoder:
    """Encodes text columns exactly as ``tokenizer.encode(text, add_special_tokens=False)``.

    Ids of words are kept for later texts, in about ``most_bytes``: when newer words fill half of
    that, the older half goes, but for words that came up again. Make one encoder for each task,
    so that its store ends with the task. A tokenizer that keeps white space is detected by a
    probe and encodes whole texts instead.
    """

    def __init__(self, path: str, most_bytes: int = 16 << 20):
        self.tokenizer = load_tokenizer(path)
        self.most_words = most_bytes // WORD_BYTES // 2
        self.splits = all(
            self._whole(a + b) == self._whole(a) + self._whole(b.strip())
            for a, b in (("ab,", " cd"), ("x", "\n\n y"), ("The", "  the"), ("1", " 2"))
        )
        pieces = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in PLAIN_LETTERS} if self.splits else {}
        self.letters = str.maketrans(pieces)
        self.plain = self.splits and all(
            self._whole(f"B{c.upper() if len(c.upper()) == 1 else c}{c}") == self._letters(f"b{c}{c}") for c in PLAIN_LETTERS if c != "ÿ"
        )
        self.marks = {m: self._packed(self._whole(m)) if m else b"" for m in ("", ".", ",")}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def _stored(self, word: str) -> bytes | None:
        ids = self.words.get(word)
        if ids is None and (ids := self.older.get(word)) is not None:
            self.words[word] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a text without white space."""
        ids = self._stored(chunk)
        if ids is not None:
            return ids
        plain = PLAIN_WORD.fullmatch(chunk) if self.plain else None
        word = plain[1].lower() if plain else chunk
        ids = self._stored(word)
        if ids is None:
            ids = self.words[word] = self._packed(self._letters(word) if plain else self._whole(word))
        return ids + self.marks[plain[2]] if plain else ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end (n + 1 offsets).
        A null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.splits:
            each = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in each], dtype=np.int64)]).astype(np.int64)
            return np.fromiter((i for x in each for i in x), np.uint32, int(ends[-1])), ends
        if len(texts) == 1:  # perhaps a very long one
            ids = np.concatenate([self._encode(part)[0] for part in text_parts(texts)])
            return ids, np.array([0, len(ids)], np.int64)
        return self._encode(texts)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = pc.ascii_split_whitespace(texts)
        bounds = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        coded = chunks.flatten().dictionary_encode()
        if len(self.words) > self.most_words:
            self.words, self.older = {}, self.words
        packed = [self._chunk(c) for c in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        store = np.frombuffer(b"".join(packed), np.uint32)
        ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        slot = coded.indices.to_numpy()
        start, size = ends[slot], ends[slot + 1] - ends[slot]
        after = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        take = np.repeat(start - after[:-1], size) + np.arange(after[-1])
        return store[take], after[bounds]

    def encode_closed(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with ``end_id`` after each text's ids."""
        ids, ends = self.encode(texts)
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
