"""Locate tokenizer files and cache token ids by word to avoid repeated encoding."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillsight.llm.tasks import flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_BATCH = 4096


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename)


def unpack_token_ids(packed_ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all words and the offsets of the word boundaries."""
    data, byte_offsets = flatten_bytes(packed_ids)
    return data.view(np.int32), byte_offsets // 4


class WordCache:
    """Cache of token ids by word, for tokenizers whose tokens never cross a word boundary.

    Once full, the cache stops adding entries; nothing is evicted.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def packed(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return each word's token ids packed as 32-bit integers."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, unique_words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            batch_indices = cache_misses[start : start + _WORDS_PER_BATCH]
            new_words = [unique_words[index] for index in batch_indices]
            for index, word, ids in zip(
                batch_indices, new_words, self._encode(new_words), strict=True
            ):
                packed_ids[index] = array("i", ids).tobytes()
                if (
                    len(word) <= _MAX_CACHED_WORD_LENGTH
                    and len(self._known) < self._capacity
                ):
                    self._known[word] = packed_ids[index]
        return pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack_token_ids(self.packed(words))
