"""Text encoding with the tokenizers library, using a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillsight.llm.tasks import split_by_size
from tillsight.llm.vocabularies import WordCache, unpack_token_ids

_BYTES_PER_LOOKUP = 4 * 2**20
_PROBE_TEXT = "  One word,\tit's  2 - or 34 MORE!?\n\nÉtéß, ríoàÿ.\x0b中文\x0c.\r\nx "

# A plain word is Latin letters with optional trailing punctuation. Words with a dotted I (two characters when
# lowercased) or an apostrophe (which starts a contraction) fall back to the full tokenizer.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
).replace("İ", "")
_PUNCTUATION = string.punctuation.replace("'", "")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(0x100)
]


class TextEncoder:
    """A tokenizer wrapper with two fast paths, each enabled only if it matches the tokenizer's ids on a probe text.

    If the tokenizer splits on whitespace and discards it, texts are encoded through a word-level cache. If it only
    lowercases plain words and splits off their punctuation, that preprocessing is done here. Variants of a word
    then share one cache entry and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._parts = WordCache(self._encode_words), WordCache(
            self._merge_parts
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(f"a{token.content}." for token in added_tokens)]
        )
        fast_paths = (self._pack_mostly_plain, self._words.packed)
        expected_ids = self._encode_text(probe)
        self._pack = next(
            (
                pack
                for pack in fast_paths
                if unpack_token_ids(pack(pa.array(probe.split())))[0].tolist()
                == expected_ids
            ),
            None,
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = encoded.ids
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]

    def _merge_parts(self, parts: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for part in parts:
            byte_encoded = (
                part
                if part.isascii()
                else part.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            yield [token.id for token in tokenize(byte_encoded)]

    def _pack_mostly_plain(self, words: pa.Array) -> pa.LargeBinaryArray:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        suffixes = pc.utf8_ltrim(unique_words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        packed = pc.binary_join_element_wise(
            self._parts.packed(
                pc.if_else(
                    is_plain,
                    pc.utf8_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
                    "",
                )
            ),
            self._parts.packed(pc.if_else(is_plain, suffixes, "")),
            self._words.packed(pc.if_else(is_plain, "", unique_words)),
            pa.scalar(b"", pa.large_binary()),
        )
        return packed.take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""
        if self._pack is None:
            yield from (
                np.array(self._encode_text(text.as_py()), np.int32) for text in texts
            )
            return
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_LOOKUP
        ):
            words = pc.ascii_split_whitespace(texts[start:end])
            ids, offsets = unpack_token_ids(self._pack(words.flatten()))
            yield from (
                ids[token_start:token_end]
                for token_start, token_end in pairwise(offsets[words.offsets])
            )
