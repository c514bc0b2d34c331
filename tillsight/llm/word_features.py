"""Split texts into words and compute hashed full-word and prefix features for each distinct word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillsight.llm.tasks import lengths_to_offsets, split_by_size

# Ordered from most to least specific. Prefixes let inflected and unseen forms share features with their stem.
PREFIX_LENGTHS = (7, 6, 5, 4, 3)
PASSAGE_CHARACTERS = 2**18

_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_BOUNDARY_PATTERN = re.compile(r"\W|\Z")


def split_passages(text: str) -> Iterator[tuple[int, str]]:
    """Split a long text at word boundaries into passages of bounded length, yielding (offset, passage) pairs."""
    start = 0
    while start < len(text):
        end = _WORD_BOUNDARY_PATTERN.search(
            text, start + PASSAGE_CHARACTERS, start + 2 * PASSAGE_CHARACTERS
        ).start()
        yield start, text[start:end]
        start = end


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored as flat arrays."""

    borders: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    starts: np.ndarray  # offset of each word within its text, in code points
    ends: np.ndarray
    kinds: np.ndarray  # row index into `features` for each word
    features: np.ndarray  # full-word hash and prefix hashes for each distinct word

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.borders) - 1, dtype=np.int32), np.diff(self.borders)
        )


class WordTokenizer:
    """Case-insensitive tokenizer that extracts runs of alphanumeric characters in any script."""

    def __init__(self):
        code_points = np.arange(0x110000, dtype=np.uint32)
        self._folded = np.where(
            np.strings.isalnum(code_points.view("U1")), code_points, 0
        )
        uppercase = np.flatnonzero(np.strings.isupper(self._folded.view("U1")))
        self._folded[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _read_run(self, texts: Sequence[str]) -> WordBatch:
        """Tokenise one batch, hashing all words at once from the prefix sums of a polynomial rolling hash."""
        chars = self._folded.take(
            np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        )
        if len(self._powers) < len(chars):
            bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            self._powers, self._inverses = (
                np.full(2 * len(chars), base, np.uint64).cumprod() for base in bases
            )
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * self._powers[: len(chars)], out=sums[1:])
        boundaries = np.flatnonzero(np.diff(chars != 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]

        word_ids, word_hashes = pd.factorize(
            (sums[ends] - sums[starts]) * self._inverses[starts]
        )
        unique_idx = np.empty(len(word_hashes), np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        offsets = starts[unique_idx, None]
        lengths = np.array(PREFIX_LENGTHS)
        prefix_hashes = (
            sums[np.minimum(offsets + lengths, ends[unique_idx, None])] - sums[offsets]
        ) * self._inverses[offsets]
        features = np.column_stack(
            [
                word_hashes,
                prefix_hashes * np.uint64(_HASH_BASE) + lengths.astype(np.uint64),
            ]
        )

        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text_bounds = np.searchsorted(starts, text_starts)
        shift = np.repeat(text_starts[:-1], np.diff(text_bounds))
        return WordBatch(
            text_bounds,
            *(arr.astype(np.int32) for arr in (starts - shift, ends - shift, word_ids)),
            features,
        )

    def read(self, texts: Sequence[str]) -> WordBatch:
        """Tokenise the texts in size-bounded batches and merge the results."""
        batches = [
            self._read_run(texts[a:b])
            for a, b in split_by_size(
                [len(text) + 1 for text in texts], PASSAGE_CHARACTERS
            )
        ]
        if len(batches) < 2:
            return batches[0] if batches else self._read_run([])
        features = np.concatenate([batch.features for batch in batches])
        _, unique_idx, merged_ids = np.unique(
            features[:, 0], return_index=True, return_inverse=True
        )
        id_maps = np.split(
            merged_ids.astype(np.int32),
            lengths_to_offsets([len(batch.features) for batch in batches])[1:-1],
        )
        return WordBatch(
            lengths_to_offsets(
                np.concatenate([np.diff(batch.borders) for batch in batches])
            ),
            np.concatenate([batch.starts for batch in batches]),
            np.concatenate([batch.ends for batch in batches]),
            np.concatenate(
                [id_map[batch.kinds] for id_map, batch in zip(id_maps, batches)]
            ),
            features[unique_idx],
        )
