"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillsight.llm.tasks import lengths_to_offsets, concat_ranges

SPACE = 0x20
WORD_BOUNDARY_MARKER = "▁"


class NormalisedBytes(NamedTuple):
    """Normalised bytes, their source offsets, and the number of leading source bytes mapped to single spaces."""

    result: np.ndarray
    origins: np.ndarray
    blank_start: int


class CharacterMap:
    """A compiled character map: the size of a double-array trie, the trie, and its NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._jump = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_a_key = units & 0x100 != 0
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_keys(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and replacement offset of the longest trie match at every character."""
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jump[0])
        depth = 0
        nul_terminated = np.append(source, np.uint8(0))
        while len(active):
            byte = nul_terminated[starts[active] + depth]
            nodes ^= byte
            has_transition = (self._label[nodes] == byte) & (byte != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_a_key[nodes]
            nodes ^= self._jump[nodes]
            lengths[active[is_terminal]], values[active[is_terminal]] = (
                depth,
                self._value[nodes[is_terminal]],
            )
        return lengths, values

    def rewrite(self, source: np.ndarray, starts: np.ndarray) -> NormalisedBytes:
        """Apply longest-match replacements from left to right, given the start offset of each source character."""
        char_widths = np.diff(starts, append=len(source))
        match_lengths, values = self._longest_keys(source, starts)
        keep_mask = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > char_widths):
            if keep_mask[i]:
                keep_mask[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = False
        starts = starts[keep_mask]
        char_widths = char_widths[keep_mask]
        values = values[keep_mask]
        is_mapped = match_lengths[keep_mask] > 0

        sizes = np.where(
            is_mapped,
            self._terminators[np.searchsorted(self._terminators, values)] - values,
            char_widths,
        )
        result = np.empty(sizes.sum(), np.uint8)
        is_replaced = np.repeat(is_mapped, sizes)
        result[is_replaced] = self._replacements[
            concat_ranges(values[is_mapped], sizes[is_mapped])
        ]
        result[~is_replaced] = source[
            concat_ranges(starts[~is_mapped], sizes[~is_mapped])
        ]
        non_space_indices = np.flatnonzero(
            (sizes != 1)
            | (np.append(result, 0)[lengths_to_offsets(sizes)[:-1]] != SPACE)
        )
        return NormalisedBytes(
            result,
            np.repeat(starts, sizes),
            starts[non_space_indices[0]] if len(non_space_indices) else len(source),
        )


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's optional character map and its two whitespace rules."""

    character_map: CharacterMap | None
    adds_leading_space: bool
    squeezes_spaces: bool

    def normalise(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalise valid UTF-8, returning the bytes and their source offsets, including a final end offset.

        Each byte maps to the start of the character or trie key that produced it. Word boundaries are output as
        plain spaces.
        """
        result, source_offsets, leading_space_bytes = self._mapped(text)
        if self.squeezes_spaces:
            is_space = result == SPACE
            follows_text_in_replacement = (
                np.maximum.accumulate(np.where(is_space, -1, source_offsets))
                == source_offsets
            )
            is_extra_space = (
                is_space
                & np.concatenate([[True], is_space])[:-1]
                & ~follows_text_in_replacement
            )
            result = result[~is_extra_space]
            source_offsets = source_offsets[~is_extra_space]
        if WORD_BOUNDARY_MARKER.encode() in result.tobytes():
            result, source_offsets = _replace_markers_with_spaces(
                result, source_offsets
            )
        source_offsets = np.append(source_offsets, np.int32(len(text)))
        if self.adds_leading_space and text:
            start = leading_space_bytes if self.squeezes_spaces else 0
            result = np.append(np.uint8(SPACE), result)
            source_offsets = np.append(np.int32(start), source_offsets)
        length = (
            len(result.tobytes().rstrip(b" ")) if self.squeezes_spaces else len(result)
        )
        return result[:length], source_offsets[: length + 1]

    def _mapped(self, text: bytes) -> NormalisedBytes:
        source = np.frombuffer(text, np.uint8)
        is_continuation = source & 0xC0 == 0x80
        if self.character_map is not None:
            return self.character_map.rewrite(
                source, np.flatnonzero(~is_continuation).astype(np.int32)
            )
        source_offsets = np.arange(len(source), dtype=np.int32)
        continuation_indices = np.flatnonzero(is_continuation)
        for _ in range(3):
            source_offsets[continuation_indices] = source_offsets[
                continuation_indices - 1
            ]
        return NormalisedBytes(
            source, source_offsets, len(text) - len(text.lstrip(b" "))
        )


def _replace_markers_with_spaces(
    text: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each literal word boundary marker with a space, since the model treats them identically."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_starts = np.flatnonzero(
        (text[:-2] == first) & (text[1:-1] == second) & (text[2:] == third)
    )
    text = text.copy()
    continuation_indices = np.concatenate([marker_starts + 1, marker_starts + 2])
    text[marker_starts] = SPACE
    return np.delete(text, continuation_indices), np.delete(
        source_offsets, continuation_indices
    )
