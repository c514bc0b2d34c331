"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Text is normalised here with the model's compiled character map, recording the source offset of every byte. The
sentencepiece library then only segments the normalised words. Pieces cover the normalised text contiguously, so
their boundaries can be mapped through the recorded offsets to spans in the source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillsight.llm.documents import document_id, valid_text
from tillsight.llm.piece_normaliser import (
    SPACE,
    WORD_BOUNDARY_MARKER,
    CharacterMap,
    Normaliser,
)
from tillsight.llm.tasks import (
    PerWorker,
    build_list_array,
    map_columns,
    lengths_to_offsets,
)
from tillsight.llm.vocabularies import WordCache

# Protobuf field numbers in the model file: the trainer and normaliser specs, then the fields of each.
_TRAINER, _NORMALISER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2

# Appending this to a model overrides its normaliser: no character map, leading space or whitespace collapsing.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"

# Segmenting a word is cheap, so only the most common words are worth caching.
_WORD_CACHE_SIZE = 170_000


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]


def _parse_model_settings(model: bytes) -> tuple[dict, dict]:
    """Parse the trainer and normaliser specs, rejecting models whose piece lengths cannot be determined."""
    specs = {_TRAINER: {}, _NORMALISER: {}}
    for field, content in _iter_protobuf_fields(model):
        if field in specs:
            specs[field].update(_iter_protobuf_fields(content))
    trainer_spec, normaliser_spec = specs.values()
    if (
        not trainer_spec.get(_BYTE_FALLBACK)
        or trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normaliser_spec.get(_ESCAPE_SPACES, 1)
    ):
        raise ValueError(
            "The model must have byte fallback and mark the starts of words."
        )
    return trainer_spec, normaliser_spec


class PieceCodec:
    """Encodes and decodes small batches of texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        trainer_spec, normaliser_spec = _parse_model_settings(model)
        character_map = (
            CharacterMap(normaliser_spec[_CHARACTER_MAP])
            if normaliser_spec.get(_CHARACTER_MAP)
            else None
        )
        self._normaliser = Normaliser(
            character_map,
            normaliser_spec.get(_LEADING_SPACE, 1),
            normaliser_spec.get(_SQUEEZE_SPACES, 1),
        )
        self._processor = SentencePieceProcessor(model_proto=model)
        segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALISER_SPEC
        )
        self._words = WordCache(
            lambda words: segmenter.encode(words, num_threads=1), _WORD_CACHE_SIZE
        )

        pieces = [
            segmenter.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            for piece_id in range(len(segmenter))
        ]
        widths = (
            1 if segmenter.is_byte(piece_id) else len(piece.encode())
            for piece_id, piece in enumerate(pieces)
        )
        self._widths = np.fromiter(widths, np.int32)
        self._by_word = trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )

    def _segment(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Segment normalised texts into ids. If no merge can cross a word boundary, each word is segmented once."""
        content = np.concatenate(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (content[1:] == SPACE) & (content[:-1] != SPACE)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        ids, word_offsets = self._words.encode(words)
        return [
            ids[start:end]
            for start, end in pairwise(
                word_offsets[np.searchsorted(boundaries, text_offsets)]
            )
        ]

    def encode(self, texts: Sequence[bytes]) -> list[pa.ListArray]:
        """Encode texts as columns of ids, starts and ends. Each text ends with the EOS id, which has an empty span."""
        normalised, offset_maps = zip(*map(self._normaliser.normalise, texts))
        eos_id = np.array([self._processor.eos_id()], np.int32)
        ids, starts, ends = [], [], []
        for piece_ids, source_offsets in zip(self._segment(normalised), offset_maps):
            boundaries = source_offsets.take(
                lengths_to_offsets(self._widths.take(piece_ids))
            )
            ids += [piece_ids, eos_id]
            starts += [boundaries]
            ends += [boundaries[1:], boundaries[-1:]]
        row_offsets = lengths_to_offsets([len(boundaries) for boundaries in starts])
        return [
            build_list_array(np.concatenate(column), row_offsets)
            for column in (ids, starts, ends)
        ]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids with the sentencepiece library."""
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_pylist()
        return [
            self._processor.decode(values[start:end])
            for start, end in pairwise(offsets)
        ]


def _create_worker_codec(df: DataFrame, model_path: str) -> PerWorker[PieceCodec]:
    model = Path(model_path).read_bytes()
    _parse_model_settings(model)
    return PerWorker(df.sparkSession, PieceCodec, model)


def encode_pieces(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, SentencePiece ``ids`` ending in EOS, and each piece's UTF-8 byte span.

    The spans, given by ``starts`` and ``ends``, are contiguous. When several pieces share a source character, the
    last gets its span and the others get empty spans. `round_trip` adds the ``decoded`` text in the same pass.
    A null or empty text encodes to just the EOS id. Duplicate rows and rows with null ids are encoded normally,
    and empty input produces empty output. No shuffle is required.
    """
    codec = _create_worker_codec(documents, model_path)

    def encode_batch(texts: pa.Array) -> list:
        columns = codec.get().encode(texts.to_pylist())
        return [*columns, codec.get().decode(columns[0])] if round_trip else columns

    texts = documents.select(document_id(), valid_text().cast("binary").alias("text"))
    return map_columns(
        texts,
        ["text"],
        encode_batch,
        f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null lists count as empty; null ids are skipped."""
    codec = _create_worker_codec(encoded, model_path)
    ids = array_compact(coalesce(col("ids").cast("array<int>"), array())).alias("ids")
    return map_columns(
        encoded.select(document_id(), ids),
        ["ids"],
        lambda id_lists: [codec.get().decode(id_lists)],
        "text string",
    )
