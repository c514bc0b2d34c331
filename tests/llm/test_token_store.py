"""Tests comparing wavelet matrices with NumPy arrays and the token store with the reference tokenizer."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    table,
)
from tillsight.llm import presets, queries
from tillsight.llm.text_encoder import TextEncoder
from tillsight.llm.token_store import TokenStore
from tillsight.llm.vocabularies import WordCache, vocabulary_path
from tillsight.llm.wavelet_matrix import WaveletMatrix

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\u0085\u00a0aZé\u0301Σİ.,'1<|\x01",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("length", "largest"),
    [(0, 1), (1, 0), (1023, 1), (1024, 5), (2049, 70_000), (50_000, 2)],
)
def test_wavelet_matrix_access_count_and_positions_match_numpy(length, largest):
    values = np.random.default_rng(length).integers(largest + 1, size=length)
    matrix = WaveletMatrix.of(values)
    assert (matrix.values() == values).all() and (
        matrix.access(np.arange(length)) == values
    ).all()
    for value in {0, largest, largest + 1, 2**40, -1, *values[:3].tolist()}:
        assert list(matrix.positions(value)) == list(np.flatnonzero(values == value))
        assert (
            matrix.count(value, length // 2) == (values[: length // 2] == value).sum()
        )


@pytest.fixture(scope="module", params=[presets.WORD_TOKENIZER, "byte_bpe_50k.json"])
def pair(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(texts=EDGE_CASE_TEXTS[1:])
@example(
    texts=[
        f"{char} a{char}b!? ab{char} ab.{char}{char}" for char in map(chr, range(0x200))
    ]
)
def test_encoder_matches_reference_tokenizer(pair, texts):
    encoder, tokenizer = pair
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(ids) for ids in encoder.encode(pa.array(texts))] == expected


def test_full_cache_returns_all_ids_and_encodes_only_misses():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or [list(word.encode()) for word in words],
        capacity=1,
    )
    for _ in range(2):
        ids, offsets = cache.encode(pa.array(["ab", "c", "ab", ""]))
        assert (list(ids), list(offsets)) == (list(b"abcab"), [0, 2, 3, 5, 5])
    assert misses == ["ab", "c", "", "c", ""]


def test_store_reads_counts_and_locates_tokens_in_edge_case_rows(
    spark, tmp_path, many_partitions
):
    path = vocabulary_path(presets.WORD_TOKENIZER)
    rng = random.Random(0)
    rows = make_edge_case_rows(long_words=20_000) + [
        (doc_id, generate_text(rng, 50)) for doc_id in range(100, 160)
    ]
    TokenStore.write(
        documents(spark, rows), path, str(tmp_path), end_id=1, shard_tokens=500
    )
    store = TokenStore(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(path)

    stored_rows = sorted(
        store.with_start(store.documents()).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4") for row in stored_rows]
    expected = (
        (key, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for key, text in rows
    )
    assert to_multiset(
        (row.doc_id, *doc_tokens.tolist()) for row, doc_tokens in zip(stored_rows, ids)
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (key for key, _ in rows), key=lambda key: (key is not None, key)
    )
    assert [row.start for row in stored_rows] == list(
        np.cumsum([0, *map(len, ids[:-1])])
    )
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet"))) == store.manifest.count() > 10
    )

    sequence = np.concatenate(ids)
    top_token = int(np.bincount(sequence).argmax())
    counts = {token: (sequence == token).sum() for token in (1, top_token, 49_000)}
    assert collect_by_key(store.counts(list(counts)), "token_id", "count") == counts
    occurrences = (
        (row, int(offset))
        for row, doc_tokens in zip(stored_rows, ids)
        for offset in np.flatnonzero(doc_tokens == top_token)
    )
    assert to_multiset(store.occurrences(top_token)) == to_multiset(
        (row.doc_id, offset, row.start + offset) for row, offset in occurrences
    )
    window = collect_by_key(
        store.tokens(len(sequence) - 2000, len(sequence) + 5), "position", "token_id"
    )
    assert window == dict(enumerate(sequence[-2000:], start=len(sequence) - 2000))


def test_empty_input(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []),
        vocabulary_path(presets.WORD_TOKENIZER),
        str(tmp_path),
        end_id=1,
    )
    assert (
        store.with_start(store.documents()).isEmpty() and store.tokens(0, 9).isEmpty()
    )


def test_query_matches_reference_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(vocabulary_path(presets.WORD_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in sorted(table(small_data, "documents", "doc_id", "text")):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert to_multiset(queries.token_files(spark, small_data)) == to_multiset(expected)
