"""Test secret scanning. All keys, passwords and digests in this file are synthetic."""

import base64
import hashlib
import random
import re
import string
from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, table
from tillsight.llm import presets, queries
from tillsight.llm.secret_scan import SecretScanner, scan_secrets
from tillsight.llm.vocabularies import vocabulary_path

RANDOM_KEY = "q7Zx9KpW2vLr8TbN4mYc6HdJ3sFg"
HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(Path(vocabulary_path(presets.SECRET_VOCABULARY)).read_bytes())


def pattern_spans(text: str) -> list[str]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 PassWd\' : "abcdefgh"', [("assign", 2, 21)]),
        ("secret=1234567 ſecret=12345678 toKen=a".replace("K", "\u212a"), []),
        ("token=token: abcdefgh", []),
        (f"api_key={HEX}", [("assign", 0, 40), ("hex", 8, 40)]),
        ("AKIA12345678901 AKIA123456789012", [("access", 16, 32)]),
        (f"é {RANDOM_KEY}, then", [("random", 2, 30)]),
        (f"apikey={RANDOM_KEY}", [("assign", 0, 35)]),
        (
            "Bearer xkqeuzjo7wvaihqy3zpuxfgo9jqeivzk",
            [("random", 7, 39)],
        ),  # Synthetic test token.
    ],
)
def test_detects_secret_spans(scanner, text, spans):
    assert scanner.spans(text) == spans


@pytest.mark.parametrize(
    "harmless",
    [
        "9f1c2e7a-53b4-4d0e-8a6f-c1d2e3f4a5b6",
        "request_9f1c2e7a-53b4-4d0e-8a6f-c1d2e3f4a5b6",
        hashlib.sha1(b"made up").hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256(b"made up").digest()).decode(),
        "parseHttp2HeaderFromRemoteClient",
        "MAX_CONNECTIONS_PER_HOST_V2",
        "HAVE_BROKEN_PIPE_BUF_2_0",
        "logs/2024-01-31/part-00000007",
        "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123",
        "-" * 40,
    ],
)
def test_ignores_digests_identifiers_and_words(scanner, harmless):
    assert scanner.spans(f"see {harmless} here") == []


def test_detects_random_keys(scanner):
    rng = random.Random(0)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 64))
        )
        for _ in range(500)
    ]
    assert sum(scanner.spans(key) == [("random", 0, len(key))] for key in keys) >= 490
    assert scanner.spans("".join(keys)) == [("random", 0, sum(map(len, keys)))]


@pytest.mark.parametrize(
    ("alphabet", "least"),
    [
        (string.ascii_lowercase, 460),
        (string.ascii_uppercase, 490),
        (string.ascii_uppercase + "234567", 490),
        (string.ascii_lowercase + string.digits, 490),
    ],
)
def test_detects_single_case_random_keys(scanner, alphabet, least):
    rng = random.Random(0)  # The keys are synthetic test data.
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    assert sum(scanner.spans(key) == [("random", 0, len(key))] for key in keys) >= least
    assert scanner.spans("".join(keys)) == [("random", 0, sum(map(len, keys)))]


@pytest.mark.parametrize("length", range(16, 20))
def test_detects_short_keys_but_ignores_same_length_identifiers_and_numbers(
    scanner, length
):
    rng = random.Random(length)  # The keys and the number are synthetic test data.
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(500)
    ]
    assert sum(scanner.spans(key) == [("random", 0, length)] for key in keys) >= 490
    harmless = [
        "getElementsByTagName",
        "MAX_CONNECTIONS_PER_HOST",
        "logs/2024-01-31/part",
        "1234-5678-9012-3456",
    ]
    assert scanner.spans(" ".join(name[:length] for name in harmless)) == []


def test_handles_edge_case_rows_secret_at_end_of_long_text_and_empty_input(spark):
    rows = make_edge_case_rows()
    vocab_path = vocabulary_path(presets.SECRET_VOCABULARY)
    long_text = f"{dict(rows)[20]} {RANDOM_KEY}"
    actual = scan_secrets(
        documents(spark, [*rows, (30, long_text)]), vocab_path
    ).collect()
    expected = [
        *((doc_id,) for doc_id, _ in rows),
        (30, ("random", len(long_text) - len(RANDOM_KEY), len(long_text))),
    ]
    assert to_multiset((row.doc_id, *row.spans) for row in actual) == to_multiset(
        expected
    )
    assert scan_secrets(documents(spark, []), vocab_path).isEmpty()


def test_assignment_spans_start_at_keyword_in_output_and_digest(spark, tmp_path):
    text = f'😀 my_token = "{HEX}" password=short Secret:AKIA123456789012'  # Synthetic test credentials.
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:5:46,hex:14:46,assign:63:86,access:70:86"
    expected = (1, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert queries.secret_spans(spark, str(tmp_path)).collect() == [expected]


def test_query_returns_all_regex_spans_and_few_random_key_spans(spark, medium_data):
    texts = dict(table(medium_data, "documents", "doc_id", "text"))
    random_span_count = 0
    actual = queries.secret_spans(spark, medium_data).collect()
    for row in actual:
        expected = pattern_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        random_span_count += row.spans.count("random")
    assert len(actual) == len(texts) and random_span_count <= len(texts) / 100
