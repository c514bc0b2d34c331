"""Secret detection using three regex patterns and a token efficiency heuristic.

A vocabulary trained on real text averages three or more characters per token on words, but barely more than one
on random keys. Hash digests are excluded because they are not secrets, regardless of how they tokenize. Identifiers
are also excluded, since they tokenize poorly only because of their capitals, digits and separators.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from tillsight.llm.documents import document_id, valid_text
from tillsight.llm.tasks import PerWorker, map_columns

RANDOM = "random"
MAX_CHARS_PER_TOKEN = 1.9
MIN_RANDOM_LENGTH = 16

# Maps kind to (regex, minimum secret length). The full match is the span; the single capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, RANDOM)

# Pre-tokenization regex that byte-level BPE vocabularies apply before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CANDIDATE_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}={{0,2}}")
_CHARACTERS_PER_CALL = 512

# Random strings rarely exceed two letters per token, while words in identifiers average about five.
_MIN_LETTERS_PER_WORD_TOKEN = 2.2

# Random-looking formats that are not secrets: hex digests (MD5 to SHA-512), Subresource Integrity hashes and UUIDs.
_KNOWN_FORMATS = re.compile(
    r"(?ai)(?<![0-9a-z])(?:0x)?"
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![0-9a-z])"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_VOWELS = re.compile(r"(?i)[aeiouy]")


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(
        self, rank_file: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
    ):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secrets",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._patterns = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in PATTERNS.items()
        ]
        self._max_chars_per_token = max_chars_per_token

    def _token_count(self, text: str) -> int:
        """Count tokens, encoding long texts in chunks to keep BPE merge time linear."""
        starts = range(0, len(text), _CHARACTERS_PER_CALL)
        chunks = (text[start : start + _CHARACTERS_PER_CALL] for start in starts)
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)

    def chars_per_token(self, candidate: str) -> float:
        """Return the string's token efficiency: its average number of characters per token."""
        return len(candidate) / self._token_count(candidate)

    def is_identifier(self, candidate: str) -> bool:
        """Whether a string is made of words and numbers, as ``parseHttp2Header`` or ``logs/2024-01-31/part-0007`` are.

        Random letters often have as many vowels as words do, so the runs of letters must also tokenise like words
        when they are written as prose.
        """
        words = [part for part in _NAME_PARTS.findall(candidate) if part.isalpha()]
        letter_count = sum(map(len, words))
        if 5 * len(_VOWELS.findall(candidate)) < letter_count:
            return False
        normalized = "".join(f" {word.lower()}" for word in words)
        return letter_count >= _MIN_LETTERS_PER_WORD_TOKEN * self._token_count(
            normalized
        )

    def _looks_random(self, candidate: str) -> bool:
        remaining = _CANDIDATE_PATTERN.findall(_KNOWN_FORMATS.sub(" ", candidate))
        return any(
            self.chars_per_token(part) < self._max_chars_per_token
            and not self.is_identifier(part)
            for part in remaining
        )

    def _pattern_matches(self, text: str) -> Iterator[tuple[str, re.Match[str]]]:
        for kind, pattern, min_length in self._patterns:
            yield from (
                (kind, match)
                for match in pattern.finditer(text)
                if len(match[1]) >= min_length
            )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each finding, sorted by start and then kind.

        Candidates that are at least half covered by regex-matched secrets skip the randomness check.
        """
        findings, covered = [], bytearray(len(text))
        for kind, match in self._pattern_matches(text):
            findings.append((kind, *match.span()))
            start, end = match.span(1)
            covered[start:end] = b"\1" * (end - start)
        for match in _CANDIDATE_PATTERN.finditer(text):
            if 2 * covered.count(0, *match.span()) > len(
                match[0]
            ) and self._looks_random(match[0]):
                findings.append((RANDOM, *match.span()))
        return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(
    documents: DataFrame,
    vocab_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Scan documents for secrets and return one row per document with ``doc_id`` and ``spans``.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. `vocab_path` points to a tiktoken
    rank file. Each pattern's matches are leftmost and non-overlapping, but spans of different kinds may overlap.
    Null or empty texts have no spans. Duplicate rows and null ids are scanned normally, and empty input produces
    empty output. No shuffle is required.

    An ``assign`` span runs from the keyword, such as ``password``, to the end of its value of 8 or more characters.

    A ``random`` span is a run of at least 16 letters, digits and ``+/_-``. Shorter runs have too few tokens to be
    distinguished from rare words, so only the regex patterns can detect them.
    """
    scanner = PerWorker(
        documents.sparkSession,
        SecretScanner,
        Path(vocab_path).read_bytes(),
        max_chars_per_token,
    )
    return map_columns(
        documents.select(document_id(), valid_text()),
        ["text"],
        lambda texts: [list(map(scanner.get().spans, texts.to_pylist()))],
        "spans array<struct<kind:string,start:long,end:long>>",
    )
