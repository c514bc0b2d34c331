"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.operators.frames import create_literal_frame

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "kept",
    "shard",
    "node",
    "spans",
    "ids",
    "copies",
    "place",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  WORDS \n",
    "tab\tbreak\r\nnul\x00 no\u00a0break\u2003space\u0085\x1c",
    "İstanbul ΟΔΟΣ ß é e\u0301 ﬁ ① 中文 😀👩\u200d👩 \ufffd",
    "▁word ▁ mark▁▁ <s></s><unk><0x41> it's <|endoftext|> a<|startoftext|>b",
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` space-separated words of two to four random syllables each."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows covering nulls, blanks, a very long text, duplicate rows and ids, and int64 limits."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(rng, long_words)),
        *[(21, duplicate_text)] * 3,
        (22, duplicate_text),
        (22, other_text),
        (None, duplicate_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "lowest id"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows and append ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_literal_frame(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
