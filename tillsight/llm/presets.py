"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from tillsight.llm.mixing import MixConfig, repeating_weights
from tillsight.llm.toxicity import train_toxicity
from tillsight.llm.toxicity_model import ToxicityModel
from tillsight.llm.url_filter import ALLOW, BLOCK, Rule
from tillsight.sources.inputs import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

DEFAULT_MIX_CONFIG = MixConfig(repeating_weights(5, 2, 1), share=1.5, max_epochs=2)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out to evaluate the toxicity model; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, excluding the held-out labels."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out())
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)
