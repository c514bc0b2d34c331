"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema, including any extra columns. Null text is treated as empty, duplicate rows and null ids
are allowed, and empty input produces empty output. See the operators in ``tillsight.llm`` for details.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import presets
from tillsight.llm.exact_duplicates import drop_exact_duplicates
from tillsight.llm.mixing import sample_mixed_documents
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.pieces import encode_pieces
from tillsight.llm.similarity_tiles import SimilarityConfig
from tillsight.llm.stages import publish_stages, summary
from tillsight.llm.toxicity import drop_toxic
from tillsight.llm.vocabularies import vocabulary_path
from tillsight.session import build_session
from tillsight.sources.inputs import read_table
from tillsight.sources.scratch import materialize_to_storage

ARROW_BATCH_BYTES = 4 * 2**20


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit off-heap memory usage.

    Each task and its Python worker hold several copies of a batch, which defaults to 64 MB. Stages are evaluated
    lazily on write, so the setting must remain on the session. It does not affect results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    _set_arrow_batch_size(spark)
    return drop_toxic(docs, presets.toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text match, keeping the row with the largest id."""
    _set_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id per group. Texts with no words are always kept."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Blank texts are dropped."""
    return sample_mixed_documents(docs, presets.DEFAULT_MIX_CONFIG)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, their byte spans in the text, and the decoded text."""
    _set_arrow_batch_size(spark)
    return encode_pieces(docs, vocabulary_path(presets.PIECE_MODEL), round_trip=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. An interrupted run resumes after its last completed stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a subfolder for each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    results = publish_stages(
        spark, STAGES, args.data_dir, args.output, also_read=["labels"]
    )
    print(*map(summary, results.values()), sep="\n")


if __name__ == "__main__":
    main()
