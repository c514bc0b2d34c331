"""Train a toxic span tagger on labelled documents and use it to score full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from tillsight.functions.conditions import any_of
from tillsight.llm.documents import document_id, valid_text
from tillsight.llm.tasks import PerWorker, iter_bounded_slices, map_columns
from tillsight.llm.toxicity_model import MODEL_SCHEMA, ToxicityModel
from tillsight.llm.word_features import WordTokenizer
from tillsight.operators.frames import union_by_name
from tillsight.sources.scratch import materialize_to_storage
from tillsight.sources.versions import Version, require_current_version, create_draft

THRESHOLD = 0.5

_MODEL_TABLE = "tagger"
_LABEL_SPANS_SCHEMA = "array<struct<start:long,end:long>>"
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start:long,end:long,probability:double>>"
)


@dataclass(frozen=True)
class SampleConfig:
    """Size limits for the training sample, which is held in memory by the single task that fits the model.

    Each class contributes at most `documents` full texts and `text_bytes` bytes, sampled with `seed` from texts of
    up to `longest_text` bytes. All sampled words are used to find cues and calibrate the score; the CRF weights are
    fitted on at most `chain_words` of them.
    """

    documents: int = 5_000
    text_bytes: int = 10 * 2**20
    longest_text: int = 2**19
    chain_words: int = 200_000
    seed: int = 0


DEFAULT_SAMPLE_CONFIG = SampleConfig()


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, config: SampleConfig
) -> DataFrame:
    """Return a stratified sample with ``text``, ``toxic``, ``spans`` and the pseudo-random sort key ``lot``."""
    spans = col("spans") if "spans" in labels.columns else lit(None)
    typed_df = labels.select(
        document_id(),
        col("toxic").cast("boolean"),
        spans.cast(_LABEL_SPANS_SCHEMA).alias("spans"),
    )
    deduped_df = (
        typed_df.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max(struct("toxic", "spans")).alias("verdict"))
    )
    matched_df = deduped_df.select("doc_id", "verdict.*").join(
        documents.select(document_id()).distinct(), "doc_id"
    )
    keyed_df = materialize_to_storage(
        matched_df.withColumn("lot", xxhash64(lit(config.seed), "doc_id"))
    )
    sampled_df = union_by_name(
        keyed_df.where(cond).orderBy("lot").limit(config.documents)
        for cond in ("toxic", "NOT toxic")
    )

    texts_df = documents.select(document_id(), valid_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    texts_df = texts_df.withColumns(
        {"place": row_number, "size": octet_length("text").cast("bigint")}
    )
    texts_df = materialize_to_storage(
        texts_df.where((col("place") == 1) & (col("size") <= config.longest_text))
    )
    sizes_pdf = (
        texts_df.select("lot", "toxic", "size").toArrow().to_pandas().sort_values("lot")
    )
    selected_pdf = sizes_pdf[
        sizes_pdf.groupby("toxic")["size"].cumsum() <= config.text_bytes
    ]
    cutoffs = selected_pdf.groupby("toxic")["lot"].max().items()
    within_budget = any_of(
        (col("toxic") == label) & (col("lot") <= cutoff) for label, cutoff in cutoffs
    )
    return texts_df.where(within_budget).select("lot", "text", "toxic", "spans")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: SampleConfig = DEFAULT_SAMPLE_CONFIG,
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents, using the ``toxic`` flag that `labels` gives each ``doc_id``.

    If `labels` has ``spans`` (``start`` and ``end`` in code points), they provide the word labels. Otherwise, toxic
    words are inferred by comparing toxic and clean documents. Null labels and ids are ignored, conflicting labels
    resolve to toxic, and texts are deduplicated by id. A model trained without labels predicts nothing as toxic.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["lot"],
        )
        texts, text_labels = ([row[name] for row in rows] for name in ("text", "toxic"))
        span_labels = [
            row["spans"] and [(span["start"], span["end"]) for span in row["spans"]]
            for row in rows
        ]
        yield ToxicityModel.fit(
            texts, text_labels, span_labels, config.chain_words, config.seed
        ).to_row()

    model_table = (
        sample_labelled_documents(documents, labels, config)
        .coalesce(1)
        .mapInArrow(fit, MODEL_SCHEMA)
        .toArrow()
    )
    return ToxicityModel.from_row(
        model_table if model_table.num_rows else next(fit(iter(())))
    )


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> Version:
    """Publish the model as the next version in `folder`, so later corpora can be scored consistently without labels."""
    draft = create_draft(spark, folder)
    draft.write_table(
        _MODEL_TABLE, spark.createDataFrame(pa.table(model.to_row()), MODEL_SCHEMA)
    )
    return draft.publish()


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the latest model version from `folder`."""
    return ToxicityModel.from_row(
        require_current_version(spark, folder).read(_MODEL_TABLE).toArrow()
    )


def _build_scorer(documents: DataFrame, model: ToxicityModel) -> PerWorker:
    return PerWorker(
        documents.sparkSession, lambda: partial(model.judge, WordTokenizer())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` in code points.

    The score depends only on the text. Null or empty texts get no spans and the baseline score. Very long texts are
    tagged in full, as consecutive chains. Duplicate rows and null ids are scored normally; empty input returns no rows.
    """
    scorer = _build_scorer(documents, model)
    texts_df = documents.select(document_id(), valid_text())
    return map_columns(
        texts_df,
        ["text"],
        lambda batch: scorer.get()(batch.to_pylist()),
        _PREDICTION_SCHEMA,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below `threshold`, preserving all columns. Requires no shuffle."""
    # Spark cannot pass arbitrary column names to Python, so temporarily rename the columns by position.
    renamed_df = documents.toDF(
        *(f"c{index}" for index in range(len(documents.columns)))
    )
    scorer = _build_scorer(documents, model)
    text_column = renamed_df.columns[documents.columns.index("text")]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, [text_column]):
            texts = [
                (text or b"").decode(errors="replace")
                for text in batch[text_column].cast("binary").to_pylist()
            ]
            scores, _ = scorer.get()(texts)
            yield batch.filter(scores < threshold)

    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(
        *documents.columns
    )
