"""Named queries that run each operator with its production settings on a full table from a data directory.

Outputs too large to inspect, such as token ids, are reduced to digests. Tokenizer files are read from the directory
set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    element_at,
    lit,
    sha2,
    transform,
)

from tillsight.llm import presets
from tillsight.llm.documents import text_bytes
from tillsight.llm.exact_duplicates import find_exact_duplicates
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import find_near_duplicates
from tillsight.llm.neighbours import SearchConfig, build_index, search_index
from tillsight.llm.pieces import encode_pieces
from tillsight.llm.secret_scan import PATTERNS, scan_secrets
from tillsight.llm.sharding import ShardingConfig, shard_documents
from tillsight.llm.similarity_tiles import SimilarityConfig
from tillsight.llm.token_store import TokenStore
from tillsight.llm.toxicity import THRESHOLD, score_toxicity
from tillsight.llm.url_filter import classify_urls, label_urls_by_rules, train_url_model
from tillsight.llm.vocabularies import vocabulary_path
from tillsight.sources.inputs import read_table
from tillsight.sources.scratch import new_scratch_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out of training."""
    scored = score_toxicity(
        _documents(spark, data_dir), presets.toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", presets.held_out().alias("held_out"), "score", predicted, "spans"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating identical texts where they fit."""
    checksum = {"text_crc32": crc32(text_bytes())}
    sharded = shard_documents(
        _documents(spark, data_dir), ShardingConfig(shards=8), carry=checksum
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to a tree model trained on rule-labelled pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        presets.URL_RULES,
        train_url_model(label_urls_by_rules(pages, presets.URL_RULES)),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and the end offset of its last span."""
    encoded = encode_pieces(
        _documents(spark, data_dir),
        vocabulary_path(presets.PIECE_MODEL),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        element_at("ends", -1).cast("bigint").alias("spanned_bytes"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        _documents(spark, data_dir), SimilarityConfig(shingle_words=4, threshold=0.8)
    ).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mix takes from each document."""
    mix = mix_sources(_documents(spark, data_dir), presets.DEFAULT_MIX_CONFIG)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end``, with counts and a digest of pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(
        _documents(spark, data_dir), vocabulary_path(presets.SECRET_VOCABULARY)
    ).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    config = SearchConfig(k=20)
    return search_index(
        build_index(embeddings, config),
        embeddings.filter(col("vec_id") % 20 == 0),
        config,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    groups = find_exact_duplicates(
        _documents(spark, data_dir), carry={"text_sha256": sha2(text_bytes(), 256)}
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, and read back each one's start offset, token count and checksum."""
    tokenizer_path = vocabulary_path(presets.WORD_TOKENIZER)
    output_dir = new_scratch_dir(spark, "tokens")
    store = TokenStore.write(
        _documents(spark, data_dir), tokenizer_path, output_dir, presets.END_ID
    )
    checksums = store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")
    return store.with_start(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
