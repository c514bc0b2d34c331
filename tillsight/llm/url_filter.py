"""Classify URLs with host and path rules, falling back to gradient-boosted trees on lexical features.

Only Spark expressions and MLlib models are used, so URLs never pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillsight.operators.joins import Lookup
from tillsight.sources.scratch import materialize_to_storage
from tillsight.sources.versions import Version, require_current_version, create_draft

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 200_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Suffixes to compute statistics for: the host's last label, its last two labels, and the path's file extension.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}

# Suffixes seen on fewer labelled URLs are treated as unknown to avoid target leakage.
_MIN_SUFFIX_SUPPORT = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def _parse_url(url: Column) -> Column:
    """Return a struct of the URL, lower-cased host and path. Null or missing ``://`` gives an empty host and path."""
    url = coalesce(url.cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return struct(
        url.alias("url"),
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null. Ties go to the first."""
    match_expr = when(lit(False), lit(None).cast("struct<rule:string,verdict:string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_expr = match_expr.when(
            host_matches & col("path").startswith(rule.path), result
        )
    return match_expr


def _count_occurrences(text: Column, character: Column | str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        characters, lambda character: _count_occurrences(text, character) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _digit_ratio(text: Column) -> Column:
    return (length(text) - length(translate(text, "0123456789", ""))) / greatest(
        length(text), lit(1)
    )


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_occurrences(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _count_occurrences(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "valued_parameters": regexp_count(query, lit("=[^&]+")),
    }


def _hash_suffix(kind: str) -> Column:
    column, pattern = _SUFFIX_PATTERNS[kind]
    return xxhash64(lit(kind), regexp_extract(column, pattern, 1))


def _compute_suffix_statistics(labelled_urls: DataFrame) -> Lookup:
    """Compute each suffix's ``support`` and smoothed ``block_rate`` over all labelled URLs."""
    suffixes_df = labelled_urls.select(
        explode(array(*map(_hash_suffix, _SUFFIX_PATTERNS))).alias("suffix"), "label"
    )
    support = count("*")
    stats_df = suffixes_df.groupBy("suffix").agg(
        support.alias("support"),
        ((F.sum("label") + 1) / (support + 2)).alias("block_rate"),
    )
    return Lookup.of(stats_df.filter(col("support") >= _MIN_SUFFIX_SUPPORT), "suffix")


def _with_features(urls: DataFrame, suffix_stats: Lookup) -> DataFrame:
    urls = urls.withColumn(
        "features",
        array(*(feature.cast("double") for feature in lexical_features().values())),
    )
    suffix_features = array(log1p(nvl("support", lit(0))), nvl("block_rate", lit(0.5)))
    for kind in _SUFFIX_PATTERNS:
        joined_df = suffix_stats.add_to(urls.withColumn("suffix", _hash_suffix(kind)))
        urls = joined_df.withColumn(
            "features", concat("features", suffix_features)
        ).select(*urls.columns)
    return urls.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and the GBT model that uses them. Without labelled URLs, `trees` is None and all scores are 0."""

    suffixes: Lookup
    trees: GBTClassificationModel | None

    def with_block_score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_score`` from 0 to 1 to a DataFrame with ``url``, ``host`` and ``path`` columns."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(0.0))
        scored_df = self.trees.transform(_with_features(urls, self.suffixes))
        return scored_df.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def save(self, folder: str) -> Version:
        """Publish the suffix statistics and the GBT model together as the next version in `folder`."""
        draft = create_draft(self.suffixes.rows.sparkSession, folder)
        draft.write_table("suffixes", self.suffixes.rows)
        if self.trees is not None:
            self.trees.save(str(draft.path / "trees"))
        return draft.publish(has_trees=self.trees is not None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load the latest model version from `folder`."""
        version = require_current_version(spark, folder)
        trees = (
            GBTClassificationModel.load(str(version.path / "trees"))
            if version.notes["has_trees"]
            else None
        )
        return cls(Lookup.of(version.read("suffixes"), "suffix"), trees)


def train_url_model(
    labelled_urls: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 16,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on ``url`` and ``verdict`` columns, ignoring rows whose verdict is neither allow nor block.

    Suffix statistics are computed over all labelled rows. The trees are fitted on a seeded sample of at most
    `sample_rows` distinct rows.
    """
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    train_df = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _parse_url(col("url")).alias("parts"), label
    )
    train_df = materialize_to_storage(train_df.select("parts.*", "label"))
    suffix_stats = _compute_suffix_statistics(train_df)
    row_count = train_df.count()
    if not row_count:
        return UrlModel(suffix_stats, None)
    sampled_df = (
        train_df.distinct()
        .orderBy(xxhash64(lit(seed), "url", "label"))
        .limit(sample_rows)
    )
    features_df = materialize_to_storage(
        _with_features(sampled_df, suffix_stats).select("features", "label")
    )
    return UrlModel(
        suffix_stats,
        GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed).fit(
            features_df
        ),
    )


def label_urls_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``url`` and ``verdict`` of pages that match a rule, for training when no other labels exist."""
    parsed_df = pages.select(_parse_url(col("url")).alias("parts")).select("parts.*")
    return parsed_df.select(
        "url", _match_longest_rule(rules)["verdict"].alias("verdict")
    ).filter("verdict IS NOT NULL")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    id_column: str = "page_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, returning its id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A matching rule takes precedence; otherwise, URLs scoring at least `threshold` are blocked. A null URL is treated
    as empty. A URL without ``://`` has an empty host and path, so it matches no rule. Duplicate rows and null ids are
    classified normally, other columns are ignored, and empty input returns no rows.
    """
    parsed_df = pages.select(
        col(id_column).alias("id"), _parse_url(col("url")).alias("parts")
    ).select("id", "parts.*")
    scored_df = model.with_block_score(parsed_df).withColumn(
        "ruling", _match_longest_rule(rules)
    )
    verdict = coalesce(
        "ruling.verdict", when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_df.select(
        col("id").alias(id_column),
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "block_score",
    )
