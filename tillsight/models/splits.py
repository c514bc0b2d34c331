"""Deterministic train/test splits.

Rows are assigned by a seeded hash of their key. Unlike ``randomSplit``, the assignment is stable across runs,
partitionings and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tillsight.functions.conditions import any_of
from tillsight.operators.ordering import with_global_rank
from tillsight.operators.selection import sorts_after, select_rows_at_ranks

SPLIT, TRAIN, TEST = "split", "train", "test"
TEST_FRACTION = 0.3
SEED = 42


def _seeded_hash(key: str, seed: int) -> Column:
    """Hash the key to a uniformly distributed signed 64-bit integer."""
    return xxhash64(lit(seed), key)


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn(SPLIT, when(is_test, TEST).otherwise(TRAIN))


def with_random_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, holding out each row with the given probability."""
    return _with_split(df, _seeded_hash(key, seed) / 2.0**64 + 0.5 < test_fraction)


def with_stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, holding out the given fraction of each class, rounded to the nearest row."""
    class_name = col(label_col).cast("string")
    key_hash = _seeded_hash(key, seed)
    hashed = df.select(class_name, key_hash, key, lit(1)).toDF(
        "series", "value", "tie", "weight"
    )
    cutoffs_by_class = select_rows_at_ranks(
        hashed, ["value", "tie"], lambda size: [round(size * test_fraction)]
    )
    test_conditions = (
        (class_name == name) & ~sorts_after(key_hash, col(key), cutoff)
        for name, cutoffs in cutoffs_by_class.items()
        for cutoff in cutoffs.at.values()
    )
    return _with_split(df, any_of(test_conditions))


def with_stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin in hash order so a class's fold sizes differ by at most one."""
    ranked = with_global_rank(df, [label_col, _seeded_hash(key, seed), key])
    return ranked.select(
        *df.columns, ((col("rank_no") - 1) % num_folds + 1).cast("int").alias("fold")
    )


def with_fold_held_out(df: DataFrame, fold: int) -> DataFrame:
    """Add ``split``, holding out one fold."""
    return _with_split(df, col("fold") == fold)


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col(SPLIT) == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col(SPLIT) == TEST)
