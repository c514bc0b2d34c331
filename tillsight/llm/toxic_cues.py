"""Infer word-level toxicity labels from document-level labels.

A word or prefix is a cue if it is far more frequent in toxic documents than in clean ones, and the difference is
significant after correcting for multiple comparisons. Occurrences are counted by distinct neighbours, so duplicated
toxic documents and shared passages do not inflate the counts of the ordinary words they contain.
"""

from __future__ import annotations

import numpy as np

from tillsight.llm.word_features import WordBatch

# Thresholds on a feature's clean-to-toxic rate ratio: the maximum for a toxic cue and the minimum for a non-toxic one.
_TOXIC_CUE_RATIO = 0.1
_NON_TOXIC_CUE_RATIO = 0.25


def _count_contexts(words: WordBatch, mask: np.ndarray) -> np.ndarray:
    """Return the smaller of each distinct word's unique left and right neighbour counts, over occurrences in `mask`."""
    vocab_size = len(words.features)
    counts = []
    for shift in (1, -1):
        pairs = np.sort(
            words.kinds[mask].astype(np.int64) * vocab_size
            + np.roll(words.kinds, shift)[mask]
        )
        counts.append(
            np.bincount(
                pairs[np.diff(pairs, prepend=-1) != 0] // max(vocab_size, 1),
                minlength=vocab_size,
            )
        )
    return np.minimum(*counts)


def find_cue_words(words: WordBatch, text_labels: np.ndarray) -> np.ndarray:
    """Return a mask of the distinct words that are toxic cues, based on each word's most specific conclusive feature."""
    in_toxic_text = text_labels[words.texts]
    toxic_counts = _count_contexts(words, in_toxic_text)
    clean_counts = _count_contexts(words, ~in_toxic_text)
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    is_cue = np.zeros(len(toxic_counts), bool)
    undecided = np.ones(len(toxic_counts), bool)
    for hashes in words.features.T:
        _, feature_ids = np.unique(hashes, return_inverse=True)
        toxic_freq, clean_freq = np.bincount(feature_ids, toxic_counts), np.bincount(
            feature_ids, clean_counts
        )
        rate_ratio = (clean_freq / (1 - toxic_prior)) / (
            np.maximum(toxic_freq, 1) / toxic_prior
        )
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / ((toxic_freq + clean_freq) * prior))
            for count, prior in (
                (toxic_freq, toxic_prior),
                (clean_freq, 1 - toxic_prior),
            )
        )
        is_toxic_feature = (rate_ratio <= _TOXIC_CUE_RATIO) & (
            log_likelihood_ratio >= np.log(20 * len(toxic_freq) + 1)
        )
        is_cue |= undecided & is_toxic_feature[feature_ids]
        undecided &= ~(is_toxic_feature | (rate_ratio >= _NON_TOXIC_CUE_RATIO))[
            feature_ids
        ]
    return is_cue
