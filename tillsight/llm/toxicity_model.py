"""Toxicity model: a word-level CRF and a logistic calibration that maps its marginals to a document score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillsight.llm.crf import Crf, minimise
from tillsight.llm.tasks import split_by_size
from tillsight.llm.toxic_cues import find_cue_words
from tillsight.llm.word_features import (
    PASSAGE_CHARACTERS,
    WordTokenizer,
    WordBatch,
    split_passages,
)

Spans = Sequence[tuple[int, int]]

MODEL_SCHEMA = "features array<long>, weights array<double>, bias double, transitions array<double>, calibration array<double>"

_WORDS_PER_CHAIN = 8
_CALIBRATION_PENALTY = 0.3


def _group_start_mask(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(group_ids, prepend=-1) != 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _tag_texts(
    crf: Crf, tokenizer: WordTokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, list[list]]:
    """Return each text's calibration features and its spans of consecutive words with marginals of at least 0.5.

    The features are an intercept and the log-scaled sum and density of the squared marginals. Squaring prevents the
    small probabilities of thousands of ordinary words from adding up to the weight of a toxic word.
    """
    passages = [
        (row, offset, passage)
        for row, text in enumerate(texts)
        for offset, passage in split_passages(text)
    ]
    sum_squares, n_words = np.zeros((2, len(texts)))
    spans: list[list] = [[] for _ in texts]
    for start, end in split_by_size(
        [len(passage) + 1 for _, _, passage in passages], PASSAGE_CHARACTERS
    ):
        rows, offsets, passage_texts = zip(*passages[start:end])
        words = tokenizer.read(passage_texts)
        passage_ids = words.texts
        is_chain_start = _group_start_mask(passage_ids)
        marginals = crf.marginals(words.features, words.kinds, is_chain_start)
        np.add.at(
            sum_squares, list(rows), np.bincount(passage_ids, marginals**2, len(rows))
        )
        np.add.at(n_words, list(rows), np.diff(words.borders))
        in_span = marginals >= 0.5
        extends_span = in_span & np.roll(in_span, 1) & ~is_chain_start
        for first, last in zip(
            np.flatnonzero(in_span & ~extends_span),
            np.flatnonzero(in_span & ~np.roll(extends_span, -1)),
        ):
            offset = offsets[passage_ids[first]]
            span = (offset + int(words.starts[first]), offset + int(words.ends[last]))
            spans[rows[passage_ids[first]]].append(
                (*span, marginals[first : last + 1].mean())
            )
    return (
        np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(sum_squares),
                np.log1p(100 * sum_squares / (n_words + 20)),
            ]
        ),
        spans,
    )


def _label_words(
    words: WordBatch, text_labels: np.ndarray, span_labels: Sequence[Spans | None]
) -> np.ndarray:
    """Label a word toxic if it overlaps an annotated span, or if it is a cue in an unannotated toxic text."""
    tags = find_cue_words(words, text_labels)[words.kinds] & text_labels[words.texts]
    for text_index, spans in enumerate(span_labels):
        if spans is not None:
            word_slice = slice(*words.borders[text_index : text_index + 2])
            tags[word_slice] = False
            for start, end in spans:
                tags[word_slice] |= (words.starts[word_slice] < end) & (
                    words.ends[word_slice] > start
                )
    return tags


def _fit_crf(words: WordBatch, tags: np.ndarray, most_words: int, seed: int) -> Crf:
    """Fit the CRF on a stratified sample of short chains.

    Half of the budget goes to chains containing a word that is tagged toxic anywhere in the batch. Importance weights
    correct for the sampling bias.
    """
    is_chain_start = _group_start_mask(words.texts)
    is_chain_start[::_WORDS_PER_CHAIN] = True
    chain_ids = np.cumsum(is_chain_start, dtype=np.int32) - 1
    ever_toxic = np.bincount(words.kinds[tags], minlength=len(words.features)) > 0
    has_toxic_word = (
        np.bincount(chain_ids[ever_toxic[words.kinds]], minlength=is_chain_start.sum())
        > 0
    )
    weights = np.zeros(len(has_toxic_word))
    rng = np.random.default_rng(seed)
    for stratum in (np.flatnonzero(has_toxic_word), np.flatnonzero(~has_toxic_word)):
        sampled_chains = rng.permutation(stratum)[
            : max(1, most_words // (2 * _WORDS_PER_CHAIN))
        ]
        weights[sampled_chains] = len(stratum) / max(len(sampled_chains), 1)
    indices = np.flatnonzero((weights > 0)[chain_ids])
    return Crf.fit(
        words.features,
        words.kinds[indices],
        is_chain_start[indices],
        tags[indices],
        weights[chain_ids[indices]],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxic span tagger. Model size is bounded by the training vocabulary."""

    crf: Crf
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[bool],
        span_labels: Sequence[Spans | None],
        most_words: int,
        seed: int,
    ) -> ToxicityModel:
        """Fit on labelled texts with optional toxic span annotations. An empty text is added as a clean example."""
        tokenizer, texts, labels = (
            WordTokenizer(),
            [*texts, ""],
            np.array([*labels, False]),
        )
        words = tokenizer.read(texts)
        tags = _label_words(words, labels, span_labels)
        crf = (
            _fit_crf(words, tags, most_words, seed)
            if tags.any()
            else Crf.never_inside()
        )
        features, _ = _tag_texts(crf, tokenizer, texts)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ weights
            loss = (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + _CALIBRATION_PENALTY / 2 * weights @ weights
            return (
                loss,
                (_sigmoid(logits) - labels) @ features + _CALIBRATION_PENALTY * weights,
            )

        return cls(crf, minimise(loss_and_gradient, features.shape[1]))

    def to_row(self) -> pa.RecordBatch:
        """Serialise the model to a single `MODEL_SCHEMA` row for transfer or storage."""
        weights = self.crf.weights
        columns = {
            "features": weights.index.to_numpy().view(np.int64),
            "weights": weights.to_numpy(),
        }
        columns |= {
            "bias": self.crf.bias,
            "transitions": self.crf.transitions.ravel(),
            "calibration": self.calibration,
        }
        return pa.record_batch({name: [value] for name, value in columns.items()})

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> ToxicityModel:
        features, weights, bias, transitions, calibration = row.to_pandas().iloc[0]
        return cls(
            Crf(
                pd.Series(weights, features.view(np.uint64)),
                bias,
                transitions.reshape(2, 2),
            ),
            calibration,
        )

    def judge(
        self, tokenizer: WordTokenizer, texts: Sequence[str]
    ) -> tuple[np.ndarray, list[list]]:
        """Return each text's toxicity probability and its toxic spans as (start, end, mean marginal) tuples."""
        features, spans = _tag_texts(self.crf, tokenizer, texts)
        return _sigmoid(features @ self.calibration).round(9), spans
