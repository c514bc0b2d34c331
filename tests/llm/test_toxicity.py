"""Tests for the CRF against brute-force enumeration and the tagger on held-out documents. All insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.helpers import roc_auc
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    table,
)
from tillsight.llm import queries
from tillsight.llm.crf import Crf
from tillsight.llm.toxicity import (
    SampleConfig,
    drop_toxic,
    sample_labelled_documents,
    load_toxicity,
    save_toxicity,
    score_toxicity,
    train_toxicity,
)
from tillsight.llm.toxicity_model import ToxicityModel
from tillsight.llm.word_features import WordTokenizer
from tillsight.operators.frames import create_literal_frame

INSULTS = ["zorgwit", "zorgface", "Üblax"]


def make_labelled_corpus(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split()
        is_toxic = doc_id % 6 == 0
        for _ in range(rng.randint(2, 4) * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_corpus(400, seed=0)
    rows += [(doc_id, rows[0][1], 1) for doc_id in range(1000, 1040)]
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (None, 1),
        (1, None),
        (6, 0),
        (2, 0),
        (9999, 1),
    ]
    texts = [row[:2] for row in rows] + [(None, "no id"), rows[1][:2], (3, None)]
    return train_toxicity(
        documents(spark, texts),
        create_literal_frame(spark, labels, "doc_id long, toxic int"),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng, lengths = np.random.default_rng(0), [5, 1, 7]
    scores = rng.normal(size=sum(lengths)) * 2
    transitions = rng.normal(size=(2, 2))
    crf = Crf(pd.Series(scores), 0.0, transitions)
    positions = np.arange(sum(lengths))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            [
                tags @ emissions + transitions[[0, *tags[:-1]], tags].sum()
                for tags in tag_sequences
            ]
        )
        expected += list(weights @ tag_sequences / weights.sum())
    assert list(
        crf.marginals(positions[:, None], positions, np.isin(positions, [0, 5, 6]))
    ) == pytest.approx(expected)


def test_crf_learns_transitions_when_tag_depends_on_previous_word():
    word_ids = np.tile([0, 1, 2, 1], 200)
    tags = np.tile([1, 1, 0, 0], 200)
    features = np.arange(3)[:, None]
    start_mask = np.arange(800) % 2 == 0
    crf = Crf.fit(features, word_ids, start_mask, tags, np.ones(800))
    assert list(crf.marginals(features, word_ids[:4], start_mask[:4])) == pytest.approx(
        [1, 1, 0, 0], abs=0.05
    )


def test_tokenizer_ignores_case_and_returns_code_point_offsets_for_any_script():
    words = WordTokenizer().read(["😀 Élan, élan-2", "", "中文 élans"])
    assert list(words.borders) == [0, 3, 3, 5]
    assert list(zip(words.starts, words.ends)) == [
        (2, 6),
        (8, 12),
        (13, 14),
        (0, 2),
        (3, 8),
    ]
    assert list(words.kinds) == [0, 0, 1, 2, 3]
    assert list(words.features[0] == words.features[3]) == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    rows = make_labelled_corpus(200, seed=1)
    for prediction in score_toxicity(
        documents(spark, [row[:2] for row in rows]), model
    ).collect():
        _, text, toxic = rows[prediction.doc_id]
        assert (prediction.score >= 0.5) == toxic
        flagged_words = " ".join(
            text[span.start : span.end] for span in prediction.spans
        ).split()
        assert flagged_words == [word for word in text.split() if word in INSULTS]


def test_benign_words_from_heavily_duplicated_toxic_document_are_not_flagged(model):
    cleaned = " ".join(
        word
        for word in make_labelled_corpus(1, seed=0)[0][1].split()
        if word not in INSULTS
    )
    scores, spans = model.judge(WordTokenizer(), [cleaned])
    assert scores[0] < 0.1 and spans == [[]]


def test_edge_case_rows_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    rows = make_edge_case_rows()
    toxic_text = dict(rows)[20] + " ZORGWIT bada üblax bada zorgface" * 10
    df = documents(spark, [*rows, (30, toxic_text)])
    scored = {row.doc_id: row for row in score_toxicity(df, model).collect()}
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[30].spans[-1][:2] == (len(toxic_text) - 8, len(toxic_text))
    filtered_df = drop_toxic(df, model)
    assert filtered_df.dtypes == df.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(rows)


def test_latest_saved_model_reproduces_scores(spark, model, tmp_path):
    test_df = documents(spark, [row[:2] for row in make_labelled_corpus(30, seed=2)])
    for saved in (ToxicityModel.fit([], [], [], most_words=1, seed=0), model):
        save_toxicity(spark, saved, str(tmp_path))
        loaded = load_toxicity(spark, str(tmp_path))
        assert sorted(score_toxicity(test_df, loaded).collect()) == sorted(
            score_toxicity(test_df, saved).collect()
        )


def test_annotated_spans_provide_word_labels(spark):
    rows = [
        (
            doc_id,
            (
                f"{generate_text(random.Random(doc_id), 9)} vex"
                if doc_id < 6
                else "bada bidi"
            ),
        )
        for doc_id in range(12)
    ]
    labels = [
        (doc_id, doc_id < 6, [(len(text) - 3, len(text))] * (doc_id < 6))
        for doc_id, text in rows
    ]
    schema = "doc_id long, toxic boolean, spans array<struct<start:int,end:int>>"
    trained = train_toxicity(
        documents(spark, rows), create_literal_frame(spark, labels, schema)
    )
    assert [
        span[:2] for span in trained.judge(WordTokenizer(), ["bada vex"])[1][0]
    ] == [(5, 8)]


def test_sampling_respects_configured_limits(spark):
    rows = [(doc_id, "x" * (30, 10, 90, 10)[doc_id % 4]) for doc_id in range(100)]
    labels = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    sample_df = sample_labelled_documents(
        documents(spark, rows),
        labels,
        SampleConfig(documents=5, text_bytes=100, longest_text=50),
    )
    assert to_multiset(sample_df.selectExpr("length(text)", "toxic")) == {
        (10, True): 5,
        (30, False): 3,
    }


def test_model_trained_on_empty_input_flags_nothing(spark):
    untrained = train_toxicity(
        documents(spark, []), create_literal_frame(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(documents(spark, []), untrained).isEmpty()
    assert (
        drop_toxic(documents(spark, [(1, "zorgwit"), (2, None)]), untrained).count()
        == 2
    )


def test_query_is_accurate_on_held_out_split(spark, medium_data):
    scores = (
        queries.toxicity_scores(spark, medium_data)
        .drop("spans")
        .toPandas()
        .set_index("doc_id")
    )
    assert len(scores) == len(table(medium_data, "documents", "doc_id"))
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.index
    ]
    scores["toxic"] = pd.Series(dict(table(medium_data, "labels", "doc_id", "toxic")))
    test = scores[scores.held_out].dropna()
    assert (test.predicted == test.toxic).mean() >= 0.97 and roc_auc(
        test.toxic, test.score
    ) >= 0.95
