"""Tests for URL rules on hand-written cases and the tree model on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_by_key, evaluate, physical_plan
from tests.llm.corpus import to_multiset, generate_text, table
from tillsight.llm import presets, queries
from tillsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    entropy,
    classify_urls,
    lexical_features,
    label_urls_by_rules,
    train_url_model,
)
from tillsight.operators.frames import create_literal_frame, alias_columns

MATCHED_URLS = {
    "http://a.net/x": ("a.net", "/x", "net/", BLOCK),
    "https://WWW.Example.NET/en/1?x=/de/#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "x://example.com/de/://org/fr/": (
        "example.com",
        "/de/://org/fr/",
        "example.com/de/",
        BLOCK,
    ),
    "://org/fr/\nmore": ("org", "/fr/\nmore", "org/fr/", ALLOW),
}
UNMATCHED_URLS = {
    None: ("", ""),
    "": ("", ""),
    "example.net/en/": ("", ""),
    "http://a.net": ("a.net", ""),
    "http://a.net?q=/": ("a.net", ""),
    "http://internet/": ("internet", "/"),
    "http://Ünï.NET:80/": ("Ünï.net:80", "/"),
    "http://a.b/" + "c." * 100_000: ("a.b", "/" + "c." * 100_000),
}


def make_labelled_urls(count: int, seed: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)

    def generate_url(is_spam: bool) -> str:
        host = f"{generate_text(rng, 1)}.{rng.choice(['example', 'test'])}"
        if is_spam:
            return f"http://{host}/{rng.getrandbits(48):x}?id={rng.getrandbits(30)}&r={rng.randrange(99)}"
        return f"https://{host}/{generate_text(rng, rng.randint(1, 4)).replace(' ', '/')}{rng.choice(['', '?page=2'])}"

    return [
        (page_id, generate_url(page_id % 2 == 0), BLOCK if page_id % 2 == 0 else ALLOW)
        for page_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *make_labelled_urls(600, seed=0),
        (0, None, BLOCK),
        (1, "http://a.b/", None),
    ]
    return train_url_model(
        create_literal_frame(
            spark, examples, "page_id long, url string, verdict string"
        ),
        300,
        trees=5,
    )


def test_lexical_features(spark):
    assert evaluate(
        spark, entropy(col("x")), "x string", ["", "aaaa", "a😀\n.", "aabc"]
    ) == [0, 0, 2, 1.5]
    rows = [("http://a-1.b.c/d//e?x=1&y=&z#q=2", "a-1.b.c", "/d//e")]
    features = (
        create_literal_frame(spark, rows, "url string, host string, path string")
        .select(alias_columns(lexical_features()))
        .first()
    )
    assert (features.length, features.host_depth, features.path_depth) == (32, 2, 2)
    assert (features.parameters, features.valued_parameters) == (3, 1)
    assert (features.digit_ratio, features.host_digit_ratio) == (3 / 32, 1 / 7)


def test_model_classifies_held_out_urls_without_python_udfs(spark, model):
    test_rows = make_labelled_urls(300, seed=1)
    predictions = classify_urls(
        create_literal_frame(
            spark, test_rows, "page_id long, url string, verdict string"
        ),
        [],
        model,
    )
    verdicts = collect_by_key(predictions, "page_id", "verdict")
    assert sum(verdicts[page_id] == verdict for page_id, _, verdict in test_rows) >= 294
    assert "Python" not in physical_plan(predictions)


def test_latest_saved_model_reproduces_predictions(spark, model, tmp_path):
    test_df = create_literal_frame(
        spark,
        make_labelled_urls(40, seed=2),
        "page_id long, url string, verdict string",
    )
    for saved in (model, UrlModel(model.suffixes, None)):
        saved.save(str(tmp_path))
        assert to_multiset(
            classify_urls(test_df, [], UrlModel.load(spark, str(tmp_path)))
        ) == to_multiset(classify_urls(test_df, [], saved))


def test_applies_longest_matching_rule_to_edge_case_rows(spark, model):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    conflicting_columns = {
        name: lit("extra")
        for name in ("host", "path", "id", "features", "suffix", "probability", "label")
    }
    pages = create_literal_frame(spark, rows, "page_id long, url string").withColumns(
        conflicting_columns
    )
    predictions = classify_urls(pages, presets.URL_RULES, model).collect()
    expected = [
        (
            (page_id, *MATCHED_URLS[url])
            if url in MATCHED_URLS
            else (page_id, *UNMATCHED_URLS[url])
        )
        for page_id, url in rows
    ]
    assert to_multiset(
        row[:5] if row.rule else row[:3] for row in predictions
    ) == to_multiset(expected)
    assert all(
        row.verdict == (BLOCK if row.block_score >= 0.5 else ALLOW)
        for row in predictions
        if not row.rule
    )


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [([], []), (["x"], [ALLOW]), (["http://a.net/", "x"], [BLOCK, BLOCK])],
)
def test_handles_empty_unlabelled_and_single_class_input(spark, urls, verdicts):
    pages = create_literal_frame(spark, enumerate(urls), "page_id long, url string")
    trained = train_url_model(label_urls_by_rules(pages, presets.URL_RULES), trees=2)
    assert collect_by_key(
        classify_urls(pages, presets.URL_RULES, trained), "page_id", "verdict"
    ) == dict(enumerate(verdicts))


def test_query_classifies_every_page(spark, medium_data):
    predictions = queries.url_verdicts(spark, medium_data).collect()
    urls = dict(table(medium_data, "pages", "page_id", "url"))
    assert sorted(row.page_id for row in predictions) == sorted(urls)
    for row in predictions:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        host_rules = [
            rule
            for rule in presets.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        model_fallback = (None, BLOCK if row.block_score >= 0.5 else ALLOW)
        assert (row.rule, row.verdict) == max(
            matches, key=lambda match: len(match[0]), default=model_fallback
        )
