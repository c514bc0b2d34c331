"""Tests for stage publishing after failures and input changes, and for the publishing CLIs."""

import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents, table
from tillsight.llm.__main__ import main
from tillsight.llm.stages import ROWS, publish_stages
from tillsight.sources.inputs import get_table_path
from tillsight.sources.versions import require_current_version


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    input_dir = str(tmp_path / "data")
    documents(spark, [(1, "a"), (2, None), (2, None), (None, "b")]).write.parquet(
        get_table_path(input_dir, "documents")
    )
    spark.range(1).write.parquet(get_table_path(input_dir, "labels"))
    return input_dir


@pytest.fixture
def run_filters(spark, data_dir, tmp_path):
    """Provide a runner that publishes one filter stage per named condition and returns each version and row count."""

    def make_filter_stage(condition: str):
        return lambda spark, docs, data_dir: docs.filter(condition)

    def run(**conditions: str) -> list[tuple[str, int]]:
        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        results = publish_stages(
            spark, stages, data_dir, str(tmp_path / "out"), also_read=["labels"]
        )
        return [(result.name, result.notes["row_count"]) for result in results.values()]

    return run


def test_run_resumes_from_stage_that_failed_during_write(run_filters):
    with pytest.raises(Exception, match="stopped"):
        run_filters(named="doc_id IS NOT NULL", worded="raise_error('stopped') IS NULL")
    for _ in range(2):
        assert run_filters(named="doc_id IS NOT NULL", worded="text != ''") == [
            ("v000001", 3),
            ("v000002", 1),
        ]


def test_new_documents_or_labels_rerun_every_stage(spark, data_dir, run_filters):
    assert run_filters(first="true", second="false") == [("v000001", 4), ("v000001", 0)]
    documents(spark, [(3, "c")]).write.mode("append").parquet(
        get_table_path(data_dir, "documents")
    )
    assert run_filters(first="true", second="false") == [("v000002", 5), ("v000002", 0)]
    spark.range(1).write.mode("append").parquet(get_table_path(data_dir, "labels"))
    assert run_filters(first="true", second="false") == [("v000003", 5), ("v000003", 0)]


def test_new_stage_reruns_only_downstream_stages(run_filters):
    run_filters(first="true", last="true")
    assert run_filters(first="true", added="false", last="true") == [
        ("v000001", 4),
        ("v000001", 0),
        ("v000002", 0),
    ]


def test_pipeline_cli_reports_each_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([data_dir, str(tmp_path)])
    assert (
        capsys.readouterr().out == f"4 rows in {tmp_path}/sentencepiece/v000001/rows\n"
    )


def test_operator_cli_publishes_full_result(spark, small_data, tmp_path):
    main(["secret-spans", small_data, str(tmp_path)])
    published = require_current_version(spark, str(tmp_path)).read(ROWS)
    assert to_multiset(published.select("doc_id")) == to_multiset(
        table(small_data, "documents", "doc_id")
    )
