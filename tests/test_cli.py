"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.helpers import save_dataframe, make_stored_lines
from tillsight import cli


def test_options_are_parsed_using_job_parameter_types():
    argv = "refresh-house-dashboard in out --month 2015-02-01 --living-area 1 2".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.month, args.living_area, args.years_built) == (
        date(2015, 2, 1),
        [1, 2],
        (1900, 2015),
    )
    args = cli.build_parser().parse_args(
        "clean-export in out --no-summarise --fence-width 1.5".split()
    )
    assert (args.summarise, args.fence_width) == (False, 1.5)


def test_help_lists_jobs_and_unknown_query_is_rejected(capsys):
    assert "merge-export" in cli.build_parser().format_help()
    with pytest.raises(SystemExit):
        cli.main(["query", "nonsense", "data"])
    assert "rfm_scores" in capsys.readouterr().err


def test_job_prints_output_paths_and_sql_prints_rows(spark, tmp_path, capsys):
    lines_path = save_dataframe(
        make_stored_lines(spark, [{}]), tmp_path / "lines.parquet"
    )
    warehouse = str(tmp_path / "warehouse")
    cli.main(["import-lines", lines_path, warehouse])
    assert f"{warehouse}/v000002/customers" in capsys.readouterr().out
    cli.main(["query-warehouse", warehouse, "SELECT country FROM customers"])
    assert "Avalon" in capsys.readouterr().out


def test_named_query_writes_to_output_path(spark, small_data, tmp_path, capsys):
    cli.main(
        ["query", "top_per_capita_emitters", small_data, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 20
