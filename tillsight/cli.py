"""Command-line interface for batch jobs, streaming jobs and named queries.

Subcommands are generated from function signatures: required parameters become positional arguments, the rest options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import (
    churn,
    customers,
    dashboards,
    end_to_end,
    ingest,
    loading,
    shop,
    spend,
)
from tillsight.plans.catalogue import discover_queries, get_public_functions
from tillsight.session import build_session
from tillsight.sources.versions import Version, create_draft
from tillsight.streaming.churn_risk import LiveChurnRisk
from tillsight.streaming.files import Landing, await_all
from tillsight.streaming.retail import LineIntake, LiveCustomers, LiveDailyMetrics
from tillsight.streaming.shop import LiveShopSales

JOB_MODULES = (ingest, loading, end_to_end, customers, churn, shop, spend, dashboards)
STREAMS = {
    "line-intake": LineIntake,
    "customers": LiveCustomers,
    "daily-metrics": LiveDailyMetrics,
    "shop-sales": LiveShopSales,
}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | Version:
    """Run a named query on a data directory and preview the result or write it in full to Parquet."""
    result_df = discover_queries()[name](spark, data_dir)
    if output is None:
        return result_df
    draft = create_draft(spark, output)
    draft.write_table(name, result_df)
    return draft.publish()


def stream(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Process new files in a landing directory, once or indefinitely at a trigger interval such as "1 minute"."""
    job = STREAMS[name](spark, output)
    await_all(
        job.start(
            Landing(
                landing, files_per_batch, interval, state_partitions, bytes_per_batch
            )
        )
    )
    return job.read()


def stream_churn_risk(
    spark: SparkSession,
    history: str,
    model: str,
    landing: str,
    output: str,
    interval: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's churn risk from transaction history, a saved model and a landing directory of raw lines."""
    job = LiveChurnRisk(spark, output, history, model)
    await_all(
        job.start(Landing(landing, interval=interval, bytes_per_batch=bytes_per_batch))
    )
    return job.read()


def _get_argparse_options(type_hint: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    type_args = typing.get_args(type_hint) or (type_hint,)
    if typing.get_origin(type_hint) is tuple:
        return {"type": type_args[0], "nargs": len(type_args)}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            type_args[0].fromisoformat
            if type_args[0] in (date, datetime)
            else type_args[0]
        )
    }


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    job: Callable,
    **choices: list[str],
) -> None:
    description = inspect.getdoc(job)
    subparser = add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = _get_argparse_options(type_hints[name])
        if name in choices:
            kwargs |= {
                "choices": choices[name],
                "metavar": name,
                "help": ", ".join(choices[name]),
            }
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillsight", description="Customer and sales analytics on Apache Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in JOB_MODULES:
        for job in get_public_functions(module).values():
            _add_command(subparsers.add_parser, job)
    _add_command(subparsers.add_parser, stream, name=list(STREAMS))
    _add_command(subparsers.add_parser, stream_churn_risk)
    _add_command(subparsers.add_parser, query, name=sorted(discover_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its published table paths or result rows."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    job, max_rows = args.pop("job"), args.pop("show")
    result = job(SparkSession.getActiveSession() or build_session(), **args)
    if isinstance(result, Version):
        print(*(result.path / table for table in sorted(result.tables)), sep="\n")
    else:
        result.show(max_rows, truncate=False)
