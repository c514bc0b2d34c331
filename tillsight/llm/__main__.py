"""Run a corpus operator on a data directory and publish the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillsight.llm import queries
from tillsight.llm.stages import publish_rows, summary
from tillsight.plans.catalogue import get_public_functions
from tillsight.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser("tillsight.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in get_public_functions(queries).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of Parquet tables")
        subparser.add_argument(
            "output", help="the folder that gets the result as its next version"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    print(summary(publish_rows(args.query(spark, args.data_dir), args.output)))


if __name__ == "__main__":
    main()
