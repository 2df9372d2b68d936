"""Apply one operator to a corpus directory: ``python -m spanledger.llm NAME --data DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spanledger.llm import queries
from spanledger.queries.catalog import collect_public_functions
from spanledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = collect_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="spanledger.llm",
        epilog="\n".join(
            f"{name:26} {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="see below"
    )
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
