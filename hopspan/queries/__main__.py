"""Run a built-in query on a dataset folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from hopspan.queries.catalog import all_queries
from hopspan.session import build_session
from hopspan.sources.folders import exists


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    query_help = "".join(
        f"\n  {name}: {query.__doc__}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="hopspan.queries",
        description=__doc__,
        epilog=f"queries:{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    parser.add_argument("data_dir", help="a folder of <table>.parquet files or folders")
    parser.add_argument(
        "result", help="a new folder for the resulting rows, as Parquet"
    )
    parser.add_argument(
        "--output", help="where a query that stores tables or a report keeps them"
    )
    args = parser.parse_args(argv)

    query = queries[args.query]
    if args.output and "output" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} stores nothing besides its result")
    spark = build_session(f"hopspan {args.query}")
    if exists(spark, args.result):
        parser.error(f"{args.result} already exists")
    options = {"output": args.output} if args.output else {}
    query(spark, args.data_dir, **options).write.parquet(args.result)


if __name__ == "__main__":
    main()
