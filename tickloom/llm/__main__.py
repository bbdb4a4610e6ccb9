"""Run one corpus query: `python -m tickloom.llm NAME --data FOLDER --output FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tickloom.catalog import get_module_queries
from tickloom.llm import queries
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(
        prog="tickloom.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "name", choices=sorted(queries_by_name), help="the query to run"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"tickloom {args.name}")
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
