"""Run one corpus query: ``python -m covercount.llm NAME --source FOLDER --save FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from covercount.cli import discover_queries
from covercount.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's whole result as Parquet."""
    queries = discover_queries("llm")
    parser = argparse.ArgumentParser(prog="covercount.llm", description=main.__doc__)
    parser.add_argument("name", choices=queries, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--source", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"covercount {args.name}")
    queries[args.name](spark, args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
