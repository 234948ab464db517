"""Command line: run one named query over a table folder.

    python -m lodgelens QUERY TABLES_DIR [--show N] [--output FOLDER] [--master URL]

Prints the first rows, or with ``--output`` writes the whole result as
Parquet into a new folder.  ``python -m lodgelens --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lodgelens import queries
from lodgelens.session import build_session


def available() -> dict:
    return {
        name: fn for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgelens", description="Run a rental analytics query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding listings.parquet, calendar.parquet, ...")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", help="new folder to write the full result to, as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)

    registry = available()
    if args.list or not args.query:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in registry or not args.tables:
        parser.error("give a known query name and a table folder (see --list)")

    spark = build_session(args.master)
    result = registry[args.query](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
