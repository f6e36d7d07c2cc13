"""Run a corpus query and write its result: ``python -m vacantia.llm <query> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from vacantia.llm import queries
from vacantia.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on its full input table and write the result as Parquet."""
    parser = argparse.ArgumentParser(prog="vacantia.llm")
    parser.add_argument("--master", help="Spark master, such as 'local[8]'")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="folder of tables, each stored as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
