"""`python -m holdfast.llm <query> --input <folder> --output <folder>` writes one query's result."""

import argparse
import inspect
from collections.abc import Sequence

from holdfast.llm import queries
from holdfast.session import build_session
from holdfast.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on an input directory, write the result and print its path."""
    parser = argparse.ArgumentParser(
        prog="holdfast.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in queries.QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)

    warehouse = Warehouse(build_session(), args.output)
    warehouse.write(args.name, args.query(warehouse.spark, args.input))
    print(warehouse.path(args.name))


if __name__ == "__main__":
    main()
