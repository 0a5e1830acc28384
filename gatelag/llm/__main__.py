"""`python -m gatelag.llm <query> <dataset> <output>` runs one corpus operator and writes its result as Parquet."""

import argparse
from inspect import getdoc, getmembers, isfunction

from gatelag.llm import queries
from gatelag.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="gatelag.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=getdoc(query).partition("\n")[0], description=getdoc(query)
            )
            subparser.add_argument(
                "dataset", help="folder with one <table>.parquet per table"
            )
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
