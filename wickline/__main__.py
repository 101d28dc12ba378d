"""Command-line interface: ``python -m wickline list | run | sql``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from wickline.catalog import QUERIES
from wickline.session import build_session
from wickline.sources.tables import register_views
from wickline.streaming.runner import TriggerConfig


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables, or a JDBC address"
    )
    common_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print when the result is not saved",
    )

    parser = argparse.ArgumentParser(
        prog="wickline", description="Load, check and analyse coin market data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query and job")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query or job"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="JSON or plain text",
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="the warehouse that a job writes to"
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example '5 minutes'",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run a Spark SQL statement on the tables"
    )
    sql_parser.add_argument("statement")
    return parser


def _resolve_query_parameters(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, object]:
    parameters = dict(args.parameters)
    if args.output:
        parameters["output_dir"] = args.output
    if args.every:
        parameters["pace"] = TriggerConfig(interval=args.every)
    accepted = list(inspect.signature(QUERIES[args.query]).parameters)[2:]
    if unknown := sorted(parameters.keys() - set(accepted)):
        parser.error(
            f"{args.query} has no parameter {unknown[0]}; it takes: {', '.join(accepted) or 'none'}"
        )
    return parameters


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    if args.command == "run":
        parameters = _resolve_query_parameters(parser, args)
        result = QUERIES[args.query](build_session(), args.data, **parameters)
    else:
        spark = build_session()
        register_views(spark, args.data)
        result = spark.sql(args.statement)

    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
