"""Command-line interface for corpus reports: ``python -m wickline.llm REPORT DATA_FOLDER OUTPUT_FOLDER``."""

import argparse
from collections.abc import Sequence

from wickline.llm import queries
from wickline.session import build_session

_REPORTS = (
    queries.quality_scores,
    queries.predicted_languages,
    queries.exact_copies,
    queries.near_duplicates,
    queries.common_lines,
    queries.repeated_substrings,
    queries.source_mix,
    queries.shuffled_shards,
    queries.token_round_trip,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wickline.llm", description="Report what an operator makes of a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        report_parser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        report_parser.add_argument("data", help="folder of the corpus tables")
        report_parser.add_argument("output", help="new Parquet folder for the report")
        report_parser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
