"""Command line: ``python -m feedtally refresh FEEDS OUT`` runs the morning refresh.

``refresh-csv LANDED NAMES OUT`` runs it from landed CSV exports and publishes plain CSV files.

Each feed is checked and written on its own; the exit status is 1 when any feed failed its
checks (its earlier reports are kept), else 0.
"""

from __future__ import annotations

import argparse
import sys

from .plans.csv_refresh import refresh_from_csv
from .plans.doses import load_dictionary
from .plans.refresh import refresh_all
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedtally")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="check the feeds and overwrite their CSV reports")
    run.add_argument("feeds", help="folder holding the feed tables as parquet")
    run.add_argument("out", help="folder receiving the CSV reports")
    landed = sub.add_parser("refresh-csv", help="check landed CSV exports and publish their reports as plain files")
    landed.add_argument("landed", help="folder with the folders doses, registrations and reservations of CSV files")
    landed.add_argument("names", help="folder holding the vaccine_names table as parquet")
    landed.add_argument("out", help="folder receiving the CSV reports")
    for command in (run, landed):
        command.add_argument("--master", default=None, help="Spark master (default: from the session)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master) if args.master else build_session()
    if args.command == "refresh":
        written, failed = refresh_all(spark, args.feeds, args.out)
    else:
        published, failed = refresh_from_csv(spark, args.landed, load_dictionary(spark, args.names), args.out)
        # The header is a line too.
        written = [(feed, row["report"], row["count"] - 1) for feed, lines in published.items() for row in lines.groupBy("report").count().collect()]
    for feed, report, n_rows in written:
        print(f"{feed}\t{report}\t{n_rows}")
    for feed, error in failed.items():
        print(f"{feed}\tFAILED\t{error}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
