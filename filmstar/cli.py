"""The command line: refresh a warehouse from a stage folder, or run a query on Parquet tables."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filmstar.plans.refresh import refresh_dashboard
from filmstar.registry import all_queries
from filmstar.session import local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command; see ``python -m filmstar --help``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
        }
        print("\n".join(f"{name:33}{summary}" for name, summary in summaries.items()))
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.local:
        spark = local_session(args.local)
    else:
        spark = SparkSession.builder.appName("filmstar").getOrCreate()
    if args.command == "refresh":
        result = refresh_dashboard(
            spark,
            args.stage,
            args.database,
            args.as_of,
            line_end="\r\n" if args.crlf else "\n",
            header_lines=args.header_lines,
            multi_line=args.multi_line,
        )
    else:
        result = all_queries()[args.name](spark, args.data)
    _show_or_write(result, args.output)


def _show_or_write(result: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        result.show(50, truncate=40)
    else:
        result.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--output", help="a new folder for the result as Parquet; default: print"
    )

    parser = argparse.ArgumentParser(prog="filmstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="rebuild star and dashboard"
    )
    refresh.add_argument("--stage", required=True, help="the folder of delivered files")
    refresh.add_argument(
        "--database", required=True, help="the database that holds the tables"
    )
    refresh.add_argument(
        "--as-of", type=date.fromisoformat, help="date for ages; default: today"
    )
    refresh.add_argument(
        "--crlf", action="store_true", help="lines end in CR LF instead of LF"
    )
    refresh.add_argument(
        "--header-lines", type=int, default=0, help="lines to skip in each file"
    )
    refresh.add_argument(
        "--multi-line", action="store_true", help="quoted fields may span lines"
    )

    query = subparsers.add_parser("query", parents=[common], help="run one query")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="the folder of NAME.parquet tables"
    )
    return parser
