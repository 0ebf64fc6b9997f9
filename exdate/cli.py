"""The command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from exdate.jobs.action_files import refresh_action_files
from exdate.jobs.nightly import run_nightly
from exdate.jobs.price_files import adjust_price_files, audit_price_files
from exdate.operators.audit import TOLERANCE
from exdate.operators.selection import Tickers
from exdate.plans import catalog
from exdate.session import build_session
from exdate.sources.layout import TICKER_PATTERN, Dialect
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market
from exdate.streaming.bars import run_adjustment_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# The dates that some named queries take.
QUERY_DATES = ("since", "learn_before", "cutoffs")


def dialect_from_args(args: argparse.Namespace) -> Dialect:
    """How the files are named and read. A ticker that no file could be named for is refused."""
    if odd := [
        name for name in args.tickers or () if not fnmatchcase(name, args.names)
    ]:
        raise SystemExit(
            f"exdate: {', '.join(odd)} does not match --names {args.names}"
        )
    return Dialect(args.names, args.multiline)


def tickers_from_args(spark: SparkSession, args: argparse.Namespace) -> Tickers:
    """The requested tickers, if any. A file of them is read by Spark, so it may have any length."""
    if args.ticker_file:
        return spark.read.text(args.ticker_file).toDF("ticker").filter("ticker != ''")
    return args.tickers


def adjust(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one adjusted CSV file per ticker."""
    folders = args.prices, args.actions, args.out
    return adjust_price_files(
        spark, tickers_from_args(spark, args), *folders, dialect_from_args(args)
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the log file of detected and unrecorded action days."""
    folders = args.prices, args.hfq, args.qfq, args.actions
    rules = args.on, args.tolerance, args.match
    return audit_price_files(
        spark, tickers_from_args(spark, args), *folders, *rules, dialect_from_args(args)
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge downloaded action files into the stored ones."""
    folders = args.downloads, args.actions, args.reports
    tickers = tickers_from_args(spark, args)
    return refresh_action_files(
        spark, tickers, *folders, args.prefer, dialect_from_args(args)
    )


def nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh, adjust and audit from the Parquet tables; a stopped run is resumed."""
    market = Market(spark, args.data, all_columns=True)
    tickers = tickers_from_args(spark, args)
    return run_nightly(market, market.lists if tickers is None else tickers, args.out)


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the adjusted bars current as Parquet deliveries land, whatever their columns."""
    table = StoredTable(spark, f"{args.out}/adjusted_bars")
    return run_adjustment_stream(
        table, args.landing, Market(spark, args.data).actions, args.interval
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the Parquet tables."""
    run = catalog()[args.name]
    accepted = inspect.signature(run).parameters
    settings = {
        name: getattr(args, name) for name in QUERY_DATES if getattr(args, name)
    }
    if unknown := settings.keys() - accepted:
        raise SystemExit(f"exdate: {args.name} takes no {', '.join(sorted(unknown))}")
    if "out_dir" in accepted:
        settings["out_dir"] = args.out
    result = run(spark, args.data, **settings)
    if args.out:
        result = StoredTable(spark, f"{args.out}/results/{args.name}").replace(result)
    return result


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    root = argparse.ArgumentParser(
        prog="exdate", description="Corporate actions on Spark."
    )
    root.add_argument("--master", help="Spark master, unless spark-submit sets it")
    root.add_argument("--show", type=int, default=20, help="result rows to print")
    commands = root.add_subparsers(required=True)

    def command(run: Command, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="DIR")
        return options

    def job(run: Command, *folders: str) -> argparse.ArgumentParser:
        options = command(run, *folders)
        wanted = options.add_mutually_exclusive_group()
        wanted.add_argument("--tickers", nargs="+", help="only these tickers")
        wanted.add_argument(
            "--ticker-file", metavar="FILE", help="only those on its lines"
        )
        return options

    def file_job(run: Command, *folders: str) -> argparse.ArgumentParser:
        options = job(run, *folders)
        options.add_argument(
            "--names", default=TICKER_PATTERN, help="glob for the tickers' names"
        )
        options.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
        return options

    file_job(adjust, "prices", "actions", "out")

    options = file_job(audit, "prices", "hfq", "qfq", "actions")
    options.add_argument("--on", choices=["row_no", "trade_date"], default="row_no")
    options.add_argument("--tolerance", type=float, default=TOLERANCE)
    options.add_argument("--match", choices=["exact", "rolled"], default="exact")

    options = file_job(refresh, "downloads", "actions", "reports")
    options.add_argument("--prefer", choices=["local", "feed"], default="local")

    job(nightly, "data", "out")

    options = command(follow, "landing", "data", "out")
    options.add_argument("--interval", help="go on polling, such as every '1 minute'")

    options = command(query, "data")
    options.add_argument("name", choices=catalog(), metavar="NAME")
    options.add_argument(
        "--out", metavar="DIR", help="where to store tables and the result"
    )
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    options.add_argument(
        "--since", **day, help="first day of loading of an incremental batch"
    )
    options.add_argument("--learn-before", **day, help="end of a model's training data")
    options.add_argument(
        "--cutoffs", **day, nargs="+", help="days to reproduce the adjustment for"
    )

    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return root


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.run:
        try:
            args.run(build_session(args.master), args).show(args.show, truncate=40)
        except FileNotFoundError as error:
            raise SystemExit(f"exdate: {error}") from error
    else:
        summaries = {
            name: inspect.getdoc(run).splitlines()[0] for name, run in catalog().items()
        }
        print(
            "".join(f"{name:32}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
