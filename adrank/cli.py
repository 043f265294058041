"""CLI entry point that exposes the functions in ``adrank.commands`` as subcommands."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from adrank.commands import COMMANDS, QUERIES
from adrank.models import MODELS
from adrank.session import build_session
from adrank.sources.database import Database
from adrank.sources.lease import AlreadyRunningError
from adrank.sources.serving_store import ServingStore
from adrank.sources.tables import Tables

DATE_ARG_SPEC = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "store": {"help": "folder of the serving tables"},
    "data": {"help": "data folder with the input tables as <name>.parquet"},
    "raw": {
        "help": "folder with advertiser_ids.csv, ads_views.csv and product_views.csv"
    },
    "work": {"help": "folder for the filtered logs and the rankings"},
    "multiline": {
        "action": "store_true",
        "help": "read each raw file in one task, unchecked",
    },
    "archived": {"help": "add new events to this archive, and rank from it"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "leave events that landed after this (UTC)",
    },
    "replace": {
        "action": "store_true",
        "help": "replace the logs' dates, not add to them",
    },
    "ingested": {"help": "read the logs from the output of an ingest instead"},
    "inbox": {"help": "folder of delivered CSV files, with one sub-folder per feed"},
    "source": {
        "help": "folder in which Parquet files arrive, with one sub-folder per table"
    },
    "out": {"help": "folder that the job writes"},
    "table": {"help": "folder of one table, such as <store>/top_ctr"},
    "model_dir": {"help": "folder of a saved click model"},
    "as_of": {**DATE_ARG_SPEC, "help": "the day of the run (default: today, in UTC)"},
    "runs": {"type": datetime.fromisoformat, "nargs": "+", "help": "run times, in UTC"},
    "every": {"help": "keep running with this interval, such as '5 minutes'"},
    "advertiser": {"help": "an advertiser id"},
    "model": {"choices": list(MODELS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "batch": {
        "type": int,
        "help": "the batch's number; one that was merged before is skipped",
    },
    "seed": {"type": int, "help": "seed of the random draws (default: %(default)s)"},
    "active": {"type": int, "help": "active advertisers (default: %(default)s)"},
    "inactive": {"type": int, "help": "inactive advertisers (default: %(default)s)"},
    "products": {"type": int, "help": "products per advertiser (default: %(default)s)"},
    "events": {
        "type": int,
        "help": "events per advertiser and log (default: %(default)s)",
    },
    "first_day": {
        **DATE_ARG_SPEC,
        "help": "the first of 30 days of events (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adrank", description="Daily product recommendations."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        signature = inspect.signature(handler)
        for name, parameter in signature.parameters.items():
            if name != "spark":
                is_required = parameter.default is parameter.empty
                arg_kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **arg_kwargs
                )
        if "store" in signature.parameters:
            subparser.add_argument(
                "--database",
                type=Path,
                help="JSON file with a JDBC url and properties; the tables are then kept there",
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to this new folder, as Parquet"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print or save its result."""
    params = {**vars(args), "spark": spark}
    if "data" in params:
        params["data"] = Tables(spark, args.data)
    if "store" in params:
        database = args.database and Database(**json.loads(args.database.read_text()))
        params["store"] = ServingStore(spark, args.store, database)
    handler = COMMANDS[args.command]
    result = handler(
        **{name: params[name] for name in inspect.signature(handler).parameters}
    )
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
        for (record,) in result.select(json_col).toLocalIterator():
            print(record)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or print an error and return 1 for a rejected request."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adrank").setLevel(logging.INFO)
    try:
        run(build_session(f"adrank {args.command}"), args)
    except (LookupError, ValueError, AlreadyRunningError) as error:
        print(f"adrank: {error}", file=sys.stderr)
        return 1
    return 0
