"""Run change-data-capture jobs from a TOML file, or one of the shop's ready-made queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from changeflow.config import Config, ConfigError, build_from_settings
from changeflow.jobs.enrichment import (
    backfill_enrichment,
    finish_enrichment,
    follow_enrichment,
)
from changeflow.jobs.envelopes import (
    backfill_from_envelopes,
    finish_from_envelopes,
    follow_from_envelopes,
)
from changeflow.jobs.mirror import stream_to_table
from changeflow.jobs.replication import backfill_replication, follow_replication
from changeflow.jobs.snapshot import delivered_logs, take_snapshot
from changeflow.plans.catalog import discover_queries
from changeflow.session import build_session
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sources.database import Database
from changeflow.sources.logs import LogFolder
from changeflow.storage import VersionedTable
from changeflow.streaming.landing import land_feeds


def enrich(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish every change of a fact table with its dimension row, as nested JSON messages."""
    config = Config(spark, arguments.config)
    settings = config.section("enrich")
    job = config.enrichment()
    target = config.target("enrich")
    quarantine = settings["quarantine"]
    by_coordinates = job.facts.by_coordinates or job.dimension.by_coordinates
    if arguments.backfill and by_coordinates:
        backfill_from_envelopes(spark, job, target, quarantine)
    elif arguments.backfill:
        backfill_enrichment(spark, job, target, quarantine, settings.get("notices"))
    else:
        if by_coordinates:
            follow = follow_from_envelopes
            finish = finish_from_envelopes
        else:
            follow = partial(follow_enrichment, notices=settings.get("notices"))
            finish = finish_enrichment
        checkpoint = settings["checkpoint"]
        timing = config.lookup_type()
        follow(
            spark, job, target, quarantine, checkpoint, arguments.interval, timing
        ).awaitTermination()
        if arguments.finish:
            finish(spark, job, target, checkpoint, timing)


def replicate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a table's changes as keyed JSON upserts and tombstones."""
    config = Config(spark, arguments.config)
    settings = config.section("replicate")
    source = config.table(settings["source"])
    target = config.target("replicate")
    select = settings.get("select", ["*"])
    if arguments.backfill:
        backfill_replication(spark, source, target, select)
    else:
        checkpoint = settings["checkpoint"]
        ordered = settings.get("ordered_input", False)
        follow_replication(
            spark, source, target, checkpoint, arguments.interval, select, ordered
        ).awaitTermination()


def mirror(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep a queryable copy of a table up to date from its snapshot and its log."""
    config = Config(spark, arguments.config)
    settings = config.section("mirror")
    source = config.table(settings["source"])
    table = KeyedTable(spark, settings["path"], source.spec.keys)
    stream_to_table(
        spark, source, table, settings["checkpoint"], arguments.interval
    ).awaitTermination()


def land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land each raw record of some tables once, in a folder per table and day of arrival."""
    settings = Config(spark, arguments.config).section("land")
    feeds = {
        name: build_from_settings(LogFolder, log).replay_log(spark, streaming=True)
        for name, log in settings["feeds"].items()
    }
    wanted = settings["database"], settings["tables"]
    land_feeds(
        feeds, *wanted, settings["path"], settings["checkpoint"], arguments.interval
    ).awaitTermination()


def snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy live tables over JDBC, and record the log position from which to follow them."""
    config = Config(spark, arguments.config)
    settings = config.section("snapshot")
    tables = [config.table(name, with_snapshot=False) for name in settings["tables"]]
    database = build_from_settings(Database, settings["database"])
    specs = [table.spec for table in tables]
    read_log = delivered_logs(spark, tables, settings.get("wait_seconds", 300))
    taken = take_snapshot(
        spark, database, specs, settings["target"], settings["chunks"], read_log
    )
    print(f"Follow the logs from above position {taken.cut}.")
    if not taken.exact:
        print(
            "The tables changed while they were read, so the logs will repeat some changes that the copy holds."
        )


def unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the replaced and failed parts of a stored table or feed, which are safe to expire."""
    for path in VersionedTable(spark, arguments.path).unused_parts():
        print(path)


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the shop's queries, and show or store its result."""
    run = discover_queries()[arguments.name]
    if arguments.target and "target" not in inspect.signature(run).parameters:
        raise ConfigError(
            f"{arguments.name} takes no target; use --output to store its result"
        )
    result = run(
        spark,
        arguments.data_dir,
        **({"target": arguments.target} if arguments.target else {}),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(build_session(f"changeflow {arguments.command}"), arguments)
    except ConfigError as error:
        parser.exit(2, f"{parser.prog} {arguments.command}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, **options) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            **options,
        )
        command.set_defaults(run=run)
        return command

    for job in (enrich, replicate, mirror, land):
        command = add(
            job,
            epilog="Without an option, handles what is new since the last run and stops.",
        )
        command.add_argument("config", help="the TOML file that describes the job")
        mode = command.add_mutually_exclusive_group()
        mode.add_argument(
            "--interval",
            help="keep following the logs, with a batch every so often: '30 seconds'",
        )
        if job in (enrich, replicate):
            mode.add_argument(
                "--backfill",
                action="store_true",
                help="rebuild the whole feed in one batch run",
            )
        if job is enrich:
            mode.add_argument(
                "--finish",
                action="store_true",
                help="catch up, then publish the held facts too",
            )
    add(snapshot).add_argument("config", help="the TOML file that describes the job")
    add(unused).add_argument("path", help="the folder of the table or feed")

    listing = "\n".join(
        f"  {name}\n      {_get_docstring_summary(run)}"
        for name, run in discover_queries().items()
    )
    command = add(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    command.add_argument("data_dir", help="the folder that holds the shop's tables")
    command.add_argument("--target", help="where a query that writes tables keeps them")
    command.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
