"""The command line: one subcommand per job, working on the lake under one root folder."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedlake.errors import FeedlakeError, MissingInputError
from feedlake.log import LOGGER
from feedlake.operators import reports
from feedlake.operators.warehouse_audits import count_constraint_violations
from feedlake.plans import adopt
from feedlake.plans.chain import STAGES, Lake, run_pipeline
from feedlake.plans.export import export_warehouse
from feedlake.plans.extract import run_extract
from feedlake.plans.gold import catch_up_gold, refresh_gold
from feedlake.plans.merge import merge_star
from feedlake.plans.recovery import recover_lost_changes
from feedlake.plans.repair import repair_warehouse
from feedlake.plans.silver import repair_layout, run_silver
from feedlake.plans.snapshot import run_snapshot
from feedlake.plans.warehouse import load_warehouse, reclassify_facts
from feedlake.queries.catalog import discover_queries
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.session import build_session
from feedlake.sources.database import Database
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import items, pages
from feedlake.streaming.batches import Pace, await_streams

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

# Each report and the star tables it takes.
_REPORTS = {
    "topics-by-month": (
        reports.topics_by_month,
        "fact_trends_daily",
        "dim_date",
        "dim_topic",
    ),
    "sources-by-month": (
        reports.sources_by_month,
        "fact_content",
        "dim_date",
        "dim_source",
    ),
    "top-sources": (reports.top_sources, "fact_content", "dim_source"),
    "source-totals": (reports.source_totals, "fact_content", "dim_source"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Results go to standard output, all messages to standard error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    try:
        result = args.command(build_session(f"feedlake {args.name}"), args)
    except FeedlakeError as error:
        print(f"feedlake: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
    return 0


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run or resume the whole chain, and print the counters of the extract and the load."""
    results = run_pipeline(
        spark,
        _build_lake(args),
        args.run_name,
        since=args.since,
        until=args.until,
        stop_after=args.stop_after,
        rules=args.rules,
        prune=args.prune,
        incremental=args.incremental,
        skip=args.skip,
    )
    for result in results.values():
        if isinstance(result, DataFrame):
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the new and changed items of the pages in bronze."""
    lake = _build_lake(args)
    locations = (lake.pages, lake.state, lake.bronze, lake.rejected_entries)
    return run_extract(spark, *locations, args.since, args.until, args.limit)


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset the ingest state to what the lake holds, and land the changes that were lost."""
    lake = _build_lake(args)
    return recover_lost_changes(
        spark,
        lake.pages,
        lake.state,
        lake.bronze,
        lake.all_silver,
        lake.rejected_entries,
    )


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Keep one metadata document per run date."""
    lake = _build_lake(args)
    run_snapshot(spark, lake.feed_info, lake.snapshots, args.since, args.until)


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the silver partitions of some ingestion dates."""
    lake = _build_lake(args)
    run_silver(spark, lake.bronze, lake.silver, lake.refused_lines, args.dates)


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a silver folder with mixed layouts as one table."""
    return repair_layout(spark, args.folder, args.target)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild gold from all of silver, or update it from the new silver alone."""
    lake = _build_lake(args)
    if args.incremental:
        catch_up_gold(spark, lake.silver, lake.gold, args.rules)
    else:
        refresh_gold(spark, lake.all_silver, lake.gold, args.rules)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge gold into the warehouse."""
    lake = _build_lake(args)
    return load_warehouse(
        spark, lake.gold, lake.warehouse, args.prune, args.incremental
    )


def _reclassify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply the topic rules to all stored content facts."""
    return reclassify_facts(_require_warehouse(spark, args), args.rules)


def _mend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mend or set aside the facts that lack a day, a source or a topic."""
    warehouse = _require_warehouse(spark, args)
    return repair_warehouse(
        spark, warehouse.root, _build_lake(args).all_silver, args.rules
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the warehouse into another one that has keys of its own, matching by names."""
    merge_star(spark, _build_lake(args).warehouse, args.target)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report from the warehouse."""
    report, *tables = _REPORTS[args.report]
    return report(*map(_require_warehouse(spark, args).table, tables))


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the warehouse's violations of its key rules."""
    return count_constraint_violations(_require_warehouse(spark, args).star())


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL in which the gold and warehouse tables go by their names."""
    lake = _build_lake(args)
    TableSet(spark, lake.gold).create_views()
    Warehouse(spark, lake.warehouse).create_views()
    return spark.sql(args.statement)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert the warehouse into a relational database."""
    return export_warehouse(
        spark, _require_warehouse(spark, args).root, _build_database(args)
    )


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Take over the raw files, the ingest state or the star schema of an existing pipeline."""
    lake = _build_lake(args)
    if args.layer == "bronze":
        adopt.import_bronze(spark, args.url, lake.bronze)
    elif args.layer == "state":
        adopt.import_state(spark, _build_database(args), lake.state)
    else:
        adopt.import_warehouse(spark, _build_database(args), lake.warehouse)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow arriving pages or bronze files. New tables go to streams/<job>/output."""
    lake = _build_lake(args)
    rules = args.rules
    pace = Pace(args.files_per_batch, args.interval)
    home = f"{args.lake}/streams/{args.job}"
    output = f"{home}/output"
    rejects = f"{home}/quarantine"
    checkpoint = f"{home}/checkpoint"
    jobs = {
        "changes": lambda: pages.start_change_stream(
            spark,
            lake.pages,
            lake.state,
            lake.bronze,
            output,
            rejects,
            checkpoint,
            pace,
        ),
        "progress": lambda: pages.start_progress_stream(
            spark, lake.pages, output, checkpoint, pace
        ),
        "silver": lambda: items.start_silver_stream(
            spark, lake.bronze, output, rejects, checkpoint, pace
        ),
        "trends": lambda: items.start_trend_stream(
            spark, lake.bronze, output, checkpoint, pace, rules
        ),
        "facts": lambda: items.start_fact_stream(
            spark, lake.bronze, lake.warehouse, checkpoint, pace, rules
        ),
    }
    await_streams(jobs[args.job]())


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders of superseded table versions, which may be expired."""
    lake = _build_lake(args)
    for root in (lake.state, lake.gold, lake.warehouse):
        for folder in TableSet(spark, root).unused_folders():
            print(folder)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of exported tables."""
    return discover_queries()[args.query](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each takes its help from its function's docstring."""
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    lake, dates, rules, incremental, prune, database, result = shared
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument("--pages", help="landed pages, if not in <lake>/pages")
    lake.add_argument("--feed-info", help="landed metadata, if not in <lake>/feed_info")
    lake.add_argument(
        "--silver-history", action="append", default=[], help="more silver for gold"
    )
    dates.add_argument(
        "--since", type=date.fromisoformat, help="first run date to take"
    )
    dates.add_argument("--until", type=date.fromisoformat, help="last run date to take")
    rules.add_argument(
        "--rules", type=_read_rules, default=DEFAULT_RULES, help="JSON rules file"
    )
    incremental.add_argument(
        "--incremental", action="store_true", help="write only what changed"
    )
    prune.add_argument(
        "--prune", action="store_true", help="drop daily counts that gold lacks"
    )
    database.add_argument(
        "--connections", type=int, default=4, help="connections per table"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--show", type=int, default=_MAX_DISPLAY_ROWS, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        subcommand = commands.add_parser(
            name, parents=options, help=about, description=about
        )
        subcommand.set_defaults(command=command)
        return subcommand

    run = add(_run, lake, dates, rules, incremental, prune)
    run.add_argument("run_name", help="use the name of a stopped run to resume it")
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    run.add_argument("--skip", choices=STAGES, action="append", default=[])
    extract = add(_extract, lake, dates, result)
    extract.add_argument(
        "--limit", type=int, help="trial: entries per run and endpoint"
    )
    add(_snapshot, lake, dates)
    add(_recover, lake, result)
    add(_silver, lake).add_argument("dates", nargs="+", type=date.fromisoformat)
    repair = add(_repair, result)
    repair.add_argument("folder")
    repair.add_argument("target")
    add(_gold, lake, rules, incremental)
    add(_load, lake, incremental, prune, result)
    add(_reclassify, lake, rules, result)
    add(_mend, lake, rules, result)
    add(_merge, lake).add_argument("target", help="folder of the other warehouse")
    add(_report, lake, result).add_argument("report", choices=_REPORTS)
    add(_audit, lake, result)
    add(_sql, lake, result).add_argument("statement")
    add(_export, lake, database, result).add_argument("url", help="JDBC url")
    takeover = add(_adopt, lake, database)
    takeover.add_argument("layer", choices=["bronze", "state", "warehouse"])
    takeover.add_argument(
        "url", help="JDBC url; for bronze, a folder pattern with {endpoint}"
    )
    stream = add(_stream, lake, rules)
    stream.add_argument(
        "job", choices=["changes", "progress", "silver", "trends", "facts"]
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    add(_unused, lake)
    query = add(_query, result)
    query.add_argument(
        "query", choices=discover_queries(), metavar="query", help="one of %(choices)s"
    )
    query.add_argument("data_dir")
    return parser


def _build_lake(args: Arguments) -> Lake:
    landed = {
        name: getattr(args, name)
        for name in ("pages", "feed_info")
        if getattr(args, name)
    }
    return Lake.under(args.lake, silver_history=tuple(args.silver_history), **landed)


def _build_database(args: Arguments) -> Database:
    """The login comes from the environment, which keeps it out of process lists."""
    login = {
        name: os.environ.get(f"FEEDLAKE_DB_{name.upper()}")
        for name in ("user", "password")
    }
    properties = {name: value for name, value in login.items() if value}
    return Database(args.url, properties, args.connections)


def _require_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, _build_lake(args).warehouse)
    if not warehouse.version:
        raise MissingInputError(f"no warehouse is published under {warehouse.root}")
    return warehouse


def _read_rules(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text("utf-8"))
    except (OSError, FeedlakeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
