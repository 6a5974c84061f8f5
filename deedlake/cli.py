"""Command-line interface with one subcommand per job, so a scheduler can run or retry each independently."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import delivery_audit
from deedlake.analytics.raw_profile import bronze_profile
from deedlake.analytics.review import review
from deedlake.jobs import bronze, gold, history, intake, quarantine, refresh, silver
from deedlake.jobs.lake import Lake
from deedlake.jobs.market_totals import MarketTotals
from deedlake.jobs.rule_set import DEFAULT_MAX_VIOLATION_RATE, RuleSet
from deedlake.jobs.sales_store import SalesStore
from deedlake.jobs.star_schema import StarSchema
from deedlake.plans.catalog import all_queries
from deedlake.sales.features import current_year
from deedlake.sales.schema import CHANGE_SCHEMA, SALE_COLUMNS, TYPED_SCHEMA
from deedlake.session import build_session
from deedlake.sources.compaction import DEFAULT_TARGET_BYTES, compact, file_inventory
from deedlake.sources.csv_files import UnreadableSourceError
from deedlake.sources.database import Database
from deedlake.sources.deliveries import Deliveries
from deedlake.sources.parquet import read_parquet
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.serving import ServingTable
from deedlake.streaming.changes import ChangeLog, ServingSalesStream
from deedlake.streaming.cleaning import RuleMonitor, SilverStream
from deedlake.streaming.market import (
    PriceAlerts,
    QuickResales,
    SlidingWindowMarketStats,
)
from deedlake.streaming.runner import ReferenceYearStreamingJob
from deedlake.workspace import cleanup_scratch

log = logging.getLogger(__name__)

Command = Callable[
    [SparkSession, Namespace], DataFrame | Mapping[str, DataFrame] | None
]

_STREAMING_JOBS = {
    "silver": SilverStream,
    "rule-monitor": RuleMonitor,
    "change-log": ChangeLog,
    "served-sales": ServingSalesStream,
    "sliding-market": SlidingWindowMarketStats,
    "price-alerts": PriceAlerts,
    "quick-resales": QuickResales,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedlake").setLevel(logging.INFO)
    spark = build_session(f"deedlake {options.command_name}", dict(options.conf))
    try:
        run(spark, options)
    except UnreadableSourceError as error:
        sys.exit(f"deedlake: {error}")
    finally:
        cleanup_scratch()
        spark.stop()


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, writing any report to `--output` if set and showing its first rows otherwise.

    If the command returns multiple reports, each is output under its own name.
    """
    result = options.command(spark, options)
    reports = {"": result} if isinstance(result, DataFrame) else result or {}
    for name, report in reports.items():
        if options.output:
            report.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            report.show(options.rows, truncate=60)


def _bronze(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze with the source CSV files."""
    bronze.ingest_csv(spark, options.source, _resolve_lake(options))


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver, its partitioned copies and the quarantine from the bronze layer."""
    silver.refresh_silver(
        _read_stored_bronze(spark, options), _resolve_lake(options), options.as_of_year
    )


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Publish the silver layer to the serving table, Parquet and CSV."""
    gold.publish_gold(spark, _resolve_lake(options), _table(spark, options))


def _star(spark: SparkSession, options: Namespace) -> None:
    """Publish the silver layer as a fact table with day, place and home dimensions."""
    StarSchema(spark, _resolve_lake(options)).load()


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement on the lake's published table, or describe its columns if no statement is given."""
    table = gold.open_table(
        spark, _resolve_lake(options), options.sql_schema, options.table
    )
    return (
        spark.sql(options.statement)
        if options.statement
        else gold.describe_table(table).orderBy("position")
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run bronze, silver and gold in order."""
    table = _table(spark, options)
    refresh.refresh(
        spark,
        options.source,
        _resolve_lake(options),
        table,
        options.as_of_year,
        options.run_id,
    )


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows, ids and partitions of every stored output."""
    table = _table(spark, options)
    table.create_if_missing()
    return refresh.reconcile(spark, _resolve_lake(options), table)


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile the bronze data without modifying any layer."""
    return bronze_profile(_read_stored_bronze(spark, options)).orderBy(
        "measure", "column_name", "item"
    )


def _review(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Run a full data quality review of bronze without modifying any layer."""
    return review(_read_stored_bronze(spark, options))


def _quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine the bronze rows that fail silver validation, and count them by rule."""
    return (
        quarantine.refresh_quarantine(
            _read_stored_bronze(spark, options), _resolve_lake(options)
        )
        .groupBy("rule")
        .count()
    )


def _recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Move repairable rows from the quarantine into silver, and count them by the rule they had failed."""
    return (
        quarantine.recover(spark, _resolve_lake(options), options.as_of_year)
        .groupBy("former_rule")
        .count()
    )


def _inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine malformed lines in numbered deliveries and report header drift."""
    lines = Deliveries.find(spark, options.source).lines()
    intake.quarantine_malformed_lines(lines, _resolve_lake(options))
    return delivery_audit.header_drift(lines, SALE_COLUMNS)


def _learn_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Infer data quality rules that nearly all bronze rows satisfy, and save them to --path."""
    return RuleSet(spark, options.path).learn(_read_stored_bronze(spark, options))


def _check_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate each numbered delivery against the rules at --path."""
    return RuleSet(spark, options.path).check(
        Deliveries.find(spark, options.source), options.max_violation_rate
    )


def _gate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild silver from the numbered deliveries that pass the quality gate."""
    deliveries = Deliveries.find(spark, options.source)
    results = intake.gate_deliveries(
        deliveries, _resolve_lake(options), options.as_of_year, options.max_reject_rate
    )
    silver.refresh_copies(spark, _resolve_lake(options))
    return results


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load numbered deliveries into the silver dataset at --path, skipping duplicate deliveries."""
    target = intake.IncrementalSilver(spark, options.path)
    target.load_new(options.source, options.as_of_year)
    return target.report()


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge changes into the sales table at --path, and list the rewritten month partitions."""
    store = SalesStore(spark, options.path)
    if options.start_from:
        store.seed(read_parquet(spark, options.start_from, TYPED_SCHEMA))
    return store.merge(read_parquet(spark, options.changes, CHANGE_SCHEMA))


def _totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply changes to the market totals at --path."""
    totals = MarketTotals(spark, options.path)
    if options.start_from:
        totals.seed(read_parquet(spark, options.start_from, TYPED_SCHEMA))
    totals.apply(read_parquet(spark, options.changes, CHANGE_SCHEMA))
    return totals.read()


def _history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the sale version history table from the full change log."""
    history.refresh_history(
        read_parquet(spark, options.changes, CHANGE_SCHEMA), _resolve_lake(options)
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact small files in the partitioned dataset at --path."""
    dataset = PartitionedDataset.discover(spark, options.path)
    compact(dataset, options.target_bytes)
    return file_inventory(dataset)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job over the files arriving in --source, writing its outputs to --path."""
    job_class = _STREAMING_JOBS[options.job]
    job_kwargs = (
        {"as_of_year": options.as_of_year}
        if issubclass(job_class, ReferenceYearStreamingJob)
        else {}
    )
    job = job_class(spark, options.source, options.path, **job_kwargs)
    if options.start_from:
        job.seed(read_parquet(spark, options.start_from, TYPED_SCHEMA))
    if options.every:
        job.start(processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return job.result()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return all_queries()[options.name](spark, options.data_dir)


def _resolve_lake(options: Namespace) -> Lake:
    defaults = Lake.under(options.lake)
    return Lake(
        options.bronze_root or defaults.bronze_root,
        options.silver_root or defaults.silver_root,
        options.gold_root or defaults.gold_root,
    )


def _read_stored_bronze(spark: SparkSession, options: Namespace) -> DataFrame:
    return bronze.read_bronze(spark, _resolve_lake(options))


def _table(spark: SparkSession, options: Namespace) -> ServingTable:
    if database := Database.from_settings(spark):
        return gold.database_table(spark, database, options.sql_schema, options.table)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "Spark's catalog will not outlive this command. Reach the table later with `deedlake sql`."
        )
    return gold.catalog_table(
        spark, _resolve_lake(options), options.sql_schema, options.table
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    common, lake, source, year, table, report, path, start, changes = (
        ArgumentParser(add_help=False) for _ in range(9)
    )
    common.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    lake.add_argument(
        "--lake", required=True, help="the folder above bronze, silver and gold"
    )
    for layer in ("bronze", "silver", "gold"):
        lake.add_argument(
            f"--{layer}-root",
            help=f"another place for {layer}, such as a bucket of its own",
        )
    source.add_argument("--source", required=True, help="where the source's files are")
    year.add_argument(
        "--as-of-year",
        type=int,
        default=current_year(),
        help="the year to which ages count",
    )
    table.add_argument(
        "--sql-schema", default=gold.SQL_SCHEMA, help="the serving table's SQL schema"
    )
    table.add_argument(
        "--table", default=gold.TABLE_NAME, help="the serving table's name"
    )
    report.add_argument(
        "--output", help="a new folder in which to save the whole report as Parquet"
    )
    report.add_argument(
        "--rows", type=int, default=200, help="how many rows to show without --output"
    )
    path.add_argument(
        "--path", required=True, help="the dataset that the job maintains"
    )
    start.add_argument(
        "--start-from", help="typed sales in Parquet, which the first run starts from"
    )
    changes.add_argument("--changes", required=True, help="the changes, in Parquet")

    parser = ArgumentParser(
        prog="deedlake",
        description="A bronze, silver and gold lake for property sales.",
    )
    subparsers = parser.add_subparsers(
        dest="command_name", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[*parents, common],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("bronze", _bronze, source, lake)
    add_command("silver", _silver, lake, year)
    add_command("gold", _gold, lake, table)
    add_command("star", _star, lake)
    add_command("sql", _sql, lake, table, report).add_argument(
        "statement", nargs="?", help="a query in Spark SQL"
    )
    add_command("refresh", _refresh, source, lake, year, table).add_argument(
        "--run-id",
        help="a name for this run; repeat it to restart at the first unfinished layer",
    )
    add_command("reconcile", _reconcile, lake, table, report)
    add_command("profile", _profile, lake, report)
    add_command("review", _review, lake, report)
    add_command("quarantine", _quarantine, lake, report)
    add_command("recover", _recover, lake, year, report)
    add_command("inspect", _inspect, source, lake, report)
    add_command("learn-rules", _learn_rules, lake, path, report)
    add_command("check-rules", _check_rules, source, path, report).add_argument(
        "--max-violation-rate",
        type=float,
        default=DEFAULT_MAX_VIOLATION_RATE,
        help="the share of violations beyond which a rule counts as broken",
    )
    add_command("gate", _gate, source, lake, year, report).add_argument(
        "--max-reject-rate",
        type=float,
        default=intake.DEFAULT_MAX_REJECT_RATE,
        help="the share of rejected records beyond which a delivery is held back",
    )
    add_command("load", _load, source, path, year, report)
    add_command("merge", _merge, path, changes, start, report)
    add_command("totals", _totals, path, changes, start, report)
    add_command("history", _history, lake, changes)
    add_command("compact", _compact, path, report).add_argument(
        "--target-bytes",
        type=int,
        default=DEFAULT_TARGET_BYTES,
        help="the size of file to aim for",
    )

    stream = add_command("stream", _stream, source, path, start, report)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--as-of-year",
        type=int,
        help="the year to which ages count; the first run fixes it",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )

    queries = all_queries()
    query = add_command("query", _query, report)
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    query.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in sorted(queries.items())
    )
    return parser
