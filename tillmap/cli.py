"""Run the jobs from a shell or a scheduler: `python -m tillmap COMMAND --help`."""

import argparse
import csv
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmap.functions.dates import LEDGER_DATE_FORMATS
from tillmap.operators.spatial.simplify import TOLERANCE
from tillmap.plans import uploads
from tillmap.plans.maps import map_exports, reissues
from tillmap.plans.maps.owners import BRANDS, STATE
from tillmap.plans.maps.territories import RULES, Territory, TerritoryRules
from tillmap.plans.payments import (
    buyers,
    compaction,
    ingest,
    ledger_audits,
    ledger_files,
    ledger_reports,
    models,
    sketches,
)
from tillmap.queries.catalog import all_queries
from tillmap.session import get_session
from tillmap.sources.csv_reader import read_csv_table
from tillmap.sources.files import MalformedFileError
from tillmap.sources.ledger import Ledger
from tillmap.sources.tables import MissingColumnError
from tillmap.sources.versions import (
    get_latest_output_folder,
    publish_table,
    publish_tables,
)
from tillmap.streaming.payments import ingest_drops

# Exit code for a run that completed but rejected some files.
EXIT_FILES_REJECTED = 3

LEDGER_REPORTS = {
    "daily-balance": ledger_reports.daily_balance,
    "monthly-summary": ledger_reports.monthly_summary,
    "duplicates": ledger_audits.duplicates,
    "gaps": ledger_audits.payout_gaps,
    "refunds": ledger_audits.match_refunds,
    "fee-outliers": ledger_audits.fee_outliers,
    "fee-schedules": models.fit_fee_schedules,
    "forecast": models.backtest_purchase_forecast,
    "top-customers": buyers.top_customers,
    "cross-channel": buyers.cross_channel_customers,
    "cohorts": buyers.cohorts,
    "purchase-sizes": sketches.purchase_quantiles,
    "frequent-buyers": sketches.frequent_buyers,
}


def import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Load existing CSV ledgers, one per feed, into the stored ledger."""
    history = ledger_files.read_ledger_files(spark, args.input)
    formats = args.date_formats or LEDGER_DATE_FORMATS
    _print_csv(
        ledger_files.import_history(spark, history, args.ledger, formats).marks()
    )


def update_ledgers(spark: SparkSession, args: Namespace) -> int:
    """Append new rows from each feed's exports, in file drop order."""
    log_df = ingest.update_ledgers(
        spark, _read_feeds(spark, args), args.input, args.ledger
    )
    return _report_file_statuses(log_df, args.report_dir, trouble="status = 'failed'")


def ingest_uploads(spark: SparkSession, args: Namespace) -> int:
    """Append new rows from folders of unordered uploads."""
    log_df = ingest.ingest_uploads(
        spark, _read_feeds(spark, args), args.input, args.ledger
    )
    return _report_file_statuses(log_df, args.report_dir, trouble="status = 'failed'")


def check_uploads(spark: SparkSession, args: Namespace) -> int:
    """List missing, misnamed and invalid uploads without loading anything."""
    report_df = ingest.check_uploads(spark, _read_feeds(spark, args), args.input)
    return _report_file_statuses(
        report_df, args.report_dir, trouble="status != 'ready'"
    )


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Upsert numbered file drops to recover late and corrected payments that a refresh skips."""
    log_df = ingest.backfill_drops(
        spark, _read_feeds(spark, args), args.input, args.ledger
    )
    return _report_file_statuses(log_df, args.report_dir, trouble="status = 'failed'")


def watch_drops(spark: SparkSession, args: Namespace) -> None:
    """Stream exports into the ledger as they arrive."""
    feeds_df = _read_feeds(spark, args)
    stream = ingest_drops(
        spark, feeds_df, args.input, args.ledger, args.checkpoint, args.interval
    )
    stream.awaitTermination()


def ledger_status(spark: SparkSession, args: Namespace) -> int:
    """Show each feed's latest payout date and the rejected files that still need fixing."""
    ledger = Ledger(spark, args.ledger)
    watermarks_df = ledger.marks()
    rejected_df = ledger.rejected_files()
    if args.report_dir:
        watermarks_df, rejected_df = publish_tables(
            spark, args.report_dir, marks=watermarks_df, rejected=rejected_df
        )
    _print_csv(watermarks_df)
    return _report_failed_files(rejected_df)


def compact_ledger(spark: SparkSession, args: Namespace) -> int:
    """Compact each feed's small files into a few large ones."""
    status_df = compaction.compact_ledger(spark, args.ledger, args.rows_per_file)
    return _report_file_statuses(
        status_df, args.report_dir, trouble="status = 'unreadable_ledger'"
    )


def export_ledger(spark: SparkSession, args: Namespace) -> None:
    """Write the stored ledger as one date-sorted CSV file per feed."""
    print(ledger_files.export_ledger(Ledger(spark, args.ledger).read(), args.output))


def ledger_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report on the stored ledger as Parquet."""
    _publish(
        LEDGER_REPORTS[args.report](Ledger(spark, args.ledger).read()), args.output
    )


def customer_maps(spark: SparkSession, args: Namespace) -> None:
    """Write the features, customer counts and dominant franchises for the customer maps."""
    paths = (args.suburbs, args.lgas, args.postcodes, args.customers, args.output)
    settings = (
        args.state,
        args.brands,
        args.tolerance,
        args.feature_lines,
        dict(args.colors),
    )
    print(map_exports.export_customer_maps(spark, *paths, *settings))


def territory_map(spark: SparkSession, args: Namespace) -> None:
    """Write each locality as a feature coloured by sales territory."""
    inputs = (args.suburbs, args.lgas, _read_territory_lists(spark, args), args.output)
    settings = (
        _build_territory_rules(args),
        args.state,
        args.feature_lines,
        args.all_properties,
    )
    print(map_exports.export_territory_map(spark, *inputs, *settings))


def map_collections(spark: SparkSession, args: Namespace) -> None:
    """Write both maps as one GeoJSON file per LGA, ready to open in a GIS tool."""
    inputs = (
        args.suburbs,
        args.lgas,
        args.postcodes,
        args.customers,
        _read_territory_lists(spark, args),
    )
    map_options = (
        _build_territory_rules(args),
        args.state,
        args.brands,
        dict(args.colors),
        args.tolerance,
    )
    settings = (args.feature_lines, args.all_properties)
    print(
        map_exports.export_map_collections(
            spark, *inputs, args.output, *map_options, *settings
        )
    )


def merge_boundaries(spark: SparkSession, args: Namespace) -> int:
    """Merge reissued suburb files into a stored suburb layer."""
    merged = reissues.merge_reissues(
        spark.read.parquet(args.layer), args.input, args.output
    )
    _print_csv(merged.layer.groupBy("outcome").count())
    return _report_failed_files(merged.problems)


def load_csv(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files with any schema into a table of cells."""
    return _report_failed_files(
        uploads.load_csv_cells(spark, args.input, args.output).problems
    )


def load_geojson(spark: SparkSession, args: Namespace) -> int:
    """Load FeatureCollections into a table of features."""
    return _report_failed_files(
        uploads.load_features(spark, args.input, args.output).problems
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    query_fn = all_queries()[args.name]
    settings = vars(args) | {
        "output_dir": f"{args.output}/files",
        "rules": _build_territory_rules(args),
    }
    params = inspect.signature(query_fn).parameters
    kwargs = {name: settings[name] for name in params if settings.get(name) is not None}
    _publish(query_fn(spark, args.input, **kwargs), f"{args.output}/result")


class _ListQueries(argparse.Action):
    """describe each built-in query and exit"""

    def __call__(self, parser: argparse.ArgumentParser, *_) -> None:
        lines = [
            f"{name:28} {query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in all_queries().items()
        ]
        print("\n".join(lines))
        parser.exit()


def _territory(text: str) -> Territory:
    name, color = text.split("=", 1)
    return Territory(name, color)


def _brand_color(text: str) -> tuple[str, str]:
    brand, color = text.split("=", 1)
    return brand.upper(), color


_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see --list-queries",
    },
    "report": {"choices": list(LEDGER_REPORTS)},
    "--input": {"required": True, "help": "folder to read"},
    "--output": {
        "required": True,
        "help": "folder that gets a new version on each run",
    },
    "--ledger": {"required": True, "help": "folder of the stored ledger"},
    "--feeds": {
        "required": True,
        "help": "CSV file with the headers branch and source",
    },
    "--report-dir": {"help": "folder that gets the whole report as Parquet"},
    "--checkpoint": {
        "required": True,
        "help": "folder that keeps the stream's progress",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it, stop when no file is left"
    },
    "--suburbs": {
        "required": True,
        "help": "GeoJSON file or folder of suburb boundaries",
    },
    "--lgas": {
        "required": True,
        "help": "GeoJSON file or folder of local government areas",
    },
    "--feature-lines": {
        "action": "store_true",
        "help": "the GeoJSON has one Feature per line",
    },
    "--postcodes": {"required": True, "help": "CSV file or folder of the postal list"},
    "--customers": {
        "required": True,
        "help": "CSV file or folder of the customer report",
    },
    "--lists": {
        "required": True,
        "help": "CSV file with the headers list_name and place",
    },
    "--state": {"default": STATE, "help": "the state on the map (%(default)s)"},
    "--brands": {
        "default": BRANDS,
        "nargs": "+",
        "type": str.upper,
        "help": "franchises to show",
    },
    "--tolerance": {
        "default": TOLERANCE,
        "type": float,
        "help": "in degrees (%(default)s)",
    },
    "--colors": {
        "default": [],
        "nargs": "+",
        "type": _brand_color,
        "metavar": "BRAND=COLOR",
    },
    "--all-properties": {
        "action": "store_true",
        "help": "keep both layers' other properties",
    },
    "--date-formats": {
        "nargs": "+",
        "metavar": "FORMAT",
        "help": "such as d/M/yyyy, best first",
    },
    "--rows-per-file": {
        "default": compaction.ROWS_PER_FILE,
        "type": int,
        "help": "(%(default)s)",
    },
    "--layer": {"required": True, "help": "Parquet table of the suburb boundaries"},
    "--territories": {
        "default": RULES.territories,
        "nargs": "+",
        "type": _territory,
        "metavar": "NAME=COLOR",
        "help": "highest priority first",
    },
}
_REFRESH_OPTIONS = "--feeds --input --ledger"
_MAP_OPTIONS = "--suburbs --lgas --output --state --feature-lines"
_CUSTOMER_OPTIONS = "--postcodes --customers --brands --colors --tolerance"
_TERRITORY_OPTIONS = "--lists --territories --all-properties"
_COMMANDS = {
    import_ledger: "--input --ledger --date-formats",
    update_ledgers: f"{_REFRESH_OPTIONS} --report-dir",
    ingest_uploads: f"{_REFRESH_OPTIONS} --report-dir",
    check_uploads: "--feeds --input --report-dir",
    backfill: f"{_REFRESH_OPTIONS} --report-dir",
    watch_drops: f"{_REFRESH_OPTIONS} --checkpoint --interval",
    ledger_status: "--ledger --report-dir",
    compact_ledger: "--ledger --rows-per-file --report-dir",
    export_ledger: "--ledger --output",
    ledger_report: "report --ledger --output",
    customer_maps: f"{_MAP_OPTIONS} {_CUSTOMER_OPTIONS}",
    territory_map: f"{_MAP_OPTIONS} {_TERRITORY_OPTIONS}",
    map_collections: f"{_MAP_OPTIONS} {_CUSTOMER_OPTIONS} {_TERRITORY_OPTIONS}",
    merge_boundaries: "--layer --input --output",
    load_csv: "--input --output",
    load_geojson: "--input --output",
    query: "name --input --output --state --brands --tolerance --territories --date-formats",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "tillmap", description="Payment ledgers and customer maps"
    )
    parser.add_argument(
        "--list-queries", action=_ListQueries, nargs=0, help=_ListQueries.__doc__
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillmap").setLevel(logging.INFO)
    try:
        return args.run(get_session(args.master), args) or 0
    except (FileNotFoundError, MalformedFileError, MissingColumnError) as error:
        parser.exit(1, f"tillmap: {error}\n")


def _read_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv_table(spark, args.feeds, {"branch": "branch", "source": "source"})


def _read_territory_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv_table(
        spark, args.lists, {"list_name": "list_name", "place": "place"}
    )


def _build_territory_rules(args: Namespace) -> TerritoryRules:
    return TerritoryRules(tuple(args.territories))


def _publish(df: DataFrame, output_dir: str) -> None:
    publish_table(df, output_dir).show()
    print(get_latest_output_folder(df.sparkSession, output_dir))


def _report_file_statuses(
    status_df: DataFrame, report_dir: str | None, trouble: str
) -> int:
    if report_dir:
        status_df = publish_table(status_df, report_dir)
    _print_csv(status_df.groupBy("status").count())
    return _report_failed_files(status_df.filter(trouble))


def _report_failed_files(failed_df: DataFrame) -> int:
    if failed_df.isEmpty():
        return 0
    _print_csv(failed_df)
    return EXIT_FILES_REJECTED


def _print_csv(df: DataFrame) -> None:
    """Print a DataFrame as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
    print()
