"""Import historical ledgers into the stored ledger, and export ledgers as CSV."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.functions.columns import prevent_inlining
from tillmap.functions.dates import LEDGER_DATE_FORMATS, read_date
from tillmap.functions.money import to_money
from tillmap.plans.payments.providers import EXPORT_SUFFIX, export_file_name
from tillmap.sources.csv_reader import read_csv_files
from tillmap.sources.csv_writer import write_csv_files
from tillmap.sources.files import exists
from tillmap.sources.ledger import (
    AMOUNT_COLUMNS,
    FEED_KEYS,
    LEDGER_VALUE_COLUMNS,
    Ledger,
)
from tillmap.sources.tables import SCHEMAS
from tillmap.sources.versions import VersionedFolder, resolve_current_folder

# Ledger column names mapped to their CSV headers, in file order.
LEDGER_HEADERS = {
    "payout_date": "Payout Date",
    "entry_type": "Type",
    "description": "Description",
    "customer_name": "Customer Name",
    "gross_amount": "Gross Amount",
    "fee_amount": "Fee Amount",
    "net_amount": "Net Amount",
}


def parse_history(
    history: DataFrame, date_formats: Sequence[str] = LEDGER_DATE_FORMATS
) -> DataFrame:
    """Parse ledger dates and decimal amounts, preserving unparseable dates in `unread_date`."""
    parsed_date = prevent_inlining(read_date(F.col("unread_date"), date_formats))
    return (
        history.withColumn("unread_date", F.col("payout_date"))
        .withColumn("payout_date", parsed_date)
        .withColumn("unread_date", F.expr("if(payout_date IS NULL, unread_date, NULL)"))
        .withColumns({name: to_money(name) for name in AMOUNT_COLUMNS})
    )


def dated_entries(history: DataFrame) -> DataFrame:
    """Return the parsed rows of `history` that have a valid date, as exposed to ledger readers."""
    return parse_history(history).filter("payout_date IS NOT NULL").drop("unread_date")


def import_history(
    spark: SparkSession,
    history: DataFrame,
    ledger_dir: str,
    date_formats: Sequence[str] = LEDGER_DATE_FORMATS,
) -> Ledger:
    """Import all rows of `history`, including undated ones. Already imported feeds are skipped."""
    ledger = Ledger(spark, ledger_dir)
    pending_rows = history.join(
        ledger.log().filter("status = 'imported'"), FEED_KEYS, "left_anti"
    )
    if not pending_rows.isEmpty():
        entries = parse_history(pending_rows, date_formats)
        log = entries.groupBy(*FEED_KEYS).agg(
            F.expr("'imported' AS status"),
            F.expr("count(*) AS rows_read"),
            F.expr("count(*) AS rows_added"),
            F.expr("max(payout_date) AS mark_after"),
        )
        ledger.commit(log, entries)
    return ledger


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `{branch}_{source}_Transactions.csv` ledgers as history with string values.

    `row_id` is the 1-based record number within each file. Only empty fields are read as null, so
    a customer literally named `None` is preserved. A missing folder yields an empty DataFrame. If
    `export_ledger` has written to the folder, only the latest export is read.
    """
    if not exists(spark, folder):
        return spark.createDataFrame(
            [], f"file_name string, {SCHEMAS['ledger_history']}"
        )
    csv = read_csv_files(
        spark, resolve_current_folder(spark, folder), f"*_*{EXPORT_SUFFIX}"
    )
    csv.require(LEDGER_HEADERS.values())
    feed_pattern = rf"(?s)\A(.*)_([^_]*){re.escape(EXPORT_SUFFIX)}\z"
    files = csv.files.withColumns(
        {
            name: F.regexp_extract("file_name", feed_pattern, group)
            for group, name in enumerate(FEED_KEYS, 1)
        }
    )
    records = csv.rows(files, LEDGER_HEADERS, null_tokens=[""])
    return records.selectExpr(
        "file_name", "record_no AS row_id", *FEED_KEYS, *LEDGER_VALUE_COLUMNS
    )


def export_ledger(entries: DataFrame, output_dir: str) -> str:
    """Write one date-sorted CSV per feed, replacing any previous export, and return the folder."""
    # Format amounts with two decimal places, or four if they include fractions of a cent.
    formatted_amounts = {
        name: F.regexp_replace(F.col(name).cast("string"), "00$", "")
        for name in AMOUNT_COLUMNS
    }
    columns = {
        header: formatted_amounts.get(name, name)
        for name, header in LEDGER_HEADERS.items()
    }
    origin = F.struct(
        *[name for name in ("drop_no", "path", "row_id") if name in entries.columns]
    )
    records = entries.withColumn("origin", origin).withColumn(
        "path", export_file_name()
    )
    output = VersionedFolder(entries.sparkSession, output_dir)
    with output.publish() as staging_dir:
        write_csv_files(records, columns, ["payout_date", "origin"], staging_dir)
    return output.latest()
