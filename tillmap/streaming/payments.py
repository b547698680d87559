"""Streaming jobs that ingest, aggregate and match payment exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmap.functions.money import MONEY_TYPE
from tillmap.operators.joins import skew_safe_left_join, null_safe_join
from tillmap.plans.payments.cleaning import extract_order_headers
from tillmap.plans.payments.export_audits import find_value_errors
from tillmap.plans.payments.ingest import (
    find_exports,
    list_csv_files,
    refresh_from_files,
)
from tillmap.plans.payments.ledger_reports import DAILY_TOTAL_COLUMNS, daily_totals
from tillmap.plans.payments.providers import EXPORT_SUFFIX
from tillmap.sources.files import UNLIMITED_FILE_AGE_OPTIONS, FILE_SCHEMA
from tillmap.sources.folders import Folder
from tillmap.sources.ledger import AMOUNT_COLUMNS, DAY_FEED_KEYS, FEED_DAY_KEYS, Ledger
from tillmap.sources.scratch import materialize
from tillmap.streaming.tables import (
    StreamTables,
    Table,
    maintain_tables,
    start_foreach_batch,
)

_FEED_DAY_SCHEMA = "branch string, source string, payout_date date"
_SUM_TYPE = "decimal(38,4)"
_PAYMENT_SCHEMA = "row_id bigint, branch string, drop_no int, order_name string"
_ORDER_KEYS = ("order_name", "branch")

DAILY_TOTALS = Table(
    "daily_totals",
    f"{_FEED_DAY_SCHEMA}, n_entries bigint, gross_total {_SUM_TYPE}, fee_total {_SUM_TYPE}, net_total {_SUM_TYPE}",
    keys=tuple(DAY_FEED_KEYS),
    upsert=True,
)
QUARANTINE = Table(
    "quarantine",
    "source string, row_id bigint, field string, branch string, drop_no int, raw_value string",
)
_ENTRIES = Table(
    "entries",
    f"{_FEED_DAY_SCHEMA}, entry_type string, description string, "
    f"gross_amount {MONEY_TYPE}, fee_amount decimal(19,4), net_amount {MONEY_TYPE}",
    keys=tuple(DAY_FEED_KEYS),
)
MATCHES = Table(
    "matches", f"{_PAYMENT_SCHEMA}, order_row_id bigint, billing_name string"
)
_PAYMENTS = Table("payments", _PAYMENT_SCHEMA, keys=_ORDER_KEYS)
_ORDERS = Table(
    "orders",
    "order_row_id bigint, branch string, order_name string, billing_name string",
    keys=_ORDER_KEYS,
)


def ingest_drops(
    spark: SparkSession,
    feeds: DataFrame,
    drop_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the ledger whenever exports arrive in `drop_dir`, laid out as for `update_ledgers`.

    The stream only discovers files; each is then read in parallel splits, with its branch's current
    orders. Each path is emitted only once, so to retry a rejected file, place it in a new folder,
    or fix it in place and run `update_ledgers`.
    """
    file_stream = spark.readStream.load(
        drop_dir,
        "binaryFile",
        FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{EXPORT_SUFFIX}",
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    # The file source skips hidden files. A heartbeat row forces a micro-batch on every trigger,
    # so those files are still picked up from the directory listing.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    file_key = Folder(spark, drop_dir).file_key("_metadata.file_path").alias("file_key")
    file_key_stream = file_stream.select(file_key).union(
        heartbeat.selectExpr("bigint(NULL)")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        listing = list_csv_files(spark, drop_dir)
        is_hidden_or_empty = F.expr("hidden OR size = 0")
        batch_files = listing.filter(~is_hidden_or_empty).join(
            batch_df, "file_key", "left_semi"
        )
        batch_files = batch_files.unionByName(listing.filter(is_hidden_or_empty))
        exports = find_exports(feeds, batch_files, listing, shared_orders=True)
        refresh_from_files(exports, drop_dir, Ledger(spark, ledger_dir))

    return start_foreach_batch(file_key_stream, checkpoint_dir, process_batch, interval)


def start_daily_totals_stream(
    parsed_stream: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `DAILY_TOTALS` from a stream of parsed export rows.

    Rows are deduplicated across batches, and late rows are still counted. Unparseable values are
    written to `QUARANTINE` and affect only their own row.
    """
    dedup_keys = ["description", *AMOUNT_COLUMNS, "entry_type", *DAY_FEED_KEYS]

    def compute_changes(
        batch_df: DataFrame, tables: StreamTables
    ) -> dict[Table, DataFrame]:
        valid = batch_df.filter(
            "is_payment AND payout_date IS NOT NULL AND NOT (bad_gross OR bad_net)"
        )
        existing = tables.read(_ENTRIES, only=valid)
        new_entries = materialize(
            null_safe_join(
                valid.select(dedup_keys).distinct(), existing, dedup_keys, "left_anti"
            )
        )
        deltas = daily_totals(new_entries)
        sums = [
            F.sum("n_entries"),
            *[F.sum(name).cast(_SUM_TYPE) for name in DAILY_TOTAL_COLUMNS[1:]],
        ]
        totals = (
            tables.read(DAILY_TOTALS, only=deltas)
            .union(deltas)
            .groupBy(*FEED_DAY_KEYS)
            .agg(*sums)
        )
        return {
            _ENTRIES: new_entries,
            DAILY_TOTALS: totals.toDF(*FEED_DAY_KEYS, *DAILY_TOTAL_COLUMNS),
            QUARANTINE: find_value_errors(batch_df),
        }

    return maintain_tables(
        parsed_stream.drop("customer_name"), job_dir, compute_changes, interval
    )


def match_orders(
    transactions: DataFrame,
    orders: DataFrame,
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join Shopify payments to orders, appending each pair to `MATCHES` once both have arrived."""
    payments = transactions.select("row_id", "branch", "drop_no", "order_name")
    headers = extract_order_headers(orders).selectExpr(
        "row_id AS order_row_id", *_ORDER_KEYS, "billing_name"
    )

    def compute_changes(
        batch_df: DataFrame, tables: StreamTables
    ) -> dict[Table, DataFrame]:
        new_payments = batch_df.filter("row_id IS NOT NULL").select(payments.columns)
        new_orders = batch_df.filter("row_id IS NULL").select(headers.columns)
        candidate_orders = tables.read(_ORDERS, only=new_payments).unionByName(
            new_orders
        )
        existing_payments = tables.read(_PAYMENTS, only=new_orders)
        matches = skew_safe_left_join(
            new_payments, candidate_orders, _ORDER_KEYS
        ).unionByName(skew_safe_left_join(existing_payments, new_orders, _ORDER_KEYS))
        matches = matches.filter("order_row_id IS NOT NULL")
        return {_PAYMENTS: new_payments, _ORDERS: new_orders, MATCHES: matches}

    combined_stream = payments.unionByName(headers, allowMissingColumns=True)
    return maintain_tables(combined_stream, job_dir, compute_changes, interval)


def read_payments_with_billing_names(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the current matches from `match_orders`, plus one row per unmatched payment."""
    tables = StreamTables(spark, job_dir)
    matches = tables.read(MATCHES)
    matched_ids = matches.select("row_id").distinct()
    unmatched_payments = tables.read(_PAYMENTS).join(matched_ids, "row_id", "left_anti")
    return matches.unionByName(unmatched_payments, allowMissingColumns=True).select(
        "row_id", "order_row_id", "branch", "drop_no", "order_name", "billing_name"
    )
