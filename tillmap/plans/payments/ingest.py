"""Refresh the stored ledger from folders of CSV exports.

Input files are never moved or deleted. The ledger's log tracks each file by path, size and
modification time, so a file is processed once, and a repaired or replaced file counts as new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.functions.columns import lookup
from tillmap.operators.joins import null_safe_join
from tillmap.plans.payments.backfill import merge_exports
from tillmap.plans.payments.cleaning import (
    FILE_COLUMNS,
    parse_error_counts,
    fill_customer_names,
    extract_order_headers,
    parse_cells,
    rejection_reason,
)
from tillmap.plans.payments.drops import AMBIGUOUS, assign_drop_numbers
from tillmap.plans.payments.providers import (
    ORDER_HEADERS,
    PROVIDERS,
    ColumnMapping,
    export_file_name,
    needs_orders,
    orders_file_name,
)
from tillmap.plans.payments.refresh import STATUS_COLUMNS, plan_refresh
from tillmap.session import run_concurrently
from tillmap.sources.csv_reader import CsvFiles, is_missing_headers, read_csv_files
from tillmap.sources.folders import Folder
from tillmap.sources.ledger import FEED_KEYS, LEDGER_VALUE_COLUMNS, Ledger
from tillmap.sources.scratch import materialize, materialize_all, self_contained

_FILE_VERSION_COLUMNS = ["path", "size", "modified"]
_FILE_LISTING_COLUMNS = ["file_key", "path", "size", "hidden"]

# These errors are not caused by the export itself, so it is retried even if it has not changed.
_RETRYABLE_ERRORS = ("no_orders", "unreadable_ledger", AMBIGUOUS)


def update_ledgers(
    spark: SparkSession, feeds: DataFrame, new_data_dir: str, ledger_dir: str
) -> DataFrame:
    """Append new rows from every feed's exports and return the status of each file.

    Exports in numbered or dated subfolders are processed in `assign_drop_numbers` order, each drop
    using the watermark left by the previous one. Exports directly in `new_data_dir` come last. A
    branch's orders file may be in the export's folder or directly in `new_data_dir`.
    """
    listing = list_csv_files(spark, new_data_dir)
    exports = find_exports(feeds, listing, listing, shared_orders=True)
    return refresh_from_files(exports, new_data_dir, Ledger(spark, ledger_dir))


def ingest_uploads(
    spark: SparkSession, feeds: DataFrame, upload_dir: str, ledger_dir: str
) -> DataFrame:
    """Ingest the upload folders in a single refresh and return the status of each file.

    Uploads are unordered, so all of a feed's files are filtered by the same watermark. A Shopify
    export gets its customer names only from the orders file in the same folder.
    """
    listing = list_csv_files(spark, upload_dir)
    exports = find_exports(feeds, listing, listing)
    return refresh_from_files(
        exports, upload_dir, Ledger(spark, ledger_dir), in_drops=False
    )


@self_contained
def backfill_drops(
    spark: SparkSession, feeds: DataFrame, new_data_dir: str, ledger_dir: str
) -> DataFrame:
    """Upsert all numbered drops, even if already processed, and return the status of each file.

    No watermark applies, so an unparseable value anywhere in a file rejects it. Files outside a
    numbered drop cannot be ordered and are reported as `unnumbered`.
    """
    listing = list_csv_files(spark, new_data_dir)
    exports = materialize(
        assign_drop_numbers(find_exports(feeds, listing, listing, shared_orders=True))
    )
    is_unnumbered = F.expr("drop_no IS NULL AND drop_problem IS NULL")
    unnumbered = exports.filter(is_unnumbered).selectExpr(
        "path", *FILE_COLUMNS, "'unnumbered'", "NULL"
    )
    files, payments = _read_exports(exports.filter(~is_unnumbered), new_data_dir)
    error_counts = payments.groupBy("file_key").agg(*parse_error_counts())
    log = files.join(error_counts, "file_key", "left").withColumn(
        "reason", rejection_reason()
    )
    log = materialize(
        log.withColumn("status", F.expr("if(reason IS NULL, 'merged', 'failed')"))
    )
    accepted = payments.join(log.filter("reason IS NULL"), "file_key", "left_semi")
    merge_exports(accepted, Ledger(spark, ledger_dir))
    return log.select("path", *FILE_COLUMNS, "status", "reason").union(unnumbered)


@self_contained
def check_uploads(spark: SparkSession, feeds: DataFrame, upload_dir: str) -> DataFrame:
    """Report which exports are ready, missing, misnamed or invalid before a refresh.

    If any file name in a folder starts with a branch name, the folder is expected to contain all
    of that branch's feeds.
    """
    feeds = feeds.select(*FEED_KEYS).distinct()
    all_files = Folder(spark, upload_dir).list_files()
    csv = read_csv_files(
        spark, upload_dir, only=all_files.filter("endswith(file_name, '.csv')")
    )
    status = (
        "CASE problem WHEN 'no_orders' THEN 'bad_orders' ELSE nvl(problem, 'ready') END"
    )
    uploaded = _validate_exports(
        find_exports(feeds, csv.files, csv.files), csv
    ).selectExpr(
        "folder",
        *FEED_KEYS,
        "path",
        f"{status} AS status",
        "if(problem = 'malformed', NULL, n_records) AS n_records",
    )
    # Branch names may contain underscores, so try the prefix before each underscore.
    prefixes = """transform(regexp_extract_all(file_name, '_', 0),
                            (underscore, n) -> substring_index(file_name, underscore, n + 1))"""
    branches = all_files.selectExpr(
        "folder", f"explode({prefixes}) AS branch"
    ).distinct()
    expected = (
        branches.join(feeds, "branch")
        .withColumn("file_name", export_file_name())
        .join(uploaded, ["folder", *FEED_KEYS], "left")
        .fillna({"status": "missing"})
    )
    known_names = F.array(
        export_file_name(), F.when(needs_orders(), orders_file_name())
    )
    unmatched = csv.files.join(
        feeds.select(F.explode(known_names).alias("file_name")), "file_name", "anti"
    )
    unmatched = unmatched.select(
        "folder", "file_name", "path", F.lit("unrecognised").alias("status")
    )
    report = expected.unionByName(unmatched, allowMissingColumns=True)
    return report.select(
        "folder", "file_name", *FEED_KEYS, "path", "status", "n_records"
    )


def list_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return Folder(spark, root, ["*.csv"]).list_files()


def find_exports(
    feeds: DataFrame,
    files: DataFrame,
    orders_files: DataFrame,
    shared_orders: bool = False,
) -> DataFrame:
    """Match `files` to feeds by file name and add each export's orders file as `book`.

    `order_book` is the `file_key` of the orders file.
    """
    expected = (
        feeds.select(*FEED_KEYS).distinct().withColumn("file_name", export_file_name())
    )
    expected = expected.withColumn(
        "orders_name", F.when(needs_orders(), orders_file_name())
    )
    orders_struct = F.struct(*_FILE_LISTING_COLUMNS).alias("book")
    orders_lookup = orders_files.select(
        "folder", F.col("file_name").alias("orders_name"), orders_struct
    )
    exports = files.join(expected, "file_name").join(
        orders_lookup, ["folder", "orders_name"], "left"
    )
    if shared_orders:
        shared_lookup = orders_lookup.filter("folder = ''").selectExpr(
            "orders_name", "book AS shared_book"
        )
        exports = exports.join(shared_lookup, "orders_name", "left")
        exports = exports.withColumn("book", F.coalesce("book", "shared_book"))
    exports = exports.withColumn("order_book", F.col("book.file_key"))
    return exports.drop("orders_name", "shared_book")


@self_contained
def refresh_from_files(
    exports: DataFrame, root: str, ledger: Ledger, in_drops: bool = True
) -> DataFrame:
    """Commit the `exports` under `root` that the ledger has not yet processed.

    Files outside a numbered drop, or all files if `in_drops` is false, form a single final drop.
    """
    spark, log = exports.sparkSession, ledger.log()
    processed = log.filter(
        F.col("reason").isNull() | ~F.col("reason").isin(*_RETRYABLE_ERRORS)
    )
    pending = null_safe_join(
        exports,
        processed.select(*_FILE_VERSION_COLUMNS),
        _FILE_VERSION_COLUMNS,
        "left_anti",
    )
    single_drop_exprs = ["*", "bigint(NULL) AS drop_no", "string(NULL) AS drop_problem"]
    pending = materialize(
        assign_drop_numbers(pending)
        if in_drops
        else pending.selectExpr(*single_drop_exprs)
    )
    drops = pending.select("drop_no", "path").union(log.selectExpr("drop_no", "NULL"))
    n_pending, last_drop = drops.agg(F.count("path"), F.max("drop_no")).first()
    if not n_pending:
        return log.select("path", *STATUS_COLUMNS).limit(0)

    pending = pending.withColumn(
        "drop_no", F.coalesce("drop_no", F.lit(1 + (last_drop or 0)))
    )
    (files, payments), watermarks = run_concurrently(
        spark,
        lambda: _read_exports(pending, root),
        lambda: materialize(ledger.marks(pending)),
    )
    rows_read = "if(problem = 'malformed', 0, n_records) AS rows_read"
    file_metadata = files.selectExpr(
        *FILE_COLUMNS, "file_key", *_FILE_VERSION_COLUMNS, rows_read, "problem"
    )
    refresh = plan_refresh(file_metadata, payments, watermarks)
    refresh.commit_to(ledger)
    return refresh.log.select("path", *STATUS_COLUMNS)


def _read_exports(exports: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the export files with their `problem`, if any, and the payments from valid files."""
    required_files = exports.select(
        F.inline(F.array_compact(F.array(F.struct(*_FILE_LISTING_COLUMNS), "book")))
    )
    csv = read_csv_files(
        exports.sparkSession, root, only=materialize(required_files.distinct())
    )
    csv_metadata = csv.files.select(
        "file_key", "header", "splits", "n_records", "problem"
    )
    files = _validate_exports(exports.join(csv_metadata, "file_key"), csv)
    files = materialize(
        files.withColumn("problem", F.coalesce("drop_problem", "problem"))
    )
    return files, _extract_payments(files.filter("problem IS NULL"), csv)


def _validate_exports(exports: DataFrame, csv: CsvFiles) -> DataFrame:
    """Set `problem` for exports that fail file-level checks, before any values are parsed."""
    valid_orders_files = csv.files.filter(
        F.col("problem").isNull()
        & ~is_missing_headers(F.lit([*ORDER_HEADERS.values()]))
    )
    orders_lookup = valid_orders_files.selectExpr(
        "file_key AS order_book", "true AS has_orders"
    )
    required_headers = lookup(
        F.col("source"),
        {provider.name: F.lit(provider.headers.required()) for provider in PROVIDERS},
    )
    problem = (
        F.when(F.col("problem").isNotNull(), "malformed")
        .when(required_headers.isNull(), "unknown_source")
        .when(is_missing_headers(required_headers), "missing_column")
        .when(needs_orders() & F.col("has_orders").isNull(), "no_orders")
    )
    return exports.join(orders_lookup, "order_book", "left").withColumn(
        "problem", problem
    )


def _extract_payments(exports: DataFrame, csv: CsvFiles) -> DataFrame:
    """Parse payments from the exports, mapping columns by header and filling in customer names."""
    source = F.col("source")
    headers = {
        field: lookup(
            source,
            {provider.name: getattr(provider.headers, field) for provider in PROVIDERS},
        )
        for field in ColumnMapping._fields
    }
    orders_files = csv.files.join(
        exports.selectExpr("order_book AS file_key"), "file_key", "left_semi"
    )
    raw = csv.rows(exports, headers).withColumnRenamed("record_no", "row_id")
    orders = extract_order_headers(csv.rows(orders_files, ORDER_HEADERS))
    output_columns = [
        *FILE_COLUMNS,
        "file_key",
        "path",
        "row_id",
        *LEDGER_VALUE_COLUMNS,
        "bad_date",
        "bad_gross",
        "bad_net",
    ]
    payments, orders = materialize_all(
        parse_cells(raw).filter("is_payment").select(*output_columns, "order_book"),
        orders.selectExpr(
            "file_key AS order_book", "record_no AS row_id", *ORDER_HEADERS
        ),
    )
    return fill_customer_names(payments, orders, "order_book")
