"""Queries on the raw payment exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmap.functions.money import money_as_double
from tillmap.plans.payments import backfill, cleaning, export_audits, refresh_audits
from tillmap.plans.payments.date_formats import (
    DATE_FORMATS,
    extract_raw_dates,
    detect_formats,
    parse_detected_dates,
)
from tillmap.plans.payments.ledger_files import dated_entries, import_history
from tillmap.plans.payments.providers import EBAY, PAYPAL, PROVIDERS, SHOPIFY, Provider
from tillmap.queries.inputs import resolve_output_dir, read_exports
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize
from tillmap.sources.tables import read_table, read_tables
from tillmap.sources.versions import publish_table, publish_tables


def clean_ebay_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert eBay exports to ledger entries and write out the rejected files.

    Pending rows, which eBay marks with `--` as the date or gross, are dropped. An unparseable date
    or amount in any other row rejects the whole file.
    """
    return money_as_double(
        _clean_provider_exports(
            spark, data_dir, resolve_output_dir(spark, output_dir), EBAY
        )
    )


def clean_paypal_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert PayPal exports to ledger entries and write out the rejected files.

    Withdrawals are dropped because they are bank transfers, not revenue. An unparseable date or
    amount in any other row rejects the whole file.
    """
    return money_as_double(
        _clean_provider_exports(
            spark, data_dir, resolve_output_dir(spark, output_dir), PAYPAL
        )
    )


def clean_shopify_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert Shopify exports to ledger entries and write out the rejected files.

    Payments are left-joined to the branch's orders for billing names, so a payment appears once per
    matching order row, or once without a name. Files from a branch with no orders are rejected.
    """
    return money_as_double(
        _clean_provider_exports(
            spark, data_dir, resolve_output_dir(spark, output_dir), SHOPIFY
        )
    )


def rejected_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files that fail validation and need repair, across all providers.

    `reason` is `no_orders`, `bad_date` or `bad_amount`, whichever applies first.
    """
    orders = read_table(spark, data_dir, "shopify_orders")
    return cleaning.rejected_files(read_exports(spark, data_dir, *PROVIDERS), orders)


def feed_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a run log with the status of every refresh for each configured feed.

    `status` is `updated`, `no_new_rows`, `no_input`, or `failed` with a `reason`. Skipped rows are
    those filtered out by the high-water mark.
    """
    status = refresh_audits.compute_feed_status(*_read_refresh_inputs(spark, data_dir))
    return publish_table(status, resolve_output_dir(spark, output_dir))


def lost_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving payments that their feed's high-water mark kept out of the ledger.

    Re-sent duplicates are excluded. `days_late` is measured from the high-water mark of the first
    drop that skipped the payment.
    """
    return refresh_audits.find_lost_payouts(*_read_refresh_inputs(spark, data_dir))


def overtaken_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected files that need a backfill because a later drop advanced the high-water mark.

    The count and dates cover the file's payments that a retry would now skip and that no later
    drop has re-sent.
    """
    return refresh_audits.find_exports_needing_backfill(
        *_read_refresh_inputs(spark, data_dir)
    )


def ledger_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all exports, including late and corrected payments, and return the stored ledger.

    Each payment takes its rows from the latest drop that contains it. `outcome` indicates whether a
    row was `kept` from the history, `replaced` a history row, or was `inserted`.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    history = read_table(spark, data_dir, "ledger_history")
    ledger, entries = run_concurrently(
        spark,
        lambda: import_history(spark, history, f"{job_dir}/ledger"),
        lambda: _clean_provider_exports(
            spark, data_dir, f"{job_dir}/rejected", *PROVIDERS
        ),
    )
    backfill.merge_exports(entries, ledger)
    merged = backfill.label_merge_outcomes(ledger.read())
    return money_as_double(merged.withColumn("drop_no", merged["drop_no"].cast("int")))


def export_value_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every unparseable date and amount in the exports to a quarantine table.

    Each row identifies one invalid value and its raw text. `field` is the ledger column name.
    """
    errors = export_audits.find_value_errors(read_exports(spark, data_dir, *PROVIDERS))
    return publish_table(errors, resolve_output_dir(spark, output_dir))


def order_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments in each Shopify file that match no order or multiple orders.

    `ledger_rows` is the file's row count after the join to orders. The join on order name is
    null-safe, and `matched_on_null` counts the payments that matched on a null key.
    """
    tables = read_tables(spark, data_dir, "shopify_transactions", "shopify_orders")
    return export_audits.audit_order_lookups(*tables)


def restated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases and refunds whose net amount changed between overlapping exports.

    The ledger keeps the first amount ingested, so applying these corrections requires a backfill.
    """
    parsed = read_exports(spark, data_dir, *PROVIDERS)
    rejected = cleaning.rejected_files(
        parsed, read_table(spark, data_dir, "shopify_orders")
    )
    entries = cleaning.filter_accepted_payments(parsed, materialize(rejected))
    return money_as_double(export_audits.find_restated_payments(entries))


def pending_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List eBay orders skipped as pending and whether a later export shows them as paid.

    `status` is `paid` once a later drop has the order with a valid date, and `pending` until then.
    """
    return export_audits.find_pending_payouts(read_exports(spark, data_dir, EBAY))


def fee_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the entries classified as fees by raw transaction type.

    Any type that is not a known purchase or refund defaults to a fee, so a new sale type from a
    provider would appear here.
    """
    return money_as_double(
        export_audits.compute_fee_breakdown(read_exports(spark, data_dir, *PROVIDERS))
    )


def date_format_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Detect the date format of each export and ledger, and publish the formats and parsed dates.

    The detected format is the one that parses the most dates in a file. `ambiguous` flags that day
    and month could be swapped, and `n_other` counts the dates that only another format parses.
    """
    history, *tables = read_tables(
        spark, data_dir, "ledger_history", *[p.table for p in PROVIDERS]
    )
    raw_dates = extract_raw_dates(
        history, {p.name: table for p, table in zip(PROVIDERS, tables)}
    )
    file_formats = materialize(detect_formats(raw_dates, date_formats))
    dates = parse_detected_dates(raw_dates, file_formats, date_formats)
    return publish_tables(
        spark, resolve_output_dir(spark, output_dir), files=file_formats, dates=dates
    )[0]


def _clean_provider_exports(
    spark: SparkSession, data_dir: str, rejects_dir: str, *providers: Provider
) -> DataFrame:
    needs_orders = any(p.needs_orders for p in providers)
    orders = read_table(spark, data_dir, "shopify_orders") if needs_orders else None
    return cleaning.clean_exports(
        read_exports(spark, data_dir, *providers), orders, rejects_dir
    )


def _read_refresh_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    table_names = ("feeds", "ledger_history", "shopify_orders")
    feeds, history, orders = read_tables(spark, data_dir, *table_names)
    return (
        feeds,
        dated_entries(history),
        read_exports(spark, data_dir, *PROVIDERS),
        orders,
    )
