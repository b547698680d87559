"""Queries on the existing ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tillmap.functions.money import money_as_double
from tillmap.plans.payments import (
    buyers,
    ledger_audits,
    ledger_files,
    ledger_reports,
    models,
    sketches,
)
from tillmap.queries.inputs import resolve_output_dir, read_entries, read_report
from tillmap.sources.ledger import FEED_KEYS, LEDGER_VALUE_COLUMNS
from tillmap.sources.tables import read_table
from tillmap.sources.versions import publish_table


def ledger_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the existing ledgers into a single typed ledger table and read it back.

    Rows without a parseable date are stored but filtered out on read.
    """
    history = read_table(spark, data_dir, "ledger_history")
    ledger = ledger_files.import_history(
        spark, history, resolve_output_dir(spark, output_dir)
    )
    return money_as_double(
        ledger.read().select("row_id", *FEED_KEYS, *LEDGER_VALUE_COLUMNS)
    )


def ledger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each feed's ledger as one date-sorted CSV file and read it back.

    The round trip shows that all values are preserved, except that empty strings become null.
    """
    entries = read_entries(spark, data_dir)
    export_dir = ledger_files.export_ledger(
        entries, resolve_output_dir(spark, output_dir)
    )
    records = ledger_files.parse_history(
        ledger_files.read_ledger_files(spark, export_dir)
    )
    return money_as_double(
        records.selectExpr("file_name", "row_id AS record_no", *LEDGER_VALUE_COLUMNS)
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's high-water mark (latest payout date) and lag.

    The next export must start at the high-water mark. `days_behind` is relative to the most
    up-to-date feed, and `listed` is false for a ledger with no configured feed.
    """
    history = ledger_files.parse_history(read_table(spark, data_dir, "ledger_history"))
    return ledger_audits.get_high_water_marks(
        history, read_table(spark, data_dir, "feeds")
    )


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that violate the invariants every refresh maintains.

    Such rows were edited manually or arrived incomplete. A row is listed once per `problem`.
    """
    history = ledger_files.parse_history(read_table(spark, data_dir, "ledger_history"))
    return ledger_audits.find_integrity_violations(history)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries and the amount by which they overstate the ledger.

    Duplicates match on feed and all value columns. `excess_net` is the net of all copies but one.
    """
    return money_as_double(ledger_audits.duplicates(read_entries(spark, data_dir)))


def payout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days with no entries in a feed.

    A gap inside a ledger usually means that an export was missed or rejected.
    """
    return ledger_audits.payout_gaps(read_entries(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Shopify orders with the ledger.

    `status` compares the order total with the amount charged: `settled`, `underpaid`, `overpaid` or
    `unpaid`, otherwise `bad_total` or `no_order`. Refunds do not affect the status.
    """
    orders = read_table(spark, data_dir, "shopify_orders")
    return money_as_double(
        ledger_audits.reconcile_orders(read_entries(spark, data_dir), orders)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses.

    The match is the latest purchase for the same order and feed as of the refund date.
    `refunded_so_far` is the order's running refund total, which reveals refunds above the price.
    """
    return money_as_double(ledger_audits.match_refunds(read_entries(spark, data_dir)))


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose fee rate is more than twice the feed's median.

    The median is exact. Purchases under 50 are excluded because the fixed component of the fee
    would dominate their rate.
    """
    return money_as_double(ledger_audits.fee_outliers(read_entries(spark, data_dir)))


def daily_payout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily totals, weekly sum and running balance.

    Days without entries are zero-filled so that the series can be charted directly.
    """
    return money_as_double(ledger_reports.daily_balance(read_entries(spark, data_dir)))


def monthly_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly takings per feed, branch, source and for the business.

    `level` says which of the four a row is. Both rates are relative to the gross of purchases.
    """
    return money_as_double(
        ledger_reports.monthly_summary(read_entries(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers for each branch.

    Customers are ranked by gross spend minus refunds, across all of the branch's providers.
    """
    return money_as_double(buyers.top_customers(read_entries(spark, data_dir)))


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with purchases in more than one feed.

    The `first_` columns identify the branch and provider through which each customer was acquired.
    """
    return money_as_double(
        buyers.cross_channel_customers(read_entries(spark, data_dir))
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by cohort.

    Customers are grouped into cohorts by the month of their first purchase. `retention` is the
    fraction of the cohort that made a purchase `months_since` months later.
    """
    return money_as_double(buyers.cohorts(read_entries(spark, data_dir)))


def owner_spend_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate owner spend by franchise and branch.

    Buyers are joined to owners on name. The franchise is `AMBIGUOUS` if the name matches multiple
    owners and `UNMATCHED` if it matches none.
    """
    report = read_report(spark, data_dir)
    return money_as_double(
        buyers.spend_by_franchise(read_entries(spark, data_dir), report)
    )


def approx_monthly_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per branch, by month and trailing year, from stored sketches.

    Distinct counts are not additive across months, but sketches are mergeable, so any period can be
    estimated later without rereading the ledger. Estimates are typically within 1%.
    """
    buyer_sketches = sketches.build_buyer_sketches(read_entries(spark, data_dir))
    return sketches.estimate_monthly_buyers(
        publish_table(buyer_sketches, resolve_output_dir(spark, output_dir))
    )


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of purchase amounts per feed.

    `approx_gross` is an observed purchase amount whose rank is within 0.1% of the percentile `pct`.
    """
    return sketches.purchase_quantiles(read_entries(spark, data_dir))


def approx_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's most frequent buyers (heavy hitters) using approximate counts.

    All buyers with at least 0.2% of the purchases are included, and none with under 0.1%. These are
    mostly trade accounts, which skew per-customer metrics.
    """
    return sketches.frequent_buyers(read_entries(spark, data_dir))


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feed's effective fixed fee and variable rate.

    The fit can be compared with the agreed fee schedule. A low `r_squared` means that no single
    schedule explains the feed's fees.
    """
    return models.fit_fee_schedules(read_entries(spark, data_dir))


def payout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily purchase forecast on the ledger's last four weeks.

    `forecast` uses only data from earlier days. `baseline` is the simple mean of the preceding four
    weeks, which the forecast should outperform.
    """
    return models.backtest_purchase_forecast(read_entries(spark, data_dir))
