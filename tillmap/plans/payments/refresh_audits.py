"""Audits that dry-run the refresh over the file drops in the export tables.

Each job takes the configured `feeds`, the ledger's dated `history`, the `parsed` export tables and
the Shopify `orders`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.operators.joins import null_safe_join
from tillmap.plans.payments.cleaning import (
    FILE_COLUMNS,
    flag_missing_orders,
    fill_customer_names,
)
from tillmap.plans.payments.refresh import STATUS_COLUMNS, RefreshPlan, plan_refresh
from tillmap.sources.ledger import FEED_KEYS, FEED_DAY_KEYS
from tillmap.sources.scratch import materialize, materialize_all

_PAYMENT_KEY = [*FEED_DAY_KEYS, "entry_type", "description"]


def compute_feed_status(
    feeds: DataFrame, history: DataFrame, parsed: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the refresh status per feed and drop, with `no_input` where the feed has no file."""
    files, watermarks = materialize_all(
        _list_export_files(parsed, orders), _compute_watermarks(history)
    )
    enriched_payments = fill_customer_names(parsed.filter("is_payment"), orders)
    log = _plan_table_refresh(feeds, files, enriched_payments, watermarks).log

    drop_numbers = files.agg(F.collect_set("drop_no")).scalar()
    expected_drops = (
        feeds.select(*FEED_KEYS).distinct().withColumn("drops", drop_numbers)
    )
    cumulative_window = Window.partitionBy(*FEED_KEYS).orderBy("drop_no")
    statuses = (
        expected_drops.select(*FEED_KEYS, F.explode("drops").alias("drop_no"))
        .join(watermarks, FEED_KEYS, "left")
        .join(log, FILE_COLUMNS, "left")
        .withColumn(
            "mark_after",
            F.greatest("mark", F.max("mark_after").over(cumulative_window)),
        )
        .withColumn(
            "mark_before", F.expr("if(status IS NULL, mark_after, mark_before)")
        )
    )
    no_input_defaults = {
        "status": "no_input",
        "rows_read": 0,
        "rows_added": 0,
        "rows_skipped": 0,
    }
    return statuses.fillna(no_input_defaults).select(*STATUS_COLUMNS)


def find_lost_payouts(
    feeds: DataFrame, history: DataFrame, parsed: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find late payments, dated on or before the watermark, missing from the refreshed ledger."""
    files = _list_export_files(parsed, orders)
    incoming = _plan_table_refresh(
        feeds, files, parsed.filter("is_payment"), _compute_watermarks(history)
    ).payments
    skipped = incoming.filter("NOT is_new AND payout_date IS NOT NULL").groupBy(
        *_PAYMENT_KEY
    )
    skipped = materialize(
        skipped.agg(
            F.min("drop_no").alias("first_drop_no"),
            F.min("mark_before").alias("mark"),
            F.count_distinct("drop_no").alias("n_drops"),
        )
    )
    return _find_missing_payments(skipped, history, incoming).selectExpr(
        *_PAYMENT_KEY,
        "first_drop_no",
        "mark",
        "datediff(mark, payout_date) AS days_late",
        "n_drops"
    )


def find_exports_needing_backfill(
    feeds: DataFrame, history: DataFrame, parsed: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find rejected files with payments that were new on arrival but are now behind the watermark.

    Fixing and retrying such a file would skip those payments; only a backfill can load them.
    Payments redelivered in a later drop are already in the ledger and are excluded.
    """
    files = _list_export_files(parsed, orders)
    payments = parsed.filter("is_payment")
    plan = _plan_table_refresh(feeds, files, payments, _compute_watermarks(history))
    watermarks = plan.log.groupBy(*FEED_KEYS).agg(F.max("mark_after").alias("mark"))
    failed_files = materialize(
        plan.log.filter("status = 'failed'").join(watermarks, FEED_KEYS)
    )
    no_longer_new = (
        "payout_date <= mark AND (mark_before IS NULL OR payout_date > mark_before)"
    )
    candidates = payments.join(failed_files, FILE_COLUMNS).filter(no_longer_new)
    candidates = materialize(
        candidates.select(*_PAYMENT_KEY, "drop_no", "reason", "mark")
    )
    return (
        _find_missing_payments(candidates, history, plan.payments)
        .groupBy(*FILE_COLUMNS, "reason", "mark")
        .agg(
            F.count("*").alias("n_payments"),
            F.min("payout_date").alias("first_date"),
            F.max("payout_date").alias("last_date"),
        )
    )


def _find_missing_payments(
    candidates: DataFrame, history: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Anti-join a small set of `candidates` against `history` and the new rows in `incoming`."""
    # Filter the ledger to the candidates' dates so that only those rows are shuffled.
    candidate_dates = materialize(candidates.select(*FEED_DAY_KEYS).distinct())
    ledger = history.select(*_PAYMENT_KEY).union(
        incoming.filter("is_new").select(*_PAYMENT_KEY)
    )
    existing_keys = ledger.join(candidate_dates, FEED_DAY_KEYS, "left_semi").distinct()
    return null_safe_join(candidates, existing_keys, _PAYMENT_KEY, "left_anti")


def _list_export_files(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    files = parsed.groupBy(*FILE_COLUMNS).agg(F.count("*").alias("rows_read"))
    return flag_missing_orders(files, orders)


def _compute_watermarks(entries: DataFrame) -> DataFrame:
    watermarks = entries.groupBy(*FEED_KEYS).agg(F.max("payout_date").alias("mark"))
    return watermarks.withColumn("readable", F.lit(True))


def _plan_table_refresh(
    feeds: DataFrame, files: DataFrame, payments: DataFrame, watermarks: DataFrame
) -> RefreshPlan:
    """Plan a refresh with a constant `file_key`, as export tables have one file per feed and drop."""
    configured_files = files.join(feeds, FEED_KEYS, "left_semi").withColumn(
        "file_key", F.lit(0)
    )
    return plan_refresh(
        configured_files, payments.withColumn("file_key", F.lit(0)), watermarks
    )
