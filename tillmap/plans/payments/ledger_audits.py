"""Ledger audits: freshness, completeness, consistency and reconciliation against orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.labels import BLANK_PLACEHOLDER
from tillmap.functions.money import parse_amount, ratio, total
from tillmap.operators.joins import null_safe_join
from tillmap.operators.ordering import RunningWindow, lower_median
from tillmap.plans.payments.cleaning import extract_order_headers
from tillmap.sources.ledger import FEED_KEYS, FEED_DAY_KEYS, LEDGER_VALUE_COLUMNS
from tillmap.sources.scratch import materialize

# Invariants that every refresh guarantees for an entry, mapped to their SQL violation predicates.
INTEGRITY_RULES = {
    "missing_date": "payout_date IS NULL AND unread_date IS NULL",
    "bad_date": "unread_date IS NOT NULL",
    "unknown_type": "(entry_type IN ('Purchase', 'Refund', 'Fee')) IS NOT TRUE",
    "missing_amount": "gross_amount IS NULL OR fee_amount IS NULL OR net_amount IS NULL",
    "unbalanced": "gross_amount + fee_amount != net_amount",
    "fee_with_gross": "entry_type = 'Fee' AND gross_amount != 0",
}


def get_high_water_marks(all_entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each feed's watermark (where its next export starts) and lag behind the freshest feed."""
    feed_stats = all_entries.groupBy(*FEED_KEYS).agg(
        F.expr("max(payout_date) AS mark"),
        F.expr("count(payout_date) AS dated_rows"),
        F.expr("count(*) - count(payout_date) AS undated_rows"),
    )
    feed_stats = materialize(feed_stats)
    configured_feeds = feeds.select(*FEED_KEYS, F.lit(True).alias("listed")).distinct()
    max_watermark = feed_stats.agg(F.max("mark")).scalar()
    all_feeds = feed_stats.join(configured_feeds, FEED_KEYS, "full").withColumn(
        "days_behind", F.datediff(max_watermark, "mark")
    )
    return all_feeds.selectExpr(
        *FEED_KEYS,
        "listed IS TRUE AS listed",
        "mark",
        "nvl(dated_rows, 0) AS dated_rows",
        "nvl(undated_rows, 0) AS undated_rows",
        "days_behind",
    )


def find_integrity_violations(all_entries: DataFrame) -> DataFrame:
    """Return one row per entry and violated rule in `INTEGRITY_RULES`, including undated entries."""
    rule_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in INTEGRITY_RULES.items()
    )
    rule_results = all_entries.selectExpr(
        "row_id", f"explode(array({rule_exprs})) AS problem", *FEED_KEYS
    )
    return rule_results.filter("problem IS NOT NULL")


def duplicates(entries: DataFrame) -> DataFrame:
    """Find groups of entries with identical values, and the excess net amount from the duplicates."""
    groups = entries.groupBy(*FEED_KEYS, *LEDGER_VALUE_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("copies"),
    )
    return groups.filter("copies > 1").selectExpr(
        "first_row_id",
        "last_row_id",
        *FEED_KEYS,
        *LEDGER_VALUE_COLUMNS,
        "copies",
        "net_amount * (copies - 1) AS excess_net",
    )


def payout_gaps(entries: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` in each feed's payout dates, which suggest missed exports."""
    previous_date = F.lag("payout_date").over(
        Window.partitionBy(*FEED_KEYS).orderBy("payout_date")
    )
    feed_dates = (
        entries.select(*FEED_DAY_KEYS)
        .distinct()
        .withColumn("day_before", previous_date)
    )
    gaps = feed_dates.selectExpr(
        *FEED_KEYS,
        "day_before + 1 AS gap_start",
        "payout_date - 1 AS gap_end",
        "datediff(payout_date, day_before) - 1 AS n_days",
    )
    return gaps.filter(F.col("n_days") >= min_days)


def reconcile_orders(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each Shopify order's total against the amount charged in the ledger.

    Orders and payments are unioned and aggregated once instead of using a full outer join.
    """
    order_totals = extract_order_headers(orders).select(
        "branch",
        "order_name",
        F.col("row_id").alias("order_row_id"),
        parse_amount(F.col("total")).alias("order_total"),
    )
    shopify_entries = entries.filter(
        "source = 'Shopify' AND entry_type IN ('Purchase', 'Refund')"
    )
    payments = shopify_entries.selectExpr(
        "branch",
        "description AS order_name",
        "entry_type = 'Purchase' AS bought",
        "gross_amount",
    )
    combined = order_totals.unionByName(payments, allowMissingColumns=True).dropna(
        subset="order_name"
    )
    reconciled = combined.groupBy("branch", "order_name").agg(
        F.expr("min_by(order_total, order_row_id) AS order_total"),
        total(F.expr("if(bought, gross_amount, NULL)")).alias("charged"),
        total(F.expr("if(NOT bought, gross_amount, NULL)")).alias("refunded"),
        F.expr("count(order_row_id) AS listings"),
        F.expr("count_if(bought) AS purchases"),
    )
    status_expr = """CASE WHEN listings = 0 THEN 'no_order'
                     WHEN purchases = 0 THEN 'unpaid'
                     WHEN order_total IS NULL THEN 'bad_total'
                     WHEN charged < order_total THEN 'underpaid'
                     WHEN charged > order_total THEN 'overpaid' ELSE 'settled' END"""
    return reconciled.withColumn("status", F.expr(status_expr)).drop(
        "listings", "purchases"
    )


def match_refunds(entries: DataFrame) -> DataFrame:
    """Match each refund to its order's latest preceding purchase, with a running refund total.

    The as-of join runs as a single ordered pass over each order's purchases and refunds, so a
    heavily skewed order number adds no extra cost per row.
    """
    order_keys = ["description", *FEED_KEYS]
    is_purchase = "entry_type = 'Purchase'"
    has_order = f"(description != '{BLANK_PLACEHOLDER}') IS TRUE"
    columns = [*order_keys, "payout_date", "entry_type", "row_id", "gross_amount"]
    refunds = materialize(entries.filter("entry_type = 'Refund'").select(columns))
    refunded_orders = refunds.filter(has_order).select(*order_keys).distinct()
    purchases = null_safe_join(
        entries.filter(is_purchase), refunded_orders, order_keys, "left_semi"
    )
    # Within a day, purchases sort before refunds and by descending row ID, so the lowest ID wins ties.
    events = materialize(purchases.select(columns)).union(refunds)
    events = events.withColumn(
        "tie_break", F.expr(f"if({is_purchase}, ~row_id, row_id)")
    )
    purchase_expr = (
        f"if({is_purchase}, struct(row_id, payout_date, gross_amount), NULL)"
    )
    matched = RunningWindow(
        ["payout_date", "entry_type", "tie_break"],
        totals={"refunded": F.expr(f"if({is_purchase}, NULL, gross_amount)")},
        previous={"purchase": F.expr(purchase_expr)},
    ).within(events, order_keys)
    return matched.filter("entry_type = 'Refund'").selectExpr(
        "row_id AS refund_row_id",
        *FEED_KEYS,
        "description",
        "payout_date AS refund_date",
        "purchase.row_id AS purchase_row_id",
        "purchase.gross_amount AS purchase_gross",
        "datediff(payout_date, purchase.payout_date) AS days_to_refund",
        f"if({has_order}, refunded, NULL) AS refunded_so_far",
    )


def fee_outliers(
    entries: DataFrame, min_gross: int = 50, factor: float = 2.0
) -> DataFrame:
    """Find purchases whose fee rate exceeds `factor` times their feed's median rate.

    Purchases below `min_gross` are excluded because the flat fee would dominate their rate.
    """
    purchases = entries.filter("entry_type = 'Purchase' AND fee_amount IS NOT NULL")
    fee_rates = purchases.filter(F.col("gross_amount") >= min_gross).select(
        "row_id",
        *FEED_DAY_KEYS,
        "gross_amount",
        "fee_amount",
        ratio(-F.col("fee_amount"), F.col("gross_amount")).alias("fee_rate"),
    )
    medians = lower_median(fee_rates, FEED_KEYS, "fee_rate", "median_rate").filter(
        "median_rate > 0"
    )
    with_medians = null_safe_join(fee_rates, materialize(medians), FEED_KEYS)
    return with_medians.filter(F.col("fee_rate") > factor * F.col("median_rate"))
