"""Audits of raw exports: causes of file rejection, and details the ledger omits or combines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.labels import BLANK_PLACEHOLDER
from tillmap.functions.money import total
from tillmap.operators.joins import null_safe_join
from tillmap.plans.payments.cleaning import FILE_COLUMNS, extract_order_headers
from tillmap.sources.ledger import FEED_DAY_KEYS


def find_value_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per non-null value that failed to parse, so that its file can be fixed."""
    unpivoted = parsed.filter("bad_date OR bad_gross OR bad_net").selectExpr(
        "*",
        """stack(3, 'payout_date', raw_date, bad_date,
                    'gross_amount', raw_gross, bad_gross,
                    'net_amount', raw_net, bad_net) AS (field, raw_value, is_bad)""",
    )
    return unpivoted.filter("is_bad").select(
        "source", "row_id", "field", "branch", "drop_no", "raw_value"
    )


def audit_order_lookups(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the payments in each Shopify file that match no order or multiple orders.

    Both sides are aggregated before the join to avoid fan-out.
    """
    join_keys = ["order_name", "branch"]
    order_counts = (
        extract_order_headers(orders)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("matches"))
    )
    payment_counts = transactions.groupBy(*join_keys, "drop_no").agg(
        F.count("*").alias("n")
    )
    return (
        null_safe_join(payment_counts, order_counts, join_keys, "left")
        .groupBy("branch", "drop_no")
        .agg(
            F.expr("sum(n) AS transactions"),
            F.expr("sum(if(matches IS NULL, n, 0)) AS unmatched"),
            F.expr("sum(if(matches > 1, n, 0)) AS multiplied"),
            F.expr(
                "sum(if(order_name IS NULL AND matches > 0, n, 0)) AS matched_on_null"
            ),
            F.expr("sum(n * nvl(matches, 1)) AS ledger_rows"),
        )
    )


def find_restated_payments(entries: DataFrame) -> DataFrame:
    """Find purchases and refunds whose net amount changed since the last drop containing them."""
    payment_keys = [*FEED_DAY_KEYS, "entry_type", "description"]
    transactions = entries.filter("entry_type IN ('Purchase', 'Refund')")
    deduplicated = (
        transactions.select(*payment_keys, "drop_no", "net_amount").dropna().distinct()
    )
    net_totals = deduplicated.groupBy(*payment_keys, "drop_no").agg(
        F.sum("net_amount").alias("net_amount")
    )
    payment_window = Window.partitionBy(*reversed(payment_keys)).orderBy("drop_no")
    with_previous = net_totals.select(
        *payment_keys,
        "drop_no",
        F.lag("drop_no").over(payment_window).alias("previous_drop_no"),
        F.lag("net_amount").over(payment_window).alias("previous_net"),
        "net_amount",
    )
    changes = with_previous.withColumn(
        "net_change", F.expr("net_amount - previous_net")
    )
    return changes.filter("net_change != 0")


def find_pending_payouts(parsed_ebay: DataFrame) -> DataFrame:
    """Find eBay orders exported without a payout date, and the first later drop with one, if any."""
    orders = parsed_ebay.filter(
        f"entry_type = 'Purchase' AND description != '{BLANK_PLACEHOLDER}'"
    )
    order_drops = orders.groupBy(
        "branch", F.col("description").alias("order_number"), "drop_no"
    ).agg(
        F.expr(f"bool_or(raw_date = '{BLANK_PLACEHOLDER}') AS pending"),
        F.expr("min(payout_date) AS payout_date"),
    )
    order_keys = ["branch", "order_number"]
    first_pending = F.min(F.expr("if(pending, drop_no, NULL)")).over(
        Window.partitionBy(*order_keys)
    )
    paid_drop_expr = (
        "if(drop_no > pending_drop_no AND payout_date IS NOT NULL, drop_no, NULL)"
    )
    return (
        order_drops.withColumn("pending_drop_no", first_pending)
        .filter("pending_drop_no IS NOT NULL")
        .groupBy(*order_keys, "pending_drop_no")
        .agg(
            F.expr(f"if(count({paid_drop_expr}) > 0, 'paid', 'pending') AS status"),
            F.expr(f"min({paid_drop_expr}) AS paid_drop_no"),
            F.expr(f"min_by(payout_date, {paid_drop_expr}) AS payout_date"),
        )
    )


def compute_fee_breakdown(parsed: DataFrame) -> DataFrame:
    """Break down the ledger's catch-all `Fee` entries by file and raw transaction type."""
    fees = parsed.filter("is_payment AND entry_type = 'Fee'")
    fee_totals = fees.groupBy(*FILE_COLUMNS, "raw_type").agg(
        F.count("*").alias("n_rows"),
        F.count_if("bad_net").alias("bad_amounts"),
        total("net_amount").alias("net_total"),
    )
    return fee_totals.select(
        "source", "branch", "drop_no", "raw_type", "n_rows", "bad_amounts", "net_total"
    )
