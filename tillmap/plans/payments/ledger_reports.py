"""Daily and monthly revenue reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.dates import month_start
from tillmap.functions.money import ratio, total
from tillmap.sources.ledger import FEED_KEYS, FEED_DAY_KEYS

DAILY_TOTAL_COLUMNS = ["n_entries", "gross_total", "fee_total", "net_total"]


def daily_totals(entries: DataFrame) -> DataFrame:
    """Aggregate entry counts and amounts by feed and day. Days without entries are omitted."""
    return entries.groupBy(*FEED_DAY_KEYS).agg(
        F.count("*").alias("n_entries"),
        total("gross_amount").alias("gross_total"),
        total("fee_amount").alias("fee_total"),
        total("net_amount").alias("net_total"),
    )


def daily_balance(entries: DataFrame) -> DataFrame:
    """Return gap-filled daily totals per feed, with a rolling 7-day net and a running balance."""
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("payout_date")
    active_days = daily_totals(entries).withColumn(
        "next_busy", F.lead("payout_date").over(feed_window)
    )
    gap_fill_expr = (
        "explode(sequence(payout_date, nvl(next_busy - 1, payout_date))) AS day"
    )
    all_days = active_days.selectExpr("*", gap_fill_expr).selectExpr(
        *FEED_KEYS,
        "day AS payout_date",
        *[
            f"if(day = payout_date, {name}, 0) AS {name}"
            for name in DAILY_TOTAL_COLUMNS
        ],
    )
    rolling_window = feed_window.rowsBetween(-6, 0)
    cumulative_window = feed_window.rowsBetween(Window.unboundedPreceding, 0)
    net_sum = F.sum("net_total")
    return all_days.withColumns(
        {
            "net_7_days": net_sum.over(rolling_window),
            "running_net": net_sum.over(cumulative_window),
        }
    )


def _sum_gross_for_type(entry_type: str) -> Column:
    return total(F.when(F.col("entry_type") == entry_type, F.col("gross_amount")))


def monthly_summary(entries: DataFrame) -> DataFrame:
    """Monthly purchases, refunds, fees and net per feed, branch, source and for the business."""
    metric_columns = [
        "n_entries",
        "purchase_gross",
        "refund_gross",
        "fee_total",
        "net_total",
    ]
    # Pre-aggregate by feed, since the grouping sets expand each input row into four.
    feed_totals = entries.groupBy(
        month_start("payout_date").alias("month_start"), *FEED_KEYS
    ).agg(
        F.count("*").alias("n_entries"),
        _sum_gross_for_type("Purchase").alias("purchase_gross"),
        _sum_gross_for_type("Refund").alias("refund_gross"),
        total("fee_amount").alias("fee_total"),
        total("net_amount").alias("net_total"),
    )
    grouping_sets = [
        ["month_start", *keys] for keys in (FEED_KEYS, ["branch"], ["source"], [])
    ]
    summary = feed_totals.groupingSets(grouping_sets, "month_start", *FEED_KEYS).agg(
        F.expr("array('feed', 'branch', 'source', 'all')[grouping_id()] AS level"),
        *[F.sum(name).alias(name) for name in metric_columns],
    )
    return summary.select(
        "month_start",
        "level",
        *FEED_KEYS,
        *metric_columns,
        ratio(-F.col("fee_total"), F.col("purchase_gross")).alias("fee_rate"),
        ratio(-F.col("refund_gross"), F.col("purchase_gross")).alias("refund_rate"),
    )
