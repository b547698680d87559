"""Approximate aggregations using mergeable sketches, which avoid shuffling every customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.columns import distinct_sketch
from tillmap.functions.dates import month_index, month_start
from tillmap.plans.payments.buyers import select_customer_entries
from tillmap.sources.ledger import FEED_KEYS

PERCENTILES = (5, 25, 50, 75, 95, 99)

_MERGE_BUCKETS_PER_SOURCE = 256


def build_buyer_sketches(entries: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct `buyers` for each branch and month."""
    purchases = select_customer_entries(entries, "Purchase").withColumn(
        "month_start", month_start("payout_date")
    )
    return purchases.groupBy("branch", "month_start").agg(
        F.count("*").alias("n_purchases"), distinct_sketch("customer").alias("buyers")
    )


def estimate_monthly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct buyers from `build_buyer_sketches` output."""
    rolling_window = (
        Window.partitionBy("branch")
        .orderBy(month_index("month_start"))
        .rangeBetween(-11, 0)
    )
    rolling_sketch = F.hll_union_agg("buyers").over(rolling_window)
    return sketches.select(
        "branch",
        "month_start",
        "n_purchases",
        F.hll_sketch_estimate("buyers").alias("approx_buyers"),
        F.hll_sketch_estimate(rolling_sketch).alias("approx_buyers_12_months"),
    )


def purchase_quantiles(
    entries: DataFrame,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 2.5e-4,
) -> DataFrame:
    """Estimate purchase amount percentiles per feed, within a relative rank error of `rank_error`."""
    purchases = entries.filter("entry_type = 'Purchase' AND gross_amount IS NOT NULL")
    gross = F.col("gross_amount").cast("double")
    quantiles = F.percentile_approx(
        gross, [pct / 100 for pct in percents], int(1 / rank_error)
    )
    feed_stats = purchases.groupBy(*FEED_KEYS).agg(
        F.count("*").alias("n_purchases"), quantiles.alias("sizes")
    )
    exploded_quantiles = F.inline(F.arrays_zip(F.lit(list(percents)), "sizes")).alias(
        "pct", "approx_gross"
    )
    return feed_stats.select("*", exploded_quantiles).select(
        *FEED_KEYS, "pct", "n_purchases", "approx_gross"
    )


def frequent_buyers(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all buyers with at least `min_share` of a source's purchases, and none below half that.

    The frequent-items sketch is sized for an error below `min_share / 5`, and the reporting
    threshold is `0.75 * min_share`. There are few sources, so partial sketches are merged in two
    stages rather than in a single task per source.
    """
    max_items_tracked = int(20 / min_share)
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(customer, {max_items_tracked}) AS buyers"
    )
    merged_sketch = F.expr(
        f"approx_top_k_combine(buyers, {max_items_tracked}) AS buyers"
    )
    return (
        select_customer_entries(entries, "Purchase")
        .withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS_PER_SOURCE)
        .groupBy("source", "merger")
        .agg(F.expr("count(*) AS n"), partial_sketch)
        .groupBy("source")
        .agg(F.expr("sum(n) AS source_purchases"), merged_sketch)
        .withColumn(
            "heaviest", F.expr(f"approx_top_k_estimate(buyers, {int(2 / min_share)})")
        )
        .selectExpr("*", "inline(heaviest) AS (customer, approx_purchases)")
        .filter(
            F.col("approx_purchases") >= 0.75 * min_share * F.col("source_purchases")
        )
        .select("source", "customer", "source_purchases", "approx_purchases")
    )
