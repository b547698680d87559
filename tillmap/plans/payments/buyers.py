"""Customer-level ledger reports. Customers are identified by name only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.dates import month_index, month_start
from tillmap.functions.labels import customer_key
from tillmap.functions.money import total
from tillmap.plans.maps.owners import BRANDS, get_first_owner_rows, normalize_franchise
from tillmap.sources.ledger import FEED_KEYS


def select_customer_entries(entries: DataFrame, *entry_types: str) -> DataFrame:
    """Filter entries by type and add the `customer` key, dropping rows without one."""
    filtered = entries.filter(F.col("entry_type").isin(*entry_types))
    return filtered.withColumn("customer", customer_key("customer_name")).dropna(
        subset="customer"
    )


def top_customers(entries: DataFrame, places: int = 20) -> DataFrame:
    """Return each branch's top customers by spend after refunds."""
    transactions = select_customer_entries(entries, "Purchase", "Refund")
    customers = transactions.groupBy("branch", "customer").agg(
        total("gross_amount").alias("spend"),
        F.expr("count_if(entry_type = 'Purchase') AS n_purchases"),
        F.expr("count_if(entry_type = 'Refund') AS n_refunds"),
        F.max("payout_date").alias("last_date"),
    )
    # Spark also applies the limit before the shuffle, so no task gets all of a branch's customers.
    rank_window = Window.partitionBy("branch").orderBy(F.desc("spend"), "customer")
    ranked = customers.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= places).select(
        "branch", "place", "customer", "spend", "n_purchases", "n_refunds", "last_date"
    )


def cross_channel_customers(entries: DataFrame) -> DataFrame:
    """Return customers with purchases in multiple feeds, and the feed of their first purchase."""
    purchases = select_customer_entries(entries, "Purchase")
    customer_feeds = purchases.groupBy("customer", *FEED_KEYS).agg(
        F.count("*").alias("n_purchases"),
        total("gross_amount").alias("gross_total"),
        F.min(F.struct("payout_date", "row_id")).alias("earliest"),
    )
    customers = customer_feeds.groupBy("customer").agg(
        F.expr("count(*) AS n_feeds"),
        F.expr("bigint(size(collect_set(branch))) AS n_branches"),
        F.expr("array_join(sort_array(collect_set(source)), ',') AS sources"),
        F.expr("sum(n_purchases) AS n_purchases"),
        F.expr("sum(gross_total) AS gross_total"),
        F.expr("min(earliest.payout_date) AS first_date"),
        F.expr("min_by(branch, earliest) AS first_branch"),
        F.expr("min_by(source, earliest) AS first_source"),
    )
    return customers.filter("n_feeds > 1")


def cohorts(entries: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first purchase."""
    purchases = select_customer_entries(entries, "Purchase").withColumn(
        "month", month_start("payout_date")
    )
    monthly = purchases.groupBy("customer", "month").agg(
        total("gross_amount").alias("gross")
    )
    monthly = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer"))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = monthly.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), F.sum("gross").alias("gross_total")
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "gross_total",
    )


def spend_by_franchise(
    entries: DataFrame, report: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Aggregate spend by branch and franchise, joining buyers to owners by name.

    Names that match multiple owners are labelled `AMBIGUOUS`, and those with no match `UNMATCHED`.
    """
    owners = get_first_owner_rows(report.dropna(subset="owner_id")).select(
        customer_key("owner_name").alias("customer"),
        normalize_franchise(brands).alias("franchise"),
    )
    franchise_lookup = owners.groupBy("customer").agg(
        F.expr("if(count(*) = 1, min(franchise), 'AMBIGUOUS') AS franchise")
    )
    buyers = (
        select_customer_entries(entries, "Purchase")
        .groupBy("branch", "customer")
        .agg(
            F.count("*").alias("n_purchases"),
            total("gross_amount").alias("gross_total"),
        )
    )
    joined = buyers.join(franchise_lookup, "customer", "left").fillna(
        {"franchise": "UNMATCHED"}
    )
    return joined.groupBy("branch", "franchise").agg(
        F.count("*").alias("n_customers"),
        F.sum("n_purchases").alias("n_purchases"),
        F.sum("gross_total").alias("gross_total"),
    )
