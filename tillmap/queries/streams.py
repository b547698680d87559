"""Streaming jobs that process all available input files and then stop.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmap.functions.money import money_as_double
from tillmap.plans.payments.cleaning import parse_export_tables
from tillmap.plans.payments.providers import PROVIDERS
from tillmap.queries.inputs import resolve_output_dir
from tillmap.sources.tables import read_tables, stream_table
from tillmap.streaming import customers, payments
from tillmap.streaming.tables import StreamTables


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily totals per feed from streamed exports, deduplicating re-sent rows.

    Late rows are never dropped, and an unparseable row is quarantined without blocking its file.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    streams = {p.name: stream_table(spark, data_dir, p.table) for p in PROVIDERS}
    payments.start_daily_totals_stream(
        parse_export_tables(streams), job_dir
    ).awaitTermination()
    return money_as_double(StreamTables(spark, job_dir).read(payments.DAILY_TOTALS))


def stream_order_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich streamed Shopify payments with billing names from streamed orders.

    Either side may arrive first. A payment with no matching order yet is returned without a name.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    transactions = stream_table(spark, data_dir, "shopify_transactions")
    orders = stream_table(spark, data_dir, "shopify_orders")
    payments.match_orders(transactions, orders, job_dir).awaitTermination()
    return payments.read_payments_with_billing_names(spark, job_dir)


def stream_customer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct customers per postcode from the streamed report.

    Rows may arrive out of order, so a late row can reassign its owner to another postcode.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    report = stream_table(spark, data_dir, "customer_report")
    customers.start_customer_counts_stream(report, job_dir).awaitTermination()
    return customers.read_customer_counts(spark, job_dir)


def stream_dominant_franchise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each postcode's most frequent franchise and its margin from the streamed report.

    `margin` is the difference in row count between the top two franchises.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    report = stream_table(spark, data_dir, "customer_report")
    customers.start_franchise_leaders_stream(report, job_dir).awaitTermination()
    return StreamTables(spark, job_dir).read(customers.FRANCHISE_LEADERS)


def stream_territory_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a territory to each locality name from streamed boundaries.

    A name is reassigned when a new locality with that name intersects a higher-priority territory.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    localities = stream_table(spark, data_dir, "suburb_boundaries")
    lgas, territory_lists = read_tables(
        spark, data_dir, "lga_boundaries", "territory_lists"
    )
    customers.start_territories_stream(
        localities, lgas, territory_lists, job_dir
    ).awaitTermination()
    return customers.read_locality_territories(spark, job_dir)
