"""Helpers for building small export files with synthetic payments."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.tables import create_df, write_files
from tillmap.plans.payments.ingest import update_ledgers
from tillmap.plans.payments.ledger_files import import_history
from tillmap.sources.ledger import Ledger

NORTH_PAYPAL_FILE = "North_End_PayPal_Transactions.csv"
SOUTH_PAYPAL_FILE = "South Side_PayPal_Transactions.csv"
SHOPIFY_FILE = "North_End_Shopify_Transactions.csv"
ORDERS_FILE = "North_End_shopify_orders.csv"
FEEDS = [("North_End", "PayPal"), ("South Side", "PayPal"), ("North_End", "Shopify")]


def make_paypal_csv(*days: int | str, bad_amount_on: int | None = None) -> str:
    """Build a PayPal export with one sale per argument: a day in October or a raw date string."""
    lines = ["Net,Extra,Date,Description,Invoice ID,Name,Gross"]
    for day in days:
        date = f"{day}/10/2024" if isinstance(day, int) else day
        lines.append(
            f"{'(9)' if day == bad_amount_on else 9},,{date},Sale,INV-{day},Ann,10"
        )
    return "\n".join(lines)


def make_shopify_csv(*days: int) -> str:
    lines = [f"2024-10-{day:02},charge,#{day},10,9" for day in days]
    return "\n".join(["Payout Date,Type,Order,Amount,Net", *lines])


def make_orders_csv(billing_name: str, *days: int) -> str:
    return "\n".join(
        ["Name,Total,Billing Name", *[f"#{day},10,{billing_name}" for day in days]]
    )


def read_stored_days(
    spark: SparkSession, ledger_dir: str, feed: tuple = FEEDS[0]
) -> list[int]:
    entries_df = Ledger(spark, ledger_dir).read()
    feed_df = entries_df.filter(
        (entries_df.branch == feed[0]) & (entries_df.source == feed[1])
    )
    return sorted(row.payout_date.day for row in feed_df.collect())


class LedgerHarness:
    """Test harness that manages a ledger and its landing directory."""

    def __init__(self, spark, folder: Path, feeds: list[tuple] = FEEDS):
        self.spark = spark
        self.feeds = create_df(spark, "feeds", feeds)
        self.inbox = folder / "new"
        self.ledger_dir = str(folder / "ledger")

    def start_with(self, days_by_feed: dict[tuple, list]) -> None:
        rows = [
            (0, *feed, f"2024-10-{day:02}")
            for feed in days_by_feed
            for day in days_by_feed[feed]
        ]
        import_history(
            self.spark, create_df(self.spark, "ledger_history", rows), self.ledger_dir
        )

    def refresh(self, files: dict[str, str], job=update_ledgers) -> dict[str, str]:
        log_df = job(
            self.spark, self.feeds, write_files(self.inbox, files), self.ledger_dir
        )
        return {row.path: row.reason or row.status for row in log_df.collect()}

    def days(self, feed: tuple = FEEDS[0]) -> list[int]:
        return read_stored_days(self.spark, self.ledger_dir, feed)

    def entry_files(self) -> list[Path]:
        return sorted(Path(self.ledger_dir).glob("*/table=entries/*/*/*.parquet"))
