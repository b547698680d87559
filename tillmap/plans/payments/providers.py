"""Export format definitions per payment provider. To support a new provider, add an entry here."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmap.functions.dates import (
    day_first_date,
    iso_or_month_first_date,
    short_year_date,
)
from tillmap.functions.labels import BLANK_PLACEHOLDER


class ColumnMapping(NamedTuple):
    """Source column names for the six fields used to build a ledger entry."""

    raw_date: str
    raw_type: str
    description: str
    customer_name: str | None
    raw_gross: str
    raw_net: str

    def required(self) -> list[str]:
        return [name for name in self if name]


@dataclass(frozen=True)
class Provider:
    """A payment provider's export format.

    `headers` maps fields to its CSV headers, and `columns` maps them to columns in its `table`. If
    the export has no customer name, it is looked up in the branch's orders. `not_a_payment` is a
    SQL predicate on the raw fields that matches rows to exclude from the ledger.
    """

    name: str
    headers: ColumnMapping
    table: str
    columns: ColumnMapping
    read_date: Callable[[Column], Column]
    purchases: tuple[str, ...]
    refunds: tuple[str, ...]
    not_a_payment: str = "false"

    @property
    def needs_orders(self) -> bool:
        return self.headers.customer_name is None


# Headers and transaction types are taken verbatim from the providers' exports.
EBAY = Provider(
    name="eBay",
    headers=ColumnMapping(
        raw_date="Payout date",
        raw_type="Type",
        description="Order number",
        customer_name="Buyer name",
        raw_gross="Gross transaction amount",
        raw_net="Net amount",
    ),
    table="ebay_transactions",
    columns=ColumnMapping(
        raw_date="payout_date",
        raw_type="txn_type",
        description="order_number",
        customer_name="buyer_name",
        raw_gross="gross_transaction_amount",
        raw_net="net_amount",
    ),
    read_date=short_year_date,
    purchases=("Order",),
    refunds=("Refund",),
    not_a_payment=f"'{BLANK_PLACEHOLDER}' IN (raw_date, raw_gross)",
)
PAYPAL = Provider(
    name="PayPal",
    headers=ColumnMapping("Date", "Description", "Invoice ID", "Name", "Gross", "Net"),
    table="paypal_transactions",
    columns=ColumnMapping(
        "txn_date", "description", "invoice_id", "payer_name", "gross", "net"
    ),
    read_date=day_first_date,
    purchases=("Sale",),
    refunds=("Refund",),
    not_a_payment="contains(raw_type, 'Withdraw money')",
)
SHOPIFY = Provider(
    name="Shopify",
    headers=ColumnMapping("Payout Date", "Type", "Order", None, "Amount", "Net"),
    table="shopify_transactions",
    columns=ColumnMapping(
        "payout_date", "txn_type", "order_name", None, "amount", "net"
    ),
    read_date=iso_or_month_first_date,
    purchases=("charge",),
    refunds=("refund",),
)
PROVIDERS = (EBAY, PAYPAL, SHOPIFY)

# Required columns of a Shopify orders file, mapped to their CSV headers.
ORDER_HEADERS = {"order_name": "Name", "total": "Total", "billing_name": "Billing Name"}

# File name suffixes for feed exports and branch orders.
EXPORT_SUFFIX = "_Transactions.csv"
ORDERS_SUFFIX = "_shopify_orders.csv"


def get_provider(source: str) -> Provider:
    for provider in PROVIDERS:
        if provider.name == source:
            return provider
    raise ValueError(f"unknown payment source {source!r}")


def needs_orders() -> Column:
    """Return whether a row's `source` requires a customer name lookup in the branch's orders."""
    return F.col("source").isin(
        [provider.name for provider in PROVIDERS if provider.needs_orders]
    )


def export_file_name() -> Column:
    return F.concat("branch", F.lit("_"), "source", F.lit(EXPORT_SUFFIX))


def orders_file_name() -> Column:
    return F.concat("branch", F.lit(ORDERS_SUFFIX))
