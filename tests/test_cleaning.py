"""Tests for payment export cleaning. Payments are synthetic; some are deliberately malformed."""

from datetime import date

import pyarrow as pa
import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.tables import append_parquet_file, create_df, write_tables
from tillmap.plans.payments.cleaning import parse_export_table
from tillmap.queries import exports
from tillmap.sources.ledger import LEDGER_VALUE_COLUMNS
from tillmap.sources.tables import MissingColumnError
from tillmap.sources.versions import get_latest_output_folder


def make_file_rows(
    *rows: tuple, drop_no: int = 1, branch: str = "North"
) -> list[tuple]:
    return [(100 * drop_no + i, branch, drop_no, *row) for i, row in enumerate(rows)]


def test_ebay_cleaning_normalizes_rows_and_rejects_malformed_files(spark, tmp_path):
    valid_file_rows = make_file_rows(
        ("5-Oct-24", "Order", "11-1", "Ann", "1,200.50", "1,150.00"),
        ("06-Oct-24", "Refund", "11-1", "Ann", "-100.00", "-90.00"),
        ("01-Jan-95", "order", "--", "--", "junk", "4.00"),
        ("--", "Order", "11-3", "Cy", "junk", "9.00"),
        ("junk", "Payout", "--", "--", "--", "-500.00"),
        (None, "Order", "11-4", "Di", None, "9.00"),
    )
    invalid_file_rows = make_file_rows(
        ("07-Oct-24", "Order", "11-5", "Ed", "10.00", "9.00"),
        ("07-Oct-24", "Order", "11-6", "Ed", "10.00", "--"),
        drop_no=2,
    )
    data_dir = write_tables(
        tmp_path, ebay_transactions=valid_file_rows + invalid_file_rows
    )
    rejects_dir = str(tmp_path / "out")
    assert_same_rows(
        collect_sorted(
            exports.clean_ebay_transactions(spark, data_dir, rejects_dir),
            *LEDGER_VALUE_COLUMNS
        ),
        [
            (date(2024, 10, 5), "Purchase", "11-1", "Ann", 1200.5, -50.5, 1150.0),
            (date(2024, 10, 6), "Refund", "11-1", "Ann", -100.0, 10.0, -90.0),
            (date(1995, 1, 1), "Fee", "--", "--", 0.0, 4.0, 4.0),
            (None, "Purchase", "11-4", "Di", None, None, 9.0),
        ],
    )
    report_df = spark.read.parquet(get_latest_output_folder(spark, rejects_dir))
    assert collect_sorted(report_df) == [("North", "eBay", 2, "bad_amount", 2, 0, 1)]


def test_paypal_cleaning_excludes_withdrawals(spark, tmp_path):
    rows = make_file_rows(
        ("3/4/2024", "Sale", "INV-1", "Ann", "2,000.00", "1,947.70"),
        ("junk", "Withdraw money to bank", None, None, "-500.00", "-500.00"),
        ("04/04/2024", "withdraw money", None, None, "-5.00", "-5.00"),
        ("05/04/2024", None, None, None, "-1.00", "-1.00"),
    )
    data_dir = write_tables(tmp_path, paypal_transactions=rows)
    assert collect_sorted(
        exports.clean_paypal_transactions(spark, data_dir), *LEDGER_VALUE_COLUMNS
    ) == [
        (date(2024, 4, 3), "Purchase", "INV-1", "Ann", 2000, -52.3, 1947.7),
        (date(2024, 4, 4), "Fee", None, None, 0, -5, -5),
        (date(2024, 4, 5), "Fee", None, None, 0, -1, -1),
    ]


def test_shopify_cleaning_joins_customer_names_within_branch(spark, tmp_path):
    orders = [
        (1, "North", "#1", "50", "Ann"),
        (2, "North", "#1", None, "a later line"),
        (3, "North", "#2", "20", "Bo"),
        (4, "North", "#2", "20", "Cy"),
        (5, "North", None, "5", "Di"),
        (6, "West", "#9", "10", "Ed"),
    ]
    payments = [
        ("2024-10-05", "charge", order_name, "1", "1")
        for order_name in ("#1", "#2", "#9", None)
    ]
    rows = make_file_rows(*payments) + make_file_rows(
        *payments, drop_no=2, branch="No orders"
    )
    data_dir = write_tables(tmp_path, shopify_transactions=rows, shopify_orders=orders)
    entries_df = exports.clean_shopify_transactions(spark, data_dir)
    assert collect_sorted(
        entries_df, "description", "order_row_id", "customer_name"
    ) == [
        ("#1", 1, "Ann"),
        ("#2", 3, "Bo"),
        ("#2", 4, "Cy"),
        ("#9", None, None),
        (None, 5, "Di"),
    ]


def test_missing_column_or_unknown_source_raises(spark, tmp_path):
    append_parquet_file(
        tmp_path, "paypal_transactions", pa.table({"row_id": [1], "branch": ["North"]})
    )
    with pytest.raises(MissingColumnError, match="invoice_id"):
        exports.clean_paypal_transactions(spark, str(tmp_path))
    export_df = create_df(spark, "paypal_transactions", [])
    with pytest.raises(MissingColumnError, match="net"):
        parse_export_table(export_df.drop("net"), "PayPal")
    with pytest.raises(ValueError, match="unknown payment source"):
        parse_export_table(export_df, "paypal")
