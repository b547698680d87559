"""Scenario tests for the audit queries. Payments are synthetic; some are deliberately malformed."""

from datetime import date

import pytest

from tests.support.comparing import collect_sorted
from tests.support.tables import write_tables
from tillmap.queries import exports, ledger


def october(day: int) -> date:
    return date(2024, 10, day)


@pytest.fixture(scope="module")
def troubled_feed(tmp_path_factory) -> str:
    """Build a feed with an October 5 watermark and three drops.

    Drop 1 has a late-arriving sale, drop 2 is malformed, and drop 3 advances the watermark.
    """
    payments = [(1, 5, "known", "9"), (1, 4, "late", "9"), (1, 6, "new", "9")]
    payments += [
        (2, 7, "garbled", "?"),
        (2, 8, "stranded", "9"),
        (2, 20, "still ahead", "9"),
    ]
    payments += [(3, 6, "new", "8"), (3, 10, "newer", "9")]
    return write_feed_tables(tmp_path_factory.mktemp("feed"), payments)


def write_feed_tables(folder, payments: list[tuple]) -> str:
    return write_tables(
        folder,
        feeds=[("North", "PayPal")],
        ledger_history=[(1, "North", "PayPal", "2024-10-05", "Purchase", "known")],
        paypal_transactions=[
            (
                row_id,
                "North",
                drop_no,
                f"{day}/10/2024",
                "Sale",
                invoice,
                "Ann",
                "10",
                net,
            )
            for row_id, (drop_no, day, invoice, net) in enumerate(payments)
        ],
        ebay_transactions=[],
        shopify_transactions=[],
        shopify_orders=[],
    )


def test_rejected_drop_does_not_advance_watermark(spark, troubled_feed):
    status_df = exports.feed_status(spark, troubled_feed)
    assert collect_sorted(
        status_df, "drop_no", "status", "rows_added", "rows_skipped", "mark_after"
    ) == [
        (1, "updated", 1, 2, october(6)),
        (2, "failed", 0, 0, october(6)),
        (3, "updated", 1, 1, october(10)),
    ]


def test_lost_payouts_include_late_arrivals_but_not_duplicates(spark, troubled_feed):
    lost_df = exports.lost_payouts(spark, troubled_feed)
    assert collect_sorted(lost_df, "description", "days_late") == [("late", 1)]


def test_rejected_payments_behind_watermark_need_backfill(spark, troubled_feed):
    backfill_df = exports.overtaken_exports(spark, troubled_feed)
    columns = ["drop_no", "n_payments", "first_date", "last_date"]
    assert collect_sorted(backfill_df, *columns) == [(2, 2, october(7), october(8))]


def test_redelivered_payments_do_not_need_backfill(spark, tmp_path):
    payments = [(1, 6, "a", "?"), (2, 6, "a", "9")]
    payments += [(3, 7, "b", "?"), (3, 8, "c", "9"), (4, 8, "c", "9")]
    backfill_df = exports.overtaken_exports(
        spark, write_feed_tables(tmp_path, payments)
    )
    assert collect_sorted(backfill_df, "drop_no", "n_payments", "last_date") == [
        (3, 1, october(7))
    ]


def test_changed_net_amount_is_reported_as_restatement(spark, troubled_feed):
    restated_df = exports.restated_payments(spark, troubled_feed)
    assert collect_sorted(
        restated_df, "description", "previous_drop_no", "net_change"
    ) == [("new", 1, -1)]


def test_refund_matches_latest_purchase_as_of_refund_date(spark, tmp_path):
    entries = [
        (2, "Refund", "A", -1),
        (5, "Refund", "A", -2),
        (3, "Purchase", "A", 10),
        (5, "Purchase", "A", 20),
        (5, "Purchase", "A", 30),
        (8, "Refund", "A", None),
        (9, "Purchase", "A", 40),
        (1, "Purchase", "--", 50),
        (2, "Refund", "--", -3),
    ]
    history = [
        (row_id, "North", "eBay", str(october(day)), entry_type, order_id, None, gross)
        for row_id, (day, entry_type, order_id, gross) in enumerate(entries)
    ]
    matched_df = ledger.refund_matching(
        spark, write_tables(tmp_path, ledger_history=history)
    )
    columns = ["refund_row_id", "purchase_row_id", "days_to_refund", "refunded_so_far"]
    assert collect_sorted(matched_df, *columns) == [
        (0, None, None, -1),
        (1, 3, 0, -3),
        (5, 3, 3, -3),
        (8, None, None, None),
    ]
