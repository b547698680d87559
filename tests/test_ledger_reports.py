"""Ledger and export report tests with hand-computed results. All payments and people are synthetic."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.tables import write_tables
from tillmap.queries import exports, ledger

NORTH = ("North", "PayPal")
SHOP = ("North", "Shopify")
SOUTH = ("South", "eBay")


def october(day: int) -> date:
    return date(2024, 10, day)


def make_entry(
    day,
    entry_type="Purchase",
    gross=None,
    name=None,
    order=None,
    fee=None,
    net=None,
    feed=NORTH,
):
    payout_date = str(october(day)) if isinstance(day, int) else day
    return (*feed, payout_date, entry_type, order, name, gross, fee, net)


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that writes input tables, runs a query and collects the sorted rows.

    Pass ledger history rows positionally and other tables by keyword. Row IDs start at 0.
    """

    def run_query(query, *history: tuple, feeds=(), **tables) -> list[tuple]:
        tables["ledger_history"] = history
        tables_with_ids = {
            name: [(n, *row) for n, row in enumerate(tables[name])] for name in tables
        }
        return collect_sorted(
            query(spark, write_tables(tmp_path, feeds=feeds, **tables_with_ids))
        )

    return run_query


def test_high_water_marks_use_parsed_dates_and_include_unlisted_and_empty_feeds(report):
    history = [
        make_entry("9/30/2024"),
        make_entry("10/2/2024"),
        make_entry("2024-02-30"),
        make_entry(None),
    ]
    history.append(make_entry("2024-10-05T23:59", feed=SOUTH))
    assert report(ledger.high_water_marks, *history, feeds=[NORTH, SHOP]) == [
        (*NORTH, True, october(2), 2, 2, 3),
        (*SHOP, True, None, 0, 0, None),
        (*SOUTH, False, october(5), 1, 0, 0),
    ]


def test_order_lookup_uses_null_safe_join_within_branch(report):
    payments = [
        ("North", 1, None, None, order) for order in ("#1", "#2", "#3", None, None)
    ]
    orders = [("North", "#1", "9")] * 3
    orders += [("North", "#2"), ("South", "#3", "9"), ("North", None, "9")]
    actual = report(
        exports.order_lookup_audit, shopify_transactions=payments, shopify_orders=orders
    )
    assert actual == [("North", 1, 5, 2, 1, 2, 7)]


def test_pending_payout_is_resolved_only_by_later_drop_with_valid_date(report):
    transactions = [
        (1, "--", "A"),
        (2, "--", "A"),
        (2, "soon", "A"),
        (3, "7-Oct-24", "A"),
    ]
    transactions += [
        (3, "6-OCT-24", "A"),
        (4, "1-Oct-24", "A"),
        (2, "--", "B"),
        (2, "5-Oct-24", "B"),
    ]
    rows = [
        ("North", drop_no, day, "Order", order)
        for drop_no, day, order in [*transactions, (1, "--", "--")]
    ]
    assert report(exports.pending_payouts, ebay_transactions=rows) == [
        ("North", "A", 1, "paid", 3, october(6)),
        ("North", "B", 2, "pending", None, None),
    ]


def test_unknown_and_null_types_are_fees_but_withdrawals_are_not(report):
    transactions = [("sale", "1,000.5"), ("sale", "(2)"), (None, None)]
    transactions += [("Sale", "7"), ("Withdraw money", "1")]
    rows = [
        ("North", 1, None, raw_type, None, None, None, net)
        for raw_type, net in transactions
    ]
    tables = {
        "paypal_transactions": rows,
        "ebay_transactions": [],
        "shopify_transactions": [],
    }
    assert report(exports.fee_breakdown, **tables) == [
        ("PayPal", "North", 1, "sale", 2, 1, 1000.5),
        ("PayPal", "North", 1, None, 1, 0, 0),
    ]


def test_duplicate_detection_normalises_dates_and_amounts_but_is_case_sensitive(report):
    duplicates = [
        make_entry(5, name="Ann", net=0.3),
        make_entry("10/5/2024", name="Ann", net=0.1 + 0.2),
    ]
    actual = report(
        ledger.ledger_duplicates,
        *duplicates,
        make_entry(5, name="ann", net=0.3),
        duplicates[0],
    )
    assert actual == [
        (0, 3, *NORTH, october(5), "Purchase", None, "Ann", None, None, 0.3, 3, 0.6)
    ]


def test_integrity_report_has_one_row_per_rule_violation(report):
    history = [
        make_entry(5, gross=0.1, fee=0.2, net=0.3),
        make_entry(None, "purchase", gross=1, net=1),
        make_entry("never", "Fee", gross=1, fee=1, net=3),
    ]
    assert [row[:2] for row in report(ledger.ledger_integrity, *history)] == [
        *[
            (1, violation)
            for violation in ("missing_amount", "missing_date", "unknown_type")
        ],
        *[(2, violation) for violation in ("bad_date", "fee_with_gross", "unbalanced")],
    ]


def test_payout_gap_requires_three_days_without_entries_in_a_feed(report):
    history = [
        make_entry(1),
        make_entry(4),
        make_entry(4),
        make_entry(8, "Fee"),
        make_entry(6, feed=SOUTH),
    ]
    assert report(ledger.payout_gaps, *history) == [(*NORTH, october(5), october(7), 3)]


def test_reconciles_orders_against_first_non_null_total(report):
    totals = [("A", None), ("A", "1,000"), ("A", "5")]
    totals += [("B", "9"), ("C", "9"), ("D", "?"), ("E", "?")]
    charges = {"A": 1000, "B": 8.9999, "C": 9.0001, "D": 1, "F": 2, None: 3}
    history = [
        make_entry(1, gross=gross, order=order, feed=SHOP)
        for order, gross in charges.items()
    ]
    history += [make_entry(2, "Refund", -4, order=order, feed=SHOP) for order in "AE"]
    orders = [("North", *order) for order in totals]
    actual = report(ledger.order_settlement, *history, shopify_orders=orders)
    assert [row[1:] for row in actual] == [
        ("A", 1000, 1000, -4, "settled"),
        ("B", 9, 8.9999, 0, "underpaid"),
        ("C", 9, 9.0001, 0, "overpaid"),
        ("D", None, 1, 0, "bad_total"),
        ("E", None, 0, -4, "unpaid"),
        ("F", None, 2, 0, "no_order"),
    ]


def test_seven_day_rolling_window_uses_calendar_days(report):
    actual = report(
        ledger.daily_payout_balance,
        make_entry(1, net=5),
        make_entry(1),
        make_entry(8, net=-2),
    )
    assert [(row[2].day, row[3], *row[-2:]) for row in actual] == [
        (1, 2, 5, 5),
        *[(day, 0, 5, 5) for day in range(2, 8)],
        (8, 1, -2, 3),
    ]


def test_monthly_summary_aggregates_every_grouping_level(report):
    history = [
        make_entry(1, gross=100, fee=-4, net=96),
        make_entry(31, "Refund", -25, net=-25),
    ]
    actual = report(
        ledger.monthly_ledger_summary,
        *history,
        make_entry(2, "?", 7, fee=-1, feed=SHOP),
    )
    paypal = (2, 100, -25, -4, 71, 0.04, 0.25)
    shopify = (1, 0, 0, -1, 0, None, None)
    combined = (3, 100, -25, -5, 71, 0.05, 0.25)
    assert [row[1:] for row in actual] == [
        ("all", None, None, *combined),
        ("branch", "North", None, *combined),
        ("feed", *NORTH, *paypal),
        ("feed", *SHOP, *shopify),
        ("source", None, "PayPal", *paypal),
        ("source", None, "Shopify", *shopify),
    ]


def test_top_customers_rank_by_spend_after_refunds_then_by_name(report):
    history = [
        make_entry(1, gross=30, name=" Zoë  LEE"),
        make_entry(9, "Refund", -20, "zoë lee", feed=SHOP),
    ]
    history += [
        make_entry(2, gross=10, name="zoe lee"),
        make_entry(2, gross=99, name="--"),
    ]
    history += [make_entry(3, name=f"other {n}") for n in range(30)]
    actual = sorted(report(ledger.top_customers, *history))
    assert len(actual) == 20 and actual[:2] == [
        ("North", 1, "zoe lee", 10, 1, 0, october(2)),
        ("North", 2, "zoë lee", 10, 1, 1, october(9)),
    ]


def test_cross_channel_first_feed_is_chosen_by_date_then_row_id(report):
    history = [
        make_entry(7, gross=1, name="Ann"),
        make_entry(5, gross=2, name="ANN", feed=SOUTH),
    ]
    history += [make_entry(5, name="ann", feed=SHOP), make_entry(1, name="Bo")]
    history += [make_entry(2, "Refund", name="Bo", feed=SHOP)]
    actual = report(ledger.cross_channel_customers, *history)
    assert actual == [("ann", 3, 2, "PayPal,Shopify,eBay", 3, 3, october(5), *SOUTH)]


def test_cohorts_count_calendar_months_across_year_boundary(report):
    history = [make_entry(31, gross=5, name="Ann"), make_entry(1, name="Bo")]
    history += [make_entry("2025-01-01", gross=2, name="ann", feed=SOUTH)] * 2
    actual = report(ledger.customer_cohorts, *history)
    assert actual == [(october(1), 0, 2, 2, 1, 5), (october(1), 3, 2, 1, 0.5, 4)]


def test_attributes_spend_to_first_row_of_uniquely_matched_owner(report):
    owners = [(1, "ANN ", "ktm"), (1, "Cy", "BMW"), (2, "Bo", "BMW"), (3, "bo", "BMW")]
    owners += [(None, "Cy", "BMW"), (4, "Di", "BMW ")]
    rows = [
        (owner_id, name, "VIC", None, franchise) for owner_id, name, franchise in owners
    ]
    names = ["Ann", "ann", "Bo", "Cy", "Di", "--"]
    history = [make_entry(1, gross=2**n, name=name) for n, name in enumerate(names)]
    actual = report(ledger.owner_spend_by_franchise, *history, customer_report=rows)
    assert [row[1:] for row in actual] == [
        ("AMBIGUOUS", 1, 1, 4),
        ("KTM", 1, 2, 3),
        ("NONE", 1, 1, 16),
        ("UNMATCHED", 1, 1, 8),
    ]


def test_detects_date_format_that_parses_most_rows_per_file(spark, tmp_path):
    dates_by_drop = {
        1: ["5/10/2024", "13/10/2024", "2024-10-01", "junk", "--", None],
        2: ["5/10/2024", "10/10/2024"],
        3: ["10/10/2024"],
        4: ["05.10.2024", "--"],
    }
    rows = [
        (10 * n + i, "North", n, text)
        for n in dates_by_drop
        for i, text in enumerate(dates_by_drop[n])
    ]
    tables = {"ledger_history": [], "ebay_transactions": [], "shopify_transactions": []}
    data_dir = write_tables(tmp_path, paypal_transactions=rows, **tables)
    assert [
        row[2:]
        for row in collect_sorted(exports.date_format_detection(spark, data_dir))
    ] == [
        (1, "d/M/yyyy", 2, 1, 1, False, october(5), october(13)),
        (2, "M/d/yyyy", 2, 0, 0, True, date(2024, 5, 10), october(10)),
        (3, "M/d/yyyy", 1, 0, 0, False, october(10), october(10)),
        (4, None, 0, 0, 1, False, None, None),
    ]
    exports.date_format_detection(spark, data_dir, f"{tmp_path}/out", ["dd.MM.yyyy"])
    output_df = spark.read.parquet(f"{tmp_path}/out/version=0/table=dates")
    expected = [(row[0], october(5) if row[0] == 40 else None) for row in rows]
    assert_same_rows(collect_sorted(output_df, "row_id", "payout_date"), expected)
