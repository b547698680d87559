"""Tests for ledger import, export and backfill. All payments are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.tables import create_df
from tillmap.functions.money import money_as_double
from tillmap.plans.payments.backfill import merge_exports, label_merge_outcomes
from tillmap.plans.payments.cleaning import parse_export_table
from tillmap.plans.payments.ledger_files import (
    export_ledger,
    import_history,
    read_ledger_files,
)
from tillmap.queries.ledger import ledger_import
from tillmap.sources.ledger import FEED_KEYS, LEDGER_VALUE_COLUMNS, Ledger
from tillmap.sources.versions import ConcurrentWriteError

SPECIAL_CHARS_NAME = ' Zoë, "Z"\r\nQ '
HISTORY = [
    (
        1,
        "North_End",
        "PayPal",
        "10/6/2024",
        "Purchase",
        "INV-1",
        SPECIAL_CHARS_NAME,
        0.1 + 0.2,
        0,
        0.3,
    ),
    (
        2,
        "North_End",
        "PayPal",
        "2024-10-05",
        "Refund",
        "--",
        "None",
        -1.2345,
        None,
        1e14,
    ),
    (3, "North_End", "PayPal", "someday", "Fee"),
    (4, "007 = 50%", "eBay", "2024-01-01T10:00", None, "#\r"),
]


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return import_history(
        spark, create_df(spark, "ledger_history", HISTORY), str(tmp_path / "ledger")
    )


def test_missing_ledger_reads_as_empty(spark, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    assert (
        import_history(spark, read_ledger_files(spark, missing_dir), missing_dir)
        .read()
        .isEmpty()
    )
    assert Ledger(spark, missing_dir).marks().isEmpty()
    assert ledger_import(spark, str(tmp_path)).isEmpty()


def test_undated_rows_are_stored_but_excluded_from_read(ledger):
    assert collect_sorted(ledger.read(), "row_id") == [(1,), (2,), (4,)]
    assert collect_sorted(ledger.all_entries().filter("row_id = 3"), "unread_date") == [
        ("someday",)
    ]
    assert collect_sorted(ledger.marks()) == [
        ("007 = 50%", "eBay", date(2024, 1, 1), True),
        ("North_End", "PayPal", date(2024, 10, 6), True),
    ]


def test_feeds_with_missing_data_files_are_unreadable(ledger, tmp_path):
    for file in tmp_path.glob("ledger/*/table=entries/*/*/*.parquet"):
        file.unlink()
    assert collect_sorted(ledger.marks(), "readable") == [(False,), (False,)]


def test_import_skips_existing_feeds(spark, ledger, tmp_path):
    extended_history_df = create_df(
        spark, "ledger_history", [*HISTORY, (5, "West", "eBay", "2024-01-01")]
    )
    assert (
        import_history(spark, extended_history_df, str(tmp_path / "ledger"))
        .all_entries()
        .count()
        == 5
    )


def test_commit_from_stale_snapshot_raises_concurrent_write_error(
    spark, ledger, tmp_path
):
    concurrent_history_df = create_df(
        spark, "ledger_history", [(5, "West", "eBay", "2024-01-01")]
    )
    import_history(spark, concurrent_history_df, str(tmp_path / "ledger"))
    with pytest.raises(ConcurrentWriteError):
        ledger.commit(ledger.log(), ledger.read())
    assert {path.name for path in (tmp_path / "ledger").iterdir()} == {
        "version=0",
        "version=1",
    }


def test_export_replaces_previous_export_and_round_trips(spark, ledger, tmp_path):
    export_ledger(ledger.read().replace("North_End", "Closed"), str(tmp_path / "csv"))
    export_dir = export_ledger(ledger.read(), str(tmp_path / "csv"))
    files = sorted(Path(export_dir.removeprefix("file:")).iterdir())
    assert [file.name for file in files] == [
        "007 = 50%_eBay_Transactions.csv",
        "North_End_PayPal_Transactions.csv",
    ]
    assert files[1].read_bytes().decode() == (
        "Payout Date,Type,Description,Customer Name,Gross Amount,Fee Amount,Net Amount\n"
        "2024-10-05,Refund,--,None,-1.2345,,\n"
        '2024-10-06,Purchase,INV-1," Zoë, ""Z""\r\nQ ",0.30,0.00,0.30\n'
    )
    exported_df = read_ledger_files(spark, str(tmp_path / "csv"))
    reimported = import_history(spark, exported_df, str(tmp_path / "copy"))
    assert_same_rows(
        *[
            collect_sorted(store.read(), *FEED_KEYS, *LEDGER_VALUE_COLUMNS)
            for store in (reimported, ledger)
        ]
    )


@pytest.mark.parametrize("merges", [[(1, 2)], [(2,), (1,), (1, 2)]])
def test_backfill_is_order_independent(spark, tmp_path, merges):
    history = [
        (n, "North", "PayPal", "2024-10-05", "Purchase", invoice, "Ann", 10, -1, 9)
        for n, invoice in enumerate(["untouched", "corrected"])
    ]
    transactions = [
        (1, "corrected", "8"),
        (2, "corrected", "7"),
        (1, "late", "9"),
        (1, "late", "9"),
    ]
    rows = [
        (n, "North", drop_no, "5/10/2024", "Sale", invoice, "Ann", "10", net)
        for n, (drop_no, invoice, net) in enumerate(transactions)
    ]
    entries_df = parse_export_table(
        create_df(spark, "paypal_transactions", rows), "PayPal"
    )
    ledger = import_history(
        spark, create_df(spark, "ledger_history", history), str(tmp_path)
    )
    for drop_numbers in merges:
        merge_exports(entries_df.filter(entries_df.drop_no.isin(*drop_numbers)), ledger)
    merged_df = money_as_double(
        label_merge_outcomes(Ledger(spark, str(tmp_path)).read())
    )
    assert collect_sorted(
        merged_df, "description", "outcome", "drop_no", "net_amount"
    ) == [
        ("corrected", "replaced", 2, 7),
        ("late", "inserted", 1, 9),
        ("late", "inserted", 1, 9),
        ("untouched", "kept", None, 9),
    ]
    assert collect_sorted(ledger.marks(), "readable") == [(True,)]
