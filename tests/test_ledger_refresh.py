"""Tests for ledger refreshes from CSV. Payments are synthetic, and some are deliberately malformed."""

import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.exports import (
    FEEDS,
    NORTH_PAYPAL_FILE,
    ORDERS_FILE,
    SHOPIFY_FILE,
    SOUTH_PAYPAL_FILE,
    LedgerHarness,
    make_orders_csv,
    make_paypal_csv,
    make_shopify_csv,
)
from tests.support.tables import create_df, write_files
from tillmap.plans.payments.drops import assign_drop_numbers
from tillmap.plans.payments.ingest import backfill_drops, check_uploads, ingest_uploads
from tillmap.sources import files, versions
from tillmap.sources.ledger import Ledger


@pytest.fixture
def shop(spark, tmp_path) -> LedgerHarness:
    return LedgerHarness(spark, tmp_path)


def test_appends_only_rows_strictly_after_high_water_mark(spark, tmp_path):
    cases = {
        "first load": ([], make_paypal_csv(6, 4, ""), [4, 6], "updated"),
        "overlap": ([5], make_paypal_csv(4, 5, 7, 6, ""), [5, 6, 7], "updated"),
        "repeats": ([5], make_paypal_csv(6, 6), [5, 6, 6], "updated"),
        "all old": ([5], make_paypal_csv(4, 5), [5], "no_new_rows"),
        "header only": ([5], make_paypal_csv(), [5], "no_new_rows"),
        "undated history": ([99], make_paypal_csv(6), [6], "updated"),
        "bad date": ([5], make_paypal_csv(6, "junk"), [5], "bad_date"),
        "bad new amount": (
            [5],
            make_paypal_csv(6, 7, bad_amount_on=6),
            [5],
            "bad_amount",
        ),
        "bad old amount": (
            [5],
            make_paypal_csv(5, 6, bad_amount_on=5),
            [5, 6],
            "updated",
        ),
        "no column": (
            [5],
            make_paypal_csv(6).replace("Gross", "gross"),
            [5],
            "missing_column",
        ),
        "cut short": ([5], make_paypal_csv(6) + '\n"', [5], "malformed"),
        "empty": ([5], "", [5], "malformed"),
    }
    shop = LedgerHarness(
        spark, tmp_path, [(name, "PayPal") for name in (*cases, "silent")]
    )
    shop.start_with({(name, "PayPal"): case[0] for name, case in cases.items()})
    paths = {name: f"{name}_PayPal_Transactions.csv" for name in cases}
    statuses = shop.refresh(
        {paths[name]: cases[name][1] for name in cases}
        | {NORTH_PAYPAL_FILE: make_paypal_csv(9)}
    )
    assert statuses == {paths[name]: case[3] for name, case in cases.items()}
    stored_df = (
        Ledger(spark, shop.ledger_dir).read().selectExpr("branch", "day(payout_date)")
    )
    assert_same_rows(
        stored_df.collect(), [(name, day) for name in cases for day in cases[name][2]]
    )


def test_each_drop_uses_high_water_mark_from_previous_drops(shop):
    statuses = shop.refresh(
        {
            f"drop_2/{NORTH_PAYPAL_FILE}": make_paypal_csv(1, 3),
            f"drop_9/{NORTH_PAYPAL_FILE}": make_paypal_csv(4, 20, bad_amount_on=4),
            f"drop_10/{NORTH_PAYPAL_FILE}": make_paypal_csv(2, 3, 5, bad_amount_on=2),
            NORTH_PAYPAL_FILE: make_paypal_csv(4, 6),
        }
    )
    assert sorted(statuses.values()) == ["bad_amount", "updated", "updated", "updated"]
    assert shop.days() == [1, 3, 5, 6]


def test_loads_dated_drops_in_order_and_rejects_ambiguous_drops(shop):
    drops = {
        "drop_202410051200": (4, 5),
        "2024-10-28": (5, 6),
        "2024-11-04": (6, 7),
        "4-11": (9,),
    }
    statuses = shop.refresh(
        {
            f"{name}/{NORTH_PAYPAL_FILE}": make_paypal_csv(*days)
            for name, days in drops.items()
        }
    )
    assert [statuses[f"{name}/{NORTH_PAYPAL_FILE}"] for name in drops] == [
        "updated"
    ] * 3 + ["ambiguous_drop"]
    assert shop.days() == [4, 5, 6, 7]
    statuses = shop.refresh({NORTH_PAYPAL_FILE: make_paypal_csv(8)}, backfill_drops)
    assert sorted(statuses.values()) == [
        "ambiguous_drop",
        *["merged"] * 3,
        "unnumbered",
    ]


def test_drop_numbers_are_parsed_in_full_or_flagged_ambiguous(spark):
    unambiguous = {
        "counted": {"drop_3000000000": 3_000_000_000, "in/7_fixed": 7, "": None},
        "dated": {
            "2024/10/28": 20241028000000,
            "2024-10-28T09.30": 20241028093000,
            "x": None,
        },
    }
    ambiguous = {
        "twice": ["drop_1", "drop_01", "", "late"],
        "mixed": ["drop_1", "20241028"],
        "unreadable": ["28-10-2024", "2024-1-5", "9" * 19],
    }
    rows = [
        (name, "PayPal", folder)
        for name, folders in (unambiguous | ambiguous).items()
        for folder in folders
    ]
    exports_df = create_df(spark, "branch string, source string, folder string", rows)
    for row in assign_drop_numbers(exports_df).collect():
        assert (row.drop_problem is None) == (row.branch in unambiguous)
        assert (
            row.branch in ambiguous
            or row.drop_no == unambiguous[row.branch][row.folder]
        )


def test_loads_and_reports_paths_spark_treats_as_hidden(spark, tmp_path):
    shop = LedgerHarness(spark, tmp_path, [FEEDS[0], ("_HQ", "PayPal")])
    hq_path = "a/_HQ_PayPal_Transactions.csv"
    uploads = {
        f"_late/{NORTH_PAYPAL_FILE}": make_paypal_csv(1),
        f".sync/{NORTH_PAYPAL_FILE}": make_paypal_csv(2),
        hq_path: make_paypal_csv(3),
    }
    statuses = shop.refresh(uploads | {"a/_notes.csv": "x"}, ingest_uploads)
    assert statuses == dict.fromkeys(uploads, "updated")
    assert (shop.days(), shop.days(("_HQ", "PayPal"))) == ([1, 2], [3])
    report = dict(
        collect_sorted(
            check_uploads(spark, shop.feeds, str(shop.inbox)), "path", "status"
        )
    )
    assert report == dict.fromkeys(uploads, "ready") | {"a/_notes.csv": "unrecognised"}


def test_reads_log_from_compacted_versions(shop, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    shop.refresh({f"1/{NORTH_PAYPAL_FILE}": make_paypal_csv(5)})
    for branch_no in range(4):
        shop.start_with({(f"branch {branch_no}", "PayPal"): [1]})
    ledger = Ledger(shop.spark, shop.ledger_dir)
    assert collect_sorted(ledger.log(), "version") == [
        (version,) for version in range(5)
    ]
    assert {file.split("/")[-3] for file in ledger.log().inputFiles()} == {
        "version=3",
        "version=4",
    }
    assert collect_sorted(ledger.data_files(), "n_rows") == [(1,)] * 5
    assert shop.refresh({f"2/{NORTH_PAYPAL_FILE}": make_paypal_csv(5, 6)}) == {
        f"2/{NORTH_PAYPAL_FILE}": "updated"
    }
    assert shop.days() == [5, 6]


def test_files_are_ingested_once_and_left_in_place(shop):
    shop.refresh(
        {
            NORTH_PAYPAL_FILE: make_paypal_csv("", ""),
            SOUTH_PAYPAL_FILE: make_paypal_csv(1),
        }
    )
    initial_files = shop.entry_files()
    assert shop.refresh({}) == {}
    assert shop.refresh({SOUTH_PAYPAL_FILE: make_paypal_csv(1, 1)}) == {
        SOUTH_PAYPAL_FILE: "no_new_rows"
    }
    assert shop.entry_files() == initial_files
    assert Ledger(shop.spark, shop.ledger_dir).all_entries().count() == 3
    assert sorted(file.name for file in shop.inbox.iterdir()) == [
        NORTH_PAYPAL_FILE,
        SOUTH_PAYPAL_FILE,
    ]


def test_rejected_files_are_retried_after_errors_are_fixed(shop):
    shop.refresh(
        {NORTH_PAYPAL_FILE: make_paypal_csv("junk"), SHOPIFY_FILE: make_shopify_csv(1)}
    )
    rejected_df = Ledger(shop.spark, shop.ledger_dir).rejected_files()
    assert collect_sorted(rejected_df, "path", "reason") == [
        (NORTH_PAYPAL_FILE, "bad_date"),
        (SHOPIFY_FILE, "no_orders"),
    ]
    statuses = shop.refresh(
        {NORTH_PAYPAL_FILE: make_paypal_csv(2), ORDERS_FILE: make_orders_csv("Bo", 1)}
    )
    assert statuses == {NORTH_PAYPAL_FILE: "updated", SHOPIFY_FILE: "updated"}
    ledger = Ledger(shop.spark, shop.ledger_dir)
    assert ledger.rejected_files().isEmpty()
    assert collect_sorted(ledger.read(), "customer_name") == [("Ann",), ("Bo",)]


def test_interrupted_refresh_leaves_ledger_unchanged(shop, monkeypatch):
    def raise_os_error(*_):
        raise OSError("lost the connection")

    shop.start_with({FEEDS[0]: [1]})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", raise_os_error)
        shop.refresh({NORTH_PAYPAL_FILE: make_paypal_csv(2, 3)})
    assert shop.days() == [1]
    assert shop.refresh({}) == {NORTH_PAYPAL_FILE: "updated"}
    assert shop.days() == [1, 2, 3]


@pytest.mark.parametrize("same_size", [False, True])
def test_corrupt_ledger_file_fails_only_affected_feed(shop, same_size):
    shop.start_with({FEEDS[0]: [1], FEEDS[1]: [1]})
    corrupt_file = shop.entry_files()[0]
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(
        bytes(len(original_bytes)) if same_size else b"not Parquet"
    )
    statuses = shop.refresh(
        {NORTH_PAYPAL_FILE: make_paypal_csv(2), SOUTH_PAYPAL_FILE: make_paypal_csv(2)}
    )
    assert statuses == {
        NORTH_PAYPAL_FILE: "unreadable_ledger",
        SOUTH_PAYPAL_FILE: "updated",
    }
    assert shop.days(FEEDS[1]) == [1, 2]
    corrupt_file.write_bytes(original_bytes)
    assert shop.refresh({}) == {NORTH_PAYPAL_FILE: "updated"}


def test_uploads_share_high_water_mark_and_join_orders_per_folder(shop):
    shop.start_with({FEEDS[0]: [5]})
    uploads = {
        f"a/{NORTH_PAYPAL_FILE}": make_paypal_csv(5, 9),
        f"b/{NORTH_PAYPAL_FILE}": make_paypal_csv(6, 9),
        f"a/{SHOPIFY_FILE}": make_shopify_csv(1),
        f"a/{ORDERS_FILE}": make_orders_csv("Bo", 1, 1, 2),
        f"b/{SHOPIFY_FILE}": make_shopify_csv(2),
        f"b/{ORDERS_FILE}": make_orders_csv("Cy"),
        f"c/{SHOPIFY_FILE}": make_shopify_csv(3),
    }
    assert shop.refresh(uploads, ingest_uploads)[f"c/{SHOPIFY_FILE}"] == "no_orders"
    assert shop.days() == [5, 6, 9, 9]
    shopify_df = Ledger(shop.spark, shop.ledger_dir).read().filter("source = 'Shopify'")
    assert collect_sorted(shopify_df, "description", "customer_name") == [
        ("#1", "Bo")
    ] * 2 + [("#2", None)]


def test_check_uploads_reports_validation_status_per_file(shop):
    uploads = {
        f"a/{NORTH_PAYPAL_FILE}": make_paypal_csv(1, "junk"),
        f"a/{SHOPIFY_FILE}": make_shopify_csv(1),
        f"a/{ORDERS_FILE}": "Name,Total\n",
        f"a/{SOUTH_PAYPAL_FILE}": "Date\n1/1/2024",
        "b/North_End_notes.txt": "",
        f"b/{SOUTH_PAYPAL_FILE}": "",
        "c/West_PayPal_Transactions.csv": make_paypal_csv(1),
    }
    report_df = check_uploads(shop.spark, shop.feeds, write_files(shop.inbox, uploads))
    assert collect_sorted(report_df, "folder", "file_name", "status", "n_records") == [
        ("a", NORTH_PAYPAL_FILE, "ready", 2),
        ("a", SHOPIFY_FILE, "bad_orders", 1),
        ("a", SOUTH_PAYPAL_FILE, "missing_column", 1),
        ("b", NORTH_PAYPAL_FILE, "missing", None),
        ("b", SHOPIFY_FILE, "missing", None),
        ("b", SOUTH_PAYPAL_FILE, "malformed", None),
        ("c", "West_PayPal_Transactions.csv", "unrecognised", None),
    ]
