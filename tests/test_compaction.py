"""Tests for ledger compaction. Payments are synthetic; one file is deliberately corrupted."""

import pytest

from tests.support.comparing import collect_sorted
from tests.support.exports import (
    FEEDS,
    NORTH_PAYPAL_FILE,
    SOUTH_PAYPAL_FILE,
    LedgerHarness,
    make_paypal_csv,
)
from tillmap.plans.payments.compaction import CompactionError, compact_ledger
from tillmap.plans.payments.ingest import backfill_drops
from tillmap.sources.ledger import Ledger


@pytest.fixture
def shop(spark, tmp_path) -> LedgerHarness:
    """Build a ledger with two feeds of two files each. The first feed has a row with a null date."""
    harness = LedgerHarness(spark, tmp_path)
    harness.start_with({FEEDS[0]: [1, 99], FEEDS[1]: [1]})
    harness.refresh(
        {
            f"1/{NORTH_PAYPAL_FILE}": make_paypal_csv(2, 2, 3),
            f"1/{SOUTH_PAYPAL_FILE}": make_paypal_csv(2),
        }
    )
    return harness


def compact(harness: LedgerHarness, *args: int) -> list[tuple]:
    report_df = compact_ledger(harness.spark, harness.ledger_dir, *args)
    columns = [
        "branch",
        "status",
        "dated_rows",
        "undated_rows",
        "files_before",
        "files_after",
    ]
    return [row[1:] for row in collect_sorted(report_df, *columns)]


def contents(harness: LedgerHarness) -> list[list[tuple]]:
    ledger = Ledger(harness.spark, harness.ledger_dir)
    return [
        collect_sorted(df)
        for df in (ledger.all_entries(), ledger.log(), ledger.marks())
    ]


def test_compaction_changes_only_file_layout(shop):
    original_contents = contents(shop)
    old_files = shop.entry_files()
    assert compact(shop, 3) == [("unchanged", 4, 1, 2, 2), ("compacted", 2, 0, 2, 1)]
    assert compact(shop) == [("compacted", 4, 1, 2, 1), ("unchanged", 2, 0, 1, 1)]
    assert compact(shop, 2)[0] == ("compacted", 4, 1, 1, 3)
    for file in old_files:
        file.unlink()
    compacted_files = shop.entry_files()
    assert (
        compact(shop, 2)[0][0] == "unchanged" and shop.entry_files() == compacted_files
    )
    assert contents(shop) == original_contents
    assert shop.refresh({f"2/{NORTH_PAYPAL_FILE}": make_paypal_csv(3, 4)}) == {
        f"2/{NORTH_PAYPAL_FILE}": "updated"
    }
    assert shop.days() == [1, 2, 2, 3, 4]


def test_compaction_preserves_backfill_corrections(shop):
    shop.refresh({f"2/{NORTH_PAYPAL_FILE}": make_paypal_csv(2)}, backfill_drops)
    assert compact(shop)[0] == ("compacted", 3, 1, 3, 1) and shop.days() == [1, 2, 3]


def test_compaction_keeps_existing_files_on_row_loss_or_corruption(shop, monkeypatch):
    original_contents = contents(shop)
    original_rewrite = Ledger.rewrite
    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(
            Ledger,
            "rewrite",
            lambda self, df, *args: original_rewrite(self, df.offset(1), *args),
        )
        compact(shop)
    assert contents(shop) == original_contents

    shop.entry_files()[0].write_bytes(b"not Parquet")
    assert compact(shop) == [
        ("unreadable_ledger", None, None, 2, 2),
        ("compacted", 2, 0, 2, 1),
    ]
