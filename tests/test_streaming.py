"""Streams that are stopped, restarted and replayed must end as the SQL over all their rows does."""

import os

import numpy as np
import pytest

from tests.support.comparing import assert_matches_sql, collect_sorted
from tests.support.exports import (
    FEEDS,
    NORTH_PAYPAL_FILE,
    ORDERS_FILE,
    SHOPIFY_FILE,
    make_orders_csv,
    make_paypal_csv,
    make_shopify_csv,
    read_stored_days,
)
from tests.support.tables import (
    append_parquet_file,
    create_df,
    load_table,
    write_files,
    write_tables,
)
from tillmap.plans.payments.providers import PROVIDERS
from tillmap.queries import sql, streams
from tillmap.sources import versions
from tillmap.sources.ledger import Ledger
from tillmap.streaming import tables
from tillmap.streaming.payments import QUARANTINE, ingest_drops

STATIC_TABLES = ["lga_boundaries", "territory_lists"]
STREAMED_TABLES = {
    streams.stream_daily_totals: [provider.table for provider in PROVIDERS],
    streams.stream_order_matching: ["shopify_transactions", "shopify_orders"],
    streams.stream_customer_counts: ["customer_report"],
    streams.stream_dominant_franchise: ["customer_report"],
    streams.stream_territory_assignment: ["suburb_boundaries"],
}


def crash_after(patch: pytest.MonkeyPatch, owner: type, method: str) -> None:
    """Let a batch store its result and then fail, so that the stream replays it."""
    original = getattr(owner, method)

    def crashing(*arguments):
        original(*arguments)
        raise OSError("lost the connection")

    patch.setattr(owner, method, crashing)


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_order_batching_and_crashes_do_not_matter(
    spark, small_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    for name in STATIC_TABLES:
        append_parquet_file(tmp_path / "data", name, load_table(small_dir, name))

    def deliver(part: int) -> None:
        for name in STREAMED_TABLES[query]:
            table = load_table(small_dir, name)
            shuffled = np.random.default_rng(1).permutation(table.num_rows)
            append_parquet_file(
                tmp_path / "data", name, table.take(np.array_split(shuffled, 3)[part])
            )
            # Each file is a year older than the one before, as if copied with its timestamp.
            modified = 1_700_000_000 - part * 365 * 86_400
            os.utime(
                tmp_path / f"data/{name}.parquet/part-{part}.parquet",
                (modified, modified),
            )

    deliver(0)
    query(spark, data_dir, job_dir)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        crash_after(patch, tables.StreamTables, "apply")
        query(spark, data_dir, job_dir)
    query(spark, data_dir, job_dir)
    deliver(2)
    assert_matches_sql(
        query(spark, data_dir, job_dir),
        sql.load_statements()[query.__name__],
        small_dir,
    )


def test_a_late_first_row_moves_its_owner_and_can_empty_a_postcode(spark, tmp_path):
    def counts_after(*rows: tuple) -> list[tuple]:
        data_dir = write_tables(tmp_path, customer_report=rows)
        return collect_sorted(
            streams.stream_customer_counts(spark, data_dir, str(tmp_path / "job"))
        )

    first = [(10, 1, None, "NSW", 2000), (11, None, None, "NSW", 2010)]
    assert counts_after(*first) == [(2000, 1), (2010, 1)]
    assert counts_after((5, 1, None, "NSW", 2010), (20, None, None, "NSW", 2020)) == [
        (2010, 2)
    ]
    assert counts_after((1, None, None, "VIC", 3000)) == [(2010, 1)]


def test_an_unreadable_row_is_quarantined_alone(spark, tmp_path):
    # The second payment's net is garbled on purpose.
    sale = ("North", 1, "5/10/2024", "Sale", "INV-1", None, "10")
    rows = [(0, *sale, "9"), (1, *sale, "?")]
    data_dir = write_tables(
        tmp_path,
        paypal_transactions=rows,
        ebay_transactions=[],
        shopify_transactions=[],
    )
    totals = streams.stream_daily_totals(spark, data_dir, str(tmp_path / "job"))
    assert collect_sorted(totals, "n_entries", "net_total") == [(1, 9)]
    quarantine = tables.StreamTables(spark, str(tmp_path / "job")).read(QUARANTINE)
    assert collect_sorted(quarantine, "row_id", "field", "raw_value") == [
        (1, "net_amount", "?")
    ]


def test_dropped_files_are_consumed_once_across_restarts(spark, tmp_path, monkeypatch):
    feeds = create_df(spark, "feeds", FEEDS)
    ledger_dir = str(tmp_path / "ledger")

    def drop(texts: dict[str, str]) -> None:
        folder = write_files(tmp_path / "drops", texts)
        ingest_drops(
            spark, feeds, folder, ledger_dir, str(tmp_path / "state")
        ).awaitTermination()

    first = {
        f"1/{NORTH_PAYPAL_FILE}": make_paypal_csv(1, 2, ""),
        f"1/{SHOPIFY_FILE}": make_shopify_csv(1),
        ORDERS_FILE: make_orders_csv("Bo", 1),
    }
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        crash_after(patch, Ledger, "commit")
        drop(first)
    drop({})
    second = {
        f"2/{NORTH_PAYPAL_FILE}": make_paypal_csv(9, "junk"),
        f"2/{SHOPIFY_FILE}": make_shopify_csv(2),
        ORDERS_FILE: make_orders_csv("Cy", 1, 2),
    }
    drop(
        second
        | {
            f"3/{NORTH_PAYPAL_FILE}": make_paypal_csv(2, 4),
            f"4/{NORTH_PAYPAL_FILE}": make_paypal_csv(3, 5),
        }
    )
    drop({f"_5/{NORTH_PAYPAL_FILE}": make_paypal_csv(5, 6)})

    ledger = Ledger(spark, ledger_dir)
    assert read_stored_days(spark, ledger_dir) == [1, 2, 4, 5, 6]
    assert collect_sorted(
        ledger.read().filter("source = 'Shopify'"), "customer_name"
    ) == [("Bo",), ("Cy",)]
    assert ledger.log().count() == 7
    assert collect_sorted(ledger.rejected_files(), "path", "reason") == [
        (f"2/{NORTH_PAYPAL_FILE}", "bad_date")
    ]
