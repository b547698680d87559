"""Compact the small files written by ledger refreshes into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.functions.money import total
from tillmap.operators.ordering import RunningWindow
from tillmap.sources.ledger import FEED_KEYS, Ledger, lookup_by_feed
from tillmap.sources.scratch import self_contained

ROWS_PER_FILE = 1_000_000

_RESULT_SCHEMA = "branch string, source string, files_before bigint, files_after bigint, status string"


class CompactionError(RuntimeError):
    """Raised when control totals differ after compaction. The original entries stay in place."""


@self_contained
def compact_ledger(
    spark: SparkSession, ledger_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each feed into as few files of `rows_per_file` rows as possible, sorted by date.

    Entries, watermarks and the log of processed files are unchanged, and the old files are no
    longer read. Returns each feed's totals as read back, with its `status`: `compacted`,
    `unchanged` if it was already compact, or `unreadable_ledger` if a file is corrupt, in which
    case the feed is skipped.
    """
    ledger = Ledger(spark, ledger_dir)
    file_stats = _collect_by_feed(_count_files(ledger))
    is_readable = lookup_by_feed(
        {feed: 1 for feed, row in file_stats.items() if row.readable}
    ).isNotNull()
    entries = ledger.all_entries().filter(is_readable)
    totals = _collect_by_feed(_compute_control_totals(entries))
    feeds_to_compact = {
        feed: row
        for feed, row in totals.items()
        if (file_stats[feed].n_files - 1) * rows_per_file
        >= row.dated_rows + row.undated_rows
        or file_stats[feed].largest > 2 * rows_per_file
    }

    def validate_totals(written: DataFrame) -> None:
        if (
            _collect_by_feed(_compute_control_totals(written.select(entries.columns)))
            != feeds_to_compact
        ):
            raise CompactionError(
                f"the compacted entries of {ledger_dir} differ from the old ones"
            )

    if feeds_to_compact:
        rows = entries.filter(
            lookup_by_feed(dict.fromkeys(feeds_to_compact, 1)).isNotNull()
        )
        row_number_window = RunningWindow(
            ["payout_date", "row_id"], totals={"place": F.lit(1)}
        )
        rows = row_number_window.within(rows, FEED_KEYS, rows_per_file)
        partitioned = rows.repartition(
            *FEED_KEYS, F.expr(f"(place - 1) div {rows_per_file:d}")
        )
        ledger.rewrite(
            partitioned.sortWithinPartitions(*FEED_KEYS, "place"),
            rows_per_file,
            validate_totals,
        )

    def get_status(feed: tuple[str, str]) -> str:
        status = "compacted" if feed in feeds_to_compact else "unchanged"
        return status if file_stats[feed].readable else "unreadable_ledger"

    stats_after = _collect_by_feed(_count_files(ledger))
    results = [
        (*feed, file_stats[feed].n_files, stats_after[feed].n_files, get_status(feed))
        for feed in file_stats
    ]
    totals_after = _compute_control_totals(
        ledger.all_entries().filter(is_readable)
    ).drop("checksum")
    return totals_after.join(
        spark.createDataFrame(results, _RESULT_SCHEMA), FEED_KEYS, "right"
    )


def _count_files(ledger: Ledger) -> DataFrame:
    return (
        ledger.data_files()
        .groupBy(*FEED_KEYS)
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("max(n_rows) AS largest"),
            F.expr("count(n_rows) = count(*) AS readable"),
        )
    )


def _compute_control_totals(entries: DataFrame) -> DataFrame:
    has_date = F.col("payout_date").isNotNull()
    amounts = {
        name: F.when(has_date, F.col(f"{name}_amount"))
        for name in ("gross", "fee", "net")
    }
    return entries.groupBy(*FEED_KEYS).agg(
        F.count_if(has_date).alias("dated_rows"),
        F.count_if(~has_date).alias("undated_rows"),
        F.max("payout_date").alias("mark"),
        *[total(amount).alias(f"{name}_total") for name, amount in amounts.items()],
        F.sum(F.xxhash64(*entries.columns).cast("decimal(20,0)")).alias("checksum"),
    )


def _collect_by_feed(summaries: DataFrame) -> dict:
    """Collect one row per feed into a dict. Safe on the driver, as few feeds are configured."""
    return {(row.branch, row.source): row for row in summaries.collect()}
