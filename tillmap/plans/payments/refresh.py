"""Plan the incremental load of a sequence of exports into the ledger.

A feed's watermark (`mark`) is its latest payout date. Exports overlap, so a refresh loads only rows
dated strictly after the watermark and then advances it. Each file drop therefore depends on earlier
drops, but only through a few dates per file. The drops are replayed over these file summaries, and
the rows of all feeds and drops are then filtered in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.plans.payments.cleaning import FILE_COLUMNS
from tillmap.sources.ledger import FEED_KEYS, Ledger
from tillmap.sources.scratch import materialize

_FILE_KEY = [*FILE_COLUMNS, "file_key"]
_OUTCOME_COLUMNS = ["status", "reason", "rows_read", "rows_added", "rows_skipped"]

STATUS_COLUMNS = [*FILE_COLUMNS, *_OUTCOME_COLUMNS, "mark_before", "mark_after"]


@dataclass(frozen=True)
class RefreshPlan:
    """The uncommitted result of a refresh.

    `log` has one row per file, with at least the `STATUS_COLUMNS`. `payments` holds the rows of
    the accepted files; `is_new` is false for rows excluded by the watermark.
    """

    log: DataFrame
    payments: DataFrame

    def commit_to(self, ledger: Ledger) -> None:
        """Commit the log together with any new entries."""
        no_new_rows = self.log.filter("rows_added > 0").isEmpty()
        ledger.commit(self.log, None if no_new_rows else self.payments.filter("is_new"))


def plan_refresh(
    files: DataFrame, payments: DataFrame, watermarks: DataFrame
) -> RefreshPlan:
    """Process each feed's drops in ascending order, using one watermark for all files in a drop.

    `files` has one row per feed, `drop_no` and `file_key`, with `rows_read` and any known
    `problem`. `payments` holds the files' parsed payments; `watermarks` comes from `Ledger.marks`.
    """
    problem_expr = """CASE WHEN NOT readable THEN 'unreadable_ledger'
                      WHEN problem IS NOT NULL THEN problem
                      WHEN bad_date THEN 'bad_date' END"""
    summaries = files.join(_summarize_files(payments), _FILE_KEY, "left").join(
        watermarks, FEED_KEYS, "left"
    )
    summaries = materialize(summaries.withColumn("problem", F.expr(problem_expr)))

    watermark = F.col("mark_before")
    reason = F.col("reason")
    amount_error = F.when(
        _has_new_invalid_amount(F.struct("bad_amount", "bad_until"), watermark),
        "bad_amount",
    )

    def count_rows(is_new: bool) -> Column:
        daily_counts = F.filter(
            "days",
            lambda day: _is_after_watermark(day["payout_date"], watermark) == is_new,
        )
        row_count = F.aggregate(
            daily_counts["n_rows"], F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return F.zeroifnull(F.when(reason.isNull(), row_count))

    status_expr = """CASE WHEN reason IS NOT NULL THEN 'failed'
                     WHEN rows_added > 0 THEN 'updated' ELSE 'no_new_rows' END"""
    metadata_columns = [
        name for name in files.columns if name not in (*STATUS_COLUMNS, "problem")
    ]
    log = materialize(
        summaries.join(_compute_drop_watermarks(summaries), FILE_COLUMNS)
        .withColumn("reason", F.coalesce("problem", amount_error))
        .withColumns(
            {
                "rows_added": count_rows(is_new=True),
                "rows_skipped": count_rows(is_new=False),
            }
        )
        .withColumn("status", F.expr(status_expr))
        .select(*metadata_columns, *STATUS_COLUMNS)
    )
    accepted = payments.join(
        log.filter(reason.isNull()).select(*_FILE_KEY, watermark), _FILE_KEY
    )
    return RefreshPlan(
        log,
        accepted.withColumn(
            "is_new", _is_after_watermark(F.col("payout_date"), watermark)
        ),
    )


def _is_after_watermark(date: Column, watermark: Column) -> Column:
    return watermark.isNull() | (date > watermark).eqNullSafe(True)


def _has_new_invalid_amount(file_summary: Column, watermark: Column) -> Column:
    """Return whether a file has an unparseable amount, ignoring rows excluded by the watermark."""
    return file_summary["bad_amount"].eqNullSafe(True) & _is_after_watermark(
        file_summary["bad_until"], watermark
    )


def _summarize_files(payments: DataFrame) -> DataFrame:
    """Summarize each file's daily row counts, latest date, error flags and last invalid-amount date."""
    daily_stats = payments.groupBy(*_FILE_KEY, "payout_date").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("bool_or(bad_date) AS bad_date"),
        F.expr("bool_or(bad_gross OR bad_net) AS bad_amount"),
    )
    return daily_stats.groupBy(*_FILE_KEY).agg(
        F.expr("collect_list(struct(payout_date, n_rows)) AS days"),
        F.expr("max(payout_date) AS last_date"),
        F.expr("bool_or(bad_date) AS bad_date"),
        F.expr("bool_or(bad_amount) AS bad_amount"),
        F.expr("max(payout_date) FILTER (WHERE bad_amount) AS bad_until"),
    )


def _compute_drop_watermarks(file_summaries: DataFrame) -> DataFrame:
    """Compute each feed's watermark before and after each of its drops.

    Files that any watermark would accept or reject together are reduced to their latest date. The
    size of a drop's summary is therefore bounded by the number of dates, not the number of files.
    """
    max_dates = file_summaries.groupBy(
        *FILE_COLUMNS, "mark", "bad_amount", "bad_until"
    ).agg(F.expr("max(last_date) FILTER (WHERE problem IS NULL) AS last_date"))
    feed_summaries = max_dates.groupBy(*FEED_KEYS, "mark").agg(
        F.expr("sort_array(collect_set(drop_no)) AS drops"),
        F.expr(
            "collect_list(struct(drop_no, bad_amount, bad_until, last_date)) AS files"
        ),
    )

    def advance_watermark(watermarks: Column, drop_no: Column) -> Column:
        watermark = F.element_at(watermarks, -1)
        files_in_drop = F.filter("files", lambda file: file["drop_no"] == drop_no)
        accepted = F.filter(
            files_in_drop, lambda file: ~_has_new_invalid_amount(file, watermark)
        )
        return F.array_append(
            watermarks, F.greatest(watermark, F.array_max(accepted["last_date"]))
        )

    return (
        feed_summaries.withColumn(
            "marks", F.aggregate("drops", F.array("mark"), advance_watermark)
        )
        .selectExpr(*FEED_KEYS, "marks", "posexplode(drops) AS (step, drop_no)")
        .selectExpr(
            *FILE_COLUMNS, "marks[step] AS mark_before", "marks[step + 1] AS mark_after"
        )
    )
