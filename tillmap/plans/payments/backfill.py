"""Upsert exports into the ledger to recover late and corrected payments the watermark excludes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.operators.joins import null_safe_join, filter_by_keys
from tillmap.sources.ledger import (
    DAY_FEED_KEYS,
    FEED_KEYS,
    LEDGER_VALUE_COLUMNS,
    Ledger,
)
from tillmap.sources.scratch import materialize, self_contained

# The merge key omits the net amount, which is the only value a correction changes. Fees have no
# gross amount, so their key does include it.
_PAYMENT_COLUMNS = [
    "customer_name",
    "description",
    "gross_amount",
    "fee_net",
    "entry_type",
    *DAY_FEED_KEYS,
]


@self_contained
def merge_exports(entries: DataFrame, ledger: Ledger) -> None:
    """Upsert each payment's rows from the latest drop that contains it.

    `entries` are cleaned export rows with their `drop_no`. Only the affected days are rewritten,
    and imported payments that appear in no drop are unchanged. The merge is idempotent and does
    not depend on the order in which drops are merged.
    """
    incoming = materialize(entries.filter("payout_date IS NOT NULL"))
    if incoming.isEmpty():
        return
    affected_days = materialize(incoming.select(*DAY_FEED_KEYS).distinct())
    existing = filter_by_keys(ledger.read(), affected_days)
    # Any drop takes precedence over imported history, and a resent drop replaces its stored rows.
    candidates = (
        existing.withColumn("recency", F.expr("drop_no * 2L"))
        .unionByName(
            incoming.withColumn("recency", F.expr("drop_no * 2L + 1")),
            allowMissingColumns=True,
        )
        .withColumn("fee_net", F.expr("if(entry_type = 'Fee', net_amount, NULL)"))
    )
    latest_versions = candidates.groupBy(*_PAYMENT_COLUMNS).agg(
        F.expr("max(recency) AS recency"),
        F.expr(
            "bool_or(drop_no IS NULL OR replaces_history IS TRUE) AS replaces_history"
        ),
    )
    merged = null_safe_join(
        candidates.drop("replaces_history"),
        latest_versions,
        [*_PAYMENT_COLUMNS, "recency"],
    )
    merged = materialize(merged)
    log = merged.groupBy(*FEED_KEYS).agg(
        F.expr("'merged' AS status"),
        F.expr("max(drop_no) AS drop_no"),
        F.expr("count(*) AS rows_added"),
        F.expr("max(payout_date) AS mark_after"),
    )
    ledger.commit(log, merged, replaced_days=affected_days)


def label_merge_outcomes(entries: DataFrame) -> DataFrame:
    """Label each stored entry as `kept`, `replaced` or `inserted`, relative to imported history."""
    outcome = """CASE WHEN drop_no IS NULL THEN 'kept'
                      WHEN replaces_history THEN 'replaced' ELSE 'inserted' END AS outcome"""
    return entries.selectExpr(*FEED_KEYS, "drop_no", outcome, *LEDGER_VALUE_COLUMNS)
