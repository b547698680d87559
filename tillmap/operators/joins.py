"""Null-safe equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.operators.partitioning import (
    ROWS_PER_TASK,
    find_hot_keys,
    get_shuffle_partitions,
)
from tillmap.session import run_concurrently

MATCHES_PER_TASK = 2_500
MAX_PUSHDOWN_KEYS = 1_000
BROADCAST_BYTES = 32 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Also use this to join a group's aggregate back to its rows. Each side gets its own shuffle,
    which adaptive query execution (AQE) needs in order to split a hot key. A plain join would reuse
    the aggregate's partitioning, and a window would put the whole group in one task.

    List the most selective key first for the fastest sort.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    matches_per_task: int = MATCHES_PER_TASK,
) -> DataFrame:
    """Perform a null-safe left join on keys that may be skewed on either or both sides.

    AQE splits only the left side of a left outer join and does not account for join fan-out, so
    hot keys are detected by sampling and then salted.
    """
    hot_left, hot_right = run_concurrently(
        left.sparkSession,
        lambda: find_hot_keys(left, keys, rows_per_task),
        lambda: find_hot_keys(right, keys, matches_per_task),
    )
    columns = list(dict.fromkeys(left.columns + right.columns))
    salt_cols = []
    if hot_left is not None:
        left, right = salt_hot_keys(left, right, hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right is None:
        return null_safe_join(left, right, [*keys, *salt_cols], "left").select(columns)

    right, left = salt_hot_keys(
        right.withColumn("_matched", F.lit(True)), left, hot_right, "_salt"
    )
    # A left row with a hot key always matches on some salt, so drop its unmatched replicas.
    flagged = null_safe_join(left, hot_right, keys, "left")
    joined = null_safe_join(flagged, right, [*keys, *salt_cols, "_salt"], "left")
    return joined.filter("_matched OR _portions IS NULL").select(columns)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match a row of `keys` on all key columns.

    The first key's values (or their range, if there are many) are pushed down to the scan, which
    enables data skipping on a table sorted by that key. The table is not shuffled unless `keys` is
    too large to broadcast.
    """
    first_key = F.col(keys.columns[0])
    size_expr = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*keys.columns)))))
    n_bytes, min_key, max_key, has_null = keys.agg(
        size_expr, F.min(first_key), F.max(first_key), F.bool_or(first_key.isNull())
    ).first()
    values = [
        value
        for (value,) in keys.select(first_key)
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    predicate = (
        first_key.isin(values)
        if len(values) <= MAX_PUSHDOWN_KEYS
        else first_key.between(min_key, max_key)
    )
    df = df.filter(predicate | first_key.isNull() if has_null else predicate)
    keys = F.broadcast(keys) if n_bytes <= BROADCAST_BYTES else keys
    return null_safe_join(df, keys, keys.columns, "left_semi")


def salt_hot_keys(
    skewed: DataFrame, replicated: DataFrame, hot_keys: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of `skewed`, and copy those of `replicated` to every salt value.

    `hot_keys` is the output of `find_hot_keys`.
    """
    keys = hot_keys.drop("_portions").columns
    n_salts = F.expr(
        f"int(least(nvl(_portions, 1), {4 * get_shuffle_partitions(skewed)}))"
    )
    salt = F.pmod(F.hash(*skewed.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        null_safe_join(skewed, hot_keys, keys, "left").select(
            *skewed.columns, salt.alias(salt_col)
        ),
        null_safe_join(replicated, hot_keys, keys, "left").select(
            *replicated.columns, all_salts.alias(salt_col)
        ),
    )
