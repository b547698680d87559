"""Helpers for balancing tasks: hot key detection and repartitioning to use every core."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.sources.files import count_input_files

# Keys with more rows than this are split across tasks.
ROWS_PER_TASK = 50_000

# A key outside the top N holds at most 1/N of the rows, which is small enough for one task.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 25

_log = logging.getLogger(__name__)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer input files than cores. Use before CPU-intensive steps.

    Spark sizes tasks by bytes alone, so such a step could otherwise run on only one or two cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if count_input_files(df) < cores else df


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the keys with roughly `min_rows` rows or more, or None if there are none.

    The result has a broadcast hint. `_portions` is a key's estimated row count in multiples of
    `min_rows`. Counts are sampled, so they may guide execution but must never affect query results.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY / min_rows, 1.0)
    n_splits = F.floor(F.count("*") / (fraction * min_rows)).alias("_portions")
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(n_splits)
    top_keys = (
        counts.filter("_portions > 0").orderBy(F.desc("_portions")).limit(_MAX_HOT_KEYS)
    )
    hot_keys = top_keys.collect()
    if not hot_keys:
        return None
    _log.info("splitting %d hot values of %s", len(hot_keys), ", ".join(keys))
    return F.broadcast(df.sparkSession.createDataFrame(hot_keys, top_keys.schema))
