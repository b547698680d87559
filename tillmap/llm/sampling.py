"""Deterministic splits and samples, based on id hashes and independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal `doc_id` modulo `n_folds` is `fold`; false if null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def uniform_hash(key: str) -> Column:
    """Hash the `key` column to a uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows, choosing those with the lowest `uniform_hash` of `key`."""
    # Prefilter so that each task does not send `max_rows` rows to the final sort.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), key)
        .limit(max_rows)
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, ignoring other values and resolving conflicts to 1."""
    int_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
