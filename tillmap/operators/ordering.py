"""Order-dependent operations that scale to groups of any size.

A window function processes each group in one task. Here, oversized groups are range-partitioned
into slices. Windows run within each slice, and a one-row summary carries state to later slices.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmap.operators.joins import null_safe_join
from tillmap.operators.partitioning import ROWS_PER_TASK, find_hot_keys
from tillmap.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_OFFSET_SCHEMA = pa.schema({_SLICE_COLUMN: pa.int32(), "_shift": pa.int64()})


@dataclass(frozen=True)
class RunningWindow:
    """Window columns computed from the preceding rows of a group; `order` must break all ties.

    `totals` are running sums that include the current row. `previous` are the last non-null values
    before the current row.
    """

    order: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)

    def within(
        self, df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Add the window columns for each group of `keys`. Only hot keys are range-partitioned."""
        hot_keys = find_hot_keys(df, keys, rows_per_task)
        if hot_keys is None:
            return self._windowed(df, keys)
        regular, skewed = (
            null_safe_join(df, hot_keys, keys, how) for how in ("anti", "semi")
        )
        return self._windowed(regular, keys).union(self.across(skewed, keys))

    def across(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Add the window columns for a few large groups, or globally, using a distributed sort."""
        partitioned = df.repartitionByRange(*keys, *self.order)
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        slice_keys = [*keys, _SLICE_COLUMN]
        carryover = materialize(self._carried_in(sliced, keys))
        return null_safe_join(
            self._windowed(sliced, slice_keys), carryover, slice_keys
        ).select(
            *df.columns,
            *[
                (F.col(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
                for name in self.totals
            ],
            *[
                F.coalesce(name, f"_carried_{name}").alias(name)
                for name in self.previous
            ],
        )

    def _windowed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        running, preceding = (
            window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        return df.withColumns(
            {
                name: F.sum(F.zeroifnull(value)).over(running)
                for name, value in self.totals.items()
            }
            | {
                name: F.last(value, True).over(preceding)
                for name, value in self.previous.items()
            }
        )

    def _carried_in(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return, per group and slice, the totals and last non-null values of preceding slices."""
        summaries = df.groupBy(*keys, _SLICE_COLUMN).agg(
            *[F.sum(value).alias(name) for name, value in self.totals.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))).alias(
                    name
                )
                for name, value in self.previous.items()
            ],
        )
        window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries.select(
            *keys,
            _SLICE_COLUMN,
            *[
                F.sum(name).over(preceding).alias(f"_carried_{name}")
                for name in self.totals
            ],
            *[
                F.last(name, True).over(preceding).alias(f"_carried_{name}")
                for name in self.previous
            ],
        )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_col` for each key.

    `order_col` must be unique. Null keys form one group. Partial aggregation runs before the
    shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    first_values = [F.min_by(name, order_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), *first_values, *aggregates
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from `start`, using a single distributed sort."""
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    sliced = materialize(
        partitioned.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, so the collect and broadcast are bounded in size.
    stats = sorted(
        sliced.groupBy(_SLICE_COLUMN).agg(F.count("*"), F.min(output_col)).collect()
    )
    starts = itertools.accumulate((size for _, size, _ in stats), initial=start)
    offsets = {
        slice_id: target - min_id
        for (slice_id, _, min_id), target in zip(stats, starts)
    }
    offset_table = pa.table(
        [list(offsets), list(offsets.values())], schema=_OFFSET_SCHEMA
    )
    numbered = sliced.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), _SLICE_COLUMN
    )
    return numbered.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact lower median: rank ceil(n / 2) among its n non-null values."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    counts = materialize(counts)
    ranked = RunningWindow([value_col], totals={"_rank": F.col("_count")}).within(
        counts, keys
    )
    median_ranks = materialize(
        counts.groupBy(*keys).agg(F.expr("(sum(_count) + 1) div 2 AS _middle"))
    )
    is_median = "_rank >= _middle AND _rank - _count < _middle"
    medians = null_safe_join(ranked, median_ranks, keys).filter(is_median)
    return medians.select(*keys, F.col(value_col).alias(output_col))
