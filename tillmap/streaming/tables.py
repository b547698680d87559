"""Tables updated by streaming jobs with exactly-once semantics.

Each micro-batch publishes its changes to all of the job's tables as one version of the job's
folder, numbered by batch ID. Writes are idempotent: a batch replayed after a restart is skipped if
its version already exists.

These jobs accept arbitrarily late data, so no watermark can bound their state, and a state store
would send all rows of a hot key to one task. Unbounded state is therefore kept in these Parquet
tables; each batch is pre-aggregated and joined to it with a regular join that Spark can split.
Compaction sorts rows by key and, for upsert tables, keeps only the latest record per key.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmap.operators.joins import filter_by_keys
from tillmap.sources.scratch import materialize, scratch_scope
from tillmap.sources.versions import VersionedFolder, to_storage_format, write_tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """Definition of a streaming job's table, stored in the order of its lookup `keys`.

    New rows are appended by default. With `upsert`, they replace existing rows with the same keys.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    upsert: bool = False


class StreamTables:
    """The tables of one streaming job, as of its last committed batch."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self._folder = VersionedFolder(spark, f"{job_dir}/tables")

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to the keys present in `only`."""
        latest_version = max(self._folder.numbers(), default=-1)
        df = self._folder.read_growing(table.name, table.schema, latest_version)
        if only is not None and latest_version >= 0:
            lookup_keys = materialize(only.select(*table.keys).distinct())
            df = materialize(filter_by_keys(df, lookup_keys))
        return _get_latest_records(to_storage_format(df), table).drop("added_in")

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._folder.numbers()

    def apply(self, batch_id: int, changes: dict[Table, DataFrame]) -> None:
        """Atomically publish a batch's changes to all of its tables."""
        writers = {}
        for table, df in changes.items():
            name, df = self._folder.grown(table.name, table.schema, df, batch_id)
            if name != table.name:
                partition_columns = dict.fromkeys([*table.keys, *df.columns])
                df = _get_latest_records(df, table).repartitionByRange(
                    *partition_columns
                )
            writers[name] = (
                df.sortWithinPartitions(table.keys[0]) if table.keys else df
            ).write
        with self._folder.publish(batch_id) as draft:
            write_tables(self._folder.spark, draft, writers)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch, every `interval` or with `availableNow` if unset."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so the batch is read exactly once, which also commits any state store. Read it
        # back in the caller's session, as the stream's own may have adaptive execution disabled.
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, read_with=spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def maintain_tables(
    stream: DataFrame,
    job_dir: str,
    compute_changes: Callable[[DataFrame, StreamTables], dict[Table, DataFrame]],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that applies each micro-batch's `compute_changes` result to the tables."""
    tables = StreamTables(stream.sparkSession, job_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if tables.has_batch(batch_id):
            _log.info("batch %d of %s was stored before the restart", batch_id, job_dir)
        else:
            tables.apply(batch_id, compute_changes(batch_df, tables))

    return start_foreach_batch(
        stream, f"{job_dir}/checkpoint", commit_batch, interval, output_mode
    )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    if not table.upsert:
        return df
    agg_exprs = [
        F.max_by(name, "added_in").alias(name) for name in df.drop(*table.keys).columns
    ]
    return df.groupBy(*table.keys).agg(*agg_exprs).select(df.columns)
