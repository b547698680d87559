"""Ledger storage: Parquet entries partitioned by feed, plus an ingestion log.

Each commit creates a new version of the ledger folder, containing only its changes:

    version=N/table=entries/branch=.../source=.../   the new entries
    version=N/table=sizes/                           the size of each data file
    version=N/table=log/                             the processing result of each file or feed
    version=N/table=replaced_days/                   days whose older entries are superseded
    version=N/table=rewritten/                       feeds whose older files are superseded

Entries and log are committed atomically, so the log accurately records the ingested files.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmap.functions.dates import month_start
from tillmap.functions.money import MONEY_TYPE
from tillmap.operators.partitioning import ensure_parallelism
from tillmap.sources.files import FILE_SCHEMA, resolve_arrow_path
from tillmap.sources.versions import (
    VersionedFolder,
    to_storage_format,
    merged_table_name,
    table_path,
    write_tables,
)

FEED_KEYS = ["branch", "source"]
FEED_DAY_KEYS = [*FEED_KEYS, "payout_date"]
DAY_FEED_KEYS = ["payout_date", *FEED_KEYS]
AMOUNT_COLUMNS = ["gross_amount", "fee_amount", "net_amount"]
LEDGER_VALUE_COLUMNS = [
    "payout_date",
    "entry_type",
    "description",
    "customer_name",
    *AMOUNT_COLUMNS,
]

# `drop_no`, `path` and `row_id` record an entry's lineage. `unread_date` holds the raw text of an
# unparseable date, and `replaces_history` flags a correction to an imported payment.
_ENTRIES_SCHEMA = (
    "branch string, source string, payout_date date, entry_type string, description string, "
    f"customer_name string, gross_amount {MONEY_TYPE}, fee_amount decimal(19,4), net_amount {MONEY_TYPE}, "
    "drop_no bigint, path string, row_id bigint, unread_date string, replaces_history boolean"
)
_LOG_SCHEMA = (
    "branch string, source string, drop_no bigint, path string, size bigint, modified timestamp, "
    "status string, reason string, rows_read bigint, rows_added bigint, rows_skipped bigint, "
    "mark_before date, mark_after date"
)
_REPLACED_DAYS_SCHEMA = "branch string, source string, payout_date date"
_FILE_SIZES_SCHEMA = "branch string, source string, file string, length bigint"
_FILE_AND_LENGTH_EXPRS = [
    "substring_index(path, '/table=entries/', -1) AS file",
    "length",
]


class Ledger:
    """A snapshot of the ledger in `folder`; a missing folder is treated as an empty ledger.

    Reads see the snapshot plus this instance's own commits. If another writer commits concurrently,
    this instance's next commit fails rather than adding rows based on stale watermarks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)
        self._version = max(self._folder.numbers(), default=-1)

    def read(self) -> DataFrame:
        """Return the entries with a payout date. Filtering by feed prunes other feeds' files."""
        return self.all_entries().filter("payout_date IS NOT NULL")

    def all_entries(self) -> DataFrame:
        """Return all current entries, including those without a payout date."""
        entries = self._stored_entries()
        correction_versions = self._holding("replaced_days")
        if not correction_versions:
            return entries.drop("version")
        days = _fill_null_feed_keys(
            self._folder.read_table(
                "replaced_days", _REPLACED_DAYS_SCHEMA, correction_versions
            )
        )
        superseded = [entries[name] == days[name] for name in FEED_DAY_KEYS]
        superseded.append(entries["version"] < days["version"])
        return entries.join(days, superseded, "left_anti").drop("version")

    def log(self) -> DataFrame:
        """Return one row per processed file or imported or merged feed, with its `version`."""
        return _fill_null_feed_keys(
            self._folder.read_growing("log", _LOG_SCHEMA, self._version)
        )

    def rejected_files(self) -> DataFrame:
        """Return the files whose latest ingestion attempt failed, with the reason."""
        attempts = self.log().filter("path IS NOT NULL").groupBy(*FEED_KEYS, "path")
        latest = attempts.agg(F.max_by("reason", "version").alias("reason"))
        return latest.filter("reason IS NOT NULL")

    def data_files(self, feeds: DataFrame | None = None) -> DataFrame:
        """Return the row count (`n_rows`) of each data file, optionally limited to `feeds`.

        Tasks read the Parquet footers. `n_rows` is null if a file is missing, has changed size or
        is not valid Parquet.
        """
        files = (
            self._sizes()
            if feeds is None
            else self._sizes().join(feeds, FEED_KEYS, "left_semi")
        )
        path = F.format_string(
            table_path("version=%d", "entries") + "/%s", "version", "file"
        )
        row_count = _make_row_counter(self._folder.root)(path, "length")
        return ensure_parallelism(files).select(*FEED_KEYS, row_count.alias("n_rows"))

    def marks(self, feeds: DataFrame | None = None) -> DataFrame:
        """Return each feed's watermark (`mark`) and whether its `data_files` are `readable`.

        The watermark is the latest payout date according to the log. If `feeds` is given, only
        those feeds' files are opened.
        """
        file_checks = self.data_files(feeds).selectExpr(
            *FEED_KEYS, "n_rows IS NULL AS damaged"
        )
        combined = (
            self.log()
            .select(*FEED_KEYS, "mark_after")
            .unionByName(file_checks, allowMissingColumns=True)
        )
        return combined.groupBy(*FEED_KEYS).agg(
            F.max("mark_after").alias("mark"),
            F.expr("count_if(damaged) = 0 AS readable"),
        )

    def commit(
        self,
        log: DataFrame,
        entries: DataFrame | None,
        replaced_days: DataFrame | None = None,
    ) -> None:
        """Commit the given rows atomically. The log's `mark_after` advances a feed's watermark."""
        spark = log.sparkSession
        version = self._version + 1
        name, log = self._folder.grown(
            "log", _LOG_SCHEMA, _conform_to_schema(log, _LOG_SCHEMA), version
        )
        writers = {name: (log if name == "log" else log.hint("rebalance")).write}
        if entries is not None:
            # Rebalance by month to spread large feeds across tasks and allow file skipping by date.
            with_month = _conform_to_schema(entries, _ENTRIES_SCHEMA).withColumn(
                "month", month_start("payout_date")
            )
            rebalanced = with_month.hint("rebalance", *FEED_KEYS, "month").drop("month")
            writers["entries"] = rebalanced.write.partitionBy(*FEED_KEYS)
        if replaced_days is not None:
            writers["replaced_days"] = _conform_to_schema(
                replaced_days, _REPLACED_DAYS_SCHEMA
            ).write
        with self._folder.publish(version) as staging_dir:
            write_tables(spark, staging_dir, writers)
            sizes = (
                _conform_to_schema(log.limit(0), _FILE_SIZES_SCHEMA)
                if entries is None
                else _read_file_sizes(spark, staging_dir)
            )
            name, sizes = self._folder.grown(
                "sizes", _FILE_SIZES_SCHEMA, sizes, version
            )
            sizes.hint("rebalance").write.parquet(table_path(staging_dir, name))
        self._version = version

    def rewrite(
        self,
        entries: DataFrame,
        rows_per_file: int,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Overwrite the feeds present in `entries`, preserving the DataFrame's partitioning.

        `validate` receives the written entries and can raise an error to abort the rewrite.
        """
        spark = entries.sparkSession
        version = self._version + 1
        writer = _conform_to_schema(entries, _ENTRIES_SCHEMA).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        with self._folder.publish(version) as staging_dir:
            writer.partitionBy(*FEED_KEYS).parquet(table_path(staging_dir, "entries"))
            validate(
                _fill_null_feed_keys(
                    spark.read.schema(_ENTRIES_SCHEMA).parquet(
                        table_path(staging_dir, "entries")
                    )
                )
            )
            new_sizes = _fill_null_feed_keys(
                _read_file_sizes(spark, staging_dir)
            ).withColumn("version", F.lit(version))
            sizes = to_storage_format(
                self._sizes()
                .join(new_sizes, FEED_KEYS, "left_anti")
                .unionByName(new_sizes)
            )
            tables = {
                merged_table_name("sizes", 0): sizes,
                "rewritten": new_sizes.select(*FEED_KEYS).distinct(),
            }
            write_tables(
                spark, staging_dir, {name: df.write for name, df in tables.items()}
            )
        self._version = version

    def _stored_entries(self) -> DataFrame:
        if not self._holding("rewritten"):
            return _fill_null_feed_keys(
                self._folder.read_table(
                    "entries", _ENTRIES_SCHEMA, self._holding("entries")
                )
            )
        # Collect the active versions (one row per feed) so that superseded partitions are pruned.
        feeds = (
            self._sizes().groupBy(*FEED_KEYS).agg(F.collect_set("version")).collect()
        )
        active_versions = sorted(
            {version for _, _, versions in feeds for version in versions}
        )
        min_version = lookup_by_feed(
            {(branch, source): min(versions) for branch, source, versions in feeds}
        )
        entries = _fill_null_feed_keys(
            self._folder.read_table("entries", _ENTRIES_SCHEMA, active_versions)
        )
        return entries.filter(F.col("version") >= min_version)

    def _sizes(self) -> DataFrame:
        return _fill_null_feed_keys(
            self._folder.read_growing("sizes", _FILE_SIZES_SCHEMA, self._version)
        )

    def _holding(self, table: str) -> list[int]:
        return [
            version
            for version in self._folder.holding(table)
            if version <= self._version
        ]


def lookup_by_feed(values: Mapping[tuple[str, str], int]) -> Column:
    """Return the value for the row's feed, or null. Filtering on it prunes other feeds' files."""
    feeds = [F.array(F.lit(branch), F.lit(source)) for branch, source in values]
    position = F.array_position(
        F.array(*feeds).cast("array<array<string>>"), F.array(*FEED_KEYS)
    )
    return F.get(
        F.lit(list(values.values())).cast("array<bigint>"), position.cast("int") - 1
    )


def _fill_null_feed_keys(df: DataFrame) -> DataFrame:
    """Restore empty feed keys: empty partition values read as null, but feed keys are never null."""
    return df.fillna("", FEED_KEYS)


def _make_row_counter(root: str) -> Callable[..., Column]:
    @F.arrow_udf("bigint")
    def count_rows(paths: pa.Array, lengths: pa.Array) -> pa.Array:
        fs, base_path = resolve_arrow_path(root)

        def read_row_count(path: str, expected_size: int) -> int | None:
            try:
                with fs.open_input_file(f"{base_path}/{path}") as file:
                    return (
                        pq.read_metadata(file).num_rows
                        if file.size() == expected_size
                        else None
                    )
            except (OSError, pa.ArrowInvalid):
                return None

        return pa.array(
            map(read_row_count, paths.to_pylist(), lengths.to_pylist()), pa.int64()
        )

    return count_rows


def _read_file_sizes(spark: SparkSession, staging_dir: str) -> DataFrame:
    schema = f"{FILE_SCHEMA}, branch string, source string"
    files = spark.read.load(table_path(staging_dir, "entries"), "binaryFile", schema)
    return files.selectExpr(*FEED_KEYS, *_FILE_AND_LENGTH_EXPRS)


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns, filling any missing from `df` with nulls."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS "
            f"{field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        ]
    )
