"""Atomic output: numbered versions of a folder, each published by a single rename.

A job writes to a hidden draft folder and renames it to `version=N`. Drafts are invisible to
readers, so a failed job exposes no partial output. Published versions are never altered or removed.

Tables can also be appended to incrementally. To limit the number of folders read, they are
compacted: every eighth version holds the rows of the last eight, every 64th the last 64, and so on.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmap.session import run_concurrently
from tillmap.sources import files

MERGE_EVERY = 8

_PREFIX = "version="

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer published the same version first; the job is safe to retry."""


class VersionedFolder:
    """A folder of numbered versions, each containing Parquet tables or arbitrary files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._contents: dict[int, list[str]] = {}

    def numbers(self) -> list[int]:
        names = files.list_child_names(self.spark, self.root)
        return sorted(
            int(name[len(_PREFIX) :]) for name in names if name.startswith(_PREFIX)
        )

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version}"

    def latest(self) -> str:
        """Return the path of the latest version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.path(versions[-1])

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a draft folder and, on success, publish it as the given or next version."""
        target = self.path(
            max(self.numbers(), default=-1) + 1 if version is None else version
        )
        conflict_error = ConcurrentWriteError(f"{target} was published by another run")
        with files.temporary_folder(self.spark, self.root, "_draft") as draft:
            yield draft
            if files.exists(self.spark, target):
                raise conflict_error
            files.rename(self.spark, draft, target)
        # If another writer created the target after the check, the rename nests the draft in it.
        if files.exists(self.spark, target + draft.removeprefix(self.root)):
            raise conflict_error
        _log.info("published %s", target)

    def holding(self, table: str) -> list[int]:
        """Return the version numbers that contain `table`."""
        paths = files.glob_paths(
            self.spark, self.root, table_path(f"{_PREFIX}*", table)
        )
        return sorted(int(path.split("/")[-2].removeprefix(_PREFIX)) for path in paths)

    def read_table(self, table: str, schema: str, versions: list[int]) -> DataFrame:
        """Read a table from the given versions, with a `version` column."""
        return self._read(
            [table_path(self.path(version), table) for version in versions], schema
        )

    def read_growing(
        self, table: str, schema: str, last: int, first: int = 0
    ) -> DataFrame:
        """Read the rows appended in versions `first` through `last`, with a `version` column."""
        return self._read(self.runs(table, last, first), schema)

    def runs(self, table: str, last: int, first: int = 0) -> list[str]:
        """Return the paths that `read_growing` scans, using compacted runs where available."""
        paths = []
        pattern = re.compile(rf"table={table}(?:_since_([0-9]+))?")
        while last >= first:
            if last not in self._contents:
                self._contents[last] = files.list_child_names(
                    self.spark, self.path(last)
                )
            for match in filter(None, map(pattern.fullmatch, self._contents[last])):
                paths.append(f"{self.path(last)}/{match[0]}")
                last = int(match[1] or last)
            last -= 1
        return paths

    def grown(
        self, table: str, schema: str, rows: DataFrame, version: int
    ) -> tuple[str, DataFrame]:
        """Return the table name and data that append `rows` in `version`, compacting when due."""
        span = 1
        while (version + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        rows = rows.withColumn("added_in", F.lit(version).cast("bigint"))
        first = version + 1 - span
        if span == 1:
            return table, rows
        previous_df = self.read_growing(table, schema, version - 1, first)
        return merged_table_name(table, first), rows.unionByName(
            to_storage_format(previous_df)
        )

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        read_schema = StructType.fromDDL(f"{schema}, added_in bigint, version bigint")
        if paths:
            rows = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.root)
                .parquet(*paths)
            )
        else:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in read_schema
            ]
            rows = self.spark.range(1).select(nulls).filter("false")
        # Only compacted runs need `added_in`; omitting it allows partition pruning on `version`.
        has_compacted_runs = any("_since_" in path.rpartition("/")[2] for path in paths)
        version_expr = (
            "nvl(added_in, version) AS version" if has_compacted_runs else "version"
        )
        return rows.selectExpr(*read_schema.names[:-2], version_expr)


def merged_table_name(table: str, first: int) -> str:
    """Return the name of a table's compacted run starting at version `first`."""
    return f"{table}_since_{first}"


def to_storage_format(rows: DataFrame) -> DataFrame:
    """Rename `version` to `added_in` so `read_growing` rows keep their version when rewritten."""
    return rows.withColumnRenamed("version", "added_in")


def write_tables(
    spark: SparkSession, draft: str, writers: dict[str, DataFrameWriter]
) -> None:
    """Write Parquet tables to a draft folder concurrently. `writers` is keyed by table name."""
    writes = [
        partial(writer.parquet, table_path(draft, name))
        for name, writer in writers.items()
    ]
    run_concurrently(spark, *writes)


def publish_table(rows: DataFrame, output_dir: str) -> DataFrame:
    """Publish `rows` as a new version of `output_dir`, superseding the last, and read them back."""
    output = VersionedFolder(rows.sparkSession, output_dir)
    with output.publish() as draft:
        rows.write.mode("append").parquet(draft)
    return rows.sparkSession.read.schema(rows.schema).parquet(output.latest())


def publish_tables(
    spark: SparkSession, output_dir: str, **tables: DataFrame
) -> list[DataFrame]:
    """Publish several tables atomically as one version of `output_dir` and read them back."""
    output = VersionedFolder(spark, output_dir)
    with output.publish() as draft:
        write_tables(spark, draft, {name: rows.write for name, rows in tables.items()})
    version_folder = output.latest()
    return [
        spark.read.schema(rows.schema).parquet(table_path(version_folder, name))
        for name, rows in tables.items()
    ]


def get_latest_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest version published in `output_dir`."""
    return VersionedFolder(spark, output_dir).latest()


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest version's path if `path` is a versioned folder, otherwise `path` itself."""
    version_paths = files.glob_paths(spark, path, f"{_PREFIX}[0-9]*")
    return get_latest_output_folder(spark, path) if version_paths else path


def table_path(version_folder: str, table: str) -> str:
    return f"{version_folder}/table={table}"
