"""Scratch tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

import inspect
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tillmap.session import run_concurrently, temporary_setting
from tillmap.sources.files import create_app_temp_folder, qualify_path, temporary_folder

_WRITE_OPTIONS = {
    # Small row groups let the next step split a large file evenly.
    "parquet.block.size": 8 << 20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path, deleted when the application or `scratch_scope` exits."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch tables on exit, so they do not accumulate in streaming jobs."""
    with temporary_folder(spark, _get_scratch_folder(spark), "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def self_contained(job: Callable) -> Callable:
    """Decorate a job so that its scratch tables are deleted as soon as it returns.

    A returned DataFrame is first materialized to a scratch table outside the job's scope. The job's
    first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        first_arg, *_ = inspect.signature(job).bind(*args, **kwargs).args
        spark = (
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        )
        path = new_scratch_path(spark, "table")
        with scratch_scope(spark):
            result = job(*args, **kwargs)
            return (
                _read_materialized(spark, result, path)
                if isinstance(result, DataFrame)
                else result
            )

    return wrapper


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, by default in the same session.

    This truncates the lineage and gives the planner accurate size statistics for join selection.
    """
    spark = read_with or rows.sparkSession
    return _read_materialized(spark, rows, new_scratch_path(spark, "table"))


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


def _read_materialized(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    # Upstream shuffle files are not needed after the write, so delete them without waiting for GC.
    with temporary_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_session_folder(spark, get_shared_folder(spark))


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return create_app_temp_folder(spark, qualify_path(spark, parent), "tillmap")
