"""File and folder utilities for any file system the cluster is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# The fixed schema of Spark's binaryFile source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# By default a file stream ignores files a week older than the newest, which can skip copied files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

SCHEME_AND_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


class MalformedFileError(ValueError):
    """A required input file cannot be parsed in its expected format."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the paths in `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped_folder}/{glob}")
    return [status.getPath().toString() for status in fs.globStatus(pattern) or []]


def _make_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def create_app_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = _make_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the context exits."""
    folder = _make_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow file system and path, for use inside tasks."""
    scheme_and_host = re.match(SCHEME_AND_HOST_PATTERN, path).group()
    fs, base_path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", scheme_and_host) + "/"
    )
    return fs, base_path.rstrip("/") + path[len(scheme_and_host) :]


@contextmanager
def new_file(
    system: pyarrow.fs.FileSystem, root: str, path: str
) -> Iterator[pa.NativeFile]:
    """Write `path` under `root` from a task; it only appears once complete, so retries are safe."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path inside the output folder")
    target = f"{root}/{path}"
    folder = target.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, target)


def count_input_files(rows: DataFrame) -> int:
    """Return `len(rows.inputFiles())` without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())
