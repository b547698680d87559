"""Table readers, vocabulary paths and session config for the built-in queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillmap.operators.partitioning import ensure_parallelism

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each running task holds several off-heap copies of a batch, and the default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
