from pathlib import Path
from types import SimpleNamespace

import pytest

from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize_all, self_contained, get_shared_folder


def file_of(table) -> Path:
    return Path(table.inputFiles()[0].removeprefix("file://"))


def test_job_keeps_result_in_shared_folder_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @self_contained
    def job(rows):
        tables = materialize_all(rows, rows)
        intermediate_files.extend(map(file_of, tables))
        return tables[0].union(tables[1])

    result = job(rows=spark.range(3))
    assert result.count() == 6
    assert file_of(result).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
