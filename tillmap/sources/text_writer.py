"""Write any number of sorted text files of any size, with caller-specified file names."""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.sources.files import resolve_arrow_path, new_file, qualify_path
from tillmap.sources.scratch import materialize_all, new_scratch_path, scratch_scope

# A segment is a byte range in a part file that holds consecutive lines of the output file `path`.
_SEGMENT_SCHEMA = "path string, start bigint, size bigint, part string"


def write_text_files(
    df: DataFrame,
    line: Column,
    sort_columns: Sequence[str],
    folder: str,
    header: Column,
    tail: str = "",
    separator: str = "",
) -> None:
    """Write each row's `line`, unless it is null, to the file `path` under `folder`.

    Each file starts with `header`, which may aggregate its rows, and ends with `tail`. Every line
    after the first is prefixed with `separator`. Sorting and formatting are distributed evenly
    regardless of file size, and each task writes one part file, even if its lines span several
    output files. The only serial step per output file is a byte copy of its segments from the parts.
    """
    spark = df.sparkSession
    sort_keys = ["_file", "path", *sort_columns]
    with_path_hash = df.withColumn("_file", F.xxhash64("path"))
    sorted_df = with_path_hash.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    text = F.nvl(F.concat(F.lit(separator), line, F.lit("\n")), F.lit(""))
    lines = sorted_df.select("path", text.cast("binary").alias("line"))
    with scratch_scope(spark):
        parts_dir = new_scratch_path(spark, "parts")
        written_segments = lines.mapInArrow(
            partial(_write_part, parts_dir), _SEGMENT_SCHEMA
        )
        segments, headers = materialize_all(
            written_segments.withColumn("task", F.spark_partition_id()),
            df.groupBy("path").agg(header.alias("head")),
        )
        non_empty_segments = F.expr(
            "collect_list((task, start, size, part)) FILTER (WHERE size > 0)"
        )
        sorted_segments = F.sort_array(non_empty_segments).alias("stretches")
        files = (
            segments.groupBy("path").agg(sorted_segments).join(headers, "path", "left")
        )
        concat = partial(
            _concat_segments, separator, tail, parts_dir, qualify_path(spark, folder)
        )
        file_counts = files.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(concat, "n long")
        file_counts.write.format("noop").mode("append").save()


def _write_part(
    parts_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's lines to a new part file and yield its segments, each at most one batch long."""
    fs, root = resolve_arrow_path(parts_dir)
    part = uuid.uuid4().hex
    with new_file(fs, root, part) as output:
        for batch in filter(len, batches):
            runs, lines = pc.run_end_encode(batch["path"]), batch["line"]
            lines_by_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], lines
            )
            texts, segments = (
                pc.binary_join(lines_by_file, pa.scalar(b"", lines.type)),
                [],
            )
            for path, text in zip(runs.values.to_pylist(), texts):
                start = output.tell()
                size = output.write(text.as_buffer())
                segments.append(
                    {"path": path, "start": start, "size": size, "part": part}
                )
            yield pa.RecordBatch.from_pylist(segments)


def _concat_segments(
    separator: str,
    tail: str,
    parts_dir: str,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    source_fs, parts_root = resolve_arrow_path(parts_dir)
    target_fs, output_root = resolve_arrow_path(folder)
    for batch in batches:
        for file in batch.to_pylist():
            with new_file(target_fs, output_root, file["path"]) as output:
                output.write(file["head"].encode())
                for index, segment in enumerate(file["stretches"]):
                    with source_fs.open_input_file(
                        f"{parts_root}/{segment['part']}"
                    ) as part:
                        text = part.read_at(segment["size"], segment["start"])
                    output.write(
                        text if index else text.removeprefix(separator.encode())
                    )
                output.write(tail.encode())
        yield pa.record_batch({"n": [batch.num_rows]})
