"""Read CSV files with arbitrary headers, preserving record order and validating each file.

Spark's CSV source applies one column order to all files, does not report a file truncated inside a
quoted field, and cannot split multiline files. Uploads need all three capabilities, so they are
scanned as text, and each record is joined to its own file's header.

One scan validates the files and a second reads their records, both in the JVM and without shuffling
any lines. Only files with multiline fields fall back to the slower parser in `csv_records`.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmap.functions.columns import prevent_inlining_each, prevent_inlining
from tillmap.sources.csv_records import (
    SPLIT_KEY,
    count_fields,
    ends_inside_quotes,
    merge_fragments_across_splits,
    assemble_record_fragments,
    split_raw_fields,
    unquoted,
)
from tillmap.sources.files import MalformedFileError
from tillmap.sources.folders import Folder, file_number
from tillmap.sources.scratch import materialize
from tillmap.sources.tables import require_columns
from tillmap.sources.versions import resolve_current_folder

# Cell values that are read as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

# Low bits of a row ID reserved for the record number; the high bits hold the file number.
_RECORD_BITS = 40


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files.

    `files` has one row per file: its names, `header`, `n_records` and `problem`, which is null or
    one of `no_header`, `unclosed_quote` and `overlong_record`.
    """

    files: DataFrame
    _records: DataFrame

    def malformed(self) -> DataFrame:
        return self.files.filter("problem IS NOT NULL").select("path", "problem")

    def require(
        self, headers: Collection[str], at_least_one: str | None = None
    ) -> None:
        """Raise an error if any file is malformed or is missing a required header.

        If `at_least_one` is set, also raise when there are no files. Its value describes the
        expected files in the error message.
        """
        is_invalid = F.col("problem").isNotNull() | is_missing_headers(
            F.lit(list(headers))
        )
        file = self.files.orderBy(is_invalid.desc(), "path").first()
        if not file and at_least_one:
            raise FileNotFoundError(f"found no {at_least_one}")
        if file and file.problem:
            raise MalformedFileError(f"{file.path or file.file_name}: {file.problem}")
        if file:
            require_columns(file.header, headers, file.path or file.file_name)

    def rows(
        self,
        files: DataFrame,
        headers: Mapping[str, Column | str],
        null_tokens: Sequence[str] = NULL_TOKENS,
    ) -> DataFrame:
        """Return the data records of the given files, with file metadata and `record_no`.

        `headers` maps each output column name to its CSV header, which may differ by file.
        """
        positions = {
            name: F.nullifzero(F.array_position("header", header)).cast("int")
            for name, header in headers.items()
        }
        records = self._data_records(
            files.withColumns({f"_{n}": positions[n] for n in positions})
        )
        raw_values = prevent_inlining_each(
            {name: _field_at(F.col(f"_{name}")) for name in headers}
        )
        metadata_columns = [name for name in files.columns if name != "splits"]
        cells = {name: _nullify_tokens(F.col(name), null_tokens) for name in headers}
        return records.select(*metadata_columns, "record_no", raw_values).withColumns(
            cells
        )

    def cells(self) -> DataFrame:
        """Return one row per data record and header column of each valid file, numbered from 1."""
        records = self._data_records(self.files.filter("problem IS NULL"))
        exploded = records.select(
            "*", F.posexplode("header").alias("index", "column_name")
        )
        position = F.col("index") + 1
        cell = _nullify_tokens(_field_at(position), NULL_TOKENS).alias("cell")
        return exploded.select(
            "path", "record_no", position.alias("column_no"), "column_name", cell
        )

    def _data_records(self, files: DataFrame) -> DataFrame:
        splits = files.selectExpr("* EXCEPT (splits)", "inline(splits)")
        records = splits.join(self._records, [*SPLIT_KEY, "joined"])
        records = records.withColumn("record_no", F.expr("rank + shift"))
        fields = prevent_inlining(split_raw_fields(F.col("text")))
        return records.filter("record_no > 0").withColumn("fields", fields)


def is_missing_headers(headers: Column) -> Column:
    """Check whether a file's `header` is missing any name in the `headers` array."""
    return F.size(F.array_except(headers, "header")) > 0


def read_csv_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*.csv",
    only: DataFrame | None = None,
) -> CsvFiles:
    """Recursively read matching files under `root`, or just the subset listed in `only`."""
    folder = Folder(spark, root, [pattern])
    listing = folder.list_files() if only is None else only
    lines = _read_lines(folder, listing).filter("text NOT IN ('', '\\r')")
    records = lines.withColumns(
        {"rank": F.monotonically_increasing_id(), "joined": F.lit(False)}
    )
    records = records.withColumn("closed", ~ends_inside_quotes(F.col("text")))
    files = _summarize_files(folder, listing, records)

    multiline_listing = files.filter("problem = 'unclosed_quote'").select(
        listing.columns
    )
    if not multiline_listing.isEmpty():
        multiline_files, fragments = _read_multiline_records(folder, multiline_listing)
        files = files.filter("problem IS DISTINCT FROM 'unclosed_quote'").union(
            multiline_files
        )
        records = records.unionByName(
            fragments.filter("rank > 0"), allowMissingColumns=True
        )
    files = files.drop("split_in_a_quote")
    return CsvFiles(files, records.select(*SPLIT_KEY, "joined", "rank", "text"))


def read_csv_table(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or folder as one table of strings, with a `row_id` that follows file order.

    `headers` maps column names to CSV headers. Raises an error if a file or header is missing or
    a file is malformed.
    """
    csv = read_csv_files(spark, resolve_current_folder(spark, path))
    csv.require(headers.values(), at_least_one=f".csv file at {path}")
    row_id = f"shiftleft(file_no, {_RECORD_BITS}) + record_no AS row_id"
    files = csv.files.withColumn("file_no", file_number())
    return csv.rows(files, headers).selectExpr(row_id, *headers)


def _field_at(position: Column) -> Column:
    return unquoted(F.try_element_at("fields", position))


def _nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~text.isin(*null_tokens), text)


def _read_lines(folder: Folder, listing: DataFrame) -> DataFrame:
    lines = folder.read_text(listing)
    return lines.selectExpr("uri", "xxhash64(uri) AS uri_key", "split", "value AS text")


def _read_multiline_records(
    folder: Folder, listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse files that may have multiline records, returning the file summaries and records."""
    lines = _read_lines(folder, listing)
    fragments = materialize(
        assemble_record_fragments(lines.drop("uri")), read_with=folder.spark
    )
    uris = lines.select("uri", "uri_key", F.lit(True).alias("joined")).distinct()
    files = _summarize_files(folder, listing, fragments.join(uris, "uri_key"))
    files_to_reparse = files.filter("split_in_a_quote").selectExpr(
        "splits[0].uri_key AS uri_key"
    )
    if not files_to_reparse.isEmpty():
        fragments = merge_fragments_across_splits(fragments, files_to_reparse)
        files = _summarize_files(folder, listing, fragments.join(uris, "uri_key"))
    return files, fragments.withColumn("joined", F.lit(True))


def _summarize_files(
    folder: Folder, listing: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Summarize and validate each file. A record's number is its `rank` plus its split's `shift`."""
    is_record = "(rank > 0 OR NOT joined)"
    splits = (
        fragments.withColumn(
            "width", F.when(F.col("closed"), count_fields(F.col("text")))
        )
        .groupBy("uri", "split", "joined")
        .agg(
            F.expr(f"count_if({is_record}) AS records"),
            F.expr(f"min(rank) FILTER (WHERE {is_record}) AS first_rank"),
            F.expr(f"max(width) FILTER (WHERE {is_record}) AS widest"),
            F.expr(
                f"min_by(text, rank) FILTER (WHERE {is_record} AND closed) AS first_record"
            ),
            # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
            F.expr("size(collect_set(closed) FILTER (WHERE NOT closed)) = 0 AS closed"),
        )
    )
    running_count = F.sum("records").over(Window.partitionBy("uri").orderBy("split"))
    split_fields = (
        "xxhash64(uri) AS uri_key, split, joined, records_before - first_rank AS shift"
    )
    summaries = (
        splits.withColumn("records_before", running_count - F.col("records"))
        .groupBy("uri")
        .agg(
            F.expr("max(first_record) FILTER (WHERE records_before = 0) AS header"),
            F.expr("sum(records) - 1 AS n_records"),
            F.expr("max(widest) AS widest"),
            F.expr("bool_and(closed) AS closed"),
            F.expr(
                "min(split) FILTER (WHERE NOT closed) < max(split) AS split_in_a_quote"
            ),
            F.expr(f"collect_list(struct({split_fields})) AS splits"),
        )
        .withColumn("header", F.transform(split_raw_fields(F.col("header")), unquoted))
        .withColumn("file_key", folder.file_key())
    )
    problem = """CASE WHEN NOT closed THEN 'unclosed_quote'
                      WHEN header IS NULL THEN 'no_header'
                      WHEN widest > size(header) THEN 'overlong_record' END"""
    validated = listing.join(summaries, "file_key", "left").withColumn(
        "problem", F.expr(problem)
    )
    return materialize(validated.drop("uri", "widest", "closed"))
