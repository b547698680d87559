"""Write sorted CSV files with headers and caller-specified file names."""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.sources.text_writer import write_text_files

# Escape quotes by doubling them and preserve whitespace, so that every value round-trips.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_files(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    sort_columns: Sequence[str],
    folder: str,
) -> None:
    """Write each row to the file `path` under `folder`. `columns` maps headers to their values."""
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    line = F.nullif(format_csv_line(*columns.values()), F.lit(""))
    write_text_files(df, line, sort_columns, folder, F.lit(header.getvalue()))


def format_csv_line(*values: Column | str) -> Column:
    """Format the values as one CSV record, without a line terminator."""
    options = {name: str(value) for name, value in LOSSLESS_CSV_OPTIONS.items()}
    # `to_csv` returns null for a single null value despite being declared non-nullable;
    # `concat_ws` converts that to an empty string.
    return F.concat_ws("", F.to_csv(F.struct(*values), options | {"lineSep": "\n"}))
