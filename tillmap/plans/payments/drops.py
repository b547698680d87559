"""Derive the processing order of file drops from their folder names.

Each drop advances its feeds' watermarks, so processing one too early makes a refresh skip
payments in earlier drops. Folders whose order is ambiguous are therefore always rejected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.sources.ledger import FEED_KEYS

AMBIGUOUS = "ambiguous_drop"

_SEQUENCE_PATTERN = r"\A[^0-9]*0*[0-9]{1,18}[^0-9]*\z"
# Year, month and day, then optional hour, minute and second, with or without separators.
_TIMESTAMP_PATTERN = (
    r"\A[^0-9]*(19|20)[0-9]{2}[^0-9]*(0[1-9]|1[0-2])[^0-9]*(0[1-9]|[12][0-9]|3[01])"
    r"([^0-9]*[0-5][0-9]){0,3}[^0-9]*\z"
)


def assign_drop_numbers(exports: DataFrame) -> DataFrame:
    """Add each file's `drop_no`, and a `drop_problem` if its order is ambiguous.

    The folder path may contain one sequence number (`drop_7`) or a year-first date with an optional
    time (`2024-10-28`, `2024/10/28/0930`), which is converted to yyyyMMddHHmmss. Paths without
    digits get a null `drop_no`, and all other paths are ambiguous. A feed's files are also
    ambiguous if they share a number, or if the feed mixes sequence numbers and dates.
    """
    folder = F.col("folder")
    digits = F.regexp_replace(folder, "[^0-9]", "")
    is_dated = folder.rlike(_TIMESTAMP_PATTERN)
    number = F.when(is_dated, F.rpad(digits, 14, "0")).when(
        folder.rlike(_SEQUENCE_PATTERN), digits
    )
    numbered = exports.withColumn("drop_no", number.cast("bigint"))

    feed_window = Window.partitionBy(*FEED_KEYS)
    drop_no = F.col("drop_no")
    is_invalid = drop_no.isNull() & (digits != "")
    drop_window = feed_window.orderBy(drop_no).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_duplicate = F.count_if(~is_invalid).over(drop_window) > 1
    is_mixed = F.bool_or(is_dated).over(feed_window) & F.bool_or(
        drop_no.isNotNull() & ~is_dated
    ).over(feed_window)
    return numbered.withColumn(
        "drop_problem", F.when(is_invalid | is_duplicate | is_mixed, AMBIGUOUS)
    )
