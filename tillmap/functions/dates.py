"""Strict date parsers. Each returns null for text that is not a valid date in its format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
SHORT_YEAR = "d-MMM-yy"
LEDGER_DATE_FORMATS = (ISO, MONTH_FIRST)

_ISO_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
_SLASH_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_SHORT_YEAR_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"

# Two-digit years at or above this value are parsed as 19xx.
_CENTURY_PIVOT = "69"


def short_year_date(text: Column) -> Column:
    """Parse a date like `5-Oct-24`. The month is case-insensitive."""
    year = F.right(text, F.lit(2))
    century = F.when(year >= _CENTURY_PIVOT, "-19").otherwise("-20")
    full_year_text = F.concat(F.substring_index(text, "-", 2), century, year)
    return F.when(
        text.rlike(_SHORT_YEAR_PATTERN), F.try_to_date(full_year_text, "d-MMM-yyyy")
    )


def day_first_date(text: Column) -> Column:
    """Parse a day-first date like `5/10/2024` (5 October)."""
    return F.when(text.rlike(_SLASH_DATE_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def month_first_date(text: Column) -> Column:
    """Parse a month-first date like `10/5/2024` (5 October)."""
    return F.when(text.rlike(_SLASH_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def iso_date(text: Column) -> Column:
    """Parse an ISO date like `2024-10-05`, ignoring any trailing time or UTC offset."""
    return F.when(text.rlike(_ISO_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def iso_or_month_first_date(text: Column) -> Column:
    return read_date(text, [ISO, MONTH_FIRST])


def read_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse with the first matching format: one of the four above, or any Spark date pattern."""
    parsers = {
        ISO: iso_date,
        MONTH_FIRST: month_first_date,
        DAY_FIRST: day_first_date,
        SHORT_YEAR: short_year_date,
    }
    return F.coalesce(
        *[
            parsers[fmt](text) if fmt in parsers else F.try_to_date(text, fmt)
            for fmt in formats
        ]
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)
