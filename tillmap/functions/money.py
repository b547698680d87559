"""Helpers for monetary amounts, exact to four decimal places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(18,4)"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount like `1,200.50`.

    Return null for currency symbols, brackets, exponents and magnitudes of 10^14 or more.
    """
    cleaned = F.trim(F.replace(text, F.lit(",")))
    return F.when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast(MONEY_TYPE))


def to_money(number: Column | str) -> Column:
    """Cast to `MONEY_TYPE` to remove floating-point noise; null if non-finite or out of range."""
    return (F.col(number) if isinstance(number, str) else number).try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, returning null if the denominator is 0.

    Both are scaled to integers first, so that equal fractions produce identical doubles.
    """
    return F.try_divide(
        (numerator * 10_000).cast("double"), (denominator * 10_000).cast("double")
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use as the last step before plotting or pandas."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
