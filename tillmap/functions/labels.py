"""Column expressions for names, categories and identifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# eBay's placeholder for a missing value.
BLANK_PLACEHOLDER = "--"


def classify_entry(
    raw_type: Column, purchase_types: Sequence[str], refund_types: Sequence[str]
) -> Column:
    """Classify as `Purchase` or `Refund` on an exact match, otherwise (including null) as `Fee`."""
    entry_type = F.when(raw_type.isin(*purchase_types), "Purchase").when(
        raw_type.isin(*refund_types), "Refund"
    )
    return entry_type.otherwise("Fee")


def customer_key(name: Column | str) -> Column:
    """Normalize a name's case and spacing, returning null for blank or placeholder names."""
    normalized = F.lower(F.regexp_replace(F.trim(name), " {2,}", " "))
    return F.when(~F.trim(name).isin("", BLANK_PLACEHOLDER), normalized)


def recode_category(text: Column | str, allowed: Sequence[str], default: str) -> Column:
    """Return the upper-cased, untrimmed text if it is in `allowed`, otherwise `default`."""
    return F.when(F.upper(text).isin(*allowed), F.upper(text)).otherwise(default)


def strip_id_prefix(identifier: Column, prefix: str) -> Column:
    """Strip the prefix from an ID like `NSW0012`, preserving leading zeros.

    Return null unless the ID is the prefix followed only by ASCII digits.
    """
    digits = F.substr(identifier, F.lit(len(prefix) + 1))
    return F.when(identifier.startswith(prefix) & digits.rlike(r"\A[0-9]+\z"), digits)


def rank_labels(scores: Mapping[str, Column]) -> Column:
    """Return an array of (label, score) by descending score, breaking ties alphabetically."""
    entries = [
        F.struct(
            (-score).alias("order"), F.lit(label).alias("label"), score.alias("score")
        )
        for label, score in scores.items()
    ]
    return F.sort_array(F.array(*entries))
