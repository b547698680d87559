"""Per-file date format detection for providers and ledgers whose format changes."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.functions.columns import prevent_inlining, lookup
from tillmap.functions.dates import DAY_FIRST, ISO, MONTH_FIRST, SHORT_YEAR, read_date
from tillmap.operators.joins import null_safe_join
from tillmap.plans.payments.cleaning import FILE_COLUMNS
from tillmap.plans.payments.providers import get_provider

DATE_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST, SHORT_YEAR)


def extract_raw_dates(
    history: DataFrame, exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `raw_date` of every ledger and export row. Ledger rows have a null `drop_no`."""
    raw_dates = history.selectExpr(
        "branch", "source", "int(NULL)", "row_id", "payout_date"
    )
    for source, table in exports.items():
        date_column = get_provider(source).columns.raw_date
        raw_dates = raw_dates.union(
            table.select("branch", F.lit(source), "drop_no", "row_id", date_column)
        )
    return raw_dates.toDF(*FILE_COLUMNS, "row_id", "raw_date")


def detect_formats(
    raw_dates: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Detect each file's `date_format` by choosing the format that parses the most dates.

    Ties go to the first format listed. Null and `--` values are ignored. A file is `ambiguous` if
    another format parses as many values but gives a different date for any of them, for example
    when no day is above 12.
    """
    indices = range(len(formats))
    pairs = list(itertools.combinations(indices, 2))
    # A file has few distinct dates, so parse each distinct string once instead of once per row.
    value_counts = raw_dates.groupBy(*FILE_COLUMNS, "raw_date").agg(
        F.expr("count_if(raw_date != '--') AS n")
    )
    candidate_dates = F.array(*[read_date(F.col("raw_date"), [fmt]) for fmt in formats])
    file_stats = (
        value_counts.withColumn("day", prevent_inlining(candidate_dates))
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.expr("sum(n) AS n_dates"),
            F.expr("sum(if(size(array_compact(day)) = 0, n, 0)) AS n_unreadable"),
            F.array(*[F.expr(f"sum(nvl2(day[{i}], n, 0))") for i in indices]).alias(
                "reads"
            ),
            F.array(*[F.expr(f"min(day[{i}])") for i in indices]).alias("firsts"),
            F.array(*[F.expr(f"max(day[{i}])") for i in indices]).alias("lasts"),
            *[
                F.expr(f"bool_or(day[{i}] != day[{j}]) AS differ_{i}_{j}")
                for i, j in pairs
            ],
        )
        .withColumn("n_read", F.array_max("reads"))
        .withColumn(
            "best",
            F.expr("if(n_read > 0, int(array_position(reads, n_read)) - 1, NULL)"),
        )
    )
    ambiguity_checks = [
        f"best = {i} AND reads[{j}] = n_read AND differ_{i}_{j}" for i, j in pairs
    ]
    return file_stats.select(
        *FILE_COLUMNS,
        F.get(F.lit(list(formats)), "best").alias("date_format"),
        "n_read",
        F.expr("n_dates - n_read - n_unreadable AS n_other"),
        "n_unreadable",
        F.expr(f"({' OR '.join(['false', *ambiguity_checks])}) IS TRUE AS ambiguous"),
        F.get("firsts", "best").alias("first_date"),
        F.get("lasts", "best").alias("last_date"),
    )


def parse_detected_dates(
    raw_dates: DataFrame, file_formats: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add `payout_date`, parsed with the format that `detect_formats` chose for the row's file."""
    parse_exprs = {fmt: read_date(F.col("raw_date"), [fmt]) for fmt in formats}
    joined = null_safe_join(
        raw_dates, file_formats.select(*FILE_COLUMNS, "date_format"), FILE_COLUMNS
    )
    return joined.withColumn("payout_date", lookup(F.col("date_format"), parse_exprs))
