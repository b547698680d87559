"""Parse and validate raw export rows to produce ledger entries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.functions.columns import lookup
from tillmap.functions.labels import classify_entry
from tillmap.functions.money import parse_amount
from tillmap.operators.joins import skew_safe_left_join
from tillmap.plans.payments.providers import (
    PROVIDERS,
    Provider,
    needs_orders,
    get_provider,
)
from tillmap.sources.ledger import FEED_KEYS, LEDGER_VALUE_COLUMNS
from tillmap.sources.tables import require_columns
from tillmap.sources.versions import publish_table

# In the export tables, these columns identify a file: one feed's export for one refresh.
FILE_COLUMNS = [*FEED_KEYS, "drop_no"]


def parse_cells(raw: DataFrame, providers: Sequence[Provider] = PROVIDERS) -> DataFrame:
    """Add typed ledger columns, parsed with the provider rules for each row's `source`.

    No rows are dropped. `is_payment` is false for rows excluded by the provider's filter, and
    `bad_date`, `bad_gross` and `bad_net` flag non-null payment values that fail to parse.
    """
    source = F.col("source")
    raw_date = F.col("raw_date")
    raw_type = F.col("raw_type")
    filter_exprs, date_exprs, type_exprs = {}, {}, {}
    for provider in providers:
        filter_exprs[provider.name] = F.expr(f"({provider.not_a_payment}) IS NOT TRUE")
        date_exprs[provider.name] = provider.read_date(raw_date)
        type_exprs[provider.name] = classify_entry(
            raw_type, provider.purchases, provider.refunds
        )
    typed = raw.select(
        "*",
        lookup(source, filter_exprs).alias("is_payment"),
        lookup(source, date_exprs).alias("payout_date"),
        lookup(source, type_exprs).alias("entry_type"),
    ).select(
        "*",
        parse_amount(F.expr("if(entry_type = 'Fee', '0', raw_gross)")).alias(
            "gross_amount"
        ),
        parse_amount(F.col("raw_net")).alias("net_amount"),
    )
    return typed.selectExpr(
        "*",
        "net_amount - gross_amount AS fee_amount",
        "is_payment AND raw_date IS NOT NULL AND payout_date IS NULL AS bad_date",
        "is_payment AND raw_gross IS NOT NULL AND gross_amount IS NULL AS bad_gross",
        "is_payment AND raw_net IS NOT NULL AND net_amount IS NULL AS bad_net",
    )


def parse_export_table(table: DataFrame, source: str) -> DataFrame:
    """Apply `parse_cells` to one provider's table. Raise on an unknown source or missing column."""
    provider = get_provider(source)
    id_columns = ["row_id", "branch", "drop_no"]
    require_columns(
        table.columns, id_columns + provider.columns.required(), f"the {source} export"
    )
    cast_exprs = [
        f"CAST({column or 'NULL'} AS string) AS {field}"
        for field, column in provider.columns._asdict().items()
    ]
    raw = table.selectExpr(*id_columns, *cast_exprs).withColumn("source", F.lit(source))
    return parse_cells(raw, [provider])


def parse_export_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Parse and union the provider tables, which are keyed by source."""
    parsed = [parse_export_table(table, source) for source, table in tables.items()]
    return reduce(DataFrame.unionByName, parsed)


def extract_order_headers(orders: DataFrame) -> DataFrame:
    """Return the first line item of each order, which is the only row with the order total."""
    return orders.filter("total IS NOT NULL")


def fill_customer_names(
    payments: DataFrame, orders: DataFrame, scope_column: str = "branch"
) -> DataFrame:
    """Use the order's billing name for payments whose provider exports no customer name.

    Joins on order name and `scope_column`. Duplicate orders produce duplicate payments, and null
    order names match each other.
    """
    billing_names = extract_order_headers(orders).selectExpr(
        scope_column,
        "order_name AS description",
        "billing_name AS customer_name",
        "row_id AS order_row_id",
    )
    unnamed_payments = payments.filter(needs_orders()).drop("customer_name")
    enriched = skew_safe_left_join(
        unnamed_payments, billing_names, ["description", scope_column]
    )
    return enriched.unionByName(
        payments.filter(~needs_orders()), allowMissingColumns=True
    )


def flag_missing_orders(files: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Add `problem`, set to `no_orders` for files that require orders when the branch has none."""
    if orders is None:
        return files.withColumn("problem", F.when(needs_orders(), "no_orders"))
    order_branches = orders.select("branch", F.lit(True).alias("has_orders")).distinct()
    problem = F.when(needs_orders() & F.col("has_orders").isNull(), "no_orders")
    return files.join(order_branches, "branch", "left").select(
        *files.columns, problem.alias("problem")
    )


def parse_error_counts() -> list[Column]:
    """Return aggregate expressions that count a file's `bad_dates` and `bad_amounts`."""
    bad_amounts = F.count_if("bad_gross") + F.count_if("bad_net")
    return [F.count_if("bad_date").alias("bad_dates"), bad_amounts.alias("bad_amounts")]


def rejection_reason() -> Column:
    """Return a file's `problem`, else its first error in `parse_error_counts`, or null if valid."""
    parse_error = "CASE WHEN bad_dates > 0 THEN 'bad_date' WHEN bad_amounts > 0 THEN 'bad_amount' END"
    return F.coalesce("problem", F.expr(parse_error))


def rejected_files(parsed: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Return the files to reject on an initial load, with the first `reason` and error counts.

    A single unparseable value rejects the whole file, because a partial load would advance the
    feed's watermark past the missing rows.
    """
    files = parsed.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("n_rows"), *parse_error_counts()
    )
    validated = flag_missing_orders(files, orders).withColumn(
        "reason", rejection_reason()
    )
    return validated.select(
        *FILE_COLUMNS, "reason", "n_rows", "bad_dates", "bad_amounts"
    ).dropna()


def filter_accepted_payments(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    return parsed.filter("is_payment").join(rejected, FILE_COLUMNS, "left_anti")


def clean_exports(
    parsed: DataFrame, orders: DataFrame | None, rejects_dir: str
) -> DataFrame:
    """Convert parsed export tables to ledger entries using the initial load rules.

    The `rejected_files` are excluded and reported in `rejects_dir`. Only Shopify needs `orders`.
    """
    entries = filter_accepted_payments(
        parsed, publish_table(rejected_files(parsed, orders), rejects_dir)
    )
    if orders is None:
        return entries.select("row_id", *FILE_COLUMNS, *LEDGER_VALUE_COLUMNS)
    return fill_customer_names(entries, orders).select(
        "row_id", "order_row_id", *FILE_COLUMNS, *LEDGER_VALUE_COLUMNS
    )
