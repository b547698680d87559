"""Schemas and readers for the input tables, each stored as a Parquet file or folder."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmap.session import run_concurrently
from tillmap.sources.files import UNLIMITED_FILE_AGE_OPTIONS, exists

_EXPORT_ROW_SCHEMA = "row_id bigint, branch string, drop_no int"

SCHEMAS = {
    "feeds": "branch string, source string",
    "ebay_transactions": (
        f"{_EXPORT_ROW_SCHEMA}, payout_date string, txn_type string, order_number string, "
        "buyer_name string, gross_transaction_amount string, net_amount string"
    ),
    "paypal_transactions": (
        f"{_EXPORT_ROW_SCHEMA}, txn_date string, description string, invoice_id string, "
        "payer_name string, gross string, net string"
    ),
    "shopify_transactions": (
        f"{_EXPORT_ROW_SCHEMA}, payout_date string, txn_type string, order_name string, "
        "amount string, net string"
    ),
    "shopify_orders": (
        "row_id bigint, branch string, order_name string, total string, billing_name string, "
        "billing_zip bigint"
    ),
    "ledger_history": (
        "row_id bigint, branch string, source string, payout_date string, entry_type string, "
        "description string, customer_name string, gross_amount double, fee_amount double, "
        "net_amount double"
    ),
    "customer_report": (
        "row_id bigint, owner_id bigint, owner_name string, state string, p_code bigint, "
        "franchise string"
    ),
    "postcodes": "row_id bigint, pcode bigint, locality string, state string",
    "suburb_boundaries": (
        "row_id bigint, lc_ply_pid string, loc_pid string, nsw_loca_2 string, geometry_json string"
    ),
    "lga_boundaries": "row_id bigint, lg_ply_pid string, nsw_lga__3 string, geometry_json string",
    "territory_lists": "row_id bigint, list_name string, place string",
}

# Missing optional tables are read as empty, and missing optional columns as null.
OPTIONAL_TABLES = {"ledger_history"}
OPTIONAL_COLUMNS = {"billing_zip", "owner_name"}


class MissingColumnError(ValueError):
    """An input is missing a required column, header or property."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    missing = sorted(set(required) - set(actual))
    if missing:
        raise MissingColumnError(f"{input_name} lacks {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `{data_dir}/{name}.parquet` with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if name in OPTIONAL_TABLES and not exists(spark, path) and exists(spark, data_dir):
        return spark.createDataFrame([], SCHEMAS[name])
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    # Check the stored columns, since an explicit schema silently fills missing ones with nulls.
    require_columns(
        spark.read.parquet(path).columns, set(table.columns) - OPTIONAL_COLUMNS, path
    )
    return table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # A streaming source path must be a glob to match either a single file or a folder.
    glob = f"{data_dir}/{{{name}}}.parquet"
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    ).parquet(glob)
