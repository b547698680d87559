"""Shared helpers for reading query inputs and resolving output directories."""

from pyspark.sql import DataFrame, SparkSession

from tillmap.plans.payments.cleaning import parse_export_tables
from tillmap.plans.payments.ledger_files import dated_entries
from tillmap.plans.payments.providers import Provider
from tillmap.sources.scratch import new_scratch_path
from tillmap.sources.tables import read_table, read_tables

LAYERS = ("suburb_boundaries", "lga_boundaries")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing ledgers as typed rows, keeping those with a valid date."""
    return dated_entries(read_table(spark, data_dir, "ledger_history"))


def read_exports(spark: SparkSession, data_dir: str, *providers: Provider) -> DataFrame:
    """Read and parse the export tables of the given providers."""
    tables = read_tables(spark, data_dir, *[p.table for p in providers])
    return parse_export_tables({p.name: table for p, table in zip(providers, tables)})


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_report")


def read_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suburb_boundaries")
