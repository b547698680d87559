"""Test the jobs' scan and shuffle behaviour by inspecting their physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_query_plan
from tillmap.operators.joins import skew_safe_left_join, null_safe_join
from tillmap.plans.maps import owners
from tillmap.plans.payments.ledger_files import import_history
from tillmap.queries import exports, ledger
from tillmap.sources.tables import read_table


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_customer_counts_scan_four_columns_without_sorting(spark, small_dir):
    plan = get_query_plan(
        owners.customers_by_postcode(read_table(spark, small_dir, "customer_report"))
    )
    assert get_scanned_columns(plan) == {"row_id", "owner_id", "state", "p_code"}
    assert "partial_min_by" in plan and "Sort" not in plan and "Window" not in plan


def test_ledger_report_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(ledger.approx_purchase_quantiles(spark, small_dir))
    assert "EqualTo(entry_type,Purchase)" in plan
    assert get_scanned_columns(plan) == {
        "branch",
        "source",
        "payout_date",
        "entry_type",
        "gross_amount",
    }
    assert count_shuffles(plan) == 1


def test_cleaning_uses_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_query_plan(exports.clean_ebay_transactions(spark, small_dir))
    assert "Python" not in plan and count_shuffles(plan) == 0


def test_top_customers_applies_window_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 20, Partial" in get_query_plan(
        ledger.top_customers(spark, small_dir)
    )


def test_ledger_feed_filter_uses_partition_pruning(spark, small_dir, tmp_path):
    stored_ledger = import_history(
        spark, read_table(spark, small_dir, "ledger_history"), str(tmp_path)
    )
    plan = get_query_plan(
        stored_ledger.read().filter("branch = 'North' AND source = 'eBay'")
    )
    assert re.search(r"PartitionFilters: .*North.*eBay", plan)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_hot_key_is_salted_without_adaptive_execution(spark, configure, hot_side):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    sides = [spark.range(400_000 if side == hot_side else 1) for side in (0, 1)]
    left_df, right_df = (
        df.selectExpr(f"id AS id{n}", "id < 0 AS key") for n, df in enumerate(sides)
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"]).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [size for _, size in joined_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 200_000


def test_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    df = spark.range(0, 40_000, 1, 8).withColumn("key", F.expr("if(id % 3 > 0, 0, id)"))
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 40_000
    assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df)
