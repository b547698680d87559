"""Test approximate aggregates against exact results, and models against held-out data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import connect_duckdb, collect_sorted
from tests.support.tables import create_df
from tillmap.plans.maps.models import predict_franchises, segment_postcodes
from tillmap.plans.payments.ledger_files import dated_entries
from tillmap.plans.payments.models import backtest_purchase_forecast, fit_fee_schedules
from tillmap.queries import customers, ledger, sql

SHARE_COLUMNS = ["bmw_share", "kawasaki_share", "ktm_share", "none_share"]


def approx_counts(counts):
    return pytest.approx(counts, rel=0.03, abs=2)


def run_reference_sql(statement_name: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.load_statements()[statement_name]).df()


def purchases(statement_name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_sql(statement_name, data_dir).query("entry_type == 'Purchase'")


def create_purchases_df(spark, rows: list[tuple]):
    """Create purchase ledger entries from (branch, day offset, gross, fee) tuples."""
    start = date(2024, 1, 1)
    history = [
        (
            n,
            branch,
            "eBay",
            str(start + timedelta(day)),
            "Purchase",
            None,
            None,
            *amounts,
        )
        for n, (branch, day, *amounts) in enumerate(rows)
    ]
    return dated_entries(create_df(spark, "ledger_history", history))


def test_approx_lga_owners_are_within_tolerance(spark, spoilt_dir):
    crosswalk = (
        run_reference_sql("suburb_geography", spoilt_dir)[["lga", "postcode"]]
        .dropna()
        .drop_duplicates()
    )
    report = (
        run_reference_sql("branded_report", spoilt_dir)
        .query("state == 'NSW'")
        .dropna(subset="owner_id")
    )
    owners = (
        crosswalk.merge(report, left_on="postcode", right_on="p_code")
        .groupby("lga")
        .owner_id
    )
    expected = [(lga, len(ids), approx_counts(ids.nunique())) for lga, ids in owners]
    assert (
        sorted(map(tuple, customers.approx_lga_owners(spark, spoilt_dir).collect()))
        == expected
    )


def test_approx_monthly_and_trailing_year_buyers_are_within_tolerance(spark, large_dir):
    purchases_pdf = purchases("named_entries", large_dir)
    purchases_pdf = purchases_pdf.assign(
        month=purchases_pdf.payout_date.dt.year * 12
        + purchases_pdf.payout_date.dt.month
    )
    by_branch = dict(list(purchases_pdf.groupby("branch")))
    rows = ledger.approx_monthly_buyers(spark, large_dir).collect()
    assert len(rows) == purchases_pdf.groupby(["branch", "month"]).ngroups
    for branch, month_start, n_purchases, *estimates in rows:
        age_months = month_start.year * 12 + month_start.month - by_branch[branch].month
        assert n_purchases == (age_months == 0).sum()
        counts = [
            by_branch[branch].customer[age_months.between(0, lookback)].nunique()
            for lookback in (0, 11)
        ]
        assert estimates == approx_counts(counts)


def test_approx_purchase_quantiles_are_within_rank_tolerance(spark, large_dir):
    purchases_pdf = purchases("dated_entries", large_dir).dropna(subset="gross_amount")
    amounts_by_feed = purchases_pdf.groupby(["branch", "source"]).gross_amount
    rows = ledger.approx_purchase_quantiles(spark, large_dir).collect()
    assert len(rows) == 6 * amounts_by_feed.ngroups
    for branch, source, pct, n, gross in rows:
        amounts = amounts_by_feed.get_group((branch, source))
        min_rank = (amounts < gross).sum() + 1
        max_rank = (amounts <= gross).sum()
        tolerance = 0.001 * n + 1
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_approx_frequent_buyers_finds_all_heavy_hitters_and_no_rare_buyers(
    spark, large_dir
):
    rows = ledger.approx_frequent_buyers(spark, large_dir).collect()
    for source, names in (
        purchases("named_entries", large_dir).groupby("source").customer
    ):
        counts, n = names.value_counts(), len(names)
        frequent_buyers = {row.customer: row for row in rows if row.source == source}
        assert set(counts[counts >= 0.002 * n].index) <= set(frequent_buyers)
        for name, row in frequent_buyers.items():
            assert row.source_purchases == n and counts[name] >= 0.001 * n
            assert abs(row.approx_purchases - counts[name]) <= 0.001 * n


def test_fee_schedule_is_recovered_when_identifiable(spark):
    rows = [("tariff", 0, gross, -0.3 - 0.02 * gross) for gross in (10, 20, 50, 0, -5)]
    rows += [("flat", 0, gross, -1) for gross in (10, 20)]
    rows += [("one price", 0, 10, fee) for fee in (1, 2)]
    schedules_df = fit_fee_schedules(create_purchases_df(spark, rows)).drop("source")
    assert collect_sorted(schedules_df) == [
        ("flat", 2, 1, 0, None),
        ("one price", 2, None, None, None),
        ("tariff", 3, pytest.approx(0.3), pytest.approx(0.02), pytest.approx(1)),
    ]


def test_forecast_outperforms_recent_mean_baseline(spark, large_dir):
    result = ledger.payout_forecast(spark, large_dir).toPandas()
    purchases_pdf = purchases("dated_entries", large_dir)
    age_days = (purchases_pdf.payout_date.max() - purchases_pdf.payout_date).dt.days
    assert result.actual_purchases.sum() == (age_days < 28).sum()
    squared_errors = (
        result[["forecast", "baseline"]]
        .sub(result.actual_purchases, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast <= 0.8 * squared_errors.baseline


def test_forecast_has_no_leakage_from_test_period(spark):
    history = [
        ("steady", day, 1, 0) for day in range(56) for _ in range(4 if day % 7 else 0)
    ]
    history += [("ended", 1, 1, 0), ("ended", 58, 1, 0), ("new", 83, 1, 0)]
    low_volume_df, high_volume_df = (
        backtest_purchase_forecast(
            create_purchases_df(spark, history + [("steady", 83, 1, 0)] * n)
        )
        for n in (1, 500)
    )
    columns = ["branch", "payout_date", "baseline", "forecast"]
    assert collect_sorted(low_volume_df, *columns) == collect_sorted(
        high_volume_df, *columns
    )
    day_counts_df = low_volume_df.groupBy("branch", "baseline").count()
    assert collect_sorted(day_counts_df) == [("ended", 0, 3), ("steady", 24 / 7, 28)]
    steady_forecasts = [
        row.forecast
        for row in sorted(low_volume_df.where("branch = 'steady'").collect())
    ]
    assert steady_forecasts == pytest.approx([0, 4, 4, 4, 4, 4, 4] * 4, abs=0.1)


def test_segments_converge_deterministically_and_fit_no_worse_than_dominant_franchise(
    spark, large_dir
):
    result = (
        customers.postcode_segments(spark, large_dir).orderBy("postcode").toPandas()
    )
    votes = run_reference_sql("stream_dominant_franchise", large_dir).query(
        "total_votes >= 10"
    )
    votes = votes.sort_values("postcode", ignore_index=True)
    assert result.votes.tolist() == votes.total_votes.tolist()

    shares = result[SHARE_COLUMNS]
    centroids = result.groupby("segment")[SHARE_COLUMNS].mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result.segment)
    ]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    baseline_residuals = shares - shares.groupby(votes.franchise).transform("mean")
    assert (assigned_distances**2).sum() <= baseline_residuals.pow(2).sum().sum() + 1e-9
    rerun = customers.postcode_segments(spark, large_dir).orderBy("postcode").toPandas()
    assert rerun.equals(result)


def test_segmentation_excludes_postcodes_below_min_votes(spark):
    rows = [(n, n, None, "NSW", 2000 + n // 10) for n in range(19)]
    segments_df = segment_postcodes(create_df(spark, "customer_report", rows))
    assert collect_sorted(segments_df, "postcode", "none_share", "distance") == [
        (2000, 1, 0)
    ]


def test_prediction_accuracy_meets_postcode_mode_baseline(spark, spoilt_dir):
    report = run_reference_sql("branded_report", spoilt_dir)
    labelled = report.dropna(subset="franchise")
    held_out, training = (
        labelled[(labelled.row_id % 5 == 0) == is_test] for is_test in (True, False)
    )
    postcode_modes = training.groupby("p_code").brand.agg(
        lambda brands: brands.mode()[0]
    )
    baseline = held_out.p_code.map(postcode_modes).fillna(training.brand.mode()[0])

    result = customers.franchise_prediction(spark, spoilt_dir).toPandas()
    test_rows = result.query("role == 'test'")
    assert dict(zip(test_rows.row_id, test_rows.actual)) == dict(
        zip(held_out.row_id, held_out.brand)
    )
    assert len(result) == len(report) - len(training)
    assert result.confidence.between(0.25, 1).all()
    assert (test_rows.predicted == test_rows.actual).mean() >= (
        baseline == held_out.brand
    ).mean() - 0.01


def test_owner_brand_history_outweighs_postcode_in_predictions(spark):
    brands = Random(1).choices(["BMW", "ktm", "Other"], k=60)
    rows = [(n, n // 5, None, None, 2000, brands[n // 5]) for n in range(300)] + [
        (301,)
    ]
    result = predict_franchises(
        create_df(spark, "customer_report", rows), F.col("row_id") % 5 == 0
    )
    assert result.where("predicted = actual").count() == 60
    assert (
        result.where(
            "role = 'fill' AND predicted IS NOT NULL AND confidence > 0"
        ).count()
        == 1
    )
