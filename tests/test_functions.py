from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.shapes import box, layer, polygon, to_text
from tests.support.tables import create_df
from tillmap.functions import dates, labels, money
from tillmap.functions.columns import lookup
from tillmap.plans.maps.boundaries import measure_features


@pytest.fixture
def check(spark) -> Callable:
    def assert_column_results(
        column_fn: Callable, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = create_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return assert_column_results


def test_two_digit_years_pivot_at_69(check):
    valid = {
        "05-Oct-24": date(2024, 10, 5),
        "5-OCT-24": date(2024, 10, 5),
        "29-feb-00": date(2000, 2, 29),
        "31-Dec-68": date(2068, 12, 31),
        "01-Jan-69": date(1969, 1, 1),
    }
    invalid = [
        None,
        "--",
        "30-Feb-24",
        "5-October-24",
        "5-Oct-2024",
        " 5-Oct-24",
        "5-Oct-24\n",
    ]
    check(dates.short_year_date, valid | dict.fromkeys(invalid))


def test_day_first_dates(check):
    valid = {"3/4/2024": date(2024, 4, 3), "13/12/2024": date(2024, 12, 13)}
    invalid = [None, "", "12/13/2024", "3/4/24", "2024-04-03", "003/4/2024"]
    check(dates.day_first_date, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_iso_date_parsing_ignores_time_zones(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = [
        "2024-10-05",
        "2024-10-05 01:00:00 +1100",
        "2024-10-05T23:59:59Z",
        "10/5/2024",
    ]
    invalid = [None, "2024-10-5", "2024-02-30", "2024", "2024-10-05x", "13/5/2024"]
    expected = dict.fromkeys(valid, date(2024, 10, 5)) | dict.fromkeys(invalid)
    check(dates.iso_or_month_first_date, expected)


def test_parse_amount_accepts_plain_decimals_and_rounds_to_four_places(check):
    valid = {
        " 1,200.50 ": "1200.5",
        "+.5": "0.5",
        "7.": "7",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        None,
        "",
        "--",
        ".",
        "AU $42.50",
        "(18.00)",
        "1e3",
        "1.2.3",
        "\t1",
        "٣",
        "9" * 15,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    check(money.parse_amount, expected | dict.fromkeys(invalid))


def test_to_money_rounds_off_floating_point_error(check):
    expected = {-14.530000000000001: Decimal("-14.53"), 1.00005: Decimal("1.0001")}
    invalid = dict.fromkeys([None, 1e14, float("inf"), float("nan")])
    check(money.to_money, expected | invalid, "double")


def test_classify_entry_defaults_to_fee(check):
    fees = dict.fromkeys(["order", "Order ", None], "Fee")
    expected = {"Order": "Purchase", "Refund": "Refund"} | fees
    check(lambda value: labels.classify_entry(value, ["Order"], ["Refund"]), expected)


def test_customer_key_normalises_case_and_spaces(check):
    missing_names = dict.fromkeys([None, "", "  ", "--", " -- "])
    check(labels.customer_key, {"  Zoë   EXAMPLE ": "zoë example"} | missing_names)


def test_categories_are_upper_cased_but_not_trimmed(check):
    expected = {"ktm": "KTM", "KTM ": "NONE", "Other": "NONE", None: "NONE"}
    check(lambda value: labels.recode_category(value, ["KTM"], "NONE"), expected)


def test_strip_id_prefix_requires_prefix_followed_by_digits(check):
    malformed = dict.fromkeys(
        [None, "NSW", "nsw1", "NSW1a", "VIC12", "NSW12\n", "NSW٣"]
    )
    check(
        lambda value: labels.strip_id_prefix(value, "NSW"),
        {"NSW0012": "0012"} | malformed,
    )


def test_lookup_returns_null_for_unknown_key(check):
    check(
        lambda value: lookup(value, {"a": 1, "b": 2}),
        {"a": 1, "b": 2, "c": None, None: None},
    )


def test_area_and_centroid_exclude_holes(spark):
    geometries = [
        polygon(box(0, 0, 4, 4)[::-1], box(1, 1, 2, 3)),
        to_text([[box(0, 0, 1, 1)], [box(2, 0, 3, 1)]]),
        polygon([(0, 0), (3, 4), (0, 0)]),
        "null",
    ]
    assert [
        row[1:] for row in sorted(measure_features(layer(spark, geometries)).collect())
    ] == [
        (14, 22, pytest.approx(29 / 14), 2, 0, 0, 4, 4),
        (2, 8, 1.5, 0.5, 0, 0, 3, 1),
        (0, 10, None, None, 0, 0, 3, 4),
        (None,) * 8,
    ]
