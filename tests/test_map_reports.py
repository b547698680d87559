"""Test the map reports against hand-computed results for a small synthetic town.

LGAs      WEST (St Peters)   | EAST (Hornsby)       HILLS   SEA (excluded)
suburbs   ALPHA         BORDER   DELTA  SHUT   ALPHA  MOOR       REEF         FAR
"""

import json
import math

import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.shapes import box, polygon
from tests.support.tables import write_tables
from tillmap.queries import customers, territories

SUBURBS = [("ALPHA", 1), ("BORDER", 9.5), ("DELTA", 10.5), ("SHUT", 15), ("ALPHA", 31)]
SUBURBS += [("MOOR", 35), ("REEF", 51), ("FAR", 90), ("BLANK", None), ("ALPHA", 1)]
LGAS = [("WEST", 0), ("EAST", 10), ("HILLS", 30), ("SEA", 50), ("GHOST", None)]
POSTCODES = [
    (1, "ALPHA"),
    (1, "ALPHA"),
    (1, "DELTA"),
    (2, "DELTA"),
    (3, "MOOR"),
    (4, "BORDER"),
]
POSTCODES += [(5, "FAR"), (6, "NOWHERE")]
LISTS = [("St Peters", "WEST"), ("Hornsby", "EAST"), ("excluded_lgas", "SEA")]
LISTS += [("excluded_localities", "SHUT"), ("Hornsby", "GHOST"), ("Hornsby", "hills")]
LISTS += [("St Peters", "WEST"), ("Hornsby", "SEA"), ("Nowhere", "EAST")]
REPORT = [
    (1, "NSW", 1, "ktm"),
    (1, "NSW", 2, "BMW"),
    (2, "NSW", 1, "BMW"),
    (3, "VIC", 2, "KTM"),
]
REPORT += [(3, "NSW", 2, "BMW"), (None, "NSW", 2, "BMW "), (None, "NSW", 3, "KTM")]
REPORT += [(owner, "NSW", owner, None) for owner in (5, 6, 7, 8)]
KM2_PER_SQUARE_DEGREE = 111.195**2 * math.cos(math.radians(0.5))


def square(x: float | None, size: float = 1) -> str | None:
    return None if x is None else polygon(box(x, 0, x + size, size))


def add_row_ids(rows) -> list[tuple]:
    return [(n, *row) for n, row in enumerate(rows)]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    sales = [
        ("Purchase", "#1", 10),
        ("Refund", "#1", -3),
        ("Fee", "#1", 1),
        ("Purchase", None, 5),
    ]
    orders = [("#1", None, 1), ("#1", "9", 2), ("#1", "9", 3), (None, "9", 1)]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        suburb_boundaries=add_row_ids(
            (None, f"{name}{x}", name, square(x)) for name, x in SUBURBS
        ),
        lga_boundaries=add_row_ids((None, name, square(x, 10)) for name, x in LGAS),
        postcodes=add_row_ids(
            [*[(*row, "NSW") for row in POSTCODES], (7, "ALPHA", "nsw")]
        ),
        territory_lists=add_row_ids(LISTS),
        customer_report=add_row_ids((owner, None, *rest) for owner, *rest in REPORT),
        ledger_history=add_row_ids(
            ("North", "Shopify", "2024-10-05", entry_type, order, None, gross)
            for entry_type, order, gross in sales
        ),
        shopify_orders=add_row_ids(
            ("North", name, total, None, postcode) for name, total, postcode in orders
        ),
    )


EXPECTED = {
    territories.territory_members: [
        ("St Peters", "ALPHA", 1, False, False),
        ("St Peters", "BORDER", 1, True, False),
        ("Hornsby", "BORDER", 1, True, False),
        ("Hornsby", "DELTA", 1, False, False),
        ("Hornsby", "SHUT", 1, False, True),
    ],
    territories.territory_list_audit: [
        (4, "Hornsby", "GHOST", "not_on_map", None),
        (5, "Hornsby", "hills", "misspelt", "HILLS"),
        (6, "St Peters", "WEST", "repeated", None),
        (7, "Hornsby", "SEA", "excluded", None),
        (8, "Nowhere", "EAST", "unknown_list", None),
    ],
    territories.namesake_conflicts: [(4, "ALPHA", "Other", "St Peters", 0)],
    territories.territory_customer_counts: [
        ("St Peters", "BMW", 1, 1, 0.5),
        ("St Peters", "KTM", 1, 1, 0.5),
        ("Hornsby", "NONE", 1, 1, 1.0),
        ("Unmapped", "NONE", 4, 4, 1.0),
    ],
    customers.lga_franchise_mix: [
        ("WEST", 2, 2, 2, 1, 0, 1, 0, "BMW"),
        ("EAST", 3, 3, 3, 3, 0, 1, 1, "BMW"),
        ("HILLS", 2, 2, 2, 1, 0, 2, 0, "KTM"),
        ("SEA", 1, 0, 0, 0, 0, 0, 0, "NONE"),
    ],
    customers.suburb_customer_shares: [
        ("ALPHA", 1, 1.0),
        ("BORDER", 1, 0.0),
        ("DELTA", 2, 2.0),
        ("MOOR", 1, 0.0),
        ("REEF", 0, 0.0),
        ("SHUT", 0, 0.0),
    ],
    customers.unmapped_postcodes: [
        (5, 1, "outside_lgas"),
        (6, 1, "no_boundary"),
        (7, 1, "not_listed_in_state"),
        (8, 1, "unknown_postcode"),
    ],
    customers.unmapped_suburbs: [
        (3, "SHUT", "no_postcode"),
        (6, "REEF", "no_postcode"),
        (7, "FAR", "outside_lgas"),
        (8, "BLANK", "no_geometry"),
    ],
    customers.franchise_cross_ownership: [
        ("BMW", "BMW", 3, 1.0),
        ("BMW", "KTM", 1, 1 / 3),
        ("KTM", "BMW", 1, 1.0),
        ("KTM", "KTM", 1, 1.0),
        ("NONE", "NONE", 4, 1.0),
    ],
    # The four postcodes have 2, 1, 0 and 0 customers: a mean of 3/4 and a variance of 11/16.
    customers.customer_hotspots: [
        (1, 2, 3, 3, 3 / math.sqrt(11), "neither"),
        (2, 1, 3, 3, 3 / math.sqrt(11), "neither"),
        (3, 0, 1, 0, -3 / math.sqrt(11), "neither"),
        (4, 0, 3, 3, 3 / math.sqrt(11), "neither"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, town, query):
    assert_same_rows(query(spark, town).collect(), EXPECTED[query])


def test_revenue_is_attributed_by_first_order_line_with_total(spark, town):
    revenue_df = territories.territory_revenue(spark, town)
    expected = [("Hornsby", 2, 7), ("Unmapped", 1, 5)]
    assert (
        collect_sorted(revenue_df, "territory", "n_entries", "gross_total") == expected
    )


def test_area_is_deduplicated_and_split_across_postcodes(spark, town):
    rows = collect_sorted(customers.postcode_area_density(spark, town))
    assert [row[1] / KM2_PER_SQUARE_DEGREE for row in rows] == pytest.approx(
        [2.5, 0.5, 1, 1, 1]
    )
    assert [(row[0], row[2], row[4]) for row in rows] == [
        (1, 2, 3),
        (2, 1, 5),
        (3, 0, 1),
        (4, 0, 2),
        (5, 1, 4),
    ]
