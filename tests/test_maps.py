"""Test the customer and territory map rules on synthetic localities and owners."""

import json

from tests.support.comparing import collect_sorted
from tests.support.shapes import box, polygon
from tests.support.tables import write_tables
from tillmap.queries import boundaries, customers, territories
from tillmap.sources.versions import get_latest_output_folder


def strip(west: float, east: float) -> str:
    return polygon(box(west, 0, east, 1))


def test_density_deduplicates_owners_but_dominant_franchise_counts_all_rows(
    spark, tmp_path
):
    owners = [
        (1, "NSW", 2000, "ktm"),
        (1, "NSW", 2000, "KTM"),
        (2, "NSW", 2000, "BMW"),
        (3, "VIC", 3000, "BMW"),
        (3, "NSW", 2010, "KTM"),
        (4, "NSW", 2010, "Kawasaki"),
        (None, "NSW", 2020, "Other"),
        (None, "NSW", 2020, None),
        (5, "NSW", 2020, "BMW"),
        (6, "NSW", None, "BMW"),
    ]
    postcodes = [
        (2000, "NSW"),
        (2010, "NSW"),
        (2020, "NSW"),
        (2030, "NSW"),
        (3000, "VIC"),
    ]
    data_dir = write_tables(
        tmp_path,
        customer_report=[(n, row[0], None, *row[1:]) for n, row in enumerate(owners)][
            ::-1
        ],
        postcodes=[(code, code, "ALPHA", state) for code, state in postcodes],
        suburb_boundaries=[
            (1, "1", None, "ALPHA", strip(0, 1)),
            (2, "2", None, "alpha", strip(1, 2)),
        ],
        lga_boundaries=[(1, "A", "ALL", strip(0, 2))],
    )
    density_df = customers.customer_density(spark, data_dir, str(tmp_path / "layer"))
    counts = dict(collect_sorted(density_df, "postcode", "postcode_count"))
    assert counts == {2000: 2, 2010: 1, 2020: 2, 2030: 0, None: 0}
    output_df = spark.read.parquet(
        get_latest_output_folder(spark, str(tmp_path / "layer"))
    )
    geometry = output_df.filter("suburb_id = 2").first().geometry_json
    assert json.loads(geometry) == json.loads(strip(1, 2))

    dominant = dict(
        collect_sorted(
            customers.dominant_franchise(spark, data_dir), "postcode", "franchise"
        )
    )
    assert dominant == {
        2000: "KTM",
        2010: "KAWASAKI",
        2020: "NONE",
        2030: "NONE",
        None: "NONE",
    }
    vic_df = customers.dominant_franchise(spark, data_dir, state="VIC", brands=["BMW"])
    assert dict(collect_sorted(vic_df, "postcode", "franchise")) == {
        3000: "BMW",
        None: "NONE",
    }


LGAS = [(n, None, name, strip(10 * n, 10 * n + 10)) for n, name in enumerate("ABCD")]
LOCALITIES = [
    (1, None, None, "TWIN", strip(1, 2)),
    (2, None, None, "BORDER", strip(9, 11)),
    (3, None, None, "EDGE", strip(19, 21)),
    (4, None, None, "LOST", strip(22, 23)),
    (5, None, None, "TWIN", strip(31, 32)),
    (6, None, None, "FAR", strip(32, 33)),
    (7, None, None, "PARK", strip(3, 4)),
]
LISTS = [
    ("St Peters", "A"),
    ("Hornsby", "B"),
    ("excluded_lgas", "C"),
    ("excluded_localities", "PARK"),
]


def test_tile_partitions_match_reported_feature_counts(spark, small_dir, tmp_path):
    tiles_df = boundaries.map_tile_export(spark, small_dir, str(tmp_path))
    for zoom, x, y, n_features, _ in tiles_df.collect():
        folder = tmp_path / f"version=0/features/zoom={zoom}/tile_x={x}/tile_y={y}"
        lines = [
            line
            for file in folder.glob("part-*")
            for line in file.read_text().splitlines()
        ]
        assert (
            len({json.loads(line)["id"] for line in lines}) == len(lines) == n_features
        )
