"""GeoJSON loading tests. All GeoJSON content, including malformed input, is synthetic."""

import json

import pytest

from tests.support.comparing import collect_sorted
from tests.support.shapes import box, feature_collection, feature, polygon, to_text
from tests.support.tables import write_files
from tillmap.plans.uploads import load_features

SQUARE = polygon(box(151.1, -34.25, 151.30000000000001, -34))


def test_loads_one_row_per_feature(spark, tmp_path):
    features = [
        feature(SQUARE, id=12, name='Zoë "Q"'),
        feature(
            to_text([[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(10, -1, 11, 1)]]),
            id="007",
        ),
        feature('{"type": "Point", "coordinates": [1, 2]}', id=None),
        {"geometry": None, "properties": None, "type": "Feature"},
    ]
    file_contents = {
        "good.json": json.dumps(
            json.loads(feature_collection(*features)), indent=2, sort_keys=True
        ),
        "none.geojson": feature_collection(),
        "cut.json": feature_collection(*features)[:-2],
        "trailing.json": feature_collection(*features) + " x",
        "empty.json": "",
        "other.json": '{"features": 3}',
    }
    loaded = load_features(
        spark, write_files(tmp_path / "in", file_contents), str(tmp_path / "out")
    )
    rows = loaded.rows.drop("geometry_json").orderBy("feature_no").collect()
    assert [row[:3] for row in rows] == [
        ("good.json", 0, {"id": "12", "name": 'Zoë "Q"'}),
        ("good.json", 1, {"id": "007"}),
        ("good.json", 2, {"id": None}),
        ("good.json", 3, None),
    ]
    assert [row[3:] for row in rows] == [
        ("Polygon", 1, 1, 5, 151.1, -34.25, 151.30000000000001, -34),
        ("MultiPolygon", 2, 3, 15, 0, -1, 11, 9),
        ("Point", *[None] * 7),
        (None,) * 8,
    ]
    assert collect_sorted(loaded.problems) == [
        ("cut.json", None, "unreadable_file"),
        ("empty.json", None, "unreadable_file"),
        ("good.json", 2, "not_a_polygon"),
        ("other.json", None, "unreadable_file"),
        ("trailing.json", None, "unreadable_file"),
    ]
