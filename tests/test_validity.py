from random import Random

from tests.support.comparing import assert_same_rows
from tests.support.plain_geometry import classify_validity
from tests.support.shapes import box, layer, load_texts, polygon, ring, to_text
from tillmap.queries.boundaries import boundary_validation

SHELL = box(0, 0, 8, 8)
# The invalid GeoJSON strings are synthetic test data.
CASES = [
    (None, "missing"),
    ("", "unreadable"),
    ('{"type": "Point", "coordinates": [1, 2]}', "unreadable"),
    ('{"type": "Polygon", "coordinates": [[]]}', "unreadable"),
    (polygon(SHELL)[:-3], "unreadable"),
    (polygon(SHELL) + " and more", "unreadable"),
    (polygon(SHELL[:-1]), "bad_ring"),
    (polygon(SHELL, []), "bad_ring"),
    (polygon(ring((0, 0), (1, 1), (1, 1))), "bad_ring"),
    (polygon(ring((0, 0), (2, 2), (2, 0), (0, 2))), "self_intersection"),
    (polygon(ring((0, 0), (4, 0), (6, 0), (4, 0), (4, 4))), "self_intersection"),
    (polygon(SHELL, box(9, 9, 10, 10)), "bad_hole"),
    (polygon(SHELL, box(0, 1, 2, 2)), "bad_hole"),
    (polygon(SHELL, box(1, 1, 6, 6), box(2, 2, 3, 3)), "bad_hole"),
    (polygon(SHELL, ring((6, 4), (8, 2), (10, 4), (8, 6))), "bad_hole"),
    (to_text([[SHELL], [box(1, 1, 2, 2)]]), "overlapping_polygons"),
    (to_text([[SHELL], [box(8, 0, 9, 8)]]), "overlapping_polygons"),
    (to_text([[SHELL], [box(8, 8, 9, 9)]]), "valid"),
    (to_text([[SHELL, box(1, 1, 6, 6)], [box(2, 2, 3, 3)]]), "valid"),
    (polygon(SHELL, ring((0, 4), (2, 3), (2, 5))), "valid"),
    (polygon([SHELL[0], *SHELL, SHELL[0]][::-1]), "valid"),
]


def test_validates_suburb_and_lga_boundaries(spark, small_dir):
    expected = [
        (layer_name, row_id, classify_validity(geojson))
        for layer_name in ("suburb", "lga")
        for row_id, geojson in load_texts(small_dir, f"{layer_name}_boundaries").items()
    ]
    assert_same_rows(boundary_validation(spark, small_dir).collect(), expected)
