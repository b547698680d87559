"""Test geometry builders. A shape is a list of polygons, each a list of rings of (x, y) points."""

import json
import math
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df, load_table


def ring(*vertices: tuple) -> list:
    return [*vertices, vertices[0]]


def box(x0: float, y0: float, x1: float, y1: float) -> list:
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def polygon(*rings: list) -> str:
    return to_text([list(rings)])


def to_text(shape: list) -> str:
    if len(shape) == 1:
        return json.dumps({"type": "Polygon", "coordinates": shape[0]})
    return json.dumps({"type": "MultiPolygon", "coordinates": shape})


def from_text(geometry_json: str | None) -> list | None:
    try:
        geometry = json.loads(geometry_json)
        coordinates = geometry["coordinates"]
        parts = {"Polygon": [coordinates], "MultiPolygon": coordinates}[
            geometry["type"]
        ]
        shape = [
            [[(p[0] + 0.0, p[1] + 0.0) for p in points] for points in part]
            for part in parts
        ]
    except (TypeError, ValueError, LookupError):
        return None
    return shape if any(points for part in shape for points in part) else None


def feature(geometry: str | None, **properties) -> dict:
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": json.loads(geometry or "null"),
    }


def feature_collection(*features: dict) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def moved(shape: list, dx: float, dy: float, scale: float = 1.0) -> list:
    return [
        [[(dx + x * scale, dy + y * scale) for x, y in r] for r in part]
        for part in shape
    ]


def layer(spark: SparkSession, geometries: list[str | None]) -> DataFrame:
    """Create a DataFrame of GeoJSON geometries, using the list index as `row_id`."""
    return create_df(
        spark, "row_id bigint, geometry_json string", enumerate(geometries)
    )


def load_texts(data_dir: str, table: str) -> dict[int, str | None]:
    return {
        row["row_id"]: row["geometry_json"]
        for row in load_table(data_dir, table).to_pylist()
    }


def load_shapes(data_dir: str, table: str) -> dict[int, list]:
    shapes = {
        row_id: from_text(text) for row_id, text in load_texts(data_dir, table).items()
    }
    return {row_id: shape for row_id, shape in shapes.items() if shape}


def random_grid_ring(rng: Random, size: int) -> list:
    """Generate a box or arbitrary ring on an integer grid, so edges often touch or are collinear."""
    if rng.random() < 0.5:
        (x0, x1), (y0, y1) = (rng.sample(range(size + 1), 2) for _ in "xy")
        return box(x0, y0, x1, y1)
    num_vertices = rng.choice([3, 3, 3, 4, 5])
    return ring(
        *[(rng.randint(0, size), rng.randint(0, size)) for _ in range(num_vertices)]
    )


def random_grid_shape(rng: Random, size: int = 6) -> list:
    """Generate a random shape that may have holes or multiple parts and is often invalid."""
    shape = []
    for _ in range(rng.choice([1, 1, 2])):
        holes = [
            random_grid_ring(rng, size) for _ in range(rng.choice([0, 0, 1, 1, 2]))
        ]
        use_large_shell = holes and rng.random() < 0.8
        shell = (
            box(-1, 0, size + 1, size + 1)
            if use_large_shell
            else random_grid_ring(rng, size)
        )
        shape.append([shell, *holes])
    return shape


def random_radial_ring(
    rng: Random, radius: float, jitter: float, num_vertices: int
) -> list:
    """Generate a simple ring around the origin whose radius varies by up to `jitter`."""
    polar_coords = [
        (radius + rng.uniform(-jitter, jitter), math.tau * i / num_vertices)
        for i in range(num_vertices)
    ]
    return ring(
        *[(r * math.cos(angle), r * math.sin(angle)) for r, angle in polar_coords]
    )
