"""Load folders of uploaded files with arbitrary schemas into tables, and report invalid input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmap.functions.geometry import (
    bounds,
    count_positions,
    count_rings,
    with_polygons,
)
from tillmap.sources.csv_reader import read_csv_files
from tillmap.sources.geojson import read_features
from tillmap.sources.scratch import self_contained
from tillmap.sources.versions import resolve_current_folder, publish_tables


class LoadResult(NamedTuple):
    """Output tables of a load: the loaded `rows`, and the `problems` by file `path`."""

    rows: DataFrame
    problems: DataFrame


@self_contained
def load_csv_cells(spark: SparkSession, folder: str, output_dir: str) -> LoadResult:
    """Load every well-formed CSV file under `folder` as one row per cell."""
    csv = read_csv_files(spark, resolve_current_folder(spark, folder))
    return LoadResult(
        *publish_tables(spark, output_dir, cells=csv.cells(), problems=csv.malformed())
    )


@self_contained
def load_features(spark: SparkSession, folder: str, output_dir: str) -> LoadResult:
    """Load every FeatureCollection under `folder` as one row per feature, with its size and bounds."""
    geojson = read_features(spark, folder)
    features = with_polygons(geojson.features).select(
        "path",
        F.col("row_id.feature_no").cast("int").alias("feature_no"),
        "properties",
        "geometry_json",
        "geometry_type",
        F.array_size("polygons").alias("n_polygons"),
        count_rings().alias("n_rings"),
        count_positions().alias("n_positions"),
        *bounds(),
    )
    return LoadResult(
        *publish_tables(
            spark, output_dir, features=features, problems=geojson.problems()
        )
    )
