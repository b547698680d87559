"""Compute shared boundary lengths and intersection areas for pairs of polygons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.planar import Box, Segment
from tillmap.operators.joins import null_safe_join
from tillmap.operators.spatial.chains import explode_segments
from tillmap.operators.spatial.join import (
    ORDERED_PAIR_EXPRS,
    SHAPE_PAIR_KEY,
    find_contacts,
)
from tillmap.sources.scratch import materialize

_LINE_KEY = ["steep", "slope", "intercept"]


def find_shared_borders(chains: DataFrame) -> DataFrame:
    """Return the intersecting shape pairs within one layer and their boundary's `shared_length`.

    A shape with duplicates is also paired with itself and shares its entire boundary.
    """
    segment_pairs, nested_pairs = find_contacts(chains)
    a = Segment.named("a_")
    b = Segment.named("b_")
    segment = Segment.named()
    shared_intervals = segment_pairs.select(
        *SHAPE_PAIR_KEY, *_to_line_interval(a, a.common_box(b), a.runs_along(b))
    )
    self_intervals = explode_segments(chains.filter("copies > 1")).select(
        "shape", "shape", *_to_line_interval(segment, segment.box, F.lit(True))
    )
    intervals = shared_intervals.union(self_intervals).unionByName(
        nested_pairs, allowMissingColumns=True
    )

    # Merge overlapping collinear intervals to avoid double counting where a ring retraces itself.
    line_window = Window.partitionBy(*SHAPE_PAIR_KEY, *_LINE_KEY).orderBy("low")
    previous_max = F.max("high").over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_length = "greatest(high - greatest(low, covered), 0d) * hypot(1, slope)"
    return (
        intervals.selectExpr(*ORDERED_PAIR_EXPRS, *_LINE_KEY, "low", "high")
        .distinct()
        .repartition(*SHAPE_PAIR_KEY)
        .withColumn("covered", previous_max)
        .groupBy(*SHAPE_PAIR_KEY)
        .agg(F.expr(f"nvl(sum({uncovered_length}), 0d) AS shared_length"))
    )


def _to_line_interval(segment: Segment, bounds: Box, condition: Column) -> list[Column]:
    """Express the part of a segment within `bounds` as a line key and a `low` to `high` interval.

    The interval is on the line's dominant axis. All columns are null unless `condition` is true.
    """
    is_steep = F.abs(segment.dy) > F.abs(segment.dx)

    def select_axis(x: Column, y: Column) -> Column:
        return F.when(is_steep, y).otherwise(x)

    start, end = segment.ends
    mid_x = (start.x + end.x) / 2
    mid_y = (start.y + end.y) / 2
    slope = F.try_divide(
        select_axis(segment.dy, segment.dx), select_axis(segment.dx, segment.dy)
    )
    interval_cols = {
        "steep": is_steep,
        "slope": slope,
        "intercept": F.rint(
            (select_axis(mid_y, mid_x) - slope * select_axis(mid_x, mid_y)) * 1e9
        ),
        "low": select_axis(bounds.xmin, bounds.ymin),
        "high": select_axis(bounds.xmax, bounds.ymax),
    }
    return [
        F.when(condition, value).alias(name) for name, value in interval_cols.items()
    ]


def compute_shape_areas(chains: DataFrame) -> DataFrame:
    """Compute the `area` of each `shape`, assuming valid geometry."""
    area = F.expr("sum(turn * ((x1 - west) + (x2 - west)) / 2 * (y2 - y1)) AS area")
    return explode_segments(chains).groupBy("shape").agg(area)


def compute_intersection_areas(
    a_chains: DataFrame, b_chains: DataFrame, shape_pairs: DataFrame
) -> DataFrame:
    """Return `shape_pairs` with each pair's intersection area as `common_area`.

    A polygon is a signed sum of the regions west of its segments. The intersection area is
    therefore a sum over segment pairs with overlapping latitude ranges, so no clipping is needed.
    """
    a, b = Segment.named("a_"), Segment.named("b_")

    def overlaps_y_range(box: Box):
        return lambda segment: (segment.box.ymin < box.ymax) & (
            box.ymin < segment.box.ymax
        )

    a_segments = explode_segments(
        _join_chains_by_latitude(a_chains, b_chains, shape_pairs),
        "a_",
        overlaps_y_range(Box.named("b_")),
    )
    overlap = a.common_box(b)
    x_offsets = explode_segments(a_segments, "b_", overlaps_y_range(a.box)).select(
        *SHAPE_PAIR_KEY,
        (F.expr("a_turn * b_turn") * F.sign(a.dy) * F.sign(b.dy)).alias("sign"),
        (overlap.ymax - overlap.ymin).alias("height"),
        (b.x_at(overlap.ymin) - a.x_at(overlap.ymin)).alias("below"),
        (b.x_at(overlap.ymax) - a.x_at(overlap.ymax)).alias("above"),
    )
    # Mean eastward offset of segment `b` from segment `a`, clamped to 0 where `b` lies to the west.
    mean_offset = """CASE WHEN least(below, above) >= 0 THEN (below + above) / 2
                   WHEN greatest(below, above) <= 0 THEN 0d
                   ELSE pow(greatest(below, above), 2) / abs(below - above) / 2 END"""
    areas = x_offsets.groupBy(*SHAPE_PAIR_KEY).agg(
        F.expr(f"-sum(sign * height * {mean_offset}) AS common_area")
    )
    return shape_pairs.join(areas, SHAPE_PAIR_KEY, "left").fillna({"common_area": 0.0})


def _join_chains_by_latitude(
    a_chains: DataFrame, b_chains: DataFrame, shape_pairs: DataFrame
) -> DataFrame:
    """For each shape pair, return the pairs of chains whose latitude ranges overlap.

    Each shape in `b_chains` is bucketed into latitude bands of its mean chain height, so a small
    shape is joined only to the few chains of a large shape that fall in the same bands.
    """
    a_chains, b_chains = (
        df.toDF(*[f"{side}_{name}" for name in df.columns])
        for side, df in zip("ab", (a_chains, b_chains))
    )
    bands = b_chains.groupBy("b_shape").agg(
        F.expr("greatest(avg(b_ymax - b_ymin), 1e-9) AS band_height"),
        F.expr("min(b_ymin) AS south"),
        F.expr("max(b_ymax) AS north"),
    )
    bands = materialize(bands)

    def explode_to_bands(chains: DataFrame, side: str) -> DataFrame:
        low = f"greatest({side}_ymin, south)"
        high = f"least({side}_ymax, north)"
        band_ids = f"sequence(floor({low} / band_height), floor({high} / band_height))"
        banded = chains.filter(f"{low} < {high}").selectExpr(
            "*", f"explode({band_ids}) AS band"
        )
        return banded.drop("south", "north")

    a_chains = explode_to_bands(
        a_chains.join(shape_pairs.join(bands, "b_shape"), "a_shape"), "a"
    )
    b_chains = explode_to_bands(b_chains.join(bands, "b_shape"), "b").drop(
        "band_height"
    )
    return null_safe_join(a_chains, b_chains, ["b_shape", "band"]).filter(
        """a_ymin < b_ymax AND b_ymin < a_ymax
           AND floor(greatest(a_ymin, b_ymin) / band_height) = band"""
    )
