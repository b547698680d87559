"""Bounding box joins, implemented as equi-joins on the cells of a hierarchical grid.

Boxes are bucketed into levels by size, and each level has a grid with a matching cell size, so both
small urban shapes and large rural ones get few join candidates. A box is a *host* (build row) on
its own level's grid and a *visitor* (probe row) on the grids of larger boxes. A pair is kept only
in the cell containing the lower left corner of the two boxes' intersection, which deduplicates it
without a `distinct` (Dittrich and Seeger, ICDE 2000). Hot cells are salted to handle skew: their
build rows are replicated to several tasks and their probe rows are distributed among those tasks.

Output columns are prefixed with `a_` for one side of the join and `b_` for the other.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.functions.planar import Box, Point
from tillmap.operators.joins import salt_hot_keys
from tillmap.operators.partitioning import find_hot_keys, get_shuffle_partitions

# Broadcast a side if it has at most this many boxes across all grids; otherwise shuffle it.
# The rows joined here are a few hundred bytes each.
BROADCAST_BOXES = 100_000

# Target build rows per task when splitting a cell. A cell's cost is quadratic in its build rows.
HOSTS_PER_TASK = 500

_BOX_SIZE_SQL = "greatest(xmax - xmin, ymax - ymin, 1e-9)"
# Each level spans a 16x size range, so doubles allow fewer than 300 levels; maps use about three.
_LEVEL_SQL = f"int(ceil(log2({_BOX_SIZE_SQL}) / 4))"
_BOXES_PER_CELL_SIDE = 4
_MAX_CELL_ASPECT_RATIO = 1024
_MAX_CELLS_PER_BOX = 64
_PROBE_ROWS_PER_BUILD_ROW = 64
_SAMPLES_PER_HOT_CELL = 50


class _Level(NamedTuple):
    """Box count and cell dimensions for one level on one side of the join.

    `crowded` indicates spatial skew: some cells may be dense enough to need splitting.
    """

    level: int
    boxes: int
    side: str
    cell_width: float
    cell_height: float
    crowded: bool

    def cells_per_box(self, finer: "_Level") -> int:
        """Estimate how many cells a box at this level would cover on a finer level's grid."""
        x_cells = 1 + self.cell_width / finer.cell_width / _BOXES_PER_CELL_SIDE
        y_cells = 1 + self.cell_height / finer.cell_height / _BOXES_PER_CELL_SIDE
        return int(x_cells * y_cells) if self.level > finer.level else 1


class _Grid(NamedTuple):
    """Grid for joining one build level (`host`) to the other side's probe levels (`visitors`)."""

    host: _Level
    visitors: list[_Level]

    @property
    def salts(self) -> int:
        """Number of salts needed to avoid hot cells when a few large boxes cover many small ones."""
        probe_count = sum(level.boxes for level in self.visitors)
        return 1 + probe_count // (self.host.boxes * _PROBE_ROWS_PER_BUILD_ROW)

    def levels_of(self, side: str) -> list[_Level]:
        return [self.host] if side == self.host.side else self.visitors


def join_overlapping_boxes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join each box in `a` to every box in `b` that it overlaps or touches."""
    levels = _merge_sparse_top_levels(
        _collect_levels({"a": a, "b": b}, height=_BOX_SIZE_SQL)
    )
    grids = [
        _Grid(
            build_level,
            [level for level in levels[:i] if level.side != build_level.side],
        )
        for i, build_level in enumerate(levels)
    ]
    return _grid_join(_with_level(a, levels), _with_level(b, levels), grids)


def find_overlapping_pairs(
    boxes: DataFrame, id_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of intersecting boxes with equal `group_cols` exactly once.

    `id_cols` must uniquely identify a box. Every box is also paired with itself.
    """
    build_levels = _merge_sparse_top_levels(
        _collect_levels({"b": boxes}, _BOX_SIZE_SQL, group_cols)
    )
    probe_levels = [level._replace(side="a") for level in build_levels]
    grids = [
        _Grid(build_level, probe_levels[: i + 1])
        for i, build_level in enumerate(build_levels)
    ]
    boxes = _with_level(boxes, build_levels)
    a, b = (
        ", ".join(f"{side}_{name}" for name in ("level", *id_cols)) for side in "ab"
    )
    return _grid_join(boxes, boxes, grids, group_cols).filter(f"({a}) <= ({b})")


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each point (side `a`) to every box that contains it and has equal `group_cols`.

    A point falls in exactly one cell regardless of aspect ratio, so wide, short boxes can use
    wide, short cells.
    """
    point_boxes = points.withColumns(Point.named().box.columns())
    height = f"greatest(ymax - ymin, {_BOX_SIZE_SQL} / {_MAX_CELL_ASPECT_RATIO})"
    levels = _merge_sparse_top_levels(
        _collect_levels({"a": point_boxes, "b": boxes}, height, group_cols)
    )
    probe_levels = [level for level in levels if level.side == "a"]
    grids = [_Grid(level, probe_levels) for level in levels if level.side == "b"]
    return _grid_join(
        _with_level(point_boxes, levels), _with_level(boxes, levels), grids, group_cols
    )


def _collect_levels(
    sides: dict[str, DataFrame], height: str, group_cols: Sequence[str] = ()
) -> list[_Level]:
    """Collect statistics per level and side, sorted by ascending level and then box count."""
    # Detect skew by counting a sample of the boxes in square tiles a few times their size.
    tile_size = f"pow(4, ceil(log2({_BOX_SIZE_SQL}) / 2) + 1)"
    sample_interval = max(2 * HOSTS_PER_TASK // _SAMPLES_PER_HOT_CELL, 1)
    tile_key = ", ".join(
        [
            tile_size,
            f"floor(xmin / {tile_size})",
            f"floor(ymin / {tile_size})",
            *group_cols,
        ]
    )
    sampled_tile = f"if(monotonically_increasing_id() % {sample_interval} = 0, xxhash64({tile_key}), NULL)"
    size_dfs = [
        df.selectExpr(_LEVEL_SQL, f"'{side}'", sampled_tile, _BOX_SIZE_SQL, height)
        for side, df in sides.items()
    ]
    tile_stats = (
        reduce(DataFrame.union, size_dfs)
        .toDF("level", "side", "spot", "width", "height")
        .groupBy("level", "side", "spot")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias(name) for name in ("width", "height")],
        )
    )
    cell_size = [
        F.sum(extent) / F.sum("n") * _BOXES_PER_CELL_SIDE
        for extent in ("width", "height")
    ]
    is_skewed = F.expr(
        f"bool_or(spot IS NOT NULL AND n * {sample_interval} >= {2 * HOSTS_PER_TASK})"
    )
    level_stats = (
        tile_stats.groupBy("level", "side")
        .agg(F.sum("n"), *cell_size, is_skewed)
        .collect()
    )
    return sorted(
        _Level(level, boxes, side, *rest) for level, side, boxes, *rest in level_stats
    )


def _merge_sparse_top_levels(levels: list[_Level]) -> list[_Level]:
    """Merge the coarsest levels into a finer grid if that takes fewer rows than probing them."""
    for max_level in sorted({stats.level for stats in levels}):
        target = max(stats for stats in levels if stats.level == max_level)
        cell_counts = {
            stats: stats.cells_per_box(target)
            for stats in levels
            if stats.level >= max_level
        }
        row_counts = Counter()
        for stats, num_cells in cell_counts.items():
            row_counts[stats.side] += stats.boxes * num_cells
        if (
            max(cell_counts.values()) <= _MAX_CELLS_PER_BOX
            and row_counts.total() <= 3 * target.boxes
        ):
            target = target._replace(
                crowded=any(stats.crowded for stats in cell_counts)
            )
            merged = sorted(
                target._replace(side=side, boxes=n) for side, n in row_counts.items()
            )
            return [stats for stats in levels if stats.level < max_level] + merged
    return levels


def _with_level(boxes: DataFrame, levels: list[_Level]) -> DataFrame:
    max_level = max((stats.level for stats in levels), default=0)
    return boxes.selectExpr("*", f"least({_LEVEL_SQL}, {max_level}) AS level")


def _grid_join(
    a: DataFrame, b: DataFrame, grids: list[_Grid], group_cols: Sequence[str] = ()
) -> DataFrame:
    grids = [grid for grid in grids if grid.visitors]
    box_counts = {
        side: sum(level.boxes for grid in grids for level in grid.levels_of(side))
        for side in "ab"
    }
    smaller_side = min(box_counts, key=box_counts.get)
    use_broadcast = box_counts[smaller_side] <= BROADCAST_BOXES
    max_salts = 1 if use_broadcast else get_shuffle_partitions(a)
    sides = {
        side: _explode_to_cells(df, side, grids, max_salts)
        for side, df in zip("ab", (a, b))
    }
    join_keys = ["grid", "cell_x", "cell_y", *group_cols] + (
        ["salt"] if max_salts > 1 else []
    )
    if any(grid.host.crowded for grid in grids) and (
        salted_sides := _split_hot_cells(sides, join_keys)
    ):
        sides, join_keys, use_broadcast = salted_sides, [*join_keys, "share"], False
    for side, df in sides.items():
        sides[side] = df.toDF(*[f"{side}_{name}" for name in df.columns])
    sides[smaller_side] = sides[smaller_side].hint(
        "broadcast" if use_broadcast else "merge"
    )

    key_conditions = [f"a_{key} = b_{key}" for key in join_keys]
    dedup_conditions = [
        "floor(greatest(a_xmin, b_xmin) / b_cell_width) = b_cell_x",
        "floor(greatest(a_ymin, b_ymin) / b_cell_height) = b_cell_y",
    ]
    intersects = Box.named("a_").meets(Box.named("b_"))
    return sides["a"].join(
        sides["b"], intersects & F.expr(" AND ".join(key_conditions + dedup_conditions))
    )


def _split_hot_cells(
    sides: dict[str, DataFrame], join_keys: list[str]
) -> dict[str, DataFrame] | None:
    """Add a `share` salt column and repartition both sides, or return None if no cell is hot."""
    a_build_keys, b_build_keys = (
        df.filter("is_host").select(join_keys) for df in sides.values()
    )
    hot_cells = find_hot_keys(
        a_build_keys.union(b_build_keys), join_keys, HOSTS_PER_TASK
    )
    if hot_cells is None:
        return None
    # Hot cells are small in bytes but expensive to join, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(hot_cells)
    salted_dfs = salt_hot_keys(*sides.values(), hot_cells, "share")
    return {
        side: df.repartition(num_partitions, *join_keys, "share")
        for side, df in zip(sides, salted_dfs)
    }


def _explode_to_cells(
    boxes: DataFrame, side: str, grids: list[_Grid], max_salts: int
) -> DataFrame:
    """Explode each box into one row per covered cell of its grids, replicating build rows per salt."""
    grid_structs = [
        f"({grid_id}, {grid.host.side == side}, {min(grid.salts, max_salts)},"
        f" {grid.levels_of(side)[0].level}, {grid.levels_of(side)[-1].level},"
        f" {grid.host.cell_width!r}d, {grid.host.cell_height!r}d)"
        for grid_id, grid in enumerate(grids)
    ]
    empty_grid = "(0, false, 1, 1, 0, 1d, 1d)"
    field_names = "grid, is_host, salts, lowest, highest, cell_width, cell_height"
    salt_sql = "explode(if(is_host, sequence(0, salts - 1), array(pmod(hash(xmin, ymin), salts))))"

    def explode_axis(axis: str, size_col: str) -> str:
        return f"explode(sequence(floor({axis}min / {size_col}), floor({axis}max / {size_col})))"

    return (
        boxes.selectExpr(
            "*",
            f"inline(array({', '.join(grid_structs) or empty_grid})) AS ({field_names})",
        )
        .filter("level BETWEEN lowest AND highest")
        .selectExpr("*", f"{explode_axis('x', 'cell_width')} AS cell_x")
        .selectExpr("*", f"{explode_axis('y', 'cell_height')} AS cell_y")
        .selectExpr("*", f"{salt_sql if max_salts > 1 else 0} AS salt")
    )
