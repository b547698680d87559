"""Points, boxes and line segments whose coordinates are columns.

Each is stored as a few plain columns, such as `x1`, `y1`, `x2` and `y2`. Where a row holds two of
a kind, a prefix tells their columns apart.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]
SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]


@dataclass(frozen=True, eq=False)
class Box:
    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Box":
        return cls(*[F.col(prefix + name) for name in BBOX_COLUMNS])

    def columns(self, prefix: str = "") -> dict[str, Column]:
        return {prefix + name: getattr(self, name) for name in BBOX_COLUMNS}

    def widened(self, margin: float) -> "Box":
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    def meets(self, other: "Box") -> Column:
        """Whether the boxes share a point."""
        abreast = (self.ymin <= other.ymax) & (other.ymin <= self.ymax)
        return (self.xmin <= other.xmax) & (other.xmin <= self.xmax) & abreast


@dataclass(frozen=True, eq=False)
class Point:
    x: Column
    y: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Point":
        return cls(F.col(prefix + "x"), F.col(prefix + "y"))

    def columns(self) -> dict[str, Column]:
        return {"x": self.x, "y": self.y}

    @cached_property
    def struct(self) -> Column:
        """The point as one value, which compares by x and then by y."""
        return F.struct(self.x.alias("x"), self.y.alias("y"))

    @property
    def box(self) -> Box:
        return Box(self.x, self.y, self.x, self.y)


@dataclass(frozen=True, eq=False)
class Segment:
    start: Point
    end: Point

    @classmethod
    def named(cls, prefix: str = "") -> "Segment":
        x1, y1, x2, y2 = (F.col(prefix + name) for name in SEGMENT_COLUMNS)
        return cls(Point(x1, y1), Point(x2, y2))

    def columns(self, prefix: str = "") -> dict[str, Column]:
        values = (self.start.x, self.start.y, self.end.x, self.end.y)
        return {prefix + name: value for name, value in zip(SEGMENT_COLUMNS, values)}

    @property
    def ends(self) -> tuple[Point, Point]:
        return self.start, self.end

    @cached_property
    def dx(self) -> Column:
        return self.end.x - self.start.x

    @cached_property
    def dy(self) -> Column:
        return self.end.y - self.start.y

    @cached_property
    def box(self) -> Box:
        xs = (self.start.x, self.end.x)
        ys = (self.start.y, self.end.y)
        return Box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))

    def reversed(self) -> "Segment":
        return Segment(self.end, self.start)

    def is_near(self, box: Box) -> Column:
        """Whether the segment's own box meets the given one, decided by its end where possible."""
        start, end = self.ends
        return (
            ((end.x <= box.xmax) | (start.x <= box.xmax))
            & ((end.x >= box.xmin) | (start.x >= box.xmin))
            & ((end.y <= box.ymax) | (start.y <= box.ymax))
            & ((end.y >= box.ymin) | (start.y >= box.ymin))
        )

    def side_of(self, point: Point) -> Column:
        """Positive if the point lies left of the segment's line, negative if right, 0 if on it."""
        return self.dx * (point.y - self.start.y) - self.dy * (point.x - self.start.x)

    def holds(self, point: Point, margin: float = 0.0) -> Column:
        """Whether the point lies on the segment, give or take the margin."""
        in_line = (
            F.abs(self.side_of(point)) <= (F.abs(self.dx) + F.abs(self.dy)) * margin
        )
        return self.box.meets(point.box.widened(margin)) & in_line

    def ends_at(self, point: Point) -> Column:
        return point.struct.isin(self.start.struct, self.end.struct)

    def separates(self, other: "Segment") -> Column:
        """1 if the ends of `other` lie on either side of this line, 0 if one is on it, else -1."""
        return -F.sign(self.side_of(other.start)) * F.sign(self.side_of(other.end))

    def crosses(self, other: "Segment") -> Column:
        """Whether the segments cross at a point inside both."""
        return (self.separates(other) > 0) & (other.separates(self) > 0)

    def touches(self, other: "Segment") -> Column:
        """Whether two segments whose boxes meet share a point."""
        return (self.separates(other) >= 0) & (other.separates(self) >= 0)

    def common_box(self, other: "Segment") -> Box:
        one, two = self.box, other.box
        lows = F.greatest(one.xmin, two.xmin), F.greatest(one.ymin, two.ymin)
        return Box(*lows, F.least(one.xmax, two.xmax), F.least(one.ymax, two.ymax))

    def runs_along(self, other: "Segment") -> Column:
        """Whether two segments that touch have more than one point in common."""
        common = self.common_box(other)
        in_line = (self.side_of(other.start) == 0) & (self.side_of(other.end) == 0)
        return in_line & ((common.xmin < common.xmax) | (common.ymin < common.ymax))

    def at(self, fraction: Column | float) -> Point:
        return Point(
            self.start.x + self.dx * fraction, self.start.y + self.dy * fraction
        )

    def x_at(self, y: Column) -> Column:
        """Where the line of a segment that is not level reaches the height `y`."""
        return self.start.x + F.try_divide(self.dx * (y - self.start.y), self.dy)

    def fraction_to(self, point: Point) -> Column:
        """How far along the segment, from 0 to 1, its nearest point to the given one lies."""
        along = (point.x - self.start.x) * self.dx + (point.y - self.start.y) * self.dy
        fraction = F.try_divide(along, self.dx * self.dx + self.dy * self.dy)
        return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))

    def distance_to(self, point: Point) -> Column:
        nearest = self.at(self.fraction_to(point))
        return F.hypot(point.x - nearest.x, point.y - nearest.y)

    def crossing_with(self, other: "Segment") -> Point:
        """The point at which two segments cross, if they do."""
        from_start = other.side_of(self.start)
        from_end = other.side_of(self.end)
        return self.at(F.try_divide(from_start, from_start - from_end))
