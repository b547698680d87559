from tests.support import plain_geometry as plain
from tests.support.graphs import components
from tests.support.shapes import box, load_shapes, polygon
from tests.support.tables import write_tables
from tillmap.plans.maps.rebalancing import rebalance
from tillmap.plans.maps.regions import LocalityGraph
from tillmap.queries.territories import territory_rebalancing

TERRITORIES = ("St Peters", "Hornsby")


def write_locality_grid(folder, rows: list[str], border: int) -> str:
    """Write a locality grid where each digit is a customer count; St Peters ends at x=`border`."""
    cells = [
        (x, y, int(n))
        for y, row in enumerate(rows)
        for x, n in enumerate(row)
        if n != " "
    ]
    customer_postcodes = [
        code for code, (_, _, customers) in enumerate(cells) for _ in range(customers)
    ]
    lga_boxes = (box(-1, -1, border - 0.5, 99), box(border + 0.5, -1, 99, 99))
    return write_tables(
        folder,
        suburb_boundaries=[
            (n, None, None, f"{x},{y}", polygon(box(x, y, x + 1, y + 1)))
            for n, (x, y, _) in enumerate(cells)
        ],
        postcodes=[(n, n, f"{x},{y}", "NSW") for n, (x, y, _) in enumerate(cells)],
        customer_report=[
            (n, n, None, "NSW", code) for n, code in enumerate(customer_postcodes)
        ],
        lga_boundaries=[
            (n, None, TERRITORIES[n], polygon(lga_box))
            for n, lga_box in enumerate(lga_boxes)
        ],
        territory_lists=[(n, name, name) for n, name in enumerate(TERRITORIES)],
    )


def compute_imbalance(rows: list, column: str) -> float:
    return abs(
        sum(row.customers * (-1) ** TERRITORIES.index(row[column]) for row in rows)
    )


def rebalance_and_validate(spark, data_dir: str) -> list:
    """Return the rebalanced rows, asserting that no region was split and no exclave created."""
    rows = territory_rebalancing(spark, data_dir).collect()
    shapes = load_shapes(data_dir, "suburb_boundaries")
    pairs = plain.find_candidate_pairs(shapes, shapes)
    edges = [
        (a, b) for a, b in pairs if a < b and plain.intersects(shapes[a], shapes[b])
    ]

    def find_regions(column: str, territory: str) -> list[set[int]]:
        members = {row.suburb_row_id for row in rows if row[column] == territory}
        return components(members, [edge for edge in edges if members.issuperset(edge)])

    for territory in TERRITORIES:
        before, after = (
            find_regions(f"territory_{suffix}", territory)
            for suffix in ("before", "after")
        )
        assert all(sum(bool(old & new) for new in after) <= 1 for old in before)
        assert all(any(old & new for old in before) for new in after)
    assert all(
        row.moved == (row.territory_before != row.territory_after) for row in rows
    )
    return rows


def test_prefers_moving_one_high_load_locality_over_many_low_load_ones(spark, tmp_path):
    rows = rebalance_and_validate(
        spark, write_locality_grid(tmp_path, ["1110", "1140", "1114"], border=3)
    )
    assert [row.suburb for row in rows if row.moved] == ["2,1"]


def test_border_moves_until_territories_are_balanced(spark, tmp_path):
    rows = rebalance_and_validate(
        spark, write_locality_grid(tmp_path, ["11111111001"] * 4, border=10)
    )
    assert (
        compute_imbalance(rows, "territory_before"),
        compute_imbalance(rows, "territory_after"),
    ) == (28, 0)
    assert all(row.even for row in rows)


def test_move_includes_localities_it_would_disconnect(spark, tmp_path):
    rows = rebalance_and_validate(
        spark, write_locality_grid(tmp_path, ["3 ", "51", "9 "], border=1)
    )
    assert sorted(row.suburb for row in rows if row.moved) == ["0,0", "0,1"]


def test_new_border_locality_can_move_with_its_subtree(spark):
    # Locality 0 is the underloaded territory. The path to root 9 runs through 1 and 2, not 3 or 5.
    customers = {0: 0.0, 1: 1.0, 2: 1.0, 3: 2.0, 5: 1.0, 9: 5.0}
    edges = [(0, 1), (1, 2), (1, 3), (2, 9), (3, 9), (3, 5)]
    loads_df = spark.createDataFrame(
        list(customers.items()), "node long, customers double"
    )
    loads_df = loads_df.selectExpr(
        "*",
        "int(node = 0) AS rank",
        "node AS suburb_row_id",
        "'' AS suburb",
        "'' AS territory",
    )
    edges = spark.createDataFrame(edges, "a long, b long")
    graph = LocalityGraph(
        localities=loads_df,
        nodes=loads_df.selectExpr("node", "node AS place"),
        links=edges.selectExpr("*", "int(a = 0) AS a_rank", "0 AS b_rank"),
        chains=None,
    )
    rows = rebalance(graph, loads_df).collect()
    assert sorted(row.suburb_row_id for row in rows if row.moved) == [1, 2, 3, 5]
    assert all(row.even for row in rows)


def test_unbalanced_result_is_flagged(spark, tmp_path):
    rows = rebalance_and_validate(
        spark, write_locality_grid(tmp_path, ["91"], border=1)
    )
    assert [(row.moved, row.even) for row in rows] == [(False, False)] * 2


def test_balanced_territories_are_unchanged(spark, tmp_path):
    assert not any(
        row.moved
        for row in rebalance_and_validate(
            spark, write_locality_grid(tmp_path, ["1221"], border=2)
        )
    )


def test_medium_dataset_is_rebalanced_within_tolerance(spark, medium_dir):
    rows = rebalance_and_validate(spark, medium_dir)
    assert compute_imbalance(rows, "territory_after") <= 0.005 * sum(
        row.customers for row in rows
    )
