"""End-to-end tests for the CLI. All payments, customers and places are synthetic."""

import json
import re
from pathlib import Path

import pytest

from tests.support.comparing import collect_sorted
from tests.support.exports import NORTH_PAYPAL_FILE, make_paypal_csv, read_stored_days
from tests.support.shapes import box, feature_collection, feature, polygon, ring
from tests.support.tables import write_files
from tillmap.cli import EXIT_FILES_REJECTED, LEDGER_REPORTS, main

NEAR_SQUARE_RING = ring((0, 0), (0.5, -0.0005), (1, 0), (1, 1), (0, 1))
MAP_FILES = {
    "suburbs.json": feature_collection(
        feature(
            polygon(NEAR_SQUARE_RING),
            lc_ply_pid=1,
            loc_pid="NSW0012",
            nsw_loca_2="ALPHA",
        ),
        feature(
            polygon(box(5, 0, 6, 1)), lc_ply_pid=2, loc_pid="VIC1", nsw_loca_2=None
        ),
        feature(polygon(box(0.4, -1, 0.6, -0.5)), lc_ply_pid=3, nsw_loca_2="AT SEA"),
    ),
    "lgas.json": feature_collection(
        feature(
            polygon(box(0.4, -0.1, 0.6, -0.0004)),
            LG_PLY_PID="A",
            NSW_LGA__3="AT THE DENT",
        ),
        feature(polygon(box(4, 0, 7, 2)), LG_PLY_PID="B", NSW_LGA__3="EAST"),
    ),
    "postcodes.csv": "Pcode,Locality,State\n2010,ALPHA,NSW\n2000,ALPHA,NSW\n3000,ALPHA,VIC\n",
    "report.csv": "Franchise,Owner Id,State,P/Code\nktm,1,NSW,2000.0\nBMW,1,NSW,2010\n",
    "lists.csv": "list_name,place\nCoast,AT THE DENT\n",
}
LAYER_ARGS = "--suburbs {0}/suburbs.json --lgas {0}/lgas.json --output {0}/out"
CUSTOMER_MAPS_COMMAND = (
    "customer-maps --postcodes {0}/postcodes.csv --customers {0}/report.csv "
    + LAYER_ARGS
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input files and runs a command, replacing `{0}` with `tmp_path`."""

    def run_command(command: str, files: dict[str, str] | None = None) -> int:
        return main(
            [arg.format(write_files(tmp_path, files or {})) for arg in command.split()]
        )

    return run_command


def read_features(folder: Path) -> list[dict]:
    lines = [
        line for file in folder.glob("part-*") for line in file.read_text().splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda record: record["id"])


def test_ledger_workflow_from_import_to_export(spark, run, tmp_path):
    header = "Payout Date,Type,Description,Customer Name,Gross Amount,Fee Amount,Net Amount\n"
    files = {
        "feeds.csv": "branch,source\nNorth_End,PayPal\n",
        f"old/{NORTH_PAYPAL_FILE}": header
        + "10/5/2024,Purchase,INV-5,Ann,10.0,-1.0000000000000002,9.0\n",
        f"new/drop_1/{NORTH_PAYPAL_FILE}": make_paypal_csv(4, 5, 6),
    }
    ingest_args = "--feeds {0}/feeds.csv --input {0}/new --ledger {0}/ledger"
    ledger_dir = str(tmp_path / "ledger")
    assert run("import-ledger --input {0}/old --ledger {0}/ledger", files) == 0
    assert run("check-uploads --feeds {0}/feeds.csv --input {0}/new") == 0
    assert run(f"update-ledgers {ingest_args}") == 0
    assert (
        run(
            f"ingest-uploads {ingest_args}",
            {f"new/x/{NORTH_PAYPAL_FILE}": make_paypal_csv("junk")},
        )
        == EXIT_FILES_REJECTED
    )
    assert (
        run(
            "watch-drops --checkpoint {0}/state " + ingest_args,
            {f"new/3/{NORTH_PAYPAL_FILE}": make_paypal_csv(7)},
        )
        == 0
    )
    assert read_stored_days(spark, ledger_dir) == [5, 6, 7]
    assert run("ledger-status --ledger {0}/ledger") == EXIT_FILES_REJECTED
    assert run(f"backfill {ingest_args}") == 0
    assert run("compact-ledger --ledger {0}/ledger") == 0

    run("export-ledger --ledger {0}/ledger --output {0}/csv")
    records = [
        f"2024-10-0{day},Purchase,INV-{day},Ann,10.00,-1.00,9.00\n"
        for day in (4, 5, 6, 7)
    ]
    assert (
        tmp_path / "csv/version=0" / NORTH_PAYPAL_FILE
    ).read_text() == header + "".join(records)
    for name in LEDGER_REPORTS:
        assert (
            run(f"ledger-report {name} --ledger {{0}}/ledger --output {{0}}/{name}")
            == 0
        )
    top_customers_df = spark.read.parquet(str(tmp_path / "top-customers/version=0"))
    assert collect_sorted(top_customers_df, "customer", "spend") == [("ann", 40)]


def test_customer_maps_run_spatial_join_before_simplification(spark, run, tmp_path):
    run(CUSTOMER_MAPS_COMMAND, MAP_FILES)
    output_dir = tmp_path / "out/version=0"
    assert collect_sorted(spark.read.parquet(f"{output_dir}/counts")) == [
        (0, "1", "ALPHA", 2010, "A", "AT THE DENT", 0),
        (1, "1", "ALPHA", 2000, "A", "AT THE DENT", 1),
        (2, "2", None, None, "B", "EAST", 0),
    ]
    colors = collect_sorted(
        spark.read.parquet(f"{output_dir}/franchises"),
        "feature_id",
        "franchise",
        "color",
    )
    assert colors == [
        (0, "BMW", "#0166B1"),
        (1, "KTM", "#FF6600"),
        (2, "NONE", "lightgrey"),
    ]
    square = feature(polygon(box(0, 0, 1, 1))) | {"bbox": [0, 0, 1, 1]}
    assert read_features(output_dir / "features")[:2] == [
        square | {"id": "0"},
        square | {"id": "1"},
    ]


@pytest.mark.parametrize(
    ("given", "instead", "message"),
    [
        ("report.csv", "lists.csv", "lists.csv lacks Franchise"),
        ("report.csv", "lgas.json", "found no .csv file"),
        ("suburbs.json", "lgas.json", "lgas.json lacks lc_ply_pid"),
        ("suburbs.json", "nowhere", "nowhere does not exist"),
    ],
)
def test_customer_maps_fail_on_invalid_input(
    run, tmp_path, capsys, given, instead, message
):
    with pytest.raises(SystemExit, match="1"):
        run(CUSTOMER_MAPS_COMMAND.replace(given, instead), MAP_FILES)
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_territory_map_preserves_geometry_and_null_properties(run, tmp_path):
    run(
        f"territory-map {LAYER_ARGS} --lists {{0}}/lists.csv --territories Coast=teal",
        MAP_FILES,
    )
    coast, unassigned = read_features(tmp_path / "out/version=0/features")
    ids = {"lc_ply_pid": "1", "loc_pid": "0012", "LG_PLY_PID": "A"}
    names = {"nsw_loca_2": "ALPHA", "NSW_LGA__3": "AT THE DENT"}
    assert coast == feature(polygon(NEAR_SQUARE_RING), **ids, **names, color="teal") | {
        "id": "0"
    }
    assert [unassigned["properties"][name] for name in ("loc_pid", "color")] == [
        None,
        "rgba(0,0,0,0)",
    ]


def test_long_reports_are_not_truncated(spark, run, tmp_path, capsys):
    files = {"feeds.csv": "branch,source\n"} | {f"new/{n}.csv": "" for n in range(150)}
    run(
        "check-uploads --feeds {0}/feeds.csv --input {0}/new --report-dir {0}/report",
        files,
    )
    assert capsys.readouterr().out.count(".csv,unrecognised") == 150
    assert spark.read.parquet(str(tmp_path / "report/version=0")).count() == 150


def test_load_commands_report_rejected_files(run):
    files = {"in/a.csv": "a\n1", "in/a.json": "{"}
    assert run("load-csv --input {0}/in --output {0}/cells", files) == 0
    assert (
        run("load-geojson --input {0}/in --output {0}/features") == EXIT_FILES_REJECTED
    )


def test_query_command_forwards_supported_options(spark, run, small_dir, tmp_path):
    run(f"query franchise_ranking --input {small_dir} --output {{0}} --brands ktm")
    ranking_df = spark.read.parquet(str(tmp_path / "result/version=0"))
    assert collect_sorted(ranking_df.select("franchise").distinct()) == [
        ("KTM",),
        ("NONE",),
    ]


def test_every_query_is_listed_and_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--list-queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert query_names == re.findall(r"^\*\*`(\w+)`", docs, re.MULTILINE)
