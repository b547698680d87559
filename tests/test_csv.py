"""CSV reader and writer tests. All CSV content, including malformed input, is synthetic."""

import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.plain_csv import parse_cells, parse_csv
from tests.support.plans import get_query_plan
from tests.support.tables import create_df, write_files
from tillmap.plans.uploads import load_csv_cells
from tillmap.sources.csv_reader import read_csv_files, read_csv_table
from tillmap.sources.csv_writer import write_csv_files
from tillmap.sources.files import MalformedFileError
from tillmap.sources.tables import MissingColumnError

EDGE_CASE_VALUES = [
    "",
    "NA",
    " x ",
    'say "hi"',
    '"',
    "a,b",
    "1\n2",
    "\n\n",
    "1\r\n2",
    '",\n"',
    "é#\\",
]


def quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def random_csv(rng: Random, n_records: int) -> str:
    fields = [
        *map(quoted, EDGE_CASE_VALUES),
        "",
        "plain",
        '5" pipe',
        "null",
        quoted("long\n" * 40),
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(n_records)
    ]
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in ["a,b,c", *lines])


def assert_cells_match_reference(
    spark, folder: Path, file_contents: dict[str, str]
) -> None:
    cells_df, errors_df = load_csv_cells(
        spark, write_files(folder / "in", file_contents), str(folder / "out")
    )
    expected = [
        (path, *cell)
        for path, text in file_contents.items()
        for cell in parse_cells(text)
    ]
    expected_errors = {path: parse_csv(text)[0] for path, text in file_contents.items()}
    assert dict(errors_df.collect()) == {
        path: reason for path, reason in expected_errors.items() if reason
    }
    assert_same_rows(cells_df.collect(), expected)


def test_quoting_padding_and_null_tokens(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}"a",b\r\n\r\n"x,""y""\nz", 5" \r\n"NA"\nnan ,\n\n""'
    cells_df = read_csv_files(spark, write_files(tmp_path, {"f.csv": text})).cells()
    assert collect_sorted(cells_df, "record_no", "column_name", "cell") == [
        (1, "a", 'x,"y"\nz'),
        (1, "b", ' 5" '),
        (2, "a", None),
        (2, "b", None),
        (3, "a", "nan "),
        (3, "b", None),
        (4, "a", None),
        (4, "b", None),
    ]


def test_rejects_only_malformed_files(spark, tmp_path):
    file_contents = {
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "cut.csv": 'a,b\n1,"never closed\n2,3\n',
        "deep/wide (1).csv": "a,b\n1,2\n1,2,3\n",
        "deep/50% + more.csv": "a,b\n1,2\n",
        "header.csv": "a,b",
    }
    csv_files = read_csv_files(spark, write_files(tmp_path, file_contents))
    assert dict(csv_files.malformed().collect()) == {
        "empty.csv": "no_header",
        "blank.csv": "no_header",
        "cut.csv": "unclosed_quote",
        "deep/wide (1).csv": "overlong_record",
    }
    assert {path for (path,) in collect_sorted(csv_files.cells(), "path")} == {
        "deep/50% + more.csv"
    }


def test_random_input_matches_reference_parser(spark, tmp_path):
    rng = Random(1)
    tokens = ['"', '"', ",", "\n", "\r\n", "x", "NA"]
    file_contents = {
        f"{n}.csv": "a,b,c\n" + "".join(rng.choices(tokens, k=14)) for n in range(300)
    }
    assert_cells_match_reference(spark, tmp_path, file_contents)


def test_very_long_fields_and_records(spark, tmp_path):
    text = 'a "b",\n' * 100_000
    file_contents = {
        "long.csv": f"a\n{quoted(text)}",
        "wide.csv": "a\n" + ",".join(['"x"'] * 100_000),
    }
    csv_files = read_csv_files(
        spark, write_files(tmp_path, file_contents | {"one line.csv": '""' * 100_000})
    )
    assert collect_sorted(csv_files.malformed()) == [("wide.csv", "overlong_record")]
    assert collect_sorted(csv_files.cells(), "cell") == [(text,)]


@pytest.mark.parametrize("split_bytes", [97, 700])
def test_reads_quoted_fields_across_split_boundaries(
    spark, tmp_path, configure, split_bytes
):
    rng = Random(split_bytes)
    file_contents = {f"{n}.csv": random_csv(rng, 30) for n in range(3)}
    file_contents["cut.csv"] = 'a\n"' + "swallowed\n" * 80
    file_contents["late header.csv"] = "\n" * 150 + quoted("long\n" * 30) + "\n1\n"
    folder = write_files(tmp_path, file_contents)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    csv_files = read_csv_files(spark, folder)
    assert csv_files.files.filter("size(splits) > 1").count() >= 2
    assert collect_sorted(csv_files.malformed()) == [("cut.csv", "unclosed_quote")]
    expected = [
        (path, *cell)
        for path, text in file_contents.items()
        for cell in parse_cells(text)
    ]
    assert_same_rows(csv_files.cells().collect(), expected)


def test_single_line_records_are_parsed_without_python_udfs(spark, tmp_path):
    df = read_csv_table(
        spark, write_files(tmp_path, {"f.csv": 'A\n"x,""y"""\n'}), {"a": "A"}
    )
    assert "Scan text" in get_query_plan(df) and "Arrow" not in get_query_plan(df)
    assert collect_sorted(df, "a") == [('x,"y"',)]


def test_numbers_single_line_records_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.maxPartitionNum", 5)
    text = (
        "\n" * 400
        + "a,b\n"
        + "".join(f'{n},"x"\r\n' + "\r\n" * (n % 3) for n in range(200))
    )
    assert_cells_match_reference(
        spark, tmp_path, dict.fromkeys(["1.csv", "2.csv", "3.csv"], text)
    )


def test_read_csv_table_selects_columns_by_name_and_preserves_file_order(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"1.csv": "A,B\n1,x\n2,y\n", "2.csv": "C,B,A\n,z,3\n"}
    )
    df = read_csv_table(spark, folder, {"a": "A", "b": "B"})
    assert [row[1:] for row in sorted(df.collect())] == [
        ("1", "x"),
        ("2", "y"),
        ("3", "z"),
    ]
    assert read_csv_table(spark, f"{folder}/2.csv", {"c": "C"}).count() == 1
    with pytest.raises(MissingColumnError, match=r"1\.csv lacks C"):
        read_csv_table(spark, folder, {"c": "C"})
    with pytest.raises(MalformedFileError, match="unclosed_quote"):
        read_csv_table(spark, write_files(tmp_path, {"3.csv": 'A\n"'}), {"a": "A"})


def test_file_written_by_multiple_tasks_is_complete_and_sorted(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxRecordsPerFile", 5)
    rows = [(n, EDGE_CASE_VALUES[n % len(EDGE_CASE_VALUES)]) for n in range(500)]
    df = create_df(spark, "n int, text string", Random(1).sample(rows, len(rows)))
    path = F.when(F.col("n") < 490, "big one.csv").otherwise("deep/small.csv")
    columns = {"No": "n", "A, b": "text"}
    write_csv_files(df.withColumn("path", path), columns, ["n"], str(tmp_path))
    for name, expected in (("big one.csv", rows[:490]), ("deep/small.csv", rows[490:])):
        with open(tmp_path / name, newline="", encoding="utf-8") as file:
            assert list(csv.reader(file)) == [
                ["No", "A, b"],
                *[[str(n), t] for n, t in expected],
            ]


def test_writer_skips_single_column_null_records(spark, tmp_path):
    df = create_df(
        spark, "path string, n int, a string", [("f", 1, None), ("f", 2, "")]
    )
    write_csv_files(df, {"A": "a"}, ["n"], str(tmp_path))
    assert (tmp_path / "f").read_text() == 'A\n""\n'


def test_writer_rejects_path_traversal(spark, tmp_path):
    df = create_df(spark, "path string, n int", [("../escaped.csv", 1)])
    with pytest.raises(Exception, match="not a plain path"):
        write_csv_files(df, {"N": "n"}, ["n"], str(tmp_path / "out"))
    assert not (tmp_path / "escaped.csv").exists()
