"""Tests for reading folders with many files. All content, including malformed input, is synthetic."""

import gzip

import pytest

from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.plain_csv import parse_cells
from tests.support.tables import write_files
from tillmap.sources.csv_reader import read_csv_files


def test_small_files_are_read_only_once(spark, tmp_path):
    small_files = {
        f"upload {n % 40}/{n}.csv": f"a,b\n{n},x\r\n\n2,y" for n in range(600)
    }
    large_or_multiline_files = {
        "large.csv": "a\n" + ("x" * 1000 + "\n") * 300,
        "broken line.csv": 'a\n"1\n2"\n',
    }
    file_contents = (
        small_files
        | large_or_multiline_files
        | {"empty.csv": "", "_hidden.csv": "a\n1\n"}
    )
    csv_files = read_csv_files(spark, write_files(tmp_path, file_contents))
    write_files(tmp_path, dict.fromkeys(small_files, "a,b\nnot,read\n"))

    assert collect_sorted(csv_files.malformed()) == [("empty.csv", "no_header")]
    expected = [
        (path, *cell)
        for path, text in file_contents.items()
        for cell in parse_cells(text)
    ]
    assert_same_rows(csv_files.cells().collect(), expected)
