"""Tests for sheets delivered as per-country tables or CSV files."""

import csv

import pandas as pd
import pytest

from payout_directory.sources.sheet_files import read_sheet_folder, write_sheet_folder
from tests.support import assert_rows, to_multiset, branch_row


def write_sheet_file(folder, path, content):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, directory_with, tmp_path):
    cells = [
        '"',
        '""',
        "\\",
        'a\\"b',
        ",",
        " a ",
        "\n",
        "a\r\nb",
        "a\rb",
        "#a",
        "\x00",
        "\ufeffa",
        "007",
        "null",
        "name",
        "🏦",
    ]
    country_codes = [
        "AAA",
        "aaa",
        "AAA ",
        "007",
        "",
        "A/B",
        "a=b%20+c",
        "Лист1",
        "[*]",
        "_x",
        "NULL",
    ]
    rows = [branch_row(cell, cell, address=cell) for cell in cells] + [
        branch_row("Main", country_code=code) for code in country_codes
    ]
    sheets = directory_with(branch_sheet=rows).read("branch_sheet")
    write_sheet_folder(sheets, f"{tmp_path}/sheets")
    columns = ("row_id", "country_code", "name", "bank_name", "address")
    assert_rows(
        read_sheet_folder(spark, f"{tmp_path}/sheets"),
        to_multiset(sheets, *columns),
        *columns,
    )


def test_large_country_partition_is_split_into_files_with_headers(
    directory_with, tmp_path
):
    rows = [branch_row(f"Branch {i}", city="Port") for i in range(100)]
    write_sheet_folder(
        directory_with(branch_sheet=rows).read("branch_sheet"),
        f"{tmp_path}/sheets",
        rows_per_file=25,
    )
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.glob("sheets/country_code=AAA/*/part-*")
    ]
    assert [lines[0] for lines in files] == [
        ["row_id", "name", "bank_name", "city"]
    ] * 4
    assert sum(len(lines) - 1 for lines in files) == 100


def test_external_csv_columns_are_mapped_by_header(spark, tmp_path):
    write_sheet_file(
        tmp_path,
        "country_code=AAA/one.csv",
        '\ufeffcity,"bank_name",note,name\r\nPort,Abc,x,Main\r\n,Abc\r\n',
    )
    write_sheet_file(
        tmp_path,
        "2025/country_code=BBB/march/two.csv",
        "name,bank_name,routing_no\nQuay,Def,000000001\n",
    )
    sheets = read_sheet_folder(spark, str(tmp_path)).selectExpr(
        "*", "array_join(present_columns, ',') AS present"
    )
    expected = [
        ("AAA", "city", "Main", "Abc", "Port", None),
        ("AAA", "city", None, "Abc", None, None),
        ("BBB", "routing_no", "Quay", "Def", None, "000000001"),
    ]
    assert_rows(
        sheets,
        expected,
        "country_code",
        "present",
        "name",
        "bank_name",
        "city",
        "routing_no",
    )


def test_only_first_line_is_header_and_trailing_commas_are_ignored(spark, tmp_path):
    write_sheet_file(
        tmp_path,
        "country_code=AAA/one.csv",
        "name,bank_name\nname,bank_name\nMain,Abc,,,\n",
    )
    assert_rows(
        read_sheet_folder(spark, str(tmp_path)),
        [("name", "bank_name"), ("Main", "Abc")],
        "name",
        "bank_name",
    )
    write_sheet_file(
        tmp_path,
        "country_code=AAA/two.csv",
        f"name,bank_name\nMain,Abc{',' * 17}far out\n",
    )
    with pytest.raises(Exception, match="two.csv"):
        read_sheet_folder(spark, str(tmp_path))


def test_reads_bank_sheet_files(spark, tmp_path):
    write_sheet_file(
        tmp_path,
        "country_code=AAA/banks.csv",
        'name,"note, if any",,bank_code,company_id\nAbc,,,0101,3\n',
    )
    sheets = read_sheet_folder(spark, str(tmp_path), "bank_sheet")
    assert_rows(
        sheets,
        [("AAA", "Abc", "0101", 3)],
        "country_code",
        "name",
        "bank_code",
        "company_id",
    )


@pytest.mark.parametrize(
    ("path", "content", "refusal"),
    [
        (
            "country_code=AAA/bad.csv",
            "name,city\nMain,bank_name\n",
            "needs the columns name and bank_name",
        ),
        (
            "country_code=AAA/bad.csv",
            "name,bank_name,address\nMain,Abc,1 Road, Port, North\n",
            "more cells",
        ),
        (
            "country_code=AAA/bad.csv",
            "name,bank_name\nMain,Abc,,,North\n",
            "more cells",
        ),
        ("AAA/bad.csv", "name,bank_name\nMain,Abc\n", "country_code=CODE"),
    ],
)
def test_invalid_file_raises_error_with_file_name(
    spark, tmp_path, path, content, refusal
):
    write_sheet_file(
        tmp_path, "country_code=AAA/good.csv", "name,bank_name\nMain,Abc\n"
    )
    write_sheet_file(tmp_path, path, content)
    with pytest.raises(ValueError, match=f"{refusal}.*bad.csv"):
        read_sheet_folder(spark, str(tmp_path))
