"""Read and write sheets as CSV files, with one country and one set of columns per file.

Files can be nested at any depth under a ``country_code=CODE`` folder. The first line of each file is its header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from payout_directory import schemas
from payout_directory.operators.joins import join_on
from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.sheets import REQUIRED_COLUMNS, with_row_ids
from payout_directory.storage import stage

ROWS_PER_FILE = 250_000
# Maximum number of trailing empty cells beyond the widest header. The parser rejects files that exceed it.
SPARE_CELLS = 16

_FIXED_COLUMNS = ("row_id", *REQUIRED_COLUMNS["branch_sheet"])
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The folder name that Spark gives to an empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_sheet_folder(
    sheets_df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``branch_sheet`` rows as CSV to a new folder. Each file has only the columns present in its rows.

    Spark's CSV writer supports one schema per job. To write all column layouts in one pass, this builds the lines
    manually and sorts each file's header first. Countries with many rows are split across several files.
    """
    presence_flags = (
        F.array_contains("present_columns", column).cast("int")
        for column in OPTIONAL_BRANCH_COLUMNS
    )
    with_layout_df = sheets_df.withColumn(
        "layout", F.array_join(F.array(*presence_flags).cast("array<string>"), "", "0")
    )
    group_keys = ["country_code", "layout"]
    file_counts_df = with_layout_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / rows_per_file).alias("files")
    )
    headers_df = file_counts_df.select(
        *group_keys,
        F.expr("explode(sequence(0, files - 1))").alias("file"),
        F.lit(True).alias("is_header"),
        _build_csv_line(F.lit).alias("line"),
    )
    records_df = join_on(
        with_layout_df.select(
            *group_keys, _build_csv_line(_quote_csv_field).alias("line")
        ),
        file_counts_df,
        group_keys,
    ).selectExpr(
        *group_keys, "pmod(xxhash64(line), files) AS file", "false AS is_header", "line"
    )
    # Percent-encode the code because some file systems and locales do not support non-ASCII folder names.
    encoded_country_code = F.replace(
        F.url_encode("country_code"), F.lit("+"), F.lit("%20")
    )
    lines_df = headers_df.union(records_df).withColumns(
        {
            "country_code": encoded_country_code,
            "sheet": F.concat_ws("-", "layout", "file"),
        }
    )
    partition_columns = ["country_code", "sheet"]
    sorted_df = lines_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, F.desc("is_header")
    )
    sorted_df.select(*partition_columns, "line").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy(*partition_columns).text(folder)


def read_sheet_folder(
    spark: SparkSession, folder: str, table: str = "branch_sheet"
) -> DataFrame:
    """Read all sheet files under ``folder`` into one ``branch_sheet`` or ``bank_sheet`` table. Headers may differ.

    Cells are read by position as strings, then mapped to columns using each file's header. Empty cells become null.
    Raises ``ValueError`` if a file lacks a required column, has no country code in its path, or has a row with
    non-empty cells beyond its header. Missing ``row_id`` values are generated.
    """
    headers_df = stage(_read_headers(spark, folder))
    max_columns = _validate_headers(headers_df, REQUIRED_COLUMNS[table]) + SPARE_CELLS
    # With one more column than any file has, the parser pads short lines instead of treating them as malformed.
    positional_schema = ", ".join(
        f"cell_{index} STRING" for index in range(max_columns + 1)
    )
    reader = _recursive_reader(spark).schema(positional_schema).options(**_CSV_OPTIONS)
    raw_df = reader.csv(folder, header=True, multiLine=True, maxColumns=max_columns)
    cells_df = raw_df.select(
        "_metadata.file_path", F.array(*raw_df.columns[:max_columns]).alias("cells")
    )

    def get_cell(column: str) -> Column:
        return F.expr(
            f"nullif(get(cells, INT(array_position(header, '{column}')) - 1), '')"
        )

    column_exprs = {
        column: get_cell(column)
        for column in schemas.get_column_types(table)
        if column != "country_code"
    }
    column_exprs["present_columns"] = F.array_intersect(
        F.lit(list(OPTIONAL_BRANCH_COLUMNS)), "header"
    )
    has_extra_cells = F.exists(
        F.slice("cells", F.array_size("header") + 1, max_columns),
        lambda cell: cell != "",
    )
    column_exprs["overlong_in"] = F.when(has_extra_cells, F.col("file_path"))
    records_df = stage(
        cells_df.join(headers_df, "file_path")
        .withColumns(column_exprs)
        .select("country_code", *column_exprs)
    )
    if malformed_path := records_df.agg(F.min("overlong_in")).first()[0]:
        raise ValueError(
            f"a row has more cells than its header; quote those that hold commas: {malformed_path}"
        )
    return with_row_ids(schemas.conform_to_schema(records_df, table))


def _quote_csv_field(column: str) -> Column:
    return F.expr(
        f"""coalesce('"' || replace(STRING({column}), '"', '""') || '"', '')"""
    )


def _build_csv_line(format_cell: Callable[[str], Column]) -> Column:
    optional_cells = (
        F.when(F.substring("layout", position, 1) == "1", format_cell(column))
        for position, column in enumerate(OPTIONAL_BRANCH_COLUMNS, start=1)
    )
    return F.concat_ws(",", *map(format_cell, _FIXED_COLUMNS), *optional_cells)


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: ``file_path``, the ``country_code`` from that path and the ``header`` column names."""
    first_blocks_df = (
        _recursive_reader(spark).text(folder).filter("_metadata.file_block_start = 0")
    )
    numbered_df = first_blocks_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("line")
    )
    first_lines_df = numbered_df.groupBy("file_path").agg(
        F.min_by("value", "line").alias("value")
    )
    # A code is percent-encoded up to three times: by the sender, by Spark as a folder name, and as part of a URI.
    country_code = F.get(
        F.regexp_extract_all("file_path", F.lit("/country_code=([^/]*)/"), 1), 0
    )
    for _ in range(3):
        country_code = F.coalesce(
            F.try_url_decode(F.replace(country_code, F.lit("+"), F.lit("%2B"))),
            country_code,
        )
    return first_lines_df.select(
        "file_path",
        F.when(country_code == _DEFAULT_PARTITION_NAME, "")
        .otherwise(country_code)
        .alias("country_code"),
        _parse_csv_line("value").alias("header"),
    )


def _parse_csv_line(line_column: str) -> Column:
    """Split a CSV line of any width into an array of cells. An unclosed quote yields an empty array."""

    def unquote(cell: Column) -> Column:
        return F.nullif(F.regexp_replace(cell, '^"|"$|"(")', "$1"), F.lit(""))

    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line_column), F.lit(',("(?:[^"]|"")*+"|[^,]*)'), 1
    )
    return F.when(
        F.regexp_count(line_column, F.lit('"')) % 2 == 0, F.transform(cells, unquote)
    ).otherwise(F.array())


def _validate_headers(headers_df: DataFrame, required_columns: Sequence[str]) -> int:
    """Return the maximum header width. Raises ``ValueError`` if a file lacks a required column or country code."""
    has_missing_columns = (
        F.array_size(F.array_except(F.lit(list(required_columns)), "header")) > 0
    )
    summary = headers_df.agg(
        F.max(F.array_size("header")).alias("width"),
        F.min(F.when(has_missing_columns, F.col("file_path"))).alias("incomplete"),
        F.min(F.when(F.isnull("country_code"), F.col("file_path"))).alias("unlabelled"),
    ).first()
    if summary.incomplete:
        raise ValueError(
            f"a sheet needs the columns {' and '.join(required_columns)}: {summary.incomplete}"
        )
    if summary.unlabelled:
        raise ValueError(
            f"a sheet must lie below a country_code=CODE folder: {summary.unlabelled}"
        )
    return summary.width or 1
