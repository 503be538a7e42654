"""Round-trip branch sheets through CSV, the file format that partners exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.directory import read_table
from payout_directory.sources.sheet_files import read_sheet_folder, write_sheet_folder
from payout_directory.storage import create_temp_folder


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the branch sheets as per-country CSV files and read them back as a consumer would."""
    folder = f"{create_temp_folder(spark, 'sheet-files')}/sheets"
    write_sheet_folder(read_table(spark, data_dir, "branch_sheet"), folder)
    present_columns = F.array_join("present_columns", ",").alias("present_columns")
    return read_sheet_folder(spark, folder).select(
        "row_id",
        "country_code",
        present_columns,
        "name",
        "bank_name",
        *OPTIONAL_BRANCH_COLUMNS,
    )
