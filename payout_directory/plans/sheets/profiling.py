"""Profile the branch sheets before loading: cardinality, missing values, conflicts and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_directory.functions.codes import is_routing_number
from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS
from payout_directory.sources.directory import read_table

# HyperLogLog sketches with 2^14 registers estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
FREQUENT_BANK_SHARE = 0.001
SAMPLE_ROWS = 5


def profile_columns(sheets: DataFrame) -> DataFrame:
    """Count absent, null, blank and filled values per country code and optional column."""
    stack_args = ", ".join(
        f"'{column}', {column}" for column in OPTIONAL_BRANCH_COLUMNS
    )
    status_expr = """CASE
        WHEN array_contains(present_columns, column_name) IS NOT TRUE THEN 'absent'
        WHEN cell IS NULL THEN 'null'
        WHEN trim(cell) = '' THEN 'blank'
        ELSE 'filled' END AS status"""
    value_counts = (
        sheets.selectExpr(
            "*",
            f"stack({len(OPTIONAL_BRANCH_COLUMNS)}, {stack_args}) AS (column_name, cell)",
        )
        .selectExpr("*", status_expr)
        .groupBy(
            "country_code",
            "column_name",
            "status",
            F.expr("IF(status = 'filled', cell, NULL)").alias("value"),
        )
        .count()
    )
    statuses = ("absent", "null", "blank", "filled")
    return value_counts.groupBy("country_code", "column_name").agg(
        *(
            F.expr(f"sum(IF(status = '{status}', count, 0)) AS {status}_rows")
            for status in statuses
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the optional branch columns, distinguishing absent columns from empty values."""
    return profile_columns(read_table(spark, data_dir, "branch_sheet"))


def find_shared_routing_numbers(sheets: DataFrame) -> DataFrame:
    """Find routing numbers shared by multiple branches within a country code, comparing names case-insensitively."""
    group_keys = ["country_code", "routing_no"]
    valid_rows = sheets.filter("bank_name IS NOT NULL AND name IS NOT NULL").filter(
        is_routing_number("routing_no")
    )
    agg_exprs = [
        F.sum("sheet_rows").alias("sheet_rows"),
        F.max("last_issued_at").alias("last_issued_at"),
    ]
    branch_stats = valid_rows.groupBy(
        *group_keys, F.lower("bank_name").alias("bank"), F.lower("name")
    ).agg(F.count("*").alias("sheet_rows"), F.max("issued_at").alias("last_issued_at"))
    bank_stats = branch_stats.groupBy(*group_keys, "bank").agg(
        F.count("*").alias("branches"), *agg_exprs
    )
    routing_stats = bank_stats.groupBy(*group_keys).agg(
        F.sum("branches").alias("branches"), F.count("*").alias("banks"), *agg_exprs
    )
    return routing_stats.filter("branches > 1")


def routing_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous routing numbers that could send a transfer to the wrong branch."""
    return find_shared_routing_numbers(read_table(spark, data_dir, "branch_sheet"))


def estimate_branch_counts(sheets: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct branch counts per country code.

    Rows with a null bank or branch name are excluded. The grand total is an extra row with a null country code.
    """
    branch_hash = F.xxhash64("country_code", F.lower("bank_name"), F.lower("name"))
    sketches = (
        sheets.filter("bank_name IS NOT NULL AND name IS NOT NULL")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("sheet_rows"),
            F.hll_sketch_agg(branch_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    grand_total = sketches.selectExpr(
        "STRING(NULL)", "coalesce(sum(sheet_rows), 0)", "hll_union_agg(sketch)"
    )
    return sketches.union(grand_total).selectExpr(
        "country_code", "sheet_rows", "hll_sketch_estimate(sketch) AS branches"
    )


def approx_distinct_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct branches in the sheets, to size a load before running it."""
    return estimate_branch_counts(read_table(spark, data_dir, "branch_sheet"))


def find_frequent_banks(
    sheets: DataFrame, min_share: float = FREQUENT_BANK_SHARE
) -> DataFrame:
    """Find banks, by lowercased name, that account for at least ``min_share`` of the rows with a bank name.

    The input is clustered by bank, so partial aggregation reduces the shuffle as much as a sketch would while
    keeping the result exact.
    """
    valid_rows = sheets.filter("bank_name IS NOT NULL")
    bank_counts = valid_rows.groupBy(
        "country_code", F.lower("bank_name").alias("bank_name")
    ).agg(F.count("*").alias("sheet_rows"))
    return bank_counts.filter(
        F.col("sheet_rows") / valid_rows.agg(F.count("*")).scalar() >= min_share
    )


def find_frequent_sheet_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent banks in the branch sheets."""
    return find_frequent_banks(read_table(spark, data_dir, "branch_sheet"))


def sample_sheets(
    sheets: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per sheet by lowest id hash, which is deterministic for a given seed.

    Spark applies the limit within each task before the shuffle, so a large sheet does not skew a single task.
    """
    window = Window.partitionBy("sheet_id").orderBy(
        F.xxhash64(F.lit(seed), "row_id"), "row_id"
    )
    sampled = sheets.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= sample_size
    )
    row_counts = sheets.groupBy("sheet_id").agg(F.count("*").alias("sheet_rows"))
    return sampled.join(row_counts, "sheet_id").select(
        "row_id", "sheet_id", "name", "bank_name", "sheet_rows"
    )


def draw_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a few rows from every branch sheet for manual review."""
    return sample_sheets(read_table(spark, data_dir, "branch_sheet"), seed=seed)
