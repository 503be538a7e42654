"""Network coverage reports by country, currency and payout partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_directory.operators.set_cover import greedy_cover
from payout_directory.sources.directory import read_table, read_tables
from payout_directory.storage import stage


def compute_coverage_by_country(
    countries: DataFrame,
    banks: DataFrame,
    branches: DataFrame,
    payers: DataFrame,
    metadata: DataFrame,
) -> DataFrame:
    """Return bank, branch and payer counts per country, with the largest bank's share of branches."""
    branch_counts = branches.groupBy(F.col("bank_id").alias("id")).count()
    bank_stats = (
        banks.join(branch_counts, "id", "left")
        .groupBy("country_id")
        .agg(
            F.count("*").alias("banks"),
            F.expr("count_if(count IS NULL) AS banks_without_branches"),
            F.sum("count").alias("branches"),
            F.expr(
                "min_by(id, struct(-count, id)) FILTER (WHERE count > 0) AS top_bank_id"
            ),
            F.expr("max(count) / sum(count) AS top_bank_share"),
        )
    )
    cash_payers = metadata.selectExpr("payer_id AS id", "true AS pays_cash").distinct()
    payer_stats = (
        payers.join(cash_payers, "id", "left")
        .groupBy("country_id")
        .agg(F.count("*").alias("payers"), F.count("pays_cash").alias("cash_payers"))
    )
    count_columns = [
        "banks",
        "banks_without_branches",
        "branches",
        "payers",
        "cash_payers",
    ]
    return (
        countries.selectExpr("id AS country_id")
        .join(bank_stats, "country_id", "left")
        .join(payer_stats, "country_id", "left")
        .select("country_id", *count_columns, "top_bank_id", "top_bank_share")
        .fillna(0, count_columns)
    )


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize network coverage per country."""
    tables = read_tables(
        spark, data_dir, "country", "bank", "bank_branch", "payer", "payer_metadata"
    )
    return compute_coverage_by_country(*tables)


def compute_coverage_by_currency(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count distinct payers and partners per country and currency, per country, per currency and in total."""
    payout_options = metadata.select(
        "payer_id", "company_id", "receiving_currency"
    ).distinct()
    options_with_country = payout_options.join(
        payers.selectExpr("id AS payer_id", "country_id"), "payer_id"
    )
    level_expr = "elt(INT(grouping_id()) + 1, 'country_currency', 'country', 'currency', 'total') AS level"
    # Add an all-null row so the cube emits a grand total even with no metadata. It does not affect the counts.
    padded = options_with_country.unionByName(
        payers.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    totals = padded.cube("country_id", "receiving_currency").agg(
        F.expr(level_expr),
        F.count_distinct("payer_id").alias("payers"),
        F.count_distinct("company_id").alias("partners"),
    )
    return totals.filter("payers > 0 OR level = 'total'").select(
        "level", "country_id", "receiving_currency", "payers", "partners"
    )


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payers and partners by country and currency, with subtotals."""
    return compute_coverage_by_currency(
        *read_tables(spark, data_dir, "payer", "payer_metadata")
    )


def collect_partners_per_payer(metadata: DataFrame) -> DataFrame:
    """Collect the distinct partner ids for each ``payer_id`` into a sorted ``partners`` array.

    A network has only a few dozen partners regardless of payer count, so these arrays stay small.
    """
    valid_metadata = metadata.filter("payer_id IS NOT NULL AND company_id IS NOT NULL")
    return valid_metadata.groupBy("payer_id").agg(
        F.sort_array(F.collect_set("company_id")).alias("partners")
    )


def compute_partner_overlap(metadata: DataFrame) -> DataFrame:
    """Return payer counts and Jaccard similarity for each pair of partners that share a payer.

    Payers are pre-aggregated by partner combination, so pairs are generated per combination rather than per payer.
    """
    combinations = collect_partners_per_payer(metadata).groupBy("partners").count()
    pair_counts = stage(
        combinations.selectExpr("*", "posexplode(partners) AS (place, company_a)")
        .selectExpr(
            "count",
            "company_a",
            "explode(slice(partners, place + 1, size(partners))) AS company_b",
        )
        .groupBy("company_a", "company_b")
        .agg(F.sum("count").alias("shared_payers"))
    )
    payer_counts = pair_counts.filter("company_a = company_b").select(
        "company_a", "shared_payers"
    )
    return (
        pair_counts.filter("company_a < company_b")
        .join(payer_counts.toDF("company_a", "payers_a"), "company_a")
        .join(payer_counts.toDF("company_b", "payers_b"), "company_b")
        .withColumn(
            "jaccard", F.expr("shared_payers / (payers_a + payers_b - shared_payers)")
        )
        .select(
            "company_a", "company_b", "payers_a", "payers_b", "shared_payers", "jaccard"
        )
    )


def partner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in payer coverage between payout partners."""
    return compute_partner_overlap(read_table(spark, data_dir, "payer_metadata"))


def rank_partners_by_marginal_coverage(
    payers: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Rank partners per country by greedy set cover, at each step picking the one with the most uncovered payers."""
    payer_partners = collect_partners_per_payer(metadata).join(
        payers.selectExpr("id AS payer_id", "country_id").dropna(), "payer_id"
    )
    ranking = greedy_cover(
        payer_partners.groupBy("country_id", "partners")
        .count()
        .toDF("scope", "options", "items")
    )
    cumulative_payers = F.sum("added").over(Window.partitionBy("scope").orderBy("pick"))
    return ranking.select("scope", "pick", "option", "added", cumulative_payers).toDF(
        "country_id", "pick", "company_id", "added_payers", "reached_payers"
    )


def partner_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of partners per country that together cover all of its cash payers."""
    return rank_partners_by_marginal_coverage(
        *read_tables(spark, data_dir, "payer", "payer_metadata")
    )
