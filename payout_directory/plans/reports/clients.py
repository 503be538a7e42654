"""Reports on each client company's payout options and their growth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_directory.plans.loading.branches import DEPOSIT_PAYMENT_TYPE
from payout_directory.sources.directory import Directory, ParquetDirectory
from payout_directory.sources.links import read_links


def read_client_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bank and payer links with a common schema."""
    return read_links(ParquetDirectory(spark, data_dir))


def build_payout_catalog(directory: Directory) -> DataFrame:
    """Return one row per client and linked entity, with a bank's deposit branch count or a payer's currencies."""
    enabled_since = F.min("created_at").alias("enabled_since")
    enabled_entities = (
        read_links(directory)
        .groupBy("company_id", "kind", "entity_id")
        .agg(enabled_since)
    )
    country_codes = directory.read("country").selectExpr(
        "id AS country_id", "three_char_code AS country_code"
    )
    outlets = _build_bank_catalog(directory).unionByName(
        _build_payer_catalog(directory), allowMissingColumns=True
    )
    entity_details = outlets.withColumnRenamed("id", "entity_id").join(
        country_codes, "country_id", "left"
    )
    return enabled_entities.join(entity_details, ["kind", "entity_id"]).select(
        "company_id",
        "kind",
        "entity_id",
        "name",
        "country_code",
        "enabled_since",
        "deposit_branches",
        "currencies",
    )


def company_payout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bank and payer that each client can pay out through."""
    return build_payout_catalog(ParquetDirectory(spark, data_dir))


def compute_monthly_growth(links: DataFrame) -> DataFrame:
    """Count links, batches, and newly and cumulatively enabled entities per kind, client and month."""
    group_keys = ["kind", "company_id"]
    month = F.expr("trunc(DATE(created_at), 'month') AS month")
    batches = links.groupBy(*group_keys, "created_at").count()
    activity = batches.groupBy(*group_keys, month).agg(
        F.sum("count").alias("links"), F.count("*").alias("batches")
    )
    first_links = links.groupBy(*group_keys, "entity_id").agg(
        F.min("created_at").alias("created_at")
    )
    newly_enabled = first_links.groupBy(*group_keys, month).agg(
        F.count("*").alias("newly_enabled")
    )
    monthly_counts = activity.join(
        newly_enabled, [*group_keys, "month"], "left"
    ).fillna(0, ["newly_enabled"])
    cumulative_window = Window.partitionBy(*group_keys).orderBy("month")
    return monthly_counts.withColumn(
        "enabled_so_far", F.sum("newly_enabled").over(cumulative_window)
    )


def enablement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's monthly coverage growth, distinguishing first-time links from repeats."""
    return compute_monthly_growth(read_client_links(spark, data_dir))


def _build_bank_catalog(directory: Directory) -> DataFrame:
    deposit_branches = directory.read("bank_branch").filter(
        F.col("payment_type_code") == DEPOSIT_PAYMENT_TYPE
    )
    banks = directory.read("bank").join(
        deposit_branches.groupBy(F.col("bank_id").alias("id")).count(), "id", "left"
    )
    return banks.selectExpr(
        "'bank' AS kind",
        "id",
        "name",
        "country_id",
        "coalesce(count, 0) AS deposit_branches",
    )


def _build_payer_catalog(directory: Directory) -> DataFrame:
    metadata_by_payer = directory.read("payer_metadata").groupBy(
        F.col("payer_id").alias("id")
    )
    payer_currencies = metadata_by_payer.agg(
        F.sort_array(F.collect_set("receiving_currency")).alias("paid")
    )
    return (
        directory.read("payer")
        .join(payer_currencies, "id", "left")
        .selectExpr(
            "'payer' AS kind",
            "id",
            "name",
            "country_id",
            "concat_ws(',', paid) AS currencies",
        )
    )
