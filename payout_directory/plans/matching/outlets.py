"""Detect duplicate payers that likely represent the same outlet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.codes import normalize_phone
from payout_directory.functions.text import trigrams
from payout_directory.operators.components import with_group_id
from payout_directory.operators.pairs import blocked_self_join
from payout_directory.operators.set_similarity import similar_sets
from payout_directory.operators.sizing import get_shuffle_partitions
from payout_directory.operators.skew import salted_join
from payout_directory.sources.directory import read_table, read_tables
from payout_directory.storage import stage

SIMILAR_NAME_THRESHOLD = 0.8


def filter_to_existing_payers(identifiers: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the distinct phone or code rows that reference an existing payer."""
    return identifiers.distinct().join(
        payers.selectExpr("id AS payer_id"), "payer_id", "left_semi"
    )


def extract_payer_phones(metadata: DataFrame) -> DataFrame:
    """Return ``(payer_id, phone)`` for each metadata row with a valid phone number, normalized to digits."""
    return metadata.select(
        "payer_id", normalize_phone("phone_number").alias("phone")
    ).filter("phone IS NOT NULL")


def extract_payer_codes(metadata: DataFrame) -> DataFrame:
    """Return ``(payer_id, company_id, code)`` for each metadata row with a partner-assigned payer code."""
    return metadata.filter("company_id IS NOT NULL AND code != ''").select(
        "payer_id", "company_id", "code"
    )


def build_identity_groups(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Label each payer with the lowest id and size of its connected component, linking by shared codes and phones."""
    identifiers = extract_payer_codes(metadata).unionByName(
        extract_payer_phones(metadata), allowMissingColumns=True
    )
    valid_identifiers = stage(filter_to_existing_payers(identifiers, payers))
    components = stage(
        with_group_id(
            payers.selectExpr("id AS payer_id"), valid_identifiers, "payer_id"
        )
    )
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return salted_join(components, component_sizes, ["group_id"], by=["payer_id"])


def payer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group potential duplicate payers for manual review."""
    return build_identity_groups(
        *read_tables(spark, data_dir, "payer", "payer_metadata")
    )


def find_similar_names(
    payers: DataFrame, threshold: float = SIMILAR_NAME_THRESHOLD
) -> DataFrame:
    """Find same-country payer pairs whose lowercased names have trigram Jaccard similarity of at least ``threshold``.

    Names are deduplicated first, so a name shared by thousands of outlets is compared only once.
    """
    name_key = ["country_id", "name"]
    normalized = (
        payers.filter("country_id IS NOT NULL")
        .withColumn("name", F.lower("name"))
        .filter("length(name) >= 3")
    )
    names = stage(
        normalized.groupBy(*name_key)
        .agg(F.min("id").alias("name_id"))
        .withColumn("tokens", trigrams("name"))
    )
    payers_by_name = stage(
        salted_join(normalized, names.drop("tokens"), name_key, by=["id"]).select(
            "name_id", "id"
        )
    )
    name_pairs = stage(
        similar_sets(
            names.selectExpr("name_id AS id", "country_id AS scope", "tokens"),
            threshold,
        )
    )
    # Two common names fan out into many payer pairs, so repartition by the first payer id before the second join.
    partial_pairs = name_pairs.join(
        payers_by_name.toDF("first", "one"), "first"
    ).repartition(get_shuffle_partitions(payers), "one")
    similar_pairs = salted_join(
        partial_pairs, payers_by_name.toDF("second", "other"), ["second"], by=["one"]
    ).selectExpr(
        "least(one, other) AS payer_a", "greatest(one, other) AS payer_b", "similarity"
    )
    return similar_pairs.union(
        blocked_self_join(payers_by_name, ["name_id"], "id").select(
            "first", "second", F.lit(1.0)
        )
    )


def similar_payer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing payers with near-duplicate names."""
    return find_similar_names(read_table(spark, data_dir, "payer"))
