"""Cluster payers into retail chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.text import title_case, words
from payout_directory.operators.components import with_group_id
from payout_directory.operators.edit_distance import nearest_texts
from payout_directory.operators.joins import join_on, union_all
from payout_directory.operators.skew import salted_join
from payout_directory.plans.matching.outlets import (
    extract_payer_codes,
    extract_payer_phones,
)
from payout_directory.sources.directory import read_tables
from payout_directory.storage import stage

# A word is generic, like "Pharmacy", if it appears in at least this share and this number of distinct base names.
GENERIC_WORD_MIN_SHARE = 0.02
GENERIC_WORD_MIN_NAMES = 5
# Common types of cash payout outlet, which are treated as generic regardless of frequency.
GENERIC_BUSINESS_WORDS = (
    "agency",
    "exchange",
    "kiosk",
    "market",
    "pharmacy",
    "shop",
    "store",
    "supermarket",
)
# Minimum length for a word at edit distance 1 from a generic word to be treated as a misspelling of it.
MIN_MISSPELT_LETTERS = 6

# Chains name their outlets "Base Name - Location".
_LOCATION_SEPARATOR = r"\s[-–—]\s"


def with_brand(payers: DataFrame) -> DataFrame:
    """Derive ``sign`` (the base name, without the location), ``has_location`` and ``brand`` for each named payer.

    The brand is the base name with generic business words removed, or the full base name if no words remain.
    Generic words are mostly inferred from their document frequency across distinct base names.
    """
    name_parts = F.split("name", _LOCATION_SEPARATOR, 2)
    tokens = words(name_parts[0])
    parsed = payers.filter(F.array_size(tokens) > 0).select(
        F.col("id").alias("payer_id"),
        "country_id",
        F.array_join(tokens, " ").alias("sign"),
        (F.array_size(name_parts) > 1).alias("has_location"),
    )
    base_names = stage(parsed.select("sign").distinct())
    name_words = base_names.selectExpr(
        "sign", "posexplode(array_distinct(split(sign, ' '))) AS (place, word)"
    )
    min_frequency = F.greatest(
        base_names.agg(F.count("*")).scalar() * GENERIC_WORD_MIN_SHARE,
        F.lit(GENERIC_WORD_MIN_NAMES),
    )
    brand_words = salted_join(
        name_words,
        _find_generic_words(name_words, min_frequency),
        ["word"],
        by=["sign"],
        how="left_anti",
    )
    brand = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    ).alias("brand")
    payer_brands = salted_join(
        parsed,
        stage(brand_words.groupBy("sign").agg(brand)),
        ["sign"],
        by=["payer_id"],
        how="left",
    )
    return payer_brands.withColumn("brand", F.coalesce("brand", "sign"))


def with_partner(outlets: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per outlet and partner, imputing a missing partner with the mode for its brand and country."""
    brand_key = ["brand", "country_id"]
    partners = metadata.select("payer_id", "company_id").dropna().distinct()
    outlet_partners = stage(join_on(outlets, partners, ["payer_id"], "left"))
    default_partners = outlet_partners.groupBy(*brand_key).agg(
        F.mode("company_id", deterministic=True).alias("usual")
    )
    joined = salted_join(outlet_partners, default_partners, brand_key, by=["payer_id"])
    return joined.withColumn("company_id", F.coalesce("company_id", "usual"))


def build_chain_match_keys(payer_brands: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return ``(payer_id, evidence)`` rows. Payers that share an ``evidence`` match key belong to the same chain.

    Unrelated shops can share a brand, so brand alone is not enough. Payers match on phone number and the first
    word of the brand. Outlets named by location also match within a country on base name, or on brand and partner.
    """
    named_by_location = payer_brands.filter("has_location")
    match_rules = (
        (
            payer_brands.join(extract_payer_phones(metadata), "payer_id"),
            "'phone', phone, substring_index(brand, ' ', 1)",
        ),
        (named_by_location, "'sign', country_id, sign"),
        (
            with_partner(named_by_location, metadata),
            "'partner', country_id, 'company', company_id, 'brand', brand",
        ),
    )
    return union_all(
        df.selectExpr("payer_id", f"concat_ws(':', {key_parts}) AS evidence")
        for df, key_parts in match_rules
    )


def assign_payer_chains(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return every payer with its chain's id (the lowest payer id), brand name and outlet count.

    Chains are connected components over the match keys. Payers that share a code from the same partner are
    duplicates and count as one outlet. An independent outlet forms a singleton chain with a null name.
    """
    payer_brands = stage(with_brand(payers))
    all_payers = payers.withColumnRenamed("id", "payer_id").join(
        payer_brands.select("payer_id", "brand"), "payer_id", "left"
    )
    outlets = with_group_id(
        all_payers, extract_payer_codes(metadata), "payer_id"
    ).withColumnRenamed("group_id", "outlet_id")
    clustered = stage(
        with_group_id(
            outlets, stage(build_chain_match_keys(payer_brands, metadata)), "payer_id"
        )
    )
    chains = clustered.groupBy("group_id").agg(
        F.count_distinct("outlet_id").alias("outlets"),
        F.mode("brand", deterministic=True).alias("usual_brand"),
    )
    chain_name = F.when(F.col("outlets") > 1, title_case("usual_brand")).alias(
        "chain_name"
    )
    return salted_join(clustered, chains, ["group_id"], by=["payer_id"]).select(
        "payer_id",
        "name",
        "country_id",
        F.col("group_id").alias("chain_id"),
        chain_name,
        "outlets",
    )


def cluster_payer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored payers into retail chains by name, phone number and partner."""
    return assign_payer_chains(*read_tables(spark, data_dir, "payer", "payer_metadata"))


def _find_generic_words(name_words: DataFrame, min_frequency: Column) -> DataFrame:
    vocabulary = stage(
        name_words.groupBy(F.lit(0).alias("scope"), F.col("word").alias("text")).count()
    )
    seed_words = name_words.sparkSession.range(1).select(
        F.lit(0), F.explode(F.lit(list(GENERIC_BUSINESS_WORDS)))
    )
    generic_words = stage(
        vocabulary.filter(F.col("count") >= min_frequency)
        .drop("count")
        .union(seed_words)
        .distinct()
    )
    fuzzy_candidates = vocabulary.filter(F.length("text") >= MIN_MISSPELT_LETTERS).drop(
        "count"
    )
    misspellings = nearest_texts(
        fuzzy_candidates, generic_words.withColumn("id", F.xxhash64("text"))
    ).filter("distance = 1")
    return stage(
        generic_words.select("text").union(misspellings.select("text")).toDF("word")
    )
