"""Entity resolution: predict whether two payers that share a phone number are the same outlet."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.text import fill_missing, jaccard, trigrams, words
from payout_directory.operators.joins import join_on
from payout_directory.operators.pairs import blocked_self_join
from payout_directory.plans.learning.classifier import with_score
from payout_directory.plans.matching.outlets import (
    filter_to_existing_payers,
    extract_payer_codes,
    extract_payer_phones,
)
from payout_directory.sources.directory import read_tables
from payout_directory.storage import stage

# Pairs whose lower id is divisible by this value are held out of training and scored.
HOLDOUT_MODULUS = 4
NUM_ADDRESS_MINHASHES = 32
REGULARIZATION_STRENGTH = 0.1

_PAIR_KEY = ["first", "second"]


def build_payer_profiles(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each ``payer_id`` with a ``profile`` struct of its country, name and addresses.

    Addresses are reduced to a MinHash signature of their trigrams, whose size is independent of the address count.
    """
    address_trigrams = metadata.select(
        "payer_id", F.explode(trigrams(F.lower("address"))).alias("piece")
    )
    minhash_exprs = ", ".join(
        f"min(hash({seed}, xxhash64(piece)))" for seed in range(NUM_ADDRESS_MINHASHES)
    )
    signatures = address_trigrams.groupBy("payer_id").agg(
        F.expr(f"array({minhash_exprs}) AS addresses")
    )
    profile = F.struct(
        "country_id",
        words("name").alias("words"),
        trigrams(F.lower(fill_missing("name", ""))).alias("trigrams"),
        "addresses",
    )
    enriched = payers.withColumnRenamed("id", "payer_id").join(
        signatures, "payer_id", "left"
    )
    return enriched.select("payer_id", profile.alias("profile"))


def compute_similarity_features(left: str, right: str) -> Column:
    """Return an array of similarity features, each from 0 to 1, for two profile columns."""
    trigram_similarity = F.coalesce(
        jaccard(f"{left}.trigrams", f"{right}.trigrams"), F.lit(0.0)
    )
    word_similarity = F.coalesce(jaccard(f"{left}.words", f"{right}.words"), F.lit(0.0))
    address_similarity = (
        F.array_size(F.array_intersect(f"{left}.addresses", f"{right}.addresses"))
        / NUM_ADDRESS_MINHASHES
    )
    features = (
        trigram_similarity,
        word_similarity,
        F.coalesce(address_similarity, trigram_similarity),
        # One match is enough: an outlet keeps its name when it moves, and its address when its owner changes.
        F.greatest(trigram_similarity, word_similarity, address_similarity),
        address_similarity.isNull(),
        F.expr(f"{left}.country_id <=> {right}.country_id"),
    )
    return F.array(*(F.round(feature.cast("double"), 2) for feature in features))


def filter_pairs_with_shared_code(pairs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the pairs whose payers share a code from the same partner.

    Only codes assigned to multiple payers are considered. Each pair probes from the payer with fewer codes,
    which avoids join fan-out when a payer has very many codes or a code has very many payers.
    """
    code_key = ["company_id", "code"]
    shared_codes = _filter_shared_attribute(extract_payer_codes(metadata), code_key)
    for side in _PAIR_KEY:
        pairs = join_on(
            pairs,
            shared_codes.groupBy("payer_id").count().toDF(side, f"{side}_codes"),
            [side],
        )
    oriented_pairs = pairs.selectExpr(
        *_PAIR_KEY,
        "IF(first_codes <= second_codes, first, second) AS payer_id",
        "IF(first_codes <= second_codes, second, first) AS other_id",
    )
    probes = (
        oriented_pairs.join(shared_codes, "payer_id")
        .drop("payer_id")
        .withColumnRenamed("other_id", "payer_id")
    )
    return (
        probes.join(shared_codes, ["payer_id", *code_key], "left_semi")
        .select(*_PAIR_KEY)
        .distinct()
    )


def build_labelled_pairs(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return payer pairs blocked on phone number, with features in ``measures`` and ``label`` 1 if they share a code."""
    shared_phones = _filter_shared_attribute(
        filter_to_existing_payers(extract_payer_phones(metadata), payers), ["phone"]
    )
    pairs = stage(
        blocked_self_join(shared_phones, ["phone"], "payer_id")
        .select(*_PAIR_KEY)
        .distinct()
    )
    candidates = pairs.join(
        filter_pairs_with_shared_code(pairs, metadata).withColumn("label", F.lit(1)),
        _PAIR_KEY,
        "left",
    )
    profiles = stage(build_payer_profiles(payers, metadata))
    for side in _PAIR_KEY:
        candidates = candidates.join(profiles.toDF(side, f"{side}_profile"), side)
    features = compute_similarity_features("first_profile", "second_profile").alias(
        "measures"
    )
    return candidates.select(
        *_PAIR_KEY, F.expr("coalesce(label, 0) AS label"), features
    )


def score_same_outlet(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Train on candidate pairs labelled by shared codes and return the label and score of each holdout pair."""
    candidates = stage(build_labelled_pairs(payers, metadata))
    is_holdout = F.col("first") % HOLDOUT_MODULUS == 0
    features = {"features": array_to_vector(F.col("measures"))}
    # Aggregate identical examples into one weighted row, so a widely shared phone number adds little training cost.
    training = (
        candidates.filter(~is_holdout)
        .groupBy("measures", "label")
        .agg(F.count("*").alias("weight"))
    )
    scored = with_score(
        candidates.filter(is_holdout).withColumns(features),
        training.withColumns(features),
        REGULARIZATION_STRENGTH,
    )
    return scored.selectExpr("first AS payer_a", "second AS payer_b", "label", "score")


def match_payer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely stored payers that share a phone number are to be the same outlet."""
    return score_same_outlet(*read_tables(spark, data_dir, "payer", "payer_metadata"))


def _filter_shared_attribute(payer_attributes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct rows whose values for ``keys`` are shared by multiple payers."""
    shared_values = (
        payer_attributes.groupBy(*keys)
        .agg(F.expr("min(payer_id) < max(payer_id) AS several"))
        .filter("several")
    )
    return stage(join_on(payer_attributes.distinct(), shared_values, keys, "left_semi"))
