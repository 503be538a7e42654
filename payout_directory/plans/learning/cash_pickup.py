"""Predict from a list entry whether the payer offers cash pickup, so that lookups can be prioritized."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.text import words
from payout_directory.plans.learning.classifier import with_score
from payout_directory.sources.directory import read_table
from payout_directory.sources.responses import (
    list_entries,
    parse_responses,
    with_latest_lookup,
)
from payout_directory.storage import stage

TRAIN_BEFORE = "2025-10-01"
NUM_HASH_FEATURES = 1 << 13
REGULARIZATION_STRENGTH = 5.0


def label_entries(responses: DataFrame) -> DataFrame:
    """Return the list entries whose latest lookup succeeded, with ``label`` 1 if it has a cash pickup contact."""
    enriched = with_latest_lookup(
        list_entries(responses), parse_responses(responses), "verdict", "cash_position"
    )
    labelled = enriched.filter("verdict = 'ok'").withColumn(
        "label", F.expr("INT(cash_position IS NOT NULL)")
    )
    return labelled.drop("verdict", "cash_position")


def build_entry_terms() -> Column:
    """Build feature terms from pre-lookup data: name and address tokens, partner, country and phone presence."""

    def tokenize_with_prefix(column: str) -> Column:
        return F.transform(
            words(column), lambda word: F.concat(F.lit(f"{column}:"), word)
        )

    categorical_terms = F.expr(
        "array('partner:' || msb_id, 'country:' || country_code, 'phone:' || isnotnull(phone_number))"
    )
    return F.concat(
        tokenize_with_prefix("payee_name"),
        tokenize_with_prefix("address"),
        categorical_terms,
    )


def score_cash_pickup(
    responses: DataFrame, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on lists fetched before ``train_before`` and return the label and score of each remaining entry."""
    is_training = (
        F.col("fetched_at") < F.lit(train_before).cast("timestamp_ntz")
    ).alias("is_training")
    output_columns = ["response_id", "position", "label"]
    examples = stage(
        label_entries(responses).select(
            *output_columns, is_training, build_entry_terms().alias("terms")
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    training = hashing_tf.transform(examples.filter("is_training")).withColumn(
        "weight", F.lit(1)
    )
    holdout = hashing_tf.transform(examples.filter("NOT is_training"))
    return with_score(holdout, training, REGULARIZATION_STRENGTH).select(
        *output_columns, "score"
    )


def predict_cash_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each recently listed payer is to offer cash pickup."""
    return score_cash_pickup(read_table(spark, data_dir, "partner_response"))
