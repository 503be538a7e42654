"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymise, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns, including extra
ones, and those that modify the text recompute ``n_chars``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.llm.bpe import encode_documents
from payout_directory.llm.corpus import read_corpus_table, unique_column_name
from payout_directory.llm.jaccard_join import drop_near_duplicates
from payout_directory.llm.jobs import DOMAIN_WEIGHTS, domain_labels
from payout_directory.llm.mixing import fit_mixture
from payout_directory.llm.pii_surrogates import pseudonymise
from payout_directory.llm.quality import filter_documents
from payout_directory.storage import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop short, repetitive, boilerplate-heavy, empty and null documents."""
    return _update_char_count(filter_documents(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest id. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace names, addresses, numbers and secrets with surrogates, preserving all rows and all other text."""
    backup_col = unique_column_name(docs, "own_entities")
    pseudonymised_df = pseudonymise(docs.withColumnRenamed("entities", backup_col))
    return _update_char_count(
        pseudonymised_df.drop("entities").withColumnRenamed(backup_col, "entities")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains to their target weights without replacement. Keep all rows if there are no usable labels."""
    labels = domain_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return fit_mixture(docs, labels, DOMAIN_WEIGHTS, max_rate=1).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a hash of the decoded text. Null is treated as empty."""
    encoded_df = encode_documents(docs, round_trip=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", replace_personal_data),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
