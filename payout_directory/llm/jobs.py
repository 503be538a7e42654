"""Jobs that run the corpus operators on the tables in a directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.functions.text import fill_missing
from payout_directory.llm.bpe import encode_documents
from payout_directory.llm.corpus import read_corpus_table
from payout_directory.llm.hamming_search import nearest_codes, sign_code
from payout_directory.llm.hilbert_shards import document_size, write_shards
from payout_directory.llm.jaccard_join import similarity_classes
from payout_directory.llm.language_id import identify_languages, train_language_model
from payout_directory.llm.mixing import fit_mixture
from payout_directory.llm.pii_surrogates import pseudonymise
from payout_directory.llm.quality import evaluate_quality
from payout_directory.llm.token_store import read_token_store, write_token_store
from payout_directory.storage import create_temp_folder

QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10
LANGUAGE_FOLDS = 4
HELD_OUT_FOLD = 2
NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

LOW_QUALITY = "low_quality"
# Target token shares for high-quality text per language, and for low-quality text across all languages.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.16, "es": 0.12, LOW_QUALITY: 0.03}


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by Hamming distance between sign codes."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(
        codes.filter(F.col("id") % QUERY_SAMPLE_INTERVAL == 0), codes, NUM_NEIGHBOURS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and return the text and entity spans."""
    docs = pseudonymise(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return docs.selectExpr(
        "doc_id", "text", "BIGINT(array_size(entities)) AS n_entities", "entities"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all, flagging the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and number of similar documents."""
    return similarity_classes(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``: its language if quality is 1, or ``LOW_QUALITY`` if it is 0."""
    labelled = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    return labelled.selectExpr(
        "doc_id",
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{LOW_QUALITY}' END AS domain",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate, fitted to ``DOMAIN_WEIGHTS``, and its domain probabilities."""
    docs = read_corpus_table(spark, data_dir)
    mixture = fit_mixture(
        docs,
        domain_labels(docs, read_corpus_table(spark, data_dir, "labels")),
        DOMAIN_WEIGHTS,
    )
    posteriors = {
        domain: F.col("posteriors")[i]
        for i, domain in enumerate(mixture.classifier.domains)
    }
    probability_cols = {
        f"p_{domain}": posteriors.get(domain, F.lit(0.0)) for domain in DOMAIN_WEIGHTS
    }
    return mixture.rates.withColumns(probability_cols).drop("posteriors")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, source boilerplate counts and whether it passes the filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    store_dir = create_temp_folder(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir), store_dir)
    stored_tokens = read_token_store(spark, store_dir, packed=True)
    return stored_tokens.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
        "n_bytes",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards balanced by row count, and return each document's shard and slot."""
    output_dir = f"{create_temp_folder(spark, 'shards')}/documents"
    return write_shards(
        read_corpus_table(spark, data_dir), output_dir, SHARD_DIMENSIONS, NUM_SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(fill_missing("text", "")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
