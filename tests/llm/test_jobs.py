"""Tests for the corpus jobs and pipeline on sample data, and for pipeline stages on edge cases."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from payout_directory.llm import expected_sql, jobs
from payout_directory.llm.tokenizing import read_tokenizer
from payout_directory.storage import stage
from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import assert_matches_sql, assert_rows, to_multiset

PII_PATTERN = re.compile(
    r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+|\d{16}|[0-9a-f]{40}",
    re.IGNORECASE,
)


@pytest.fixture(scope="module")
def sample(sample_dir):
    sorted_docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row for row in sorted_docs.to_pylist()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, expected_sql.NEAREST_EMBEDDINGS),
        (jobs.quality_verdicts, expected_sql.QUALITY_VERDICTS),
    ],
    ids=["nearest_embeddings", "quality_verdicts"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, sample, tokenizer):
    expected_round_trips = []
    expected_stored = []
    offset = 0
    for doc_id, row in sample.items():
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_stored.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 1], "<u4").tobytes()),
            )
        )
        offset += len(token_ids) + 1
    assert_rows(jobs.bpe_round_trip(spark, sample_dir), expected_round_trips)
    assert_rows(
        jobs.stored_token_ids(spark, sample_dir).drop("n_bytes"), expected_stored
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, sample):
    expected = brute_force_clusters(
        [(doc_id, row["text"]) for doc_id, row in sample.items()]
    )
    assert_rows(jobs.near_duplicate_classes(spark, sample_dir), expected)


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, sample_dir, sample):
    actual = collect_by_id(jobs.pseudonymised_documents(spark, sample_dir))
    for doc_id, row in sample.items():
        pii_values = PII_PATTERN.findall(row["text"])
        assert actual[doc_id].n_entities == len(pii_values)
        assert (
            not any(value in actual[doc_id].text for value in pii_values)
            if pii_values
            else actual[doc_id].text == row["text"]
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    held_out = jobs.predicted_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == sample[row.doc_id]["lang"] for row in held_out])
        > 0.98
    )


def test_mixture_matches_domain_weights(spark, sample_dir):
    share_exprs = (
        f"sum(rate * n_tokens * p_{domain}) / sum(rate * n_tokens)"
        for domain in jobs.DOMAIN_WEIGHTS
    )
    actual = jobs.mixture_rates(spark, sample_dir).selectExpr(*share_exprs).first()
    assert list(actual) == pytest.approx(list(jobs.DOMAIN_WEIGHTS.values()), abs=0.001)


def test_shards_contain_every_document(spark, sample_dir, sample):
    sharded_df = jobs.sharded_documents(spark, sample_dir)
    texts = {doc_id: row["text"].encode() for doc_id, row in sample.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df, expected, "doc_id", "size", "text_crc32")
    assert_rows(
        sharded_df,
        [(shard, slot) for shard in range(8) for slot in range(len(sample) // 8)],
        "shard",
        "slot",
    )


def test_pipeline_outputs_distinct_encoded_documents(spark, sample_dir, sample):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        len(sample) / 3
        < len(to_multiset(encoded_df, "doc_id"))
        == len(to_multiset(encoded_df, "decoded_sha256"))
        == encoded_df.count()
    )
    assert encoded_df.filter(
        "n_tokens < 25 OR n_tokens != array_size(token_ids)"
    ).isEmpty()


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    # The email address is synthetic test data.
    rows = [
        (doc_id, f"{generate_text(doc_id, 80)}\nfooter", "en") for doc_id in range(1, 7)
    ]
    rows += [
        (7, f"{generate_text(1, 80)} more", "en"),
        *[(8, f"{generate_text(8, 80)} ab@example.com")] * 2,
        (None, generate_text(9, 30_000)),
    ]
    rows += [(10, None), (11, ""), (12, "too short")]
    table(spark, "doc_id BIGINT, quality INT", [(1, 1), (2, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_colliding_columns(
        documents(spark, rows), "entities", "kept", "class_id", "rate"
    )
    results = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], str(tmp_path))))
    _, filtered_df, deduplicated_df, pseudonymised_df, mixed_df, encoded_df = results

    assert all(
        df.dtypes == docs.dtypes for df in results[:-1]
    ) and preserves_colliding_columns(encoded_df)
    assert_rows(filtered_df, zip([*range(1, 9), 8, None]), "doc_id")
    assert_rows(deduplicated_df, zip([*range(1, 7), 8, None]), "doc_id")
    assert pseudonymised_df.filter(
        "text RLIKE 'footer|ab@example' OR n_chars != length(text)"
    ).isEmpty()
    assert_rows(mixed_df, to_multiset(pseudonymised_df))
    expected = {
        doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for doc_id, row in collect_by_id(mixed_df).items()
    }
    assert {
        doc_id: row.token_ids for doc_id, row in collect_by_id(encoded_df).items()
    } == expected


@pytest.mark.parametrize("function", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input_and_all_null_rows(spark, sample_dir, function):
    assert function(spark, documents(spark, []), sample_dir).isEmpty()
    row_count = len(function(spark, documents(spark, [()]), sample_dir).collect())
    assert row_count == (function is not corpus_pipeline.apply_quality_rules)
