"""Tests for writing token IDs to the token store and reading them back."""

import io
import random
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from payout_directory.llm.token_store import read_token_store, write_token_store
from payout_directory.llm.tokenizing import read_tokenizer
from tests.llm.support import documents, generate_text, with_colliding_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def rows():
    rng = random.Random(1)
    phrases = [generate_text(seed, 4) for seed in range(40)]
    return [
        (doc_id, " ".join(rng.choices(phrases, k=6)))
        for doc_id in rng.sample(range(-500, 500), 400)
    ]


def test_documents_round_trip_in_id_order_across_multiple_files(
    spark, many_partitions, tmp_path, rows, ids_of
):
    rows += [(600, None), (601, ""), (602, generate_text(9, 50) * 4000)]
    write_token_store(
        with_colliding_columns(documents(spark, rows), "start"), str(tmp_path)
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = [ids_of(text) for _, text in sorted(rows)]
    assert [(row.doc_id, row.token_ids) for row in stored] == list(
        zip(sorted(dict(rows)), expected)
    )
    assert [row.start for row in stored] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]

    files = list(dict.fromkeys(row.file for row in stored))
    frames = io.BytesIO(
        b"".join((tmp_path / "frames" / file).read_bytes() for file in files)
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((tmp_path / "dictionary.bin").read_bytes())
    )
    assert len(files) > 1
    decompressed = decompressor.stream_reader(frames, read_across_frames=True).read()
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(expected, [])


def test_short_documents_compress_well_and_support_random_access(
    spark, tmp_path, rows, ids_of
):
    write_token_store(documents(spark, rows), str(tmp_path), sample_documents=200)
    subset = read_token_store(spark, str(tmp_path), "doc_id % 7 = 0").collect()
    assert {row.doc_id: row.token_ids for row in subset} == {
        doc_id: ids_of(text) for doc_id, text in rows if doc_id % 7 == 0
    }
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(row.token_ids, "<u2").tobytes()))
        for row in subset
    )
    assert sum(row.n_bytes for row in subset) < size_without_dictionary / 2


def test_null_ids_sort_first_and_duplicates_are_preserved(spark, tmp_path, ids_of):
    write_token_store(
        documents(spark, [(1, "twice"), (None, "first"), (1, "twice")]),
        str(tmp_path),
        end_id=70_000,
    )
    stored = (
        read_token_store(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "start", "token_ids")
        .collect()
    )
    null_id_tokens, duplicate_tokens = (
        [ids_of(text)[0], 70_000] for text in ("first", "twice")
    )
    assert stored == [
        (None, 0, null_id_tokens),
        (1, 2, duplicate_tokens),
        (1, 4, duplicate_tokens),
    ]


def test_empty_store_is_readable_and_rejects_overwrite_and_dictionary_mismatch(
    spark, tmp_path
):
    write_token_store(documents(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path))
    (tmp_path / ".dictionary.bin.crc").unlink()
    (tmp_path / "dictionary.bin").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))
