"""On-disk token id storage: one zstandard frame per document, compressed with a shared dictionary.

A store is a folder containing:

* ``frames/*.zst``: concatenated frames sorted by ``doc_id``. Each holds little-endian unsigned ids.
* ``index/``: Parquet rows of ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start``, the number of
  ids in all preceding documents. Only indexed files are read, so orphan files from failed tasks are harmless.
* ``dictionary.bin``, and the ``store.json`` manifest with the dictionary's hash and the id width, written last.

The dictionary supplies the compression context that short documents lack, so each can be read independently.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory import storage
from payout_directory.llm.running_totals import slice_offsets
from payout_directory.llm.tasks import (
    SLICE_BYTES,
    Batches,
    equal_runs,
    map_batches,
    slice_batches,
)
from payout_directory.llm.tokenizing import (
    PACKED_ID,
    WordEncoder,
    ids_type,
    read_tokenizer,
    unpack_ids,
)

END_ID = 1
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1000
SHORT_DOCUMENT_BYTES = 4 << 10

_INDEX_SCHEMA = "doc_id BIGINT, file STRING, offset BIGINT, n_bytes BIGINT, start BIGINT, n_tokens BIGINT"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write a new store. Raises if ``folder`` is not empty.

    The dictionary is trained on at most ``sample_documents`` texts of up to ``SHORT_DOCUMENT_BYTES``. A null or empty
    text is stored as just the end id. Null ids sort first; rows with duplicate ids are all stored, ordered by text
    hash. Empty input produces an empty store. Other columns are ignored. ``folder`` must be on a file system that
    PyArrow can open.
    """
    spark = docs.sparkSession
    if storage.glob(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenizer_json = read_tokenizer(tokenizer_path)
    serialiser = _Serialiser(tokenizer_json, end_id)
    serialiser_bc = spark.sparkContext.broadcast(serialiser)
    dictionary = _train_dictionary(
        serialiser.serialise(_sample_texts(texts, sample_documents))
    )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames = _write_frames(
        sorted_texts,
        storage.qualify_path(spark, f"{folder}/frames"),
        serialiser_bc,
        dictionary,
    )
    index = storage.stage(frames.withColumn("slice", F.spark_partition_id()))
    offsets, totals = slice_offsets(index, "n_tokens", "n_bytes")
    index.withColumn("start", F.col("start") + offsets["n_tokens"]).drop(
        "slice"
    ).write.parquet(f"{folder}/index")

    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "id_bytes": serialiser.id_type.itemsize,
        "end_id": end_id,
        **totals,
    }
    storage.write_bytes(spark, f"{folder}/dictionary.bin", dictionary)
    storage.write_bytes(
        spark, f"{folder}/store.json", json.dumps(manifest, indent=2).encode()
    )


def read_token_store(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    *,
    packed: bool = False,
) -> DataFrame:
    """Return the index rows that match ``predicate`` with their ``token_ids``. Only the matching frames are read.

    The ids are an array, or binary little-endian 32-bit integers if ``packed`` is set. Raises ``ValueError`` if the
    dictionary differs from the one the store was written with. Corrupt frames fail checksum verification.
    """
    manifest = json.loads(storage.read_bytes(spark, f"{folder}/store.json"))
    dictionary = storage.read_bytes(spark, f"{folder}/dictionary.bin")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its documents were compressed with"
        )
    frames_uri = storage.qualify_path(spark, f"{folder}/frames")
    stored_dtype = f"<u{manifest['id_bytes']}"

    def read_frames(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(frames_uri)
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for rows in chain.from_iterable(map(_group_adjacent_frames, batches)):
            sizes = rows["n_bytes"].to_pylist()
            with fs.open_input_file(f"{path}/{rows['file'][0]}") as file:
                frames = pa.BufferReader(
                    file.read_at(sum(sizes), rows["offset"][0].as_py())
                )
            ids = [
                np.frombuffer(decompress(frames.read(size)), stored_dtype)
                .astype(PACKED_ID)
                .tobytes()
                for size in sizes
            ]
            packed_ids = pa.array(ids, pa.binary())
            yield rows.append_column(
                "token_ids", packed_ids if packed else unpack_ids(packed_ids)
            )

    index = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index").filter(predicate)
    )
    return map_batches(
        index, read_frames, f"{_INDEX_SCHEMA}, token_ids {ids_type(packed)}"
    )


class _Serialiser(WordEncoder):
    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__(tokenizer_json)
        max_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2") if max_id < 1 << 16 else PACKED_ID
        self._end = np.array([end_id], PACKED_ID).tobytes()

    def serialise(self, texts: pa.Array) -> list[bytes]:
        terminated_ids = (
            np.frombuffer(ids + self._end, PACKED_ID)
            for ids in self.encode(texts).to_pylist()
        )
        return [ids.astype(self.id_type).tobytes() for ids in terminated_ids]


def _sample_texts(texts: DataFrame, size: int) -> pa.Array:
    """Sample short texts by hash before the limit, so tasks send about ``size`` texts in total rather than each."""
    id_hash = F.xxhash64("doc_id")
    sampled = texts.filter(
        F.pmod(id_hash, F.lit(max(math.ceil(texts.count() / size), 1))) == 0
    )
    short_texts = sampled.filter(F.octet_length("text") <= SHORT_DOCUMENT_BYTES)
    rows = (
        short_texts.orderBy(id_hash, "text")
        .select(F.col("text").cast("binary"))
        .take(size)
    )
    return pa.array([row.text for row in rows], pa.binary())


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to raw content, which is also a valid dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write_frames(
    sorted_texts: DataFrame,
    frames_uri: str,
    serialiser_bc: Broadcast,
    dictionary: bytes,
) -> DataFrame:
    """Write one uniquely named file per task and return the index rows, with ``start`` relative to each file."""

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        serialiser = serialiser_bc.value
        filename = f"{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        fs, path = FileSystem.from_uri(frames_uri)
        fs.create_dir(path)
        ids_written = 0
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            for batch in slice_batches(chain([first_batch], batches), "text"):
                documents = serialiser.serialise(batch["text"])
                frames = [compressor.compress(document) for document in documents]
                n_tokens = (
                    np.fromiter(map(len, documents), np.int64)
                    // serialiser.id_type.itemsize
                )
                n_bytes = np.fromiter(map(len, frames), np.int64)
                index_columns = {
                    "doc_id": batch["doc_id"],
                    "file": [filename] * len(frames),
                    "offset": file.tell() + np.cumsum(n_bytes) - n_bytes,
                    "n_bytes": n_bytes,
                    "start": ids_written + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                }
                file.write(b"".join(frames))
                ids_written += n_tokens.sum()
                yield pa.record_batch(index_columns)

    return map_batches(sorted_texts, write_partition, _INDEX_SCHEMA)


def _group_adjacent_frames(index: pa.RecordBatch) -> Batches:
    """Group index rows into runs of contiguous frames, each covered by a single read of about ``SLICE_BYTES``."""
    ends = np.cumsum(index["n_bytes"].to_numpy())
    skipped_bytes = index["offset"].to_numpy() + index["n_bytes"].to_numpy() - ends
    for start, end in equal_runs(
        index["file"].to_numpy(zero_copy_only=False), skipped_bytes, ends // SLICE_BYTES
    ):
        yield index.slice(start, end - start)
