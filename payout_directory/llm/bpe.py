"""Byte-pair encoding as a streaming transducer with bounded lookahead, and decoding as a state machine.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a merge list needs only bounded
lookahead.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payout_directory.llm.tasks import replace_column
from payout_directory.llm.tokenizing import (
    BYTE_SYMBOLS,
    WordEncoder,
    ids_type,
    read_tokenizer,
    unpack_ids,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_DECODE_BATCH_SIZE = 1 << 16


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. With ``round_trip``, also add the ``decoded`` text.

    The ids match the tokenizers library's output for the same byte-level BPE file, without adding special tokens.
    They are returned as an array, or as little-endian 32-bit integers if ``packed`` is set. Null and empty texts
    produce no tokens, and no text is truncated. Rows are encoded independently without a shuffle, so duplicates are
    preserved. Other columns pass through, including nulls, unless their names collide with an output column.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(
        StreamingBpe(read_tokenizer(tokenizer_path))
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        packed_ids = bpe_broadcast.value.encode(texts)
        ids = unpack_ids(packed_ids)
        columns = [packed_ids if packed else ids, ids.value_lengths().cast(pa.int64())]
        return (
            [*columns, _decode_batch(bpe_broadcast.value, ids)]
            if round_trip
            else columns
        )

    output_schema = f"token_ids {ids_type(packed)}, n_tokens BIGINT" + (
        ", decoded STRING" if round_trip else ""
    )
    return replace_column(docs, "text", encode_batch, output_schema)


def decode_documents(
    df: DataFrame, tokenizer_path: str | None = None, *, readable: bool = False
) -> DataFrame:
    """Replace the ``token_ids`` array with ``text`` decoded by ``StreamingBpe.decode``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    bpe_broadcast = df.sparkSession.sparkContext.broadcast(
        StreamingBpe(read_tokenizer(tokenizer_path), readable)
    )
    return replace_column(
        df,
        "token_ids",
        lambda ids: [_decode_batch(bpe_broadcast.value, ids)],
        "text STRING",
    )


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of lookahead symbols that guarantees later input cannot change a token.

    Consider applying the merges in order to a word and to any extension of it. Their tokens agree up to a frontier,
    initially the end of the word. A merge ``(left, right)`` moves the frontier back over ``left`` only if ``right``
    starts at the frontier in either sequence; afterwards, ``left`` or the merged token starts there. ``max_offset``
    tracks, per token, how far the frontier can have moved by the time that token starts at it.
    """
    max_offset: Counter[str] = Counter()
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge list makes {left + right!r} after using it, so no lookahead can be derived"
            )
        used_tokens.update((left, right))
        max_offset[left] = max(max_offset[left], max_offset[right] + len(left))
        max_offset[left + right] = max(max_offset[left + right], max_offset[left])
    return max(max_offset.values(), default=0)


class MergeTransducer:
    """Converts a word's symbols to token ids using a fixed-size buffer, regardless of word length."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        end_of_word_suffix: str = "",
    ):
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(map(len, vocabulary))
        self._ids = vocabulary
        self._word_end = end_of_word_suffix
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = [vocabulary[left + right] for left, right in merges]

    def tokens(self, symbols: Iterable[str]) -> Iterator[int]:
        """Yield the word's token ids, each as soon as a full window contains ``lookahead`` symbols after it."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window + 1))
        while len(buffer) > self.window:
            n_consumed = 0
            for token_id in self._merged(buffer[: self.window]):
                if n_consumed + self._lengths[token_id] > self.window - self.lookahead:
                    break
                n_consumed += self._lengths[token_id]
                yield token_id
            buffer = [*buffer[n_consumed:], *islice(symbols, n_consumed)]
        if buffer:
            buffer[-1] += self._word_end
            yield from self._merged(buffer)

    def _merged(self, symbols: list[str]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._made)
        ids = [self._ids[symbol] for symbol in symbols]
        ranks = [*map(get_rank, pairwise(ids), repeat(no_merge_rank)), no_merge_rank]
        while (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            ids[i] = merged_id = self._made[min_rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), no_merge_rank)
            if i + 1 < len(ids):
                ranks[i] = get_rank((merged_id, ids[i + 1]), no_merge_rank)
        return ids


class StreamingBpe(WordEncoder):
    """A byte-level BPE tokenizer that applies merges with a ``MergeTransducer``.

    Normalisation and pre-tokenization follow the tokenizer file and are delegated to the tokenizers library, which
    has the required Unicode tables. The vocabulary and merges are not passed to that library.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_options(config)
        super().__init__(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._vocabulary = model["vocab"] | self._special
        self._spells_bytes = readable or config["decoder"] is not None
        self.transducer = MergeTransducer(model["vocab"], merges, self._word_end)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode a word as token ids. Special tokens in the text map directly to their ids."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        ids = []
        for part in self._special_pattern.split(word):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(part) if normalizer else part
            ):
                ids += self.encode_piece(piece)
        return ids

    def encode_piece(self, symbols: str) -> list[int]:
        """Encode one pre-tokenized piece of a word as token ids."""
        return list(self.transducer.tokens(symbols))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Incrementally decode chunks of token ids, yielding the complete characters available after each chunk.

        The only state is up to three bytes of an incomplete character and whether a token has been emitted. If the
        tokenizer file has no decoder, raw vocabulary tokens are joined with spaces, as in the tokenizers library.
        With ``readable``, they are decoded to text instead, and each end-of-word suffix becomes a space.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        strip_leading_space = not self._spells_bytes
        for ids in chunks:
            if chunk_bytes := b"".join(
                self._spellings[ids[(ids >= 0) & (ids < len(self._spellings))]].tolist()
            ):
                yield utf8_decoder.decode(
                    chunk_bytes[1:] if strip_leading_space else chunk_bytes
                )
                strip_leading_space = False
        yield utf8_decoder.decode(b"", final=True)

    @cached_property
    def _spellings(self) -> np.ndarray:
        id_to_bytes = np.full(max(self._vocabulary.values()) + 1, b"", object)
        for token, token_id in self._vocabulary.items():
            if not self._spells_bytes:
                id_to_bytes[token_id] = b" " + token.encode()
            elif token in self._special:
                id_to_bytes[token_id] = token.encode()
            else:
                stem = token.removesuffix(self._word_end)
                id_to_bytes[token_id] = bytes(map(BYTE_SYMBOLS.index, stem)) + (
                    b" " if stem != token else b""
                )
        return id_to_bytes


def _decode_batch(bpe: StreamingBpe, documents: pa.ListArray) -> pa.Array:
    def iter_chunks(document: pa.ListScalar) -> Iterator[np.ndarray]:
        ids = document.values.drop_null().to_numpy() if document.is_valid else []
        return (
            ids[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )

    return pa.array(
        ["".join(bpe.decode(iter_chunks(document))) for document in documents],
        pa.string(),
    )


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = config["decoder"] or last_step
    if (model["type"], last_step.get("type"), decoder.get("type")) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    unsupported += ["add_prefix_space"] if last_step["add_prefix_space"] else []
    if unsupported:
        raise ValueError(f"the tokenizer option {unsupported[0]} is not supported")
