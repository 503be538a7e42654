"""Word-level tokenization with a per-worker cache, so the tokenizer only runs on cache misses."""

from __future__ import annotations

import os
import re
import struct
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from payout_directory.llm.word_memory import WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# "Packed" token ids are stored as contiguous values of this dtype.
PACKED_ID = np.dtype("<u4")

WINDOW_WORDS = 1 << 19
REMEMBERED_BYTES = 32 << 20

# Byte-level vocabularies map these bytes to their Latin-1 character and the rest to U+0100 and up, in order.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_SPARE_SYMBOLS = count(0x100)
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _VISIBLE_BYTES else next(_SPARE_SYMBOLS))
    for byte in range(0x100)
)

_SPACES = " \t\n\v\f\r"
# A "plain" word is a run of Latin-1 letters (matched as UTF-8 bytes) with optional trailing punctuation.
_LETTERS = r"(?:[A-Za-z]+|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+"
_PUNCTUATION = '!"#$%&)*,.:;?'
_IS_LETTERS = re.compile(f"{_LETTERS}+".encode()).fullmatch


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class WordEncoder:
    """Caching encoder that matches the tokenizers library, provided no token spans a word and the space after it.

    Broadcast an instance so that each worker reuses its own word cache across tasks. The cache is limited to
    roughly ``REMEMBERED_BYTES``.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self._memory = WordCache(REMEMBERED_BYTES)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with any configured truncation or padding disabled."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each full text as packed token ids. Null is treated as empty and invalid UTF-8 as U+FFFD."""
        words, text_offsets = self._split(texts.cast(pa.binary()).fill_null(b""))
        batches = (
            self._ids_of_words(words[i : i + WINDOW_WORDS])
            for i in range(0, len(words) + 1, WINDOW_WORDS)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, pa.concat_arrays(batches)), b""
        )

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of an arbitrary word."""
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode_piece(self, symbols: str) -> list[int]:
        """Return the token ids of a pre-token that is already normalised and mapped to the vocabulary's symbols."""
        return [token.id for token in self.tokenizer.model.tokenize(symbols)]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words (zero-copy, with leading whitespace) and the index of each text's first word."""
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        # Non-ASCII whitespace may share a token with the following space.
        can_end_word = (
            ~is_space if self._drops_space else (data > ord(" ")) & (data < 0x7F)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_end_word[:-1] & is_space[1:]
        is_boundary[offsets - offsets[0]] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32) + offsets[0]
        words = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), data_buffer],
        )
        return words, np.searchsorted(boundaries, offsets).astype(np.int32)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, caching a plain word's lowercased letters and punctuation apart so variants share entries."""
        encoded = words.dictionary_encode()
        if not self._knows_plain_words:
            return self._looked_up(encoded.dictionary).take(encoded.indices)
        distinct = pc.ascii_ltrim(encoded.dictionary.view(pa.string()), _SPACES)
        is_plain = pc.match_substring_regex(
            distinct.view(pa.binary()), f"^{_LETTERS}[{_PUNCTUATION}]*$"
        )
        plain = pc.if_else(is_plain, distinct, "")
        bases = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(plain, _PUNCTUATION)), distinct
        )
        suffixes = pc.utf8_ltrim(plain, _latin_letters())
        return pc.binary_join_element_wise(
            self._looked_up(bases), self._looked_up(suffixes), b""
        ).take(encoded.indices)

    def _looked_up(self, words: pa.Array) -> pa.Array:
        return self._memory.values(words.view(pa.binary()), self._packed_ids)

    def _packed_ids(self, word: bytes) -> bytes:
        if self._knows_plain_words and _IS_LETTERS(word):
            ids = self.encode_piece(_to_byte_symbols(word))
        else:
            ids = self.encode_word(word.decode(errors="replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _drops_space(self) -> bool:
        return not self.encode_word(_SPACES)

    @cached_property
    def _knows_plain_words(self) -> bool:
        """Whether the tokenizer only lowercases plain words and splits off punctuation. Tests every letter and mark."""
        letters = _latin_letters()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if not self._drops_space or any(
            not token.content.strip(letters + _PUNCTUATION) for token in added_tokens
        ):
            return False
        letter_ids = self.encode_piece(_to_byte_symbols(letters.lower().encode()))
        return all(
            self.encode_word(letters + mark) == letter_ids + self.encode_word(mark)
            for mark in _PUNCTUATION
        )


def ids_type(packed: bool) -> str:
    """Return the SQL type of a token id column."""
    return "BINARY" if packed else "ARRAY<INT>"


def unpack_ids(documents: pa.Array) -> pa.ListArray:
    """Convert packed token ids to integer arrays without copying them."""
    _, offset_buffer, data_buffer = documents.buffers()
    offsets = (
        np.frombuffer(offset_buffer, np.int32)[documents.offset :][: len(documents) + 1]
        // PACKED_ID.itemsize
    )
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(data_buffer, "<i4", offsets[-1])
    )


def _latin_letters() -> str:
    return "".join(
        letter for letter in map(chr, range(0x100)) if _IS_LETTERS(letter.encode())
    )


def _to_byte_symbols(word: bytes) -> str:
    return word.decode("latin-1").translate(BYTE_SYMBOLS)
