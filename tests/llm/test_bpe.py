"""Test the streaming BPE encoder and decoder against the tokenizers library and a whole-word merge reference."""

import json
import os
import random
from itertools import count, cycle, islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payout_directory.llm import tokenizing
from payout_directory.llm.bpe import (
    MergeTransducer,
    StreamingBpe,
    decode_documents,
    encode_documents,
    sufficient_lookahead,
)
from payout_directory.llm.tokenizing import WordEncoder, read_tokenizer, unpack_ids
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)

TEXT_FRAGMENTS = [
    *"the The IT'S we're ' 's 'LL 2025 ½ !!! ... é é ́ ΟΔΟΣ İ ß 語 한 하 🏦 \x00 \x1c ﻿ </w>".split(
        " "
    ),
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|start",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\v",
        " ",
        "\u0085",
        "　",
    ],
]


def generate_edge_case_texts():
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    unicode_sample = "".join(
        chr(codepoint)
        for codepoint in range(1, 0x20000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    return [
        *texts,
        "a" * 5000,
        "!" * 3001,
        "語" * 2000,
        generate_text(1, 2000).replace(" ", ""),
        generate_text(2, 30_000),
        unicode_sample,
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


def apply_reference_merges(merges, word):
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i + 1 < len(tokens):
            if (tokens[i], tokens[i + 1]) == (left, right):
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@pytest.mark.parametrize("encoder", [StreamingBpe, WordEncoder])
def test_encode_matches_library_with_cache_eviction(
    tokenizer_path, encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "WINDOW_WORDS", 7000)
    tokenizer = encoder(read_tokenizer(tokenizer_path))
    reference = Tokenizer.from_file(tokenizer_path)
    # The last text is synthetic and intentionally contains invalid UTF-8.
    texts = pa.array(
        [*map(str.encode, generate_edge_case_texts()), b"Caf\xc3 \xc3Ok. a\xff!"]
    )
    for batch in (texts[start : start + 50] for start in range(0, len(texts), 50)):
        expected = reference.encode_batch(
            [text.decode(errors="replace") for text in batch.to_pylist()], False, False
        )
        assert unpack_ids(tokenizer.encode(batch)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_decode_matches_library_regardless_of_chunking(tokenizer_path):
    tokenizer = StreamingBpe(read_tokenizer(tokenizer_path))
    reference = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    for _ in range(300):
        ids = [
            rng.randrange(rng.choice([256, 60_000])) for _ in range(rng.randrange(12))
        ]
        chunks = np.array_split(np.array(ids, int), rng.randint(1, 14))
        assert "".join(tokenizer.decode(chunks)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(3)
    for _ in range(150):
        vocab, merges = ["a", "b"], []
        while len(merges) < 7:
            left, right = rng.choices(vocab, k=2)
            if left + right not in vocab and len(left + right) <= 4:
                merges.append((left, right))
                vocab.append(left + right)
        transducer = MergeTransducer(
            {token: token_id for token_id, token in enumerate(vocab)}, merges
        )
        word = "".join(rng.choices(vocab, k=150))
        assert [
            vocab[token_id] for token_id in transducer.tokens(word)
        ] == apply_reference_merges(merges, word)

        stable_prefix = apply_reference_merges(merges, word[:30])
        while stable_prefix and len("".join(stable_prefix)) > 30 - transducer.lookahead:
            stable_prefix.pop()
        for suffix in product("ab", repeat=4):
            assert (
                apply_reference_merges(merges, word[:30] + "".join(suffix))[
                    : len(stable_prefix)
                ]
                == stable_prefix
            )


def test_merge_chain_requires_lookahead_equal_to_its_length():
    assert sufficient_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError, match="after using it"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_emits_tokens_incrementally_for_unbounded_input():
    transducer = StreamingBpe(read_tokenizer()).transducer
    read_counter = count()
    symbols = (symbol for symbol, _ in zip(cycle("neverending"), read_counter))
    assert len(list(islice(transducer.tokens(symbols), 3))) == 3
    assert next(read_counter) <= transducer.window + 1


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        StreamingBpe(json.dumps(config))


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    rows = [
        (1, "Ünï 🏦 ok"),
        (1, "Ünï 🏦 ok"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, generate_text(4, 50) * 4000),
    ]
    docs = with_colliding_columns(documents(spark, rows), "n_tokens")
    encoded_df = encode_documents(docs, tokenizer_path, round_trip=True)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = reference.decode_batch(ids, skip_special_tokens=False)
    assert encoded_df.select("token_ids", "n_tokens", "decoded").collect() == list(
        zip(ids, map(len, ids), texts)
    )
    decoded_df = decode_documents(encoded_df, tokenizer_path)
    assert [row.text for row in decoded_df.collect()] == texts
    assert preserves_colliding_columns(decoded_df)
    assert encode_documents(docs.limit(0), tokenizer_path).isEmpty()


def test_readable_decoding_skips_null_and_out_of_range_ids(spark):
    ids = Tokenizer.from_str(read_tokenizer()).encode("Ünï 🏦 OK").ids
    df = table(spark, "token_ids ARRAY<INT>", [([None, -1, *ids, 10**6],), (None,)])
    assert [row.text for row in decode_documents(df, readable=True).collect()] == [
        "ünï 🏦 ok ",
        "",
    ]
