import random
import struct
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adrank.llm import bpe, queries
from adrank.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    documents,
    random_words,
    sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import row_multiset

# Fragments whose pre-tokenization depends on the adjacent text.
FRAGMENTS = [
    *[
        "a",
        "the",
        "s",
        "re",
        "ll",
        "'",
        "'s",
        "'re",
        "7",
        "2024",
        ".",
        "!?",
        "<|",
        "|>",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
    ],
    *[
        "é",
        "e\u0301",
        "à",
        "я",
        "漢字",
        "🙂",
        "\U000323b0",
        "\u180e",
        "\x00",
        "<|endoftext|>",
    ],
]

# Digits are grouped in threes from the start of a run, so a chunk can stay misaligned for many tokens.
THREE_DIGIT_PATTERN = r"\p{N}{1,3}| ?\p{L}+|[^\p{L}\p{N}]"


def edge_case_texts(count):
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(count)
    ]
    runs = [
        f"go {unit * 300} on and on, {unit * 40}."
        for unit in ("a", " ", "1", "'s", "漢", "\n ")
    ]
    return list(enumerate([*texts, *runs, "x" * 32, "x " * 16 + "x", "x " * 32]))


def edge_case_rows():
    long_text = " ".join(random_words(random.Random(13), 100_000))
    return [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (4, "same id"),
    ]


@cache
def tiktoken_library(pattern=bpe.SPLIT_PATTERN):
    lines = map(
        bytes.split, Path(tokenizer_path(queries.RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def packed_ids(text, pattern=bpe.SPLIT_PATTERN):
    token_ids = tiktoken_library(pattern).encode_ordinary(text or "")
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@cache
def counting_library():
    return Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))


@cache
def counter():
    return TokenCounter(Path(tokenizer_path(queries.COUNTING_TOKENIZER)).read_text())


def token_count(text):
    return len(counting_library().encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "pattern, chunk, overlap",
    [
        (bpe.SPLIT_PATTERN, 32, 16),
        (bpe.SPLIT_PATTERN, 7, 7),
        (THREE_DIGIT_PATTERN, 32, 16),
    ],
)
def test_chunked_encoding_matches_full_text_encoding_and_round_trips(
    spark, pattern, chunk, overlap
):
    rows = edge_case_texts(400)
    ranks_path = tokenizer_path(queries.RANK_FILE)
    chunk_options = {"chunk_chars": chunk, "overlap_chars": overlap}
    encoded_df = bpe.encode(
        documents(spark, rows), ranks_path, pattern=pattern, **chunk_options
    )
    expected = Counter(
        (doc_id, packed_ids(text, pattern), text.encode()) for doc_id, text in rows
    )
    assert row_multiset(bpe.decode(encoded_df, ranks_path)) == expected


def test_encode_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "token_ids")
    encoded_df = bpe.encode(docs, queries.RANK_FILE)
    assert encoded_df.columns == [name for name in docs.columns if name != "text"]
    expected = Counter(
        (doc_id, "extra", packed_ids(text)) for doc_id, text in edge_case_rows()
    )
    assert row_multiset(encoded_df, "doc_id", "key", "token_ids") == expected


def test_whitespace_run_exceeding_regex_engine_limit_round_trips(spark):
    text = "start" + " " * 1_100_000 + "end"
    encoded_df = bpe.encode(documents(spark, [(1, text)]), queries.RANK_FILE)
    assert (
        bpe.decode(encoded_df, queries.RANK_FILE).collect()[0]["decoded"]
        == text.encode()
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids():
    vocabulary = bpe.Vocabulary("ww== 0\nqQ== 2\n", bpe.SPLIT_PATTERN)
    assert vocabulary.decode(struct.pack("<3I", 0, 2, 0)) == "é".encode() + b"\xc3"
    assert vocabulary.decode(None) == b""
    with pytest.raises(ValueError):
        vocabulary.decode(struct.pack("<I", 1))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_token_count_matches_full_text_count(texts):
    counts = counter().count(pa.array(["cut", *texts])[1:])
    assert counts.to_pylist() == list(map(token_count, texts))


@pytest.mark.parametrize("chunk, overlap", [(32, 32), (40, 4)])
def test_chunked_token_count_matches_full_text_count(spark, chunk, overlap):
    rows = edge_case_texts(400)
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    counts_df = count_tokens(
        documents(spark, rows), path, chunk_chars=chunk, overlap_chars=overlap
    )
    assert row_multiset(counts_df) == Counter(
        (doc_id, token_count(text)) for doc_id, text in rows
    )


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (5, "<|endoftext|>"), (6, "ab" * 40_000)]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(docs, queries.COUNTING_TOKENIZER)
    assert counts_df.columns == [name for name in docs.columns if name != "text"]
    expected = Counter((doc_id, "extra", token_count(text)) for doc_id, text in rows)
    assert row_multiset(counts_df, "doc_id", "key", "n_tokens") == expected


def test_rejects_tokenizer_that_modifies_input_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), "word_bpe_49k.json")


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert bpe.decode(
        bpe.encode(empty_df, queries.RANK_FILE), queries.RANK_FILE
    ).isEmpty()
    assert count_tokens(empty_df, queries.COUNTING_TOKENIZER).isEmpty()


def test_sample_documents_match_reference_tokenizers(spark, sample):
    digests, counts = Counter(), Counter()
    for doc_id, text in sample_rows(sample, "documents", "doc_id", "text"):
        id_bytes = packed_ids(text)
        text_bytes = (text or "").encode()
        n_tokens = token_count(text)
        digests[
            doc_id,
            len(id_bytes) // 4,
            sha256(id_bytes).hexdigest(),
            sha256(text_bytes).hexdigest(),
        ] += 1
        counts[doc_id, len(text_bytes), n_tokens, n_tokens > 512] += 1
    assert row_multiset(queries.bpe_round_trip(spark, sample)) == digests
    assert row_multiset(queries.token_counts(spark, sample)) == counts
