"""Exact token counts for documents of any length, using byte-level ``tokenizers`` files.

Long texts are encoded in parallel as overlapping chunks. Adjacent chunks are spliced at a shared
pre-token boundary that is unaffected by the left chunk's truncation. The first chunk is tokenized
correctly and pre-tokenization has no lookbehind, so each following chunk is correct from its splice
point onward. If any overlap has no such boundary, the text is retried with a larger overlap.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    lead,
    map_keys,
    try_element_at,
    when,
)
from tokenizers import Tokenizer

from adrank.llm.chunks import TokenizerFile, dispatch_by_length, split_into_chunks
from adrank.llm.frames import broadcast_if_small, store
from adrank.llm.tasks import make_column_udf, map_rows
from adrank.llm.words import WHITESPACE_TABLE, differs_from_previous

WIDENING_FACTOR = 8

# Truncating a text can shift the start offsets of at most this many trailing pre-tokens.
UNSTABLE_LEADING_BOUNDARIES = 3

# Limits for the per-worker token count cache: number of words, and characters per word.
REMEMBERED_WORDS, REMEMBERED_CHARS = 600_000, 32

# The last UTF-8 byte of every current or former whitespace character; none is above U+3000.
_WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
] + ["\u180e"]
WHITESPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with ``n_tokens``, the token count of the text encoded as a whole.

    No special tokens are added, but one that appears literally in a text counts as one token. No
    truncation or padding is applied. If a text has no boundaries, the overlap grows until it fits
    in one chunk. Null and empty texts have zero tokens. All rows, including duplicates, and all
    other columns are preserved, except an existing ``n_tokens``. Empty input yields empty output.
    """
    counter = TokenizerFile(docs.sparkSession, tokenizer_file, TokenCounter)
    counter.load()
    count_udf = make_column_udf(
        docs.sparkSession, lambda texts: counter.load().count(texts), "long"
    )

    def count_in_chunks(texts_df: DataFrame) -> DataFrame:
        result_dfs = []
        overlap = overlap_chars
        pending_df = texts_df
        while True:
            step = max(chunk_chars, overlap)
            counts_df = store(
                _splice_chunk_counts(
                    _encode_chunks(pending_df, counter, step, overlap)
                ),
                "token-counts",
            )
            result_dfs.append(counts_df.filter(col("n_tokens").isNotNull()))
            failed_df = counts_df.filter(col("n_tokens").isNull()).select("key")
            if not (num_failed := failed_df.count()):
                return reduce(DataFrame.unionByName, result_dfs)
            pending_df = texts_df.join(
                broadcast_if_small(failed_df, num_failed), "key", "left_semi"
            )
            overlap *= WIDENING_FACTOR

    return dispatch_by_length(
        docs, text_column, chunk_chars, "n_tokens", count_udf, count_in_chunks
    )


def _supports_splicing(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    if (
        spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or spec["model"].get("dropout")
    ):
        return False
    return all(
        token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in spec["added_tokens"]
    )


class TokenCounter:
    """A token counter that accepts only tokenizers for which chunk splicing is provably exact."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not _supports_splicing(spec):
            raise ValueError(
                "only byte-level tokenizers that take a text as it is can be spliced"
            )
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        self._longest_special = max(map(len, special_tokens), default=0)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the post-processor: it may trim offsets, and no special tokens are needed here.
        self._tokenizer.post_processor = None
        self._remembered: dict[str, int] = {}

    def boundaries(
        self, chunk: str, is_truncated: bool
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return stable pre-token offsets, the token count before each, and the chunk's total."""
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        tokens_before = np.flatnonzero(
            differs_from_previous(np.array(encoding.word_ids))
        )
        starts = np.array([start for start, _ in encoding.offsets])[tokens_before]
        if is_truncated:
            # Truncation may have split a special token, which is then encoded as ordinary text.
            num_safe = np.searchsorted(starts, len(chunk) - self._longest_special)
            num_stable = max(0, num_safe - UNSTABLE_LEADING_BOUNDARIES)
            starts = starts[:num_stable]
            tokens_before = tokens_before[:num_stable]
        return starts, tokens_before, len(encoding)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each complete text, encoding each distinct word only once.

        Whitespace after non-whitespace always starts a pre-token, so per-word counts are additive.
        """
        texts = pa.concat_arrays([texts.cast(pa.string())])
        _, offsets, content = texts.buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = content[: int(text_starts[-1])].to_pybytes()
        space_offsets = np.flatnonzero(
            np.frombuffer(data.translate(WHITESPACE_TABLE), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = ~WHITESPACE_LAST_BYTE_MASK[
            np.frombuffer(data, np.uint8)[space_offsets - 1]
        ]
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), content
        )
        dict_encoded = words.dictionary_encode()
        counts = self._word_counts(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(counts[dict_encoded.indices.to_numpy()])]
        )
        return pa.array(
            np.diff(prefix_sums[np.searchsorted(starts, text_starts)]), pa.int64()
        )

    def _word_counts(self, words: list[str]) -> np.ndarray:
        counts = np.fromiter(
            map(self._remembered.get, words, repeat(0)), np.int64, len(words)
        )
        is_cache_miss = counts == 0
        if new_words := list(compress(words, is_cache_miss.tolist())):
            encoding = self._tokenizer.encode(
                new_words, is_pretokenized=True, add_special_tokens=False
            )
            counts[is_cache_miss] = new_counts = np.bincount(
                encoding.word_ids, minlength=len(new_words)
            )
            if len(self._remembered) > REMEMBERED_WORDS:
                self._remembered.clear()
            entries = zip(new_words, new_counts.tolist())
            self._remembered.update(
                entry for entry in entries if len(entry[0]) <= REMEMBERED_CHARS
            )
        return counts


def _encode_chunks(
    texts_df: DataFrame, counter: TokenizerFile[TokenCounter], step: int, overlap: int
) -> DataFrame:
    """Count each chunk's ``tokens`` and map each overlap boundary to the token count before it."""

    def encode_chunk(
        key: str, start: int, text_length: int, chunk: str
    ) -> Iterator[tuple]:
        is_truncated = start + len(chunk) < text_length
        offsets, tokens_before, num_tokens = counter.load().boundaries(
            chunk, is_truncated
        )
        if not is_truncated:
            offsets, tokens_before = np.append(offsets, len(chunk)), np.append(
                tokens_before, num_tokens
            )
        head, tail = (
            list(
                zip(
                    (start + offsets[in_overlap]).tolist(),
                    tokens_before[in_overlap].tolist(),
                )
            )
            for in_overlap in (offsets <= overlap, offsets >= step)
        )
        yield key, start, num_tokens, head, tail

    schema = "key string, start long, tokens long, head map<long, long>, tail map<long, long>"
    return map_rows(split_into_chunks(texts_df, step, overlap), encode_chunk, schema)


def _splice_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per text, or null if two adjacent chunks share no boundary.

    The total is the last chunk's token count plus, for each splice point, the left chunk's count
    before that point minus the right chunk's.
    """
    next_head = lead("head").over(Window.partitionBy("key").orderBy("start"))
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys("following")))
    token_delta = try_element_at("tail", splice_offset) - try_element_at(
        "following", splice_offset
    )
    return (
        chunks_df.withColumn("following", next_head)
        .withColumn(
            "added",
            when(col("following").isNull(), col("tokens")).otherwise(token_delta),
        )
        .groupBy("key")
        .agg(when(F.count("added") == F.count("*"), F.sum("added")).alias("n_tokens"))
    )
