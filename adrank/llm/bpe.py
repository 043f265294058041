"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Long texts are pre-tokenised in parallel as overlapping chunks. The split pattern has no lookbehind,
so once a chunk's scan shares a boundary with a sequential scan of the full text, the two agree from
there on. The text is split at these boundaries, and the pieces are encoded in parallel. Ids are
packed as little-endian unsigned 32-bit integers, ready to be written to a training file.
"""

import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from adrank.llm.chunks import TokenizerFile, dispatch_by_length, split_into_chunks
from adrank.llm.frames import named
from adrank.llm.tasks import Batches, make_column_udf, map_groups, map_rows, iter_rows

# Pre-tokenisation pattern used by GPT-2 and related models.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncating a text can change at most this many trailing pre-token boundaries.
UNSTABLE_TRAILING_BOUNDARIES = 3

# tiktoken's regex engine overflows its stack on runs of about a million characters.
MAX_SAFE_RUN_LENGTH = 500_000

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(
    docs: DataFrame,
    rank_file: str,
    *,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with packed ``token_ids``, identical to those of unchunked encoding.

    No special tokens are used. ``pattern`` must match every character and have no lookbehind. Null
    or empty text produces no ids. All rows, including duplicates, and all other columns are kept,
    except that an existing ``token_ids`` is overwritten. Empty input produces empty output.
    """
    vocab_file = TokenizerFile(docs.sparkSession, rank_file, Vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(vocab_file.load(pattern).encode, texts.to_pylist()), pa.binary()
        )

    encode_udf = make_column_udf(docs.sparkSession, encode_batch, "binary")

    def encode_chunked(texts: DataFrame) -> DataFrame:
        scan = partial(
            _scan_chunk, pattern=pattern, step=chunk_chars, overlap=overlap_chars
        )
        scanned = map_rows(
            split_into_chunks(texts, chunk_chars, overlap_chars),
            scan,
            "key string, start long, own string, head array<long>, tail array<long>",
        )
        align = partial(_align_chunks, pattern=pattern, overlap=overlap_chars)
        schema = "key string, start long, piece string"
        with_key = scanned.withColumn("text_key", col("key"))
        pieces = map_groups(with_key, ["text_key"], align, schema, order=["start"])
        return (
            pieces.repartition("key", "start")
            .select("key", "start", encode_udf("piece").alias("ids"))
            .groupBy("key")
            .agg(expr("listagg(ids) WITHIN GROUP (ORDER BY start)").alias("token_ids"))
        )

    return dispatch_by_length(
        docs, text_column, chunk_chars, "token_ids", encode_udf, encode_chunked
    )


def decode(
    encoded: DataFrame, rank_file: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the concatenated token bytes of the packed ids.

    The output is binary because a slice of ids may end inside a multi-byte character. Null decodes
    to empty bytes, and an id missing from the rank file raises an error.
    """
    vocab_file = TokenizerFile(encoded.sparkSession, rank_file, Vocabulary)

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(vocab_file.load(SPLIT_PATTERN).decode, packed_ids.to_pylist()),
            pa.binary(),
        )

    decode_udf = make_column_udf(encoded.sparkSession, decode_batch, "binary")
    return encoded.withColumn("decoded", decode_udf(named(ids_column)))


class Vocabulary:
    """BPE vocabulary parsed from a rank file with one Base64 token and its id per line."""

    def __init__(self, content: str, pattern: str):
        entries = (line.split() for line in content.splitlines() if line)
        self._ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern

    def encode(self, text: str) -> bytes:
        if len(text) <= MAX_SAFE_RUN_LENGTH:
            return _encode_to_bytes(self._splitting, text)
        matches = regex.finditer(self._pattern, text)
        return b"".join(
            _encode_to_bytes(self._not_splitting, match[0]) for match in matches
        )

    def decode(self, packed_ids: bytes | None) -> bytes:
        if not packed_ids:
            return b""
        tokens = self._tokens.take(np.frombuffer(packed_ids, TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("the rank file has no token for some of the ids")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self._pattern)

    @cached_property
    def _not_splitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _encode_to_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    return (
        encoding.encode_to_numpy(text, disallowed_special=())
        .astype(TOKEN_ID_DTYPE)
        .tobytes()
    )


def _scan_chunk(
    key: str, start: int, total: int, chunk: str, pattern: str, step: int, overlap: int
) -> Iterator[tuple]:
    """Yield a chunk's text without its trailing overlap, and the boundaries in both overlaps."""
    boundaries = [start + match.end() for match in regex.finditer(pattern, chunk)]
    if start + len(chunk) < total:
        boundaries = boundaries[:-UNSTABLE_TRAILING_BOUNDARIES]
    head = [end for end in boundaries if end < start + overlap]
    yield key, start, chunk[:step], head, [
        end for end in boundaries if end >= start + step
    ]


def _align_chunks(scanned: Batches, pattern: str, overlap: int) -> Iterator[tuple]:
    """Split one text at a verified pre-token boundary in each overlap.

    If a chunk never synchronises with the sequential scan, its boundaries are unreliable, so the
    sequential scan is resumed through that chunk.
    """
    keys, starts, chunk_texts, heads, tails = zip(*iter_rows(scanned))
    text = "".join(chunk_texts)
    split_points = [0]
    scan_position = 0
    is_aligned = True
    for start, head, verified_boundaries in zip(starts[1:], heads[1:], tails):
        if not is_aligned:
            verified_boundaries = _resume_scan(
                text, scan_position, start + overlap, pattern
            )
        scan_position = max([scan_position, *verified_boundaries])
        shared_boundaries = sorted(set(verified_boundaries) & set(head))
        is_aligned = bool(shared_boundaries)
        split_points += [end for end in shared_boundaries if _is_safe_split(text, end)][
            :1
        ]
    for start, end in pairwise([*split_points, len(text)]):
        yield keys[0], start, text[start:end]


def _resume_scan(text: str, position: int, stop: int, pattern: str) -> list[int]:
    boundaries = []
    matches = regex.finditer(pattern, text, pos=position)
    while position < min(stop, len(text)):
        boundaries.append(position := next(matches).end())
    return boundaries


def _is_safe_split(text: str, boundary: int) -> bool:
    """Return whether splitting at a verified boundary preserves pre-tokenisation on both sides.

    How a whitespace run is split depends on what follows it. Regex engines may also disagree on
    characters newer than this Python version's Unicode tables.
    """
    context = text[max(0, boundary - 4) : boundary + 1]
    return not text[boundary - 1].isspace() and "Cn" not in map(
        unicodedata.category, context
    )
