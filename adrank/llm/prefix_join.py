"""Candidate filters for an exact Jaccard self-join of lines (PPJoin; Xiao, Wang, Lin and Yu, 2008).

With tokens sorted globally by ascending frequency, two sufficiently similar sets must share a token
in their short prefixes. Each prefix token becomes a *posting*, and postings are grouped by token.
The length and positional filters are applied within each group, the latter tightened by a 64-bit
parity sketch of the suffix tokens. None of the filters produces false negatives.

The sketch is only selective for small sets, so a long line's tokens are hash-partitioned into
*parts*, which are joined like lines: if two lines meet the threshold, so does some pair of parts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from adrank.llm.components import UnionFind
from adrank.llm.tasks import Batches
from adrank.llm.words import (
    Words,
    differs_from_previous,
    mix64,
    positions_within_runs,
    run_start_offsets,
)

TOKENS_PER_PART = 56

POSTING = np.dtype(
    [
        ("token", "<u4"),
        ("size", "<u2"),
        ("place", "<u2"),
        ("rest", "<u8"),
        ("line", "<i8"),
    ]
)

# A task flushes its buffer whenever it holds about this many postings.
POSTINGS_PER_SEND = 400_000

# A token with more postings than this is split across tasks, even if no mapper flagged it as hot.
POSTINGS_PER_TOKEN = 100_000

# Sentinel ``size`` that flags a hot token, one with too many postings for a single task.
CROWDED = 0


def frequency_table_indices(hashes: np.ndarray, table_size: int) -> np.ndarray:
    """Map token hashes to frequency table indices. ``table_size`` must be a power of two."""
    return (hashes >> 32).view(np.int64) & (table_size - 1)


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to a one-byte log scale. Level 0 means no two lines share the token."""
    return np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


@dataclass(frozen=True)
class LineSets:
    """The non-blank lines of a batch of texts, with their distinct token hashes in a flat array."""

    text: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, frequency_levels: np.ndarray | None = None
    ) -> "LineSets":
        """Build each line's token set, sorted rarest first if ``frequency_levels`` is given."""
        words = Words.of(texts)
        lines_per_text, words_per_line = words.lines()
        non_blank = np.flatnonzero(words_per_line)
        line_ids = np.repeat(
            np.arange(len(non_blank), dtype=np.uint64), words_per_line[non_blank]
        )
        rank = tokens = words.hashes()
        if frequency_levels is not None:
            rank = (
                frequency_levels[
                    frequency_table_indices(tokens, len(frequency_levels))
                ].astype(np.uint64)
                << 56
                | tokens >> 8
            )
        line_bits = max(1, len(non_blank).bit_length())
        tokens = tokens[np.argsort(line_ids << (64 - line_bits) | rank >> line_bits)]
        is_distinct = differs_from_previous(tokens)
        line_starts = run_start_offsets(words_per_line[non_blank])
        is_distinct[line_starts] = True
        return cls(
            np.repeat(np.arange(len(texts)), lines_per_text)[non_blank],
            positions_within_runs(lines_per_text)[non_blank],
            np.add.reduceat(is_distinct, line_starts, dtype=np.int64),
            tokens[is_distinct],
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint per line that depends only on its token set."""
        return np.add.reduceat(self.tokens, run_start_offsets(self.sizes)).view(
            np.int64
        )

    def second_fingerprints(self) -> np.ndarray:
        return np.add.reduceat(mix64(self.tokens), run_start_offsets(self.sizes)).view(
            np.int64
        )

    def only(self, mask: np.ndarray) -> "LineSets":
        tokens = self.tokens[np.repeat(mask, self.sizes)]
        return LineSets(self.text[mask], self.number[mask], self.sizes[mask], tokens)


def emit_postings(
    batches: Batches,
    frequency_levels: np.ndarray,
    threshold: Fraction,
    num_buckets: int,
    hot_token_limit: int,
) -> Iterator[tuple[int, bytes]]:
    """Yield a partition's postings, packed by bucket. Lines are deduplicated within each flush."""
    buffer, seen = [], set()
    for batch in batches:
        lines = LineSets.of(batch["text"], frequency_levels)
        fingerprints, first_indices = np.unique(lines.fingerprints(), return_index=True)
        is_new = np.zeros(len(lines.sizes), bool)
        is_new[first_indices] = [
            fingerprint not in seen for fingerprint in fingerprints.tolist()
        ]
        seen.update(fingerprints.tolist())
        lines = lines.only(is_new)
        # Two lines are compared using the shorter line's part count.
        part_counts = _count_parts(lines.sizes)
        min_part_counts = _count_parts(_ceil_fraction(lines.sizes, threshold))
        buffer.append(_build_postings(lines, part_counts, frequency_levels, threshold))
        buffer.append(
            _build_postings(
                lines.only(min_part_counts < part_counts),
                min_part_counts[min_part_counts < part_counts],
                frequency_levels,
                threshold,
            )
        )
        if len(seen) + sum(len(keys) for keys, _ in buffer) >= POSTINGS_PER_SEND:
            yield from _pack_postings(buffer, num_buckets, hot_token_limit)
            buffer, seen = [], set()
    if buffer:
        yield from _pack_postings(buffer, num_buckets, hot_token_limit)


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return (sizes * share.numerator + share.denominator - 1) // share.denominator


def _count_parts(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.searchsorted(TOKENS_PER_PART << np.arange(32), sizes)


def _build_postings(
    lines: LineSets,
    part_counts: np.ndarray,
    frequency_levels: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the postings for each part's prefix, keyed by a hash of the token and part count."""
    part_ids = lines.tokens.view(np.int64) & np.repeat(part_counts - 1, lines.sizes)
    part_ids += np.repeat(run_start_offsets(part_counts), lines.sizes)
    tokens = lines.tokens[
        np.sort(part_ids << 32 | np.arange(len(part_ids))) & 0xFFFFFFFF
    ]
    sizes = np.bincount(part_ids, minlength=part_counts.sum())
    parities = np.bitwise_xor.accumulate(np.uint64(1) << (tokens >> 26 & 63))

    prefix_lengths = np.minimum(sizes, sizes - _ceil_fraction(sizes, threshold) + 1)
    part_ids = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = positions_within_runs(prefix_lengths)
    offsets = run_start_offsets(sizes)[part_ids] + positions
    is_shared = (
        frequency_levels[
            frequency_table_indices(tokens[offsets], len(frequency_levels))
        ]
        > 0
    )
    part_ids = part_ids[is_shared]
    positions = positions[is_shared]
    offsets = offsets[is_shared]
    line_ids = np.repeat(np.arange(len(part_counts)), part_counts)[part_ids]

    keys = mix64(tokens[offsets] + part_counts[line_ids].view(np.uint64))
    postings = np.empty(len(offsets), POSTING)
    postings["token"] = keys & 0xFFFFFFFF
    postings["size"] = sizes[part_ids]
    postings["place"] = positions
    postings["rest"] = (
        parities[offsets] ^ parities[offsets - positions + sizes[part_ids] - 1]
    )
    postings["line"] = lines.fingerprints()[line_ids]
    return keys, postings


def _pack_postings(
    buffer: list[tuple], num_buckets: int, hot_token_limit: int
) -> Iterator[tuple[int, bytes]]:
    """Bucket postings by token, salting tokens with over ``hot_token_limit`` buffered postings.

    A hot token's postings are flagged and spread across buckets. One stays in the token's own
    bucket, so that postings sent there by other tasks are also treated as hot.
    """
    keys, postings = map(np.concatenate, zip(*buffer))
    order = np.argsort(keys)
    is_run_start = differs_from_previous(keys[order])
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(keys))
    is_hot = np.repeat(run_lengths > hot_token_limit, run_lengths)
    postings["size"][order[is_hot]] = CROWDED
    salted = order[is_hot & ~is_run_start]
    keys[salted] = mix64(keys[salted] + postings["line"][salted].view(np.uint64))
    bucket = (keys >> 32) * np.uint64(num_buckets) >> 32
    order = order[np.argsort(bucket[order], kind="stable")]
    for indices in np.split(
        order, np.flatnonzero(differs_from_previous(bucket[order]))
    )[1:]:
        yield int(bucket[indices[0]]), postings[indices].tobytes()


def find_candidates(bucket: Batches, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield (group, line) rows such that every pair that passes the filters shares a group.

    A group's id is its minimum line fingerprint, so a pair found under many tokens is one group.
    All lines of a hot token form one unfiltered group and are streamed out without buffering.
    """
    postings = np.empty(0, POSTING)
    hot_tokens = np.empty(0, np.uint32)
    for batch in bucket:
        batch_postings = np.frombuffer(b"".join(batch["postings"].to_pylist()), POSTING)
        postings = np.concatenate([postings, batch_postings])
        hot_tokens = np.union1d(hot_tokens, _find_hot_tokens(postings))
        if (is_hot := np.isin(postings["token"], hot_tokens)).any():
            yield from set(postings[["token", "line"]][is_hot].tolist())
            postings = postings[~is_hot]

    sort_keys = postings["token"].astype(np.int64) << 24 | postings["size"]
    order = np.argsort(sort_keys << 7 | postings["line"] & 127)
    is_distinct = differs_from_previous(sort_keys[order]) | differs_from_previous(
        postings["line"][order]
    )
    postings = postings[order[is_distinct]]
    sort_keys = sort_keys[order[is_distinct]]

    roots = _union_similar_lines(postings, sort_keys, threshold).roots()
    has_match = np.bincount(roots)[roots] > 1
    roots = roots[has_match]
    lines = postings["line"][has_match]
    group_ids = postings["line"].copy()
    np.minimum.at(group_ids, roots, lines)
    yield from set(zip(group_ids[roots].tolist(), lines.tolist()))


def _find_hot_tokens(postings: np.ndarray) -> np.ndarray:
    tokens, counts = np.unique(postings["token"], return_counts=True)
    flagged_tokens = postings["token"][postings["size"] == CROWDED]
    return np.concatenate([flagged_tokens, tokens[counts > POSTINGS_PER_TOKEN]])


def _union_similar_lines(
    postings: np.ndarray, sort_keys: np.ndarray, threshold: Fraction
) -> UnionFind:
    """Union candidate pairs, scanning forward from each posting up to the length filter's bound."""
    size, position = (postings[name].astype(np.int64) for name in ("size", "place"))
    suffix_parity = postings["rest"].copy()
    line = postings["line"].copy()
    max_size = size * threshold.denominator // threshold.numerator
    end = np.searchsorted(sort_keys, sort_keys + max_size - size, side="right")
    # Against a set of equal or greater size, an even shorter prefix must contain a common token.
    smaller = np.flatnonzero(
        position <= size - _ceil_fraction(size, 2 * threshold / (1 + threshold))
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    # If this is the first common token, each earlier token and differing parity bit is a mismatch.
    diff_budget = (
        size * max_diff_ratio.numerator - position * max_diff_ratio.denominator
    )
    union_find, offset = UnionFind(len(postings)), 1
    while len(smaller := smaller[smaller + offset < end[smaller]]):
        larger = smaller + offset
        hamming_distance = np.bitwise_count(
            suffix_parity[smaller] ^ suffix_parity[larger]
        ).astype(np.int64)
        pair_budget = diff_budget[smaller] + diff_budget[larger]
        matches = smaller[hamming_distance * max_diff_ratio.denominator <= pair_budget]
        matches = matches[line[matches] != line[matches + offset]]
        union_find.unite(matches, matches + offset)
        offset += 1
    return union_find
