"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Lookup tables that flag which byte values are word separators.
WHITESPACE_TABLE = bytes(bytes([byte]).isspace() for byte in range(256))
NON_ALPHANUMERIC_TABLE = bytes(
    byte < 128 and not bytes([byte]).isalnum() for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_start_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given consecutive run lengths."""
    return np.cumsum(run_lengths) - run_lengths


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        run_start_offsets(run_lengths), run_lengths
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


@dataclass(frozen=True)
class Words:
    """Word spans for a batch. Texts in ``data`` are ASCII-lowercased and newline-terminated."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_TABLE) -> "Words":
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        _, offsets, content = pc.binary_join_element_wise(
            lowercased, "", "\n"
        ).buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1) + 1
        # The leading space creates a boundary before the first word; the trailing padding lets
        # every word be read in eight-byte blocks.
        data = b"".join([b" ", memoryview(content)[: text_starts[-1] - 1], b" " * 8])
        is_separator = np.frombuffer(data.translate(separators), bool)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(np.frombuffer(data, np.uint8), text_starts, starts, lengths)

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line count per text and the word count per line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        words_before = np.searchsorted(self.starts, ends)
        return np.diff(np.searchsorted(ends, self.text_starts)), np.diff(
            words_before, prepend=0
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * positions_within_runs(tail_counts) + 8
        tail_blocks = blocks[self.starts[word_indices] + byte_offsets]
        tail_blocks &= LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        tail_blocks += byte_offsets.view(np.uint64) * SPLITMIX_MULTIPLIERS[0]
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks), run_start_offsets(tail_counts)
        )
        return mix64(hashes + self.lengths.view(np.uint64) * SPLITMIX_INCREMENT)
