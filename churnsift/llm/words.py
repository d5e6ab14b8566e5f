"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from churnsift.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
)

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized text column. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    eight_bytes_at: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase A to Z and split on the given ASCII separators. Null texts yield no words."""
        data, text_offsets = from_bytes(texts)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalized = data.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        prev_in_word = np.roll(in_word, 1)
        is_continuation = in_word & prev_in_word
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation)
        stops = np.flatnonzero(prev_in_word & ~is_continuation)
        eight_bytes_at = np.ndarray(len(data) + 1, "<u8", normalized, strides=1)
        return cls(
            eight_bytes_at,
            starts,
            stops - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.stem_hashes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_limb_counts = (self.lengths[long_words] - 1) // 8
        byte_pos = ranges(1, extra_limb_counts) * 8
        word_idx = np.repeat(long_words, extra_limb_counts)
        limbs = self._limbs(
            self.starts[word_idx] + byte_pos, self.lengths[word_idx] - byte_pos
        )
        limb_hashes = mix64(mix64(limbs) + byte_pos.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += row_sums(
            limb_hashes, lengths_to_offsets(extra_limb_counts)
        )
        return mix64(hashes + self.lengths.view(np.uint64))

    def stem_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``size`` bytes (at most 8) of each word."""
        return mix64(self._limbs(self.starts, np.minimum(self.lengths, size)))

    def _limbs(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
