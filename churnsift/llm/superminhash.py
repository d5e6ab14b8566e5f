"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa

from churnsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    row_numbers,
    run_starts,
)
from churnsift.llm.words import WHITESPACE, Words

EMPTY_SLOT = np.uint32(2**32 - 1)
# A signature value stores its rank in the high bits and a random fraction in the low bits.
FRACTION_BITS = 23
MAX_SLOTS = 256
# Limits memory use: each element in a batch needs one byte per slot for its permutation.
ELEMENTS_AT_ONCE = 200_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as a ragged array of sorted hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``size`` words
    produces one shingle, and a text with no words produces none.
    """
    words = Words.split(texts, WHITESPACE)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    starts = ranges(words.offsets[:-1], shingle_counts)
    n_words = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(size):
        shingles = mix64(
            shingles + hashes.take(starts + step, mode="clip") * (step < n_words)
        )
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_idx = run_starts(shingles, row_numbers(shingle_counts))
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element generates a candidate value between j and j + 1 for the slot at rank j of its own
    random permutation. An element that is the minimum in one slot is therefore less likely to be
    the minimum in another, giving lower variance than independent hashes. Permutations are drawn
    one rank at a time, and a set stops early once all its slots are filled, since later ranks only
    produce higher values.
    """
    signatures = np.full((len(offsets) - 1, n_slots), EMPTY_SLOT)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        stop = start + ELEMENTS_AT_ONCE
        _update_signatures(
            elements[start:stop], np.diff(offsets.clip(start, stop)), signatures
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key, seeded per band so different bands don't match."""
    by_band = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(by_band.shape[2]):
        keys = mix64(keys + by_band[:, :, row])
    return keys.view(np.int64)


def _update_signatures(
    elements: np.ndarray, sizes: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the slot minima of ``signatures`` in place; ``sizes`` is the element count per row."""
    n_slots = signatures.shape[1]
    active_sets = np.flatnonzero(sizes)
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
    perm_offsets = np.arange(len(elements)) * n_slots
    row_offsets = row_numbers(sizes) * n_slots
    state = elements.copy()
    for rank in range(n_slots):
        state += GOLDEN_GAMMA
        random_bits = mix64(state)
        # One step of a Fisher-Yates shuffle.
        current_idx = perm_offsets + rank
        swap_idx = current_idx + ((random_bits >> 32) * (n_slots - rank) >> 32).view(
            np.int64
        )
        target_slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[current_idx]
        values = (
            random_bits.astype(np.uint32) >> (32 - FRACTION_BITS)
            | rank << FRACTION_BITS
        )
        np.minimum.at(signatures.ravel(), row_offsets + target_slots, values)

        is_active = signatures[active_sets].max(axis=1) >> FRACTION_BITS > rank
        if not is_active.any():
            break
        if not is_active.all():
            mask = np.repeat(is_active, sizes[active_sets])
            state = state[mask]
            perm_offsets = perm_offsets[mask]
            row_offsets = row_offsets[mask]
            active_sets = active_sets[is_active]
