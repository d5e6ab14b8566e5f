"""Anchors (minimizers): keys shared by identical windows and by most adjacent windows.

A window is a fixed-length substring of a text. Its anchor is the minimum hash among its k-grams,
where k is half the window size. A window can only be a duplicate if its anchor is one too.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from churnsift.llm.arrays import GOLDEN_GAMMA, mix64, ranges, row_numbers, run_starts

WINDOW_BATCH_SIZE = 2**15
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor and start within ``[start, stop)`` of text ``row``.

    ``recurs`` is true if the run selects that anchor at more than one position.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group all windows of a ragged byte array into runs that share an anchor."""
    starts, anchors = _find_anchor_changes(data, window_size)
    stops = np.append(starts[1:], len(data))
    # Runs were computed over the concatenated bytes, so clip them to the text boundaries.
    text_starts = offsets[:-1]
    text_stops = offsets[1:] - window_size + 1
    first_run = np.searchsorted(starts, text_starts, "right") - 1
    counts = np.where(
        text_stops > text_starts, np.searchsorted(starts, text_stops) - first_run, 0
    )
    runs = ranges(first_run, counts)
    row = row_numbers(counts)

    first_idx = run_starts(row, anchors[runs])
    last_idx = np.append(first_idx, len(runs))[1:] - 1
    row = row[first_idx]
    return AnchorRuns(
        row,
        np.maximum(starts[runs[first_idx]] - text_starts[row], 0),
        np.minimum(stops[runs[last_idx]], text_stops[row]) - text_starts[row],
        anchors[runs[first_idx]].view(np.int64),
        last_idx > first_idx,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    gram_size = (window_size + 1) // 2
    position_mask = np.uint64(2 ** (WINDOW_BATCH_SIZE + window_size).bit_length() - 1)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(data) - window_size + 1, WINDOW_BATCH_SIZE):
        hashes = _gram_hashes(
            data[base : base + WINDOW_BATCH_SIZE + window_size - 1],
            gram_size,
            window_size,
        )
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window_size - gram_size + 1)
        starts = run_starts(minima)
        positions = (minima[starts] & position_mask).view(np.int64)
        results.append((base + starts, base + positions, hashes[positions]))
    starts, positions, anchors = map(np.concatenate, zip(*results))
    change_idx = run_starts(positions)
    return starts[change_idx], anchors[change_idx]


def _gram_hashes(data: np.ndarray, gram_size: int, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``gram_size``-byte substring using prefix sums."""
    powers, inverse_powers = _powers(WINDOW_BATCH_SIZE + window_size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES.take(data) * powers[: len(data)], out=sums[1:])
    return (sums[gram_size:] - sums[:-gram_size]) * inverse_powers[
        : len(sums) - gram_size
    ]


@cache
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64)
    return tuple(np.full(count, base, np.uint64).cumprod() for base in bases)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
