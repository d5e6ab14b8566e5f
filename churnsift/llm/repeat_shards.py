"""Executor-side steps of `repeats`: extract passages, sort suffixes and match split shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from churnsift.llm.anchors import find_anchor_runs
from churnsift.llm.arrays import from_bytes, mix64, row_numbers, run_starts, to_lists
from churnsift.llm.suffix_array import suffix_array
from churnsift.llm.tasks import Batches, Columns, split_batches_by_bytes
from churnsift.llm.words import WHITESPACE, Words

TEXT_BYTES_AT_ONCE = 2**22
WORD_BATCH_BYTES = 2**18
# The shard key (``home``) identifies a block of this size in the first text containing an anchor.
# This is also the maximum number of windows per passage.
HOME_BYTES = 2**12

ANCHORS_SCHEMA = "id_hash long, text_hash long, start int, stop int, anchor long, recurs boolean, place long"
PASSAGES_SCHEMA = "id_hash long, text_hash long, offset int, home long, passage binary, content binary"
# Each row holds either a repeated range of a passage or windows to match across a shard's parts.
FINDINGS_SCHEMA = (
    "passage binary, start int, stop int, bucket long, "
    "windows array<struct<high: long, low: long, passage: binary, start: int>>"
)
RANGES_SCHEMA = "passage binary, start int, stop int"
WORD_RUNS_SCHEMA = "id_hash long, text_hash long, start int, stop int, digest binary"


def find_anchors(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield an `ANCHORS_SCHEMA` row per run of windows, with the id of the block it starts in."""
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        runs = find_anchor_runs(*from_bytes(batch["text"]), window)
        id_hashes, text_hashes = (
            batch[name].to_numpy()[runs.row] for name in ("id_hash", "text_hash")
        )
        block_ids = (
            mix64((id_hashes ^ text_hashes).view(np.uint64)).view(np.int64)
            + runs.start // HOME_BYTES
        )
        bounds = runs.start.astype(np.int32), runs.stop.astype(np.int32)
        yield id_hashes, text_hashes, *bounds, runs.anchor, runs.recurs, block_ids


def find_word_runs(count: int, window: int, batches: Batches) -> Iterator[Columns]:
    """Yield a `WORD_RUNS_SCHEMA` row per ``count``-word n-gram shorter than ``window`` bytes."""
    for batch in split_batches_by_bytes(batches, "text", WORD_BATCH_BYTES):
        data, offsets = from_bytes(batch["text"])
        words = Words.split(batch["text"], WHITESPACE)
        word_rows = row_numbers(np.diff(words.offsets))
        stop = (words.starts + words.lengths)[count - 1 :]
        row, start = word_rows[: len(stop)], words.starts[: len(stop)]
        is_short = (stop - start < window) & (row == word_rows[count - 1 :])
        row, start, stop = row[is_short], start[is_short], stop[is_short]
        if len(row):
            text, runs = data.tobytes(), zip(start.tolist(), stop.tolist())
            digests = [xxhash.xxh3_128_digest(text[begin:end]) for begin, end in runs]
            bounds = (
                (bound - offsets[row]).astype(np.int32) for bound in (start, stop)
            )
            yield batch["id_hash"].take(row), batch["text_hash"].take(
                row
            ), *bounds, digests


def cut_passages(window: int, batches: Batches) -> Iterator[Columns]:
    """Extract the byte ranges in each text's ``routes`` as `PASSAGES_SCHEMA` rows.

    Adjacent ranges with the same shard key are merged.
    """
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        start, stop, shard_keys = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        row = row_numbers(batch["routes"].value_lengths().to_numpy())
        first_indices = run_starts(
            row, shard_keys, np.cumsum(start != np.roll(stop, 1))
        )
        last_indices = np.append(first_indices[1:], len(row)) - 1
        merged = np.column_stack(
            [
                row[first_indices],
                start[first_indices],
                stop[last_indices],
                shard_keys[first_indices],
            ]
        )
        passages = []
        for text_index, begin, end, shard in merged.tolist():
            for offset in range(begin, end, HOME_BYTES):
                content = texts[text_index][
                    offset : min(offset + HOME_BYTES, end) + window - 1
                ]
                digest = xxhash.xxh3_128_digest(content, seed=shard % 2**64)
                passages.append((text_index, offset, shard, digest, content))
        rows, *columns = map(list, zip(*passages))
        yield batch["id_hash"].take(rows), batch["text_hash"].take(rows), *columns


def sort_shard(window: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    """Find repeated windows in a shard using a suffix array and yield `FINDINGS_SCHEMA` rows.

    The shard holds distinct passages, with their occurrence counts in ``copies``.
    """
    data, offsets = from_bytes(shard["content"])
    text = data.tobytes()
    num_parts = shard["parts"][0].as_py()
    has_duplicates = shard["copies"].to_numpy() > 1
    passage_indices = row_numbers(np.diff(offsets))
    is_window_start = np.arange(len(text)) + window <= offsets[passage_indices + 1]
    is_repeated = is_window_start & has_duplicates[passage_indices]

    if num_parts > 1 or not has_duplicates.all():
        suffixes = suffix_array(text)
        suffixes = suffixes[is_window_start[suffixes]]
        matches_previous = _shares_prefix_with_previous(text, suffixes, window)
        is_repeated[suffixes[matches_previous]] = True
        is_repeated[suffixes[np.roll(matches_previous, -1)]] = True
        if num_parts > 1:
            yield _bucket_window_digests(
                shard, text, offsets, suffixes[~matches_previous], window
            )

    starts = np.flatnonzero(is_repeated)
    passage, start, stop = _windows_to_ranges(
        passage_indices[starts], starts - offsets[passage_indices[starts]], window
    )
    nulls = [None] * len(passage)
    yield shard["passage"].take(passage), start, stop, nulls, nulls


def match_parts(window: int, bucket: pa.RecordBatch) -> Iterator[Columns]:
    """Yield `RANGES_SCHEMA` rows for windows that occur in more than one part of a shard."""
    high, low, passages, starts = bucket["windows"].flatten().flatten()
    high, low = high.to_numpy(), low.to_numpy()
    order = np.lexsort((low, high))
    counts = np.diff(run_starts(high[order], low[order]), append=len(order))
    matched = np.sort(order[np.repeat(counts > 1, counts)])
    encoded = passages.take(matched).dictionary_encode()
    passage, start, stop = _windows_to_ranges(
        encoded.indices.to_numpy(), starts.to_numpy()[matched], window
    )
    yield encoded.dictionary.take(passage), start, stop


def _shares_prefix_with_previous(
    text: bytes, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes sharing a ``window``-byte prefix with the previous one."""
    last_bytes = np.frombuffer(text, np.uint8)[suffixes + window - 1]
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1]) + 1
    pairs = zip(suffixes[candidates - 1].tolist(), suffixes[candidates].tolist())
    is_match = np.zeros(len(suffixes), bool)
    is_match[candidates] = [
        text.startswith(text[prev : prev + window], curr) for prev, curr in pairs
    ]
    return is_match


def _bucket_window_digests(
    shard: pa.RecordBatch,
    text: bytes,
    offsets: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> Columns:
    """Hash-partition the digests of a part's distinct windows into one bucket per shard part."""
    starts = np.sort(starts)
    digests = b"".join(
        [xxhash.xxh3_128_digest(text[pos : pos + window]) for pos in starts.tolist()]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    buckets = shard["home"].to_numpy()[0] + low % shard["parts"][0].as_py()
    order = np.argsort(buckets, kind="stable")
    passage_indices = np.searchsorted(offsets, starts[order], "right") - 1
    relative_starts = (starts[order] - offsets[passage_indices]).astype(np.int32)
    windows = pa.StructArray.from_arrays(
        [
            high[order],
            low[order],
            shard["passage"].take(passage_indices),
            relative_starts,
        ],
        ["high", "low", "passage", "start"],
    )
    bucket_starts = run_starts(buckets[order])
    nulls = [None] * len(bucket_starts)
    windows_by_bucket = to_lists(windows, np.append(bucket_starts, len(order)))
    return nulls, nulls, nulls, buckets[order[bucket_starts]], windows_by_bucket


def _windows_to_ranges(
    passage: np.ndarray, start: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows into ranges, as passage, start and stop arrays."""
    order = np.lexsort((start, passage))
    passage = passage[order]
    start = start[order].astype(np.int32)
    first_indices = run_starts(passage, np.cumsum(np.diff(start, prepend=0) > window))
    last_indices = np.append(first_indices, len(start))[1:] - 1
    return passage[first_indices], start[first_indices], start[last_indices] + window
