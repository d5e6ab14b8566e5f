"""Pack tokenized documents into training sequences of nearly equal length."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring

from churnsift.execution import estimate_size_bytes
from churnsift.llm.arrays import lengths_to_offsets, to_bytes, to_lists
from churnsift.llm.differencing import partition_by_capacity
from churnsift.llm.expressions import select_id_and_text
from churnsift.llm.tasks import MIN_SPLIT_BYTES, Batches, Columns, map_batches
from churnsift.llm.tokenization import TOKEN_DTYPE, Vocabulary

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
MAX_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``pool_tokens`` is the number of tokens a task packs at a time, which bounds its memory use.
    ``max_padding`` is the fraction of padding allowed before documents that would fit in one
    sequence are also split; set it to 1 to never split them.
    """

    capacity: int = 4096
    pool_tokens: int = 2**21
    max_padding: float = 0.01

    def __post_init__(self):
        if self.capacity < 1 or self.pool_tokens < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(f"impossible settings: {self}")


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``document`` in a pool."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``token_ids`` holds little-endian uint32 ids, without padding. Each entry in ``pieces`` maps
    ``length`` tokens at ``offset`` in the sequence to position ``start`` in document ``doc_id``,
    which has ``doc_tokens`` tokens in total. Sequence ids are unique but not consecutive.

    There is no shuffle: each task packs its own documents, sorted so that retries are
    deterministic. A null or empty text yields only the end token. Every row is packed, including
    duplicates and rows with a null id, and a long text spans as many sequences as needed.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    # Coalesce tiny partitions, since each task may leave a sequence partly empty.
    num_partitions = min(
        max(1, estimate_size_bytes(docs) // MIN_SPLIT_BYTES), MAX_PARTITIONS
    )
    piece_schema = ", ".join(f"{name}: long" for name in PIECE_FIELDS)
    sequences = map_batches(
        texts.coalesce(num_partitions).sortWithinPartitions("doc_id", "text"),
        partial(_pack_partition, vocabulary, packing),
        f"n_tokens long, token_ids binary, pieces array<struct<{piece_schema}>>",
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with ``sequence_id`` and its ``token_ids``."""
    start_byte = col("offset") * TOKEN_DTYPE.itemsize + 1
    num_bytes = col("length") * TOKEN_DTYPE.itemsize
    return sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids",
        substring("token_ids", start_byte.cast("int"), num_bytes.cast("int")),
    )


def plan_windows(lengths: list[int], packing: PackingConfig) -> list[list[Piece]]:
    """Assign every token to a context window, given the document lengths.

    Long documents fill whole windows first. The remainders are balanced by the differencing method.
    """
    capacity = packing.capacity
    full_windows, remainders = [], []
    for doc_index, length in enumerate(lengths):
        remainder_start = length - length % capacity
        full_windows += (
            [Piece(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < length:
            remainders.append(
                Piece(doc_index, remainder_start, length - remainder_start)
            )
    subsets = partition_by_capacity([piece.length for piece in remainders], capacity)
    balanced = [[remainders[i] for i in sorted(indices)] for _, indices in subsets]

    total_tokens = sum(lengths)
    num_windows = len(full_windows) + len(balanced)
    min_fill = capacity * (1 - packing.max_padding)
    while (
        total_tokens < num_windows * min_fill
        and total_tokens <= (num_windows - 1) * capacity
    ):
        num_windows -= 1
    retained = balanced[: num_windows - len(full_windows)]
    surplus = balanced[num_windows - len(full_windows) :]
    _fill_gaps(retained, [piece for window in surplus for piece in window], capacity)
    return full_windows + retained


def _fill_gaps(windows: list[list[Piece]], pieces: list[Piece], capacity: int) -> None:
    """Move pieces into the windows' unused capacity, largest gaps first, splitting as needed."""
    for window in reversed(windows):
        remaining = capacity - sum(piece.length for piece in window)
        while remaining and pieces:
            doc_index, start, length = pieces.pop()
            if length > remaining:
                pieces.append(Piece(doc_index, start + remaining, length - remaining))
            window.append(Piece(doc_index, start, min(length, remaining)))
            remaining -= window[-1].length


def _pack_partition(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Batches
) -> Iterator[Columns]:
    pool, pool_size = [], 0
    for doc_ids, tokens, lengths in vocabulary.encode(batches):
        # A small batch packs poorly on its own, so let it exceed the pool limit by up to 50%.
        if (
            pool_size >= packing.pool_tokens
            and pool_size + len(tokens) > 1.5 * packing.pool_tokens
        ):
            yield _pack_pool(pool, packing)
            pool, pool_size = [], 0
        pool.append((doc_ids, tokens, lengths))
        pool_size += len(tokens)
    if pool:
        yield _pack_pool(pool, packing)


def _pack_pool(
    pool: list[tuple[pa.Array, np.ndarray, np.ndarray]], packing: PackingConfig
) -> Columns:
    doc_ids = pa.concat_arrays([ids for ids, _, _ in pool])
    documents = [
        document
        for _, tokens, lengths in pool
        for document in np.split(tokens, lengths_to_offsets(lengths)[1:-1])
    ]
    doc_lengths = np.array([len(document) for document in documents])
    windows = plan_windows(doc_lengths.tolist(), packing)
    pieces = [piece for window in windows for piece in window]
    tokens = np.concatenate(
        [documents[p.document][p.start : p.start + p.length] for p in pieces]
    )

    doc_index, start, length = np.array(pieces).T
    piece_counts = np.array([len(window) for window in windows])
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(length)
    window_bounds = token_offsets[piece_offsets]
    offset = token_offsets[:-1] - np.repeat(window_bounds[:-1], piece_counts)
    fields = [doc_ids.take(doc_index), start, length, doc_lengths[doc_index], offset]
    piece_structs = pa.StructArray.from_arrays(fields, PIECE_FIELDS)
    return (
        np.diff(window_bounds),
        to_bytes(tokens, window_bounds),
        to_lists(piece_structs, piece_offsets),
    )
