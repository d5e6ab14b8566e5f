"""Permutation-based indexing: represent unit vectors by their nearest pivots (reference points)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from churnsift.llm.arrays import from_lists, ranges

DOT_PRODUCT_BATCH_SIZE = 2**21
CANDIDATE_BATCH_SIZE = 256


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized vectors, grouped by dimensionality.

    The vectors must be finite and non-zero.
    """
    values, offsets = from_lists(column)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            values[ranges(offsets[rows], dims[rows])]
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scale first to avoid overflow or underflow when the components are squared.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(sample: pa.Array, max_pivots: int, max_cosine: float) -> np.ndarray:
    """Select up to ``max_pivots`` vectors with pairwise cosine similarity below ``max_cosine``.

    Pivots clustered in a group of duplicates would be ranked by noise, so the group's members would
    share few of them. Shorter vectors are zero-padded to the largest dimensionality.
    """
    dim = sample.value_lengths().to_numpy().max(initial=1)
    candidates = np.zeros((len(sample), dim), np.float32)
    for rows, vectors in unit_vectors(sample):
        candidates[rows, : vectors.shape[1]] = vectors
    pivots = np.empty((max_pivots, dim), np.float32)
    num_selected = 0
    for start in range(0, len(candidates), CANDIDATE_BATCH_SIZE):
        batch = candidates[start : start + CANDIDATE_BATCH_SIZE]
        is_eligible = (batch @ pivots[:num_selected].T).max(
            axis=1, initial=-np.inf
        ) < max_cosine
        for row in range(len(batch)):
            if is_eligible[row]:
                pivots[num_selected], num_selected = batch[row], num_selected + 1
                is_eligible &= batch @ batch[row] < max_cosine
                if num_selected == max_pivots:
                    return pivots
    return pivots[:num_selected]


def nearest_pivots(column: pa.Array, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    nearest = np.empty((len(column), k), np.int32)
    batch_size = max(1, DOT_PRODUCT_BATCH_SIZE // len(pivots))
    for start in range(0, len(column), batch_size):
        for rows, vectors in unit_vectors(column.slice(start, batch_size)):
            dim = min(vectors.shape[1], pivots.shape[1])
            distances = -vectors[:, :dim].astype(np.float32) @ pivots[:, :dim].T
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
            nearest[start + rows] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def pivot_cosines(column: pa.Array, pivots: np.ndarray) -> np.ndarray:
    """Compute the float64 cosine similarity between each vector and the pivot in the same row."""
    cosines = np.empty(len(column))
    for rows, vectors in unit_vectors(column):
        row_pivots = pivots[rows].astype(np.float64)
        dim = min(vectors.shape[1], row_pivots.shape[1])
        dot_products = np.einsum("ij,ij->i", vectors[:, :dim], row_pivots[:, :dim])
        cosines[rows] = dot_products / np.linalg.norm(row_pivots, axis=1)
    return cosines


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivot indices shared by each pair of left and right rows, ignoring negatives."""
    pivot_indices, columns = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    has_pivot = np.zeros((len(left) + len(right), len(pivot_indices)), np.float32)
    np.put_along_axis(has_pivot, columns.reshape(len(has_pivot), -1), 1, axis=1)
    has_pivot[:, pivot_indices < 0] = 0
    return has_pivot[: len(left)] @ has_pivot[len(left) :].T
