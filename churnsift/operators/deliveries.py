"""Split a stored log into consecutive batches for backfilling an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnsift.operators.selection import RankedValues, order_statistics

DEFAULT_BATCH_COUNT = 3
# A job caches one batch at a time, so the maximum batch size scales with the cluster.
BATCH_ROWS_PER_CORE = 10_000_000


def split_into_batches(
    log_df: DataFrame, sequence_col: str, min_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split all rows into ``min_batches`` roughly equal ranges of the non-null ``sequence_col``.

    Rows are unchanged. More batches are used if needed to respect the maximum batch size. The
    boundaries are exact order statistics.
    """
    if min_batches < 1:
        raise ValueError(f"there must be at least one delivery: {min_batches}")
    max_batch_rows = (
        log_df.sparkSession.sparkContext.defaultParallelism * BATCH_ROWS_PER_CORE
    )

    def find_boundaries(values: RankedValues) -> list[float]:
        n_batches = max(min_batches, -(-len(values) // max_batch_rows))
        ranks = [len(values) * index // n_batches for index in range(1, n_batches)]
        return [values.value_at(rank) if values else 0 for rank in ranks]

    conditions = [
        col(sequence_col) >= int(bound)
        for bound in order_statistics(log_df, sequence_col, find_boundaries)
    ]
    bounds = pairwise([lit(True), *conditions, lit(False)])
    return [
        log_df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in bounds
    ]
