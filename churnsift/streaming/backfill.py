"""Backfill a streaming job by replaying stored logs one batch at a time."""

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnsift.operators.deliveries import DEFAULT_BATCH_COUNT, split_into_batches
from churnsift.sources.incremental import AppendTable
from churnsift.streaming.base import StreamJob, read_stream


def backfill(
    job: StreamJob, logs: Mapping[str, DataFrame], deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Replay ``{sequence column: log}`` through a job, one log per stream, and return its result.

    The job processes each batch, stops, and resumes from its checkpoint for the next, as it would
    under a scheduler. A later backfill replays only the rows above the sequence column's
    high-water mark, whether the previous one was interrupted or the logs have grown since.
    """
    staging_tables = [
        AppendTable(job.spark, job.path(f"inbox_by_{sequence_col}"), log_df.schema)
        for sequence_col, log_df in logs.items()
    ]
    pending_batches = [
        _get_pending_deliveries(log_df, sequence_col, table, deliveries)
        for (sequence_col, log_df), table in zip(logs.items(), staging_tables)
    ]
    # Run once even with nothing pending, as the last staged batch may still be unprocessed.
    for batches in list(zip_longest(*pending_batches)) or [()]:
        for table, batch_df in zip(staging_tables, batches):
            if batch_df is not None:
                table.write(batch_df, len(table.batches()))
        streams = [
            read_stream(job.spark, table.path, table.schema) for table in staging_tables
        ]
        job.start(*streams).awaitTermination()
    return job.result()


def _get_pending_deliveries(
    log_df: DataFrame, sequence_col: str, staging_table: AppendTable, deliveries: int
) -> list[DataFrame]:
    staged_df = staging_table.read()
    max_seq = (
        staged_df.agg(F.max(sequence_col)).first()[0]
        if staging_table.batches()
        else None
    )
    if max_seq is None:
        return split_into_batches(log_df, sequence_col, deliveries)
    old_df = log_df.filter(col(sequence_col) <= max_seq)
    new_df = log_df.filter(col(sequence_col) > max_seq)
    if old_df.count() != staged_df.count():
        if late_count := old_df.join(staged_df, sequence_col, "anti").count():
            raise ValueError(
                f"{late_count} rows were added below {sequence_col} {max_seq}, which has been delivered; "
                "start over in a new target"
            )
    remaining_batches = max(1, deliveries - len(staging_table.batches()))
    return (
        split_into_batches(new_df, sequence_col, remaining_batches)
        if new_df.count()
        else []
    )
