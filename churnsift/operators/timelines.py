"""Temporal operators: date spines, interval merging, validity periods, as-of and interval joins.

A window partitioned by key is safe only if the rows per key are bounded. These operators therefore
either work on one row per key and day, or split each key's rows into ordered ranges.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from churnsift.operators.ordering import RANGE_ID_COLUMN, with_range_id
from churnsift.operators.relational import union_all
from churnsift.operators.skew import salted_join

# Interval joins fan out, so they use a lower hot-key threshold than lookup joins.
HOT_INTERVAL_KEY_ROWS = 1000


def build_date_spine(df: DataFrame, date_col: str, step: str = "1 day") -> DataFrame:
    """Generate dates from a column's minimum to its maximum, in steps such as ``1 month``."""
    dates = sequence(F.min(date_col), F.max(date_col), expr(f"INTERVAL {step}"))
    return df.agg(dates.alias("dates")).select(explode("dates").alias(date_col))


def explode_days_forward(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Explode each row to its own date and the next ``days`` dates, with the offset ``days_ago``.

    Grouping the result by date gives trailing sums of a daily table without a global window.
    """
    exploded = df.withColumn("days_ago", explode(sequence(lit(0), lit(days))))
    return exploded.withColumn(date_col, date_add(date_col, "days_ago"))


def merge_intervals(
    intervals: DataFrame, key: str, count_col: str, max_gap_days: int
) -> DataFrame:
    """Merge each key's intervals (``first_date``, ``last_date``) at most ``max_gap_days`` apart.

    Inputs may be single days or previously merged intervals, in any order, so late-arriving rows
    can extend or bridge intervals. ``count_col`` is summed.
    """
    window = Window.partitionBy(key).orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_after_gap", datediff("first_date", prev_max_end) > max_gap_days
        )
        .withColumn("_spell", count_if("_after_gap").over(window))
        .groupBy(key, "_spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(count_col).alias(count_col),
        )
        .drop("_spell")
    )


def join_as_of(
    facts: DataFrame, states: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each fact its key's latest non-null ``value_col`` on or before the fact's date.

    Both tables must have at most one row per key and day. A state with a null date is treated as
    the initial state.
    """
    timeline = union_all(
        [
            facts.withColumn("_is_fact", lit(True)),
            states.withColumn("_is_fact", lit(False)),
        ]
    )
    window = Window.partitionBy(key).orderBy(asc_nulls_first(date_col), "_is_fact")
    return (
        timeline.withColumn(value_col, last(value_col, ignorenulls=True).over(window))
        .filter("_is_fact")
        .drop("_is_fact")
    )


def join_within_window(
    events: DataFrame,
    causes: DataFrame,
    key: str,
    event_time: str,
    cause_time: str,
    within: timedelta,
    event_id: str,
) -> DataFrame:
    """Join each event to causes with the same key that strictly precede it by at most ``within``.

    Each cause is exploded to every day its interval covers, so the join is an equi-join on key and
    day with few non-matching candidates. Keys that are hot within a day are salted by ``event_id``.
    """
    event_ts = col(event_time)
    cause_ts = col(cause_time)
    window_end = cause_ts + make_dt_interval(secs=lit(within.total_seconds()))
    covered_days = explode(sequence(cause_ts.cast("date"), window_end.cast("date")))
    candidates = salted_join(
        events.withColumn("_day", event_ts.cast("date")),
        causes.withColumn("_day", covered_days),
        [key, "_day"],
        event_id,
        HOT_INTERVAL_KEY_ROWS,
    )
    return candidates.filter((cause_ts < event_ts) & (event_ts <= window_end)).drop(
        "_day"
    )


def collapse_periods(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's records into SCD Type 2 periods with unchanged tracked columns.

    Records must be unique by key and time; null times sort first. The result has the key, a 1-based
    ``period_no``, the tracked columns, ``valid_from`` and ``valid_to`` (null if current). Periods
    are computed within ordered ranges and then merged across range boundaries, so a key may have
    any number of records.
    """
    states = df.select(
        key, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("state")
    )
    range_window = Window.partitionBy(key, RANGE_ID_COLUMN).orderBy("valid_from")
    period_starts = (
        with_range_id(states, [key, "valid_from"])
        .withColumn(
            "unchanged", col("state").eqNullSafe(lag("state").over(range_window))
        )
        .filter(~col("unchanged"))
        .withColumn("start_no", row_number().over(range_window))
        .withColumn("next_start", lead("valid_from").over(range_window))
    )
    return (
        period_starts.join(
            _range_boundary_state(period_starts, key), [key, RANGE_ID_COLUMN]
        )
        .filter(col("start_no") > col("carried_in"))
        .select(
            key,
            (col("period_offset") + col("start_no")).cast("int").alias("period_no"),
            "state.*",
            "valid_from",
            coalesce("next_start", "next_slice_start").alias("valid_to"),
        )
    )


def _range_boundary_state(period_starts: DataFrame, key: str) -> DataFrame:
    """Compute, per key and range, the state needed to merge periods across range boundaries.

    ``carried_in`` is 1 if the range's first period continues the previous range's last period.
    """
    ranges = period_starts.groupBy(key, RANGE_ID_COLUMN).agg(
        count("*").alias("starts"),
        min_by(struct("state", "valid_from", "next_start"), "start_no").alias("first"),
        max_by("state", "start_no").alias("last_state"),
    )
    asc_window = Window.partitionBy(key).orderBy(RANGE_ID_COLUMN)
    desc_window = Window.partitionBy(key).orderBy(desc(RANGE_ID_COLUMN))
    later_ranges_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first.state").eqNullSafe(lag("last_state").over(asc_window))
    carried_in = col("carried_in")
    num_starts = col("starts")
    first_new_start = when(carried_in == 1, col("first.next_start")).otherwise(
        col("first.valid_from")
    )
    return ranges.withColumn("carried_in", is_continuation.cast("int")).select(
        key,
        RANGE_ID_COLUMN,
        "carried_in",
        (F.sum(num_starts - carried_in).over(asc_window) - num_starts).alias(
            "period_offset"
        ),
        F.min(first_new_start).over(later_ranges_window).alias("next_slice_start"),
    )
