"""Load raw or cleaned tables from a data directory and resolve job output paths.

The target of a completed full run is also a valid data directory. It has no raw tables, but jobs
that only need cleaned tables reuse its output and settings instead of cleaning the data again.
"""

from pyspark.sql import DataFrame, SparkSession

from churnsift.execution import run_concurrently
from churnsift.plans.cleaning import clean_customers, clean_transactions, kept_customers
from churnsift.plans.run import load_completed_run, is_run_folder, open_run
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path, exists
from churnsift.sources.schemas import CLEAN_TRANSACTIONS, INPUT_SCHEMAS
from churnsift.sources.scratch import new_scratch_path
from churnsift.sources.tables import scan_table

# Transaction columns required by per-customer analyses, without and with the date.
SPEND_COLUMNS = ("customer_id", "amount")
DATED_SPEND_COLUMNS = ("customer_id", "txn_date", "amount")
# A run's stored outputs depend on these settings, so they cannot be changed afterwards.
IMMUTABLE_RUN_SETTINGS = ("as_of", "iqr_multiplier", "kept_ages", "plausible_ages")


class SettingsConflictError(ValueError):
    """Raised when the requested settings conflict with those of a completed run."""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, or its stored schema if none is declared."""
    return scan_table(spark, input_path(data_dir, table), INPUT_SCHEMAS.get(table))


def input_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in a data directory."""
    return join_path(data_dir, f"{table}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw customers and transactions."""
    return read(spark, data_dir, "raw_customers"), read(
        spark, data_dir, "raw_transactions"
    )


def customers(
    spark: SparkSession, data_dir: str, settings: Settings, ages: bool
) -> DataFrame:
    """Load cleaned customers. Pass ``ages=False`` to skip the scan for median age imputation."""
    if should_read_from_run(spark, data_dir):
        return _read_run_tables(spark, data_dir, settings)["customers"]
    clean_fn = clean_customers if ages else kept_customers
    return clean_fn(read(spark, data_dir, "raw_customers"), settings)


def transactions(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    """Load cleaned transactions, selecting the given columns (all by default)."""
    columns = columns or CLEAN_TRANSACTIONS.names
    if should_read_from_run(spark, data_dir):
        return _read_run_tables(spark, data_dir, settings)["transactions"].select(
            *columns
        )
    return clean_transactions(
        read(spark, data_dir, "raw_transactions"), settings, columns
    )


def load_clean_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *columns: str,
    ages: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load `customers` and `transactions` concurrently."""
    loaders = [
        lambda: customers(spark, data_dir, settings, ages),
        lambda: transactions(spark, data_dir, settings, *columns),
    ]
    return tuple(run_concurrently(spark, loaders))


def resolve_settings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Settings:
    """Return the effective settings for a data directory.

    A completed run defaults to its stored settings. Caller-supplied settings must match them on
    every field in `IMMUTABLE_RUN_SETTINGS`.
    """
    if not should_read_from_run(spark, data_dir):
        return settings
    run_settings = load_completed_run(spark, data_dir).settings
    if settings is DEFAULTS:
        return run_settings
    for name in IMMUTABLE_RUN_SETTINGS:
        if (stored := getattr(run_settings, name)) != (
            requested := getattr(settings, name)
        ):
            raise SettingsConflictError(
                f"{data_dir} was made with {name} {stored}, not {requested}"
            )
    return settings


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if provided, otherwise a new scratch path."""
    return target or new_scratch_path(spark, "output")


def should_read_from_run(spark: SparkSession, data_dir: str) -> bool:
    """Return whether to read from a stored run. Raw tables take precedence as they may be newer."""
    raw_path = input_path(data_dir, "raw_transactions")
    return is_run_folder(spark, data_dir) and not exists(spark, raw_path)


def _read_run_tables(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    resolve_settings(spark, data_dir, settings)
    return open_run(spark, data_dir)
