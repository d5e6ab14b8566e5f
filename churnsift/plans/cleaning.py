"""Transform raw customers and transactions into the two clean tables that every analysis reads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, when

from churnsift.execution import run_concurrently, is_small
from churnsift.functions.columns import numeric_value
from churnsift.functions.dates import days_until
from churnsift.functions.labels import bucketize, first_matching_label
from churnsift.functions.parsing import parse_date, truncate_int, try_date
from churnsift.operators.cleaning import (
    Thresholds,
    add_periods,
    coerce_numeric,
    estimate_thresholds,
    fill_constant,
    filter_range,
    fit_thresholds,
    impute_median,
    replace_values,
)
from churnsift.operators.duplicates import (
    dedup_keep_first,
    dedup_mostly_unique,
    flag_duplicates,
)
from churnsift.operators.relational import count_where, union_all
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.schemas import CLEAN_TRANSACTIONS
from churnsift.sources.scratch import materialize

# Default values for missing or uninformative strings.
CUSTOMER_FILLS = {"gender": "Other", "city": "Unknown", "plan": "Free"}
GENDER_RECODING = {"UNKNOWN": "Other"}
TRANSACTION_FILLS = {"product_type": "Unknown"}

# Age buckets: the lower edge is exclusive and the upper edge is inclusive.
AGE_EDGES = (17, 24, 34, 44, 54, 90)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55+")

ALL_COLUMNS = tuple(CLEAN_TRANSACTIONS.names)
_SOURCE_COLUMNS = {"txn_month": "txn_date", "txn_quarter": "txn_date"}


def kept_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean customers without imputing missing ages or deriving the age group.

    This avoids the extra scan for the median, which suits analyses that don't use age.
    """
    return (
        raw.transform(coerce_numeric, "age")
        .transform(filter_range, "age", *settings.kept_ages)
        .transform(replace_values, "gender", GENDER_RECODING)
        .transform(fill_constant, CUSTOMER_FILLS)
        .withColumn("signup_date", parse_date(col("signup_date")))
        .withColumn("tenure_days", days_until(col("signup_date"), settings.as_of))
    )


def clean_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop customers with out-of-range ages, fill missing values, and derive tenure and age group.

    Missing or non-numeric ages are imputed with the median of the valid ages. Ages are truncated
    before bucketing, so 24.9 belongs to ``18-24``. Other columns pass through.
    """
    return (
        kept_customers(raw, settings)
        .transform(impute_median, "age")
        .withColumn("age", truncate_int(col("age")))
        .withColumn("age_group", bucketize(col("age"), AGE_EDGES, AGE_LABELS))
    )


def first_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the first ingested row; NaN amounts become null."""
    return coerce_numeric(
        dedup_keep_first(raw, ["transaction_id"], ["ingest_seq"]), "amount"
    )


def standardise(df: DataFrame) -> DataFrame:
    """Fill the product type, parse the date and derive its periods, where those columns exist."""
    if "product_type" in df.columns:
        df = fill_constant(df, TRANSACTION_FILLS)
    if ("txn_date", "string") in df.dtypes:
        df = df.withColumn("txn_date", parse_date(col("txn_date")))
    return add_periods(df, "txn_date", "txn") if "txn_date" in df.columns else df


@dataclass(frozen=True)
class FittedTransactions:
    """Materialized, deduplicated transactions and the thresholds fitted on their amounts."""

    first_copies: DataFrame
    thresholds: Thresholds

    @classmethod
    def of(
        cls, deduped: DataFrame, settings: Settings = DEFAULTS
    ) -> "FittedTransactions":
        """Fit thresholds on deduplicated transactions, which should be cheap to rescan."""
        return cls(deduped, fit_thresholds(deduped, "amount", settings.iqr_multiplier))

    def count_ids(self) -> int:
        """Count distinct transaction ids, including those that cleaning rejects."""
        return self.first_copies.count()

    def clean(self) -> DataFrame:
        """Drop negative amounts and outliers, impute missing amounts, and standardise the rows."""
        return standardise(self.thresholds.apply(self.first_copies, "amount"))

    def observed(self) -> DataFrame:
        """Return the clean rows whose amount was not imputed."""
        in_range = col("amount").between(self.thresholds.floor, self.thresholds.ceiling)
        return standardise(self.first_copies.filter(in_range))


def fit_transactions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = ALL_COLUMNS,
    thresholds: Thresholds | None = None,
    in_place: bool = False,
) -> FittedTransactions:
    """Deduplicate by id, materialize the result, and fit thresholds unless they are provided.

    Only the amount and the inputs for ``columns`` are read, shuffled and stored. Dates are stored
    parsed to allow predicate pushdown. A malformed date raises an error if its row is kept, and
    becomes null otherwise.

    Callers that write the clean rows themselves can set ``in_place`` to skip materializing a large
    table's unique rows. These are then reread from ``raw`` on each pass instead of written twice.
    """

    def fit(df: DataFrame) -> FittedTransactions:
        if thresholds:
            return FittedTransactions(df, thresholds)
        return FittedTransactions.of(df, settings)

    deduped = _prune_and_dedup(raw, columns)
    if "txn_date" not in deduped.columns:
        return fit(materialize(deduped))
    parsed_date = try_date(col("txn_date"))
    malformed_date = when(parsed_date.isNull(), col("txn_date"))
    parsed = deduped.withColumns({"txn_date": parsed_date, "malformed": malformed_date})
    staged = (
        parsed
        if in_place and not is_small(_select_required_columns(raw, columns))
        else materialize(parsed)
    )
    malformed_rows = staged.dropna(subset="malformed")
    actions = [lambda: fit(staged.drop("malformed")), malformed_rows.count]
    fitted, num_malformed = run_concurrently(raw.sparkSession, actions)
    if num_malformed:
        # Raises on the first malformed row that cleaning keeps, if there is one.
        fitted.thresholds.apply(malformed_rows, "amount").select(
            parse_date(col("malformed"))
        ).first()
    return fitted


def _select_required_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _select_source_columns(raw, [*columns, "transaction_id", "ingest_seq"])


def _prune_and_dedup(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    deduped = dedup_mostly_unique(
        _select_required_columns(raw, columns), ["transaction_id"], ["ingest_seq"]
    )
    return _select_source_columns(coerce_numeric(deduped, "amount"), columns)


def _select_source_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    required_cols = {"amount", *(_SOURCE_COLUMNS.get(name, name) for name in columns)}
    return df.select([name for name in df.columns if name in required_cols])


def clean_transactions(
    raw: DataFrame, settings: Settings = DEFAULTS, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Deduplicate, drop negatives and outliers, fill missing values, and derive month and quarter.

    An id whose first row is rejected is dropped even if a later duplicate is valid. Transactions of
    unknown customers are kept, and refunds are not negated.
    """
    return fit_transactions(raw, settings, columns).clean().select(*columns)


def approx_clean_transactions(
    raw: DataFrame, settings: Settings = DEFAULTS, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Clean with approximate quantiles, adding the ``q1``, ``q3`` and ``fill_value`` used."""
    deduped = materialize(_prune_and_dedup(raw, columns))
    fences, thresholds = estimate_thresholds(deduped, "amount", settings.iqr_multiplier)
    estimates = {"q1": fences.q1, "q3": fences.q3, "fill_value": thresholds.fill}
    cleaned = FittedTransactions(deduped, thresholds).clean().select(*columns)
    return cleaned.withColumns(
        {name: lit(v).cast("double") for name, v in estimates.items()}
    )


def cleaning_audit(
    raw_transactions: DataFrame, fitted: FittedTransactions, customers: DataFrame
) -> DataFrame:
    """Return a one-row summary of removed and kept rows. Negative amounts count as outliers."""
    stages = {
        "raw": raw_transactions,
        "first": fitted.first_copies,
        "clean": fitted.clean(),
        "customers": customers,
    }
    counts = union_all(count_where(df).toDF(stage) for stage, df in stages.items())
    return counts.agg(
        (F.sum("raw") - F.sum("first")).alias("duplicates_removed"),
        (F.sum("first") - F.sum("clean")).alias("outliers_removed"),
        F.sum("customers").alias("clean_customers"),
        F.sum("clean").alias("clean_transactions"),
    )


def rejection_reason(thresholds: Thresholds) -> Column:
    """Derive a row's rejection reason from ``is_repeat`` and ``amount``; null if it is kept."""
    amount = col("amount")
    return first_matching_label(
        {
            "duplicate": col("is_repeat"),
            "negative_amount": amount < thresholds.floor,
            "above_fence": ~isnan(amount) & (amount > thresholds.ceiling),
        }
    )


def rejected_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw rows that `clean_customers` removes, with a ``reason``."""
    out_of_range = ~numeric_value(raw, "age").between(*settings.kept_ages)
    return raw.filter(out_of_range).withColumn("reason", lit("age_out_of_range"))


def rejected_transactions(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw rows that `clean_transactions` removes, with a ``reason``.

    The reason depends on only three columns, so full rows are joined back just for the rejections.
    """
    fitted = fit_transactions(raw, settings, ["ingest_seq"])
    rejections = materialize(
        flag_duplicates(
            raw.select("ingest_seq", "amount"), fitted.first_copies, "ingest_seq"
        )
        .select("ingest_seq", rejection_reason(fitted.thresholds).alias("reason"))
        .dropna(subset="reason")
    )
    return raw.join(rejections, "ingest_seq")
