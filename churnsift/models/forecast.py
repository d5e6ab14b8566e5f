"""Forecast daily revenue per channel from trend and weekly and yearly seasonality."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from churnsift.functions.money import sum_or_zero

YEAR_DAYS = 365.25
# Half-life of the exponential decay applied to sample weights.
HALF_LIFE_DAYS = 365
RIDGE_PENALTY = 0.01
# Yearly seasonality is confounded with trend in a short history. This penalty favours the trend
# in that case, and has little effect given a year or more of data.
YEARLY_PENALTY = 1.0


def forecast_daily_revenue(
    transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Return daily forecast and actual revenue per channel from ``start`` to ``end`` (exclusive).

    Spark aggregates the history before ``start`` by channel and day. Each channel's time series,
    bounded at one row per day, is then fitted on an executor.
    """
    daily = (
        transactions.where(col("txn_date") < end)
        .groupBy("channel", "txn_date")
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    horizon = (end - start).days

    # Nested so that it is pickled by value and executors don't need this package installed.
    def forecast_channel(pdf: pd.DataFrame) -> pd.DataFrame:
        train_days = -int(pdf["day"].min())
        if train_days <= 0:
            return pd.DataFrame()
        day_offsets = np.arange(-train_days, horizon)
        revenue = (
            pdf.set_index("day")["revenue"]
            .reindex(day_offsets, fill_value=0.0)
            .to_numpy()
        )

        # The quadratic trend is held at its last value instead of being extrapolated.
        trend = np.minimum(day_offsets, -1) / train_days
        terms = [trend, trend**2, *(day_offsets % 7 == weekday for weekday in range(7))]
        angle = 2 * np.pi * day_offsets / YEAR_DAYS
        design = np.column_stack([*terms, np.sin(angle), np.cos(angle)])
        penalties = [RIDGE_PENALTY] * len(terms) + [YEARLY_PENALTY] * 2
        x_train = design[:train_days]
        y_train = revenue[:train_days]
        weighted_xt = x_train.T * 0.5 ** (-day_offsets[:train_days] / HALF_LIFE_DAYS)
        coefs = np.linalg.solve(
            weighted_xt @ x_train + np.diag(penalties),
            weighted_xt @ (y_train - y_train.mean()),
        )
        return pd.DataFrame(
            {
                "txn_date": [start + timedelta(days=day) for day in range(horizon)],
                "channel": pdf["channel"].iloc[0],
                "actual_revenue": revenue[train_days:],
                "forecast_revenue": np.maximum(
                    y_train.mean() + design[train_days:] @ coefs, 0
                ),
            }
        )

    return (
        daily.select(
            "channel", datediff("txn_date", lit(start)).alias("day"), "revenue"
        )
        .groupBy("channel")
        .applyInPandas(
            forecast_channel,
            "txn_date date, channel string, actual_revenue double, forecast_revenue double",
        )
    )
