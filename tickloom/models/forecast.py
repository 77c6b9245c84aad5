"""Autoregressive forecast of the next hour's price.

The other models predict a price from the dominance and market cap of the same minute, which are
not known in advance. This model uses only past data for both training and prediction.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, when

from tickloom.functions.time import HOUR
from tickloom.workspace import materialize

# Number of lagged hourly returns used as features.
N_RETURNS = 3
TRAINING_SHARE = 0.8

_RETURNS = [f"return_{lag}" for lag in range(1, N_RETURNS + 1)]


def _with_lagged_returns(prices: DataFrame) -> DataFrame:
    """Compute current and lagged log returns per hour, dropping hours with incomplete history."""
    lags = range(N_RETURNS + 2)
    lag = col("age")
    # Explode each price to the hours that use it as a lag, avoiding an unpartitioned window.
    lagged_prices = (
        prices.withColumn("age", explode(lit(list(lags))))
        .groupBy((col("hour") + lag).alias("hour"))
        .agg(*(F.max(when(lag == n, col("price"))).alias(f"price_{n}") for n in lags))
    )
    returns = {
        f"return_{n}": log(col(f"price_{n}")) - log(col(f"price_{n + 1}"))
        for n in lags[:-1]
    }
    return lagged_prices.withColumns(returns).dropna()


def forecast_next_hour(prices: DataFrame) -> DataFrame:
    """Forecast the last 20% of the period covered by the ``(hour, price)`` rows.

    Regresses each hour's log return on its lagged returns over the first 80% of the period.
    Returns ``(hour_start, price, last_price, forecast)``, where ``last_price``, the previous
    hour's price, is the naive baseline.
    """
    hourly = materialize(_with_lagged_returns(prices))
    min_hour, max_hour = hourly.agg(F.min("hour"), F.max("hour")).fillna(0).first()
    is_train = col("hour") <= min_hour + TRAINING_SHARE * (max_hour - min_hour)
    hourly = VectorAssembler(inputCols=_RETURNS, outputCol="features").transform(hourly)
    if min_hour == max_hour:
        predictions = hourly.withColumn("prediction", lit(0.0)).filter(~is_train)
    else:
        model = LinearRegression(labelCol="return_0", solver="normal").fit(
            hourly.filter(is_train)
        )
        predictions = model.transform(hourly.filter(~is_train))
    return predictions.select(
        HOUR.start(),
        col("price_0").alias("price"),
        col("price_1").alias("last_price"),
        (col("price_1") * exp("prediction")).alias("forecast"),
    )
