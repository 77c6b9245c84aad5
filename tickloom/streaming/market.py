"""Streaming jobs for live USD prices: the market table, per-trade conversion and model scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.currencies import BASE_CURRENCY, FOREIGN_CURRENCIES
from tickloom.functions.numbers import floor_div
from tickloom.functions.time import MINUTE, minute_label
from tickloom.models.base import PriceModel, predict
from tickloom.operators.joins import lookup_join, with_join_hint
from tickloom.operators.market import minute_indicators
from tickloom.operators.prices import blend, blended_price, usd_legs
from tickloom.operators.rates import (
    mean_rates,
    mean_ratio,
    filter_plausible_times,
    rate_totals,
)
from tickloom.operators.trades import add_up, bucket_totals
from tickloom.sinks.table import StoredTable, Transform, by_month
from tickloom.streaming.base import IncrementalMergeJob, filter_trade_messages
from tickloom.workspace import materialize

MINUTES_PER_TRADE_PARTITION = 240
_KEYS = ["currency", "minute"]


def _make_minute_aggregator(*sum_columns: str) -> Transform:
    """Build a transform that sums ``sum_columns`` by minute.

    The other columns are constant within a minute and keep their value.
    """

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "minute"]
        aggs = (
            (F.sum if name in sum_columns else F.max)(name).alias(name)
            for name in columns
        )
        return df.groupBy("minute").agg(*aggs)

    return aggregate_by_minute


class LiveMarketTable(IncrementalMergeJob):
    """Maintains the market table for every traded minute, from the feed and static time series."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quotes: DataFrame,
        dominance: DataFrame,
        market_cap: DataFrame,
    ) -> None:
        schema = "minute bigint, n_trades bigint, usd_sum double, dominance double, cap double"
        super().__init__(
            spark,
            folder,
            schema,
            by_month(),
            _make_minute_aggregator("n_trades", "usd_sum"),
        )
        self._rates = materialize(mean_rates(quotes))
        self._indicators = materialize(minute_indicators(dominance, market_cap))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Convert the batch's minute totals to USD and add them to the stored totals."""
        legs = usd_legs(bucket_totals(filter_trade_messages(batch)), self._rates)
        minute_totals = (
            blend(legs).drop("n_unrated").join(self._indicators, "minute", "left")
        )
        self.table.write(minute_totals, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the current market table."""
        return self.table.read().select(
            minute_label(), "n_trades", blended_price(), "dominance", "cap"
        )


class PriceScoring(IncrementalMergeJob):
    """Joins each minute's mean USD trade price with a fitted model's prediction."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: PriceModel | None,
        dominance: DataFrame,
        market_cap: DataFrame,
    ) -> None:
        schema = "minute bigint, n_trades bigint, price_sum double, predicted double"
        super().__init__(
            spark,
            folder,
            schema,
            by_month(),
            _make_minute_aggregator("n_trades", "price_sum"),
        )
        features = (
            minute_indicators(dominance, market_cap)
            .dropna()
            .withColumn("epoch_s", col("minute") * MINUTE.seconds)
        )
        predictions = predict(model, features)
        self._expected = materialize(predictions.select("minute", "predicted"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's USD trade totals for the minutes that the model can score."""
        totals = bucket_totals(
            filter_trade_messages(batch).filter(col("currency") == BASE_CURRENCY)
        )
        scored_df = totals.drop("currency").join(self._expected, "minute")
        self.table.write(scored_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the actual and predicted price of each scored minute."""
        mean_price = col("price_sum") / col("n_trades")
        return self.table.read().select(
            minute_label(), mean_price.alias("price"), "predicted"
        )


class TradeConversion(IncrementalMergeJob):
    """Converts each EUR and JPY trade to USD at its minute's mean rate, updating as rates arrive.

    Spark's stream-stream join cannot retract a row when a new rate changes the mean. Instead, one
    query reads the union of the two streams (see :meth:`both`), and rates are aggregated in a
    separate table. A late-arriving rate appends a new version of only that minute's trades. For
    each minute, the version with the highest ``n_rates`` is the current one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "currency string, minute bigint, msg_id bigint, ts timestamp, price double, "
            "n_rates bigint, usd_price double"
        )
        partition = floor_div("minute", MINUTES_PER_TRADE_PARTITION)
        super().__init__(spark, folder, schema, partition, self._latest_versions)
        rates_schema = (
            "currency string, minute bigint, n_rates bigint, ratio_sum double"
        )
        sum_rates = partial(add_up, keys=_KEYS)
        self.rates = StoredTable(
            spark, f"{folder}/rates", rates_schema, by_month(), sum_rates
        )

    @staticmethod
    def both(messages: DataFrame, quotes: DataFrame) -> DataFrame:
        """Union feed messages and quotes into one input stream, null-filling missing columns."""
        return messages.unionByName(quotes, allowMissingColumns=True)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Store the new rates, then convert new trades and any stored trades the rates affect."""
        new_rates = rate_totals(filter_plausible_times(batch))
        if not self.rates.has_batch(batch_id):
            self.rates.write(new_rates, batch_id=batch_id)
        trades = (
            filter_trade_messages(batch)
            .filter(col("currency").isin(*FOREIGN_CURRENCIES))
            .select("currency", MINUTE.of("ts"), "msg_id", "ts", "price")
        )
        trade_keys = trades.select(*_KEYS, lit(0).alias("n_new"))
        rate_counts = new_rates.drop("ratio_sum")
        minutes = materialize(add_up(trade_keys.union(rate_counts), _KEYS))
        minutes = minutes.join(
            self.rates.read(self.rates.partitions_of(minutes)), _KEYS, "left"
        )
        if not self.table.is_empty:
            trades = trades.unionByName(self._outdated(minutes).select(trades.columns))
        converted_df = lookup_join(trades, minutes, _KEYS).select(
            *trades.columns,
            coalesce("n_rates", lit(0)).alias("n_rates"),
            (col("price") * mean_ratio()).alias("usd_price"),
        )
        self.table.write(converted_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the converted trades, excluding stored trades that have no rate yet."""
        converted_df = self.table.read().filter(col("n_rates") > 0)
        return converted_df.select("msg_id", "currency", "ts", "n_rates", "usd_price")

    def _outdated(self, minutes: DataFrame) -> DataFrame:
        """Return the latest stored version of trades in minutes with new rates (``n_new > 0``)."""
        prev_n_rates = (col("n_rates") - col("n_new")).alias("n_rates")
        versions = materialize(
            minutes.filter(col("n_new") > 0).select(*_KEYS, prev_n_rates)
        )
        n_rows, first, last = versions.agg(
            count("*"), F.min("minute"), F.max("minute")
        ).first()
        stored_df = self.table.read_as_written(self.table.partitions_of(versions))
        return stored_df.filter(col("minute").between(first, last)).join(
            with_join_hint(versions, n_rows), versions.columns, "left_semi"
        )

    @staticmethod
    def _latest_versions(trades: DataFrame) -> DataFrame:
        versions = trades.groupBy(*_KEYS).agg(F.max("n_rates").alias("n_rates"))
        return lookup_join(trades, versions, versions.columns, "left_semi")
