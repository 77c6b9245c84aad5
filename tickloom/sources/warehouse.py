"""Readers for warehouse tables, identified by session catalog name or Parquet path."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tickloom.currencies import BASE_CURRENCY
from tickloom.functions.time import DAY, epoch_day_to_date
from tickloom.sources.tables import SCHEMAS, table_path


class SourceTable(NamedTuple):
    """A trades or rates table. Setting ``currency`` or ``venue`` makes that column optional."""

    name: str
    currency: str | None = None
    venue: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """The source tables used to build a market table.

    Trades may be split across any number of tables, such as one per venue and currency, and rates
    across one per pair. Column names follow the landed tables, with the aliases ``timestamp`` for
    ``ts``, ``percent`` for dominance and ``amount`` for market cap. Trades and rates may use
    ``epoch_s`` as their time column instead, as in the typed table that trade files are loaded
    into. A missing ``loaded_on`` column defaults to each trade's UTC date.

    ``first_date`` and ``last_date`` filter all tables to an inclusive UTC date range.
    ``schemas`` optionally maps a Parquet path to its schema, avoiding a schema inference job.
    """

    trades: Sequence[SourceTable]
    rates: Sequence[SourceTable] = ()
    dominance: str | None = None
    market_cap: str | None = None
    first_date: date | None = None
    last_date: date | None = None
    schemas: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def landed(cls, data_dir: str, rates: str = "fx_hourly") -> Self:
        """Build from the landed tables in ``data_dir``, using ``rates`` as the rates table."""
        return cls(
            [SourceTable(table_path(data_dir, "trades"))],
            [SourceTable(table_path(data_dir, rates))],
            table_path(data_dir, "dominance"),
            table_path(data_dir, "market_cap"),
            schemas={
                table_path(data_dir, table): schema for table, schema in SCHEMAS.items()
            },
        )

    def read(
        self, spark: SparkSession
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Read all source tables as ``(trades, quotes, dominance, market_cap)``."""
        return (
            self.read_trades(spark),
            self.read_quotes(spark),
            self._scan(spark, self.dominance, percent="pct").select("ts", "pct"),
            self._scan(spark, self.market_cap, amount="cap").select("ts", "cap"),
        )

    def read_trades(self, spark: SparkSession) -> DataFrame:
        """Read and union the trades of all venues, normalized to the landed table's schema."""
        trades = (
            _normalize_trades(self._scan(spark, table.name), table)
            for table in self.trades
        )
        return reduce(DataFrame.unionByName, trades)

    def read_quotes(self, spark: SparkSession) -> DataFrame:
        """Read and union the quotes of all currency pairs."""
        quotes = (
            _normalize_quotes(self._scan(spark, table.name), table)
            for table in self.rates
        )
        return reduce(DataFrame.unionByName, quotes)

    def _scan(self, spark: SparkSession, name: str, **aliases: str) -> DataFrame:
        """Read a table, standardize its column names and apply the date range.

        The filter uses the table's own time column to allow predicate pushdown.
        """
        reader = (
            spark.read.schema(self.schemas[name])
            if name in self.schemas
            else spark.read
        )
        df = reader.parquet(name) if "/" in name else reader.table(name)
        for alias, column in {"timestamp": "ts", **aliases}.items():
            if column not in df.columns:
                df = df.withColumnRenamed(alias, column)

        def is_on_or_after(day: Column) -> Column:
            start = DAY.start(unix_date(day))
            if "ts" in df.columns:
                return col("ts") >= start
            return col("epoch_s") >= unix_seconds(start)

        if self.first_date:
            df = df.filter(is_on_or_after(lit(self.first_date)))
        if self.last_date:
            df = df.filter(~is_on_or_after(date_add(lit(self.last_date), 1)))
        return df


def _normalize_trades(df: DataFrame, table: SourceTable) -> DataFrame:
    overrides = {"currency": table.currency, "venue": table.venue}
    ts = col("ts") if "ts" in df.columns else timestamp_seconds("epoch_s")
    columns = {
        "trade_id": lit(None),
        "venue": lit(table.name),
        "ts": ts,
        "amount": lit(None),
        "loaded_on": epoch_day_to_date(DAY.of(ts)),
        **{name: col(name) for name in (*df.columns, "currency", "price")},
        **{name: lit(value) for name, value in overrides.items() if value},
    }
    fields = StructType.fromDDL(SCHEMAS["trades"])
    return df.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in fields))


def _normalize_quotes(df: DataFrame, table: SourceTable) -> DataFrame:
    if table.currency:
        df = df.withColumn("pair", lit(table.currency + BASE_CURRENCY))
    if "epoch_s" not in df.columns:
        df = df.withColumn("epoch_s", unix_seconds("ts"))
    return df.select("pair", "epoch_s", col("ratio").cast("double"))
