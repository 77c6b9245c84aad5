"""The seven named input datasets of the minute market job and their locations."""

from collections.abc import Mapping
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.currencies import CURRENCIES, PAIRS
from tickloom.sources.files import is_trade_file
from tickloom.sources.series_files import read_minute_rates, read_series
from tickloom.sources.tables import table_path
from tickloom.sources.ticks import read_tick_lines

# Dataset name -> (raw file name or glob pattern, landed table name).
_DATASET_LOCATIONS = {
    "dominance": ("dom.csv", "dominance"),
    "cap": ("cap.csv", "market_cap"),
    "usd": ("*USD.csv.gz", "tick_lines"),
    "eur": ("*EUR.csv.gz", "tick_lines"),
    "jpy": ("*JPY.csv.gz", "tick_lines"),
    "eurusd": ("EURUSD.csv", "fx_minutes"),
    "jpyusd": ("JPYUSD.csv", "fx_minutes"),
}
DATASET_NAMES = tuple(_DATASET_LOCATIONS)


class UnknownDatasetError(LookupError):
    """The dataset name is not in ``DATASET_NAMES``."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"unknown dataset {name!r}; the datasets are {', '.join(DATASET_NAMES)}"
        )


class Datasets:
    """Resolves dataset names to locations, and reads them.

    Each location holds either raw files or a landed table; both are read with the same columns.
    ``series_epoch_unit`` is the timestamp unit, ``s`` or ``ms``, in raw dominance and cap files.
    """

    def __init__(
        self, locations: Mapping[str, str], series_epoch_unit: str = "s"
    ) -> None:
        for name in locations:
            if name not in DATASET_NAMES:
                raise UnknownDatasetError(name)
        if missing := [name for name in DATASET_NAMES if name not in locations]:
            raise ValueError(f"no location for {', '.join(missing)}")
        self._locations = dict(locations)
        self._series_epoch_unit = series_epoch_unit

    @classmethod
    def in_folder(
        cls, raw_dir: str, series_epoch_unit: str = "s", **overrides: str
    ) -> Self:
        """Use the default raw file names in ``raw_dir``, with per-dataset ``overrides``."""
        defaults = {
            name: f"{raw_dir}/{pattern}"
            for name, (pattern, _) in _DATASET_LOCATIONS.items()
        }
        return cls(defaults | overrides, series_epoch_unit)

    @classmethod
    def landed(
        cls, data_dir: str, series_epoch_unit: str = "s", **overrides: str
    ) -> Self:
        """Use the landed tables in ``data_dir``, with per-dataset ``overrides``."""
        defaults = {
            name: table_path(data_dir, table)
            for name, (_, table) in _DATASET_LOCATIONS.items()
        }
        return cls(defaults | overrides, series_epoch_unit)

    def location(self, name: str) -> str:
        """Return the location of the dataset ``name``."""
        if name not in self._locations:
            raise UnknownDatasetError(name)
        return self._locations[name]

    def read(
        self, spark: SparkSession, strict: bool = False
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Read trade lines for all currencies, quotes for both pairs, dominance and market cap.

        If ``strict``, a malformed line in a rate or series file fails the job that reads it.
        """
        pair_locations = {pair: self.location(pair.lower()) for pair in PAIRS}
        options = {"epoch_unit": self._series_epoch_unit, "strict": strict}
        return (
            self._tick_lines(spark),
            read_minute_rates(spark, pair_locations, strict=strict),
            read_series(spark, self.location("dominance"), "pct", **options),
            read_series(spark, self.location("cap"), "cap", **options),
        )

    def _tick_lines(self, spark: SparkSession) -> DataFrame:
        """Read each currency's lines from its location, scanning shared locations only once."""
        currencies_by_location: dict[str, list[str]] = {}
        for currency in CURRENCIES:
            currencies_by_location.setdefault(
                self.location(currency.lower()), []
            ).append(currency)
        dfs = (
            read_tick_lines(spark, location).filter(
                is_trade_file(col("file_name"), currencies)
            )
            for location, currencies in currencies_by_location.items()
        )
        return reduce(DataFrame.unionByName, dfs)
