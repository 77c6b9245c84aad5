"""CLI subcommands for batch jobs and named queries."""

from argparse import ArgumentTypeError, Namespace
from datetime import date
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.commands import OUTPUT_ARG, CommandRegistry, arg
from tickloom.currencies import CURRENCIES
from tickloom.jobs import chains, incremental, market, prediction, prepare
from tickloom.jobs.backfill import DATES_PER_STEP, PriceBackfill
from tickloom.jobs.history import PriceHistory
from tickloom.jobs.refresh import run_model_refresh
from tickloom.models.evaluation import CHART_OFFSET
from tickloom.models.neural import Training
from tickloom.models.regressors import REGRESSORS, Regressors
from tickloom.models.store import load_model
from tickloom.models.tree import BINS
from tickloom.operators import quality
from tickloom.operators.market import Spine
from tickloom.operators.prices import MissingRate
from tickloom.operators.trades import NEWEST_TRADES
from tickloom.plans.catalog import QUERIES
from tickloom.sinks.parquet import write_table
from tickloom.sinks.table import superseded_folders
from tickloom.sources.datasets import DATASET_NAMES, Datasets
from tickloom.sources.downloads import (
    SeriesKeys,
    read_rate_documents,
    read_series_payloads,
)
from tickloom.sources.model_input import read_model_rows
from tickloom.sources.series_files import UNITS_PER_SECOND
from tickloom.sources.ticks import read_tick_lines
from tickloom.sources.warehouse import SourceTable, Warehouse

commands = CommandRegistry()


def _parse_dataset_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in DATASET_NAMES or not location:
        raise ArgumentTypeError(
            f"expected NAME=LOCATION for one of {', '.join(DATASET_NAMES)}"
        )
    return name, location


def _parse_source_table(text: str) -> SourceTable:
    label, _, name = text.partition("=")
    venue, _, currency = label.rpartition(":")
    if name and currency in CURRENCIES:
        return SourceTable(name, currency, venue or None)
    return SourceTable(text)


_APPEND_MODES = ("append", "overwrite")
_CREATE_MODES = ("error", "overwrite")
_TABLE_ARG_OPTIONS = {
    "nargs": "+",
    "type": _parse_source_table,
    "metavar": "[[VENUE:]CURRENCY=]TABLE",
}
_WAREHOUSE_ARGS = (
    arg(
        "--trades",
        "catalog names or Parquet paths of the trade tables",
        required=True,
        **_TABLE_ARG_OPTIONS,
    ),
    arg("--rates", "the rate tables", required=True, **_TABLE_ARG_OPTIONS),
    arg("--dominance", "the dominance table", required=True),
    arg("--market-cap", "the market cap table", required=True),
    arg(
        "--first-date", "first UTC date to read, as yyyy-MM-dd", type=date.fromisoformat
    ),
    arg("--last-date", "last UTC date to read", type=date.fromisoformat),
)
_DATASET_ARGS = (
    arg(
        "inputs",
        "folder of *USD.csv.gz and the like, EURUSD.csv, JPYUSD.csv, dom.csv, cap.csv",
    ),
    arg(
        "--landed",
        "the folder holds landed tables instead of raw files",
        action="store_true",
    ),
    arg(
        "--dataset",
        "read one dataset from elsewhere",
        type=_parse_dataset_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
    ),
    arg(
        "--series-unit",
        "unit of time in dom.csv, cap.csv",
        choices=UNITS_PER_SECOND,
        default="s",
    ),
)
_RESULT_ARG = arg("result", "folder for the result")
_REPORTS_ARG = arg("reports", "folder for what was set aside")
_APPEND_MODE_ARG = arg(
    "--mode", "what becomes of old output", choices=_APPEND_MODES, default="append"
)
_CREATE_MODE_ARG = arg(
    "--mode", "what becomes of old output", choices=_CREATE_MODES, default="error"
)
_TICK_FILES_ARG = arg("files", "location of the trade files")
_TRADES_ARG = arg(
    "trades", "catalog names or Parquet paths of the trade tables", **_TABLE_ARG_OPTIONS
)
_RATES_ARGS = (
    arg(
        "rates",
        "the table of minute rates, as [CURRENCY=]TABLE",
        type=_parse_source_table,
    ),
    arg(
        "--more-rates",
        "further tables of minute rates",
        default=[],
        **_TABLE_ARG_OPTIONS,
    ),
)
_LOADED_SINCE_ARG = arg(
    "--loaded-since", "do not read earlier loads", type=date.fromisoformat
)
_DOCUMENTS_ARG = arg("documents", "location of the JSON documents of daily rates")
_DOWNLOADS_ARG = arg("downloads", "location of the series downloads")
_SERIES_KEYS_ARG = arg(
    "--series-keys",
    "the data keys of the two series in the downloads",
    nargs=2,
    default=SeriesKeys(),
    metavar=("DOMINANCE", "CAP"),
)
_EXPORTS_ARG = arg("exports", "location of the venue's CSV exports")
_STORED_TABLE_ARG = arg("table", "folder of the stored table")
_MINUTES_ARG = arg("minutes", "location of the minute market table")
_MODEL_ARG = arg("model", "folder of the saved model")
_NETWORK_ARGS = (
    arg(
        "--shards", "tasks that train the network", type=int, default=Training.n_shards
    ),
    arg(
        "--batch-rows",
        "rows per step of the network",
        type=int,
        default=Training.batch_rows,
    ),
)
_TRAINING_ARGS = (
    arg("--bins", "quantiles where the tree may split", type=int, default=BINS),
    *_NETWORK_ARGS,
)


def _resolve_datasets(args: Namespace) -> Datasets:
    factory = Datasets.landed if args.landed else Datasets.in_folder
    return factory(args.inputs, args.series_unit, **dict(args.dataset))


def _build_warehouse(args: Namespace) -> Warehouse:
    tables = args.trades, args.rates, args.dominance, args.market_cap
    return Warehouse(*tables, args.first_date, args.last_date)


def _read_trade_loads(spark: SparkSession, args: Namespace) -> DataFrame:
    trades = Warehouse(args.trades).read_trades(spark)
    return (
        trades.filter(trades.loaded_on >= args.loaded_since)
        if args.loaded_since
        else trades
    )


def _read_quotes(spark: SparkSession, args: Namespace) -> DataFrame:
    return Warehouse(args.trades, [args.rates, *args.more_rates]).read_quotes(spark)


def _build_regressors(args: Namespace) -> Regressors:
    training_config = Training(n_shards=args.shards, batch_rows=args.batch_rows)
    fit_kwargs = {"tree": {"bins": args.bins}, "neural": {"training": training_config}}
    return {
        kind: partial(fit, **fit_kwargs.get(kind, {}))
        for kind, fit in REGRESSORS.items()
    }


@commands(
    arg("name", f"one of {', '.join(QUERIES)}", choices=QUERIES, metavar="name"),
    arg("data_dir", "folder of landed tables"),
    OUTPUT_ARG,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of landed tables."""
    return QUERIES[args.name](spark, args.data_dir)


@commands(
    *_DATASET_ARGS,
    _RESULT_ARG,
    _APPEND_MODE_ARG,
    arg("--quarantine", "folder for bad trade lines; by default beside the result"),
    arg(
        "--strict",
        "fail on a bad line instead of setting it aside",
        action="store_true",
    ),
    arg(
        "--spine",
        "which minutes get a row",
        choices=get_args(Spine),
        default="dominance",
    ),
    arg(
        "--carry-rates",
        "use the last known rate in a minute without one",
        action="store_true",
    ),
    arg(
        "--missing-rate",
        "what unrated trades do",
        choices=get_args(MissingRate),
        default="zero",
    ),
)
def minute_market(spark: SparkSession, args: Namespace) -> None:
    """Build the minute market table from trade files."""
    market.run_minute_market(
        spark,
        _resolve_datasets(args),
        args.result,
        args.quarantine,
        strict=args.strict,
        spine=args.spine,
        carry_rates=args.carry_rates,
        missing_rate=args.missing_rate,
        mode=args.mode,
    )


@commands(_RESULT_ARG, *_WAREHOUSE_ARGS, _APPEND_MODE_ARG)
def minute_history(spark: SparkSession, args: Namespace) -> None:
    """Build the minute market table from warehouse trades or loaded trade files."""
    market.run_minute_market_history(
        spark, _build_warehouse(args), args.result, args.mode
    )


@commands(
    *_WAREHOUSE_ARGS,
    arg("--limit", "trades per currency", type=int, default=NEWEST_TRADES),
)
def hour_market(spark: SparkSession, args: Namespace) -> None:
    """Show the hourly market table for the latest warehouse trades."""
    market.run_recent_hour_market(spark, _build_warehouse(args), args.limit)


@commands(_RESULT_ARG, *_WAREHOUSE_ARGS, _APPEND_MODE_ARG)
def hour_history(spark: SparkSession, args: Namespace) -> None:
    """Build the hourly market table from all warehouse trades."""
    market.run_hour_market_history(
        spark, _build_warehouse(args), args.result, args.mode
    )


@commands(
    _EXPORTS_ARG,
    _TICK_FILES_ARG,
    _DOCUMENTS_ARG,
    _DOWNLOADS_ARG,
    arg("folder", "folder for all stages"),
    _SERIES_KEYS_ARG,
    _CREATE_MODE_ARG,
)
def raw_to_market(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from raw sources to the minute market table."""
    keys = SeriesKeys(*args.series_keys)
    sources = chains.RawSources(
        args.exports, args.files, args.documents, args.downloads, keys
    )
    chains.run_raw_to_market(spark, sources, args.folder, args.mode)


@commands(_RESULT_ARG, *_WAREHOUSE_ARGS, _CREATE_MODE_ARG)
def trades_to_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the minute market table from warehouse trades and predict test set prices."""
    return chains.run_trades_to_model(
        spark, _build_warehouse(args), args.result, args.mode
    )


@commands(*_DATASET_ARGS)
def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the size and coverage of the minute market job's inputs."""
    return quality.summarize_datasets(*_resolve_datasets(args).read(spark))


@commands(
    _DOWNLOADS_ARG,
    arg(
        "--start-ms",
        "start of the first window",
        type=int,
        default=quality.DOWNLOAD_START_MS,
    ),
    arg(
        "--end-ms",
        "windows start before this time",
        type=int,
        default=quality.DOWNLOAD_END_MS,
    ),
    _SERIES_KEYS_ARG,
    OUTPUT_ARG,
)
def missing_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the daily windows of each series that still need to be downloaded."""
    payloads = read_series_payloads(spark, args.downloads)
    keys = SeriesKeys(*args.series_keys)
    windows = quality.download_coverage(
        payloads, args.start_ms, args.end_ms, series_keys=keys
    )
    return windows.filter("coverage <> 'covered'")


@commands(_TICK_FILES_ARG, _RESULT_ARG, _CREATE_MODE_ARG)
def validate_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate every trade file and show those that would fail in strict mode."""
    results = quality.validate_tick_files(read_tick_lines(spark, args.files))
    return write_table(results, args.result, args.mode).filter("NOT passed")


@commands(_TICK_FILES_ARG, _RESULT_ARG, _REPORTS_ARG, _CREATE_MODE_ARG)
def load_ticks(spark: SparkSession, args: Namespace) -> None:
    """Load the trade files into one typed table."""
    prepare.run_tick_load(spark, args.files, args.result, args.reports, args.mode)


@commands(_TICK_FILES_ARG, _RESULT_ARG, _CREATE_MODE_ARG)
def quarantine_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write invalid trade lines to a quarantine table and count them by rejection reason."""
    quarantine = prepare.run_quarantine(spark, args.files, args.result, args.mode)
    return quarantine.groupBy("reason").count()


@commands(
    arg("quarantine", "folder of quarantined trade lines"),
    _RESULT_ARG,
    _CREATE_MODE_ARG,
)
def repair_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair quarantined lines, write them as trade files and count them by rejection reason."""
    repaired = prepare.run_line_repair(
        spark.read.parquet(args.quarantine), args.result, args.mode
    )
    return repaired.groupBy("reason").count()


@commands(
    _EXPORTS_ARG,
    arg("dataset", "trade dataset, as <venue>USD.csv.gz"),
    _REPORTS_ARG,
    _APPEND_MODE_ARG,
    arg(
        "--drop-overlaps",
        "add a trade once if several exports have it",
        action="store_true",
    ),
)
def merge_vendor(spark: SparkSession, args: Namespace) -> None:
    """Merge a venue's CSV exports into one trade dataset."""
    prepare.run_vendor_merge(
        spark,
        args.exports,
        args.dataset,
        args.reports,
        args.mode,
        drop_overlaps=args.drop_overlaps,
    )


@commands(_DOCUMENTS_ARG, _RESULT_ARG, _REPORTS_ARG)
def daily_to_hourly(spark: SparkSession, args: Namespace) -> None:
    """Upsample JSON documents of daily rates to hourly rate files."""
    prepare.run_daily_rates_to_hourly(spark, args.documents, args.result, args.reports)


@commands(
    arg("files", "location of the hourly rate files"), _RESULT_ARG, _APPEND_MODE_ARG
)
def hourly_to_minutes(spark: SparkSession, args: Namespace) -> None:
    """Upsample hourly rate files to minute rate files."""
    prepare.run_hourly_rates_to_minutes(spark, args.files, args.result, args.mode)


@commands(_DOWNLOADS_ARG, _RESULT_ARG, _REPORTS_ARG)
def flatten_series(spark: SparkSession, args: Namespace) -> None:
    """Flatten the dominance and market cap downloads into one file per series."""
    prepare.run_series_flatten(spark, args.downloads, args.result, args.reports)


@commands(_TRADES_ARG, *_RATES_ARGS, _STORED_TABLE_ARG, _LOADED_SINCE_ARG, OUTPUT_ARG)
def merge_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new loads into the stored minute prices."""
    prices = incremental.MinutePrices(spark, args.table)
    version = prices.table.version
    prices.merge(_read_trade_loads(spark, args), _read_quotes(spark, args))
    return prices.read(since_version=version)


@commands(
    _TRADES_ARG,
    _STORED_TABLE_ARG,
    _LOADED_SINCE_ARG,
    arg(
        "--compact",
        "then fold all merges in, which speeds up reading",
        action="store_true",
    ),
    OUTPUT_ARG,
)
def merge_trades(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new loads into the trade archive."""
    archive = incremental.TradeArchive(spark, args.table)
    archive.merge(_read_trade_loads(spark, args))
    if args.compact:
        archive.table.compact()
    return archive.read()


@commands(
    _TRADES_ARG,
    *_RATES_ARGS,
    arg("folder", "folder of archive and prices"),
    _LOADED_SINCE_ARG,
    OUTPUT_ARG,
)
def merge_venues(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the venues' new loads into the trade archive, and update its minute prices."""
    history = PriceHistory(spark, args.folder)
    history.merge(_read_trade_loads(spark, args), _read_quotes(spark, args))
    return history.read()


@commands(_STORED_TABLE_ARG, OUTPUT_ARG)
def list_superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List folders that a stored table no longer references and that can be deleted."""
    return superseded_folders(spark, args.table)


@commands(_DOWNLOADS_ARG, _STORED_TABLE_ARG, OUTPUT_ARG)
def merge_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new downloads into the stored dominance and market cap series."""
    history = incremental.SeriesHistory(spark, args.table)
    history.merge(read_series_payloads(spark, args.downloads))
    return history.read()


@commands(_DOCUMENTS_ARG, _STORED_TABLE_ARG, OUTPUT_ARG)
def merge_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge rate documents into the stored daily rates."""
    history = incremental.RateHistory(spark, args.table)
    history.merge(read_rate_documents(spark, args.documents))
    return history.read()


@commands(
    _TRADES_ARG,
    *_RATES_ARGS,
    _RESULT_ARG,
    arg(
        "--dates-per-step", "dates to write at a time", type=int, default=DATES_PER_STEP
    ),
    arg("--max-steps", "stop after this many steps", type=int),
    OUTPUT_ARG,
)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill minute prices for all pending dates."""
    job = PriceBackfill(spark, args.result)
    trades = Warehouse(args.trades).read_trades(spark)
    job.run(trades, _read_quotes(spark, args), args.dates_per_step, args.max_steps)
    return job.finished_dates().orderBy("trade_date", ascending=False)


@commands(_MINUTES_ARG, _RESULT_ARG, _CREATE_MODE_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the appended output of multiple runs to one row per minute."""
    prediction.run_compaction(spark, args.minutes, args.result, args.mode)


@commands(_MINUTES_ARG, _RESULT_ARG, _CREATE_MODE_ARG, *_TRAINING_ARGS)
def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and score the linear, tree and neural price models."""
    regressors = _build_regressors(args)
    return prediction.run_price_prediction(
        spark, args.minutes, args.result, args.mode, regressors
    )


@commands(
    _MINUTES_ARG,
    _RESULT_ARG,
    _CREATE_MODE_ARG,
    arg(
        "--models",
        "which models to chart",
        nargs="+",
        choices=REGRESSORS,
        default=["linear"],
    ),
    arg("--offset", "test rows to skip", type=int, default=CHART_OFFSET),
    *_TRAINING_ARGS,
)
def chart(spark: SparkSession, args: Namespace) -> None:
    """Write the latest actual and predicted test prices in time order."""
    regressors = {kind: _build_regressors(args)[kind] for kind in args.models}
    prediction.run_prediction_chart(
        spark, args.minutes, args.result, args.offset, args.mode, regressors
    )


@commands(
    arg("kind", "which model to fit", choices=REGRESSORS),
    _MINUTES_ARG,
    _MODEL_ARG,
    *_TRAINING_ARGS,
)
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit one price model on all rows and save it."""
    prediction.run_model_fit(
        spark, args.minutes, args.model, args.kind, _build_regressors(args)
    )


@commands(
    _MINUTES_ARG,
    arg("history", "folder of the training history"),
    _MODEL_ARG,
    *_WAREHOUSE_ARGS,
    OUTPUT_ARG,
)
def refresh_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain with new minute market data and replace the saved model if the new one is better."""
    return run_model_refresh(
        spark, args.minutes, _build_warehouse(args), args.history, args.model
    )


@commands(_MINUTES_ARG, _MODEL_ARG, _RESULT_ARG, _CREATE_MODE_ARG)
def estimate_missing(spark: SparkSession, args: Namespace) -> None:
    """Estimate missing prices in the minute table using a saved model."""
    rows = read_model_rows(spark, args.minutes)
    model = load_model(spark, args.model)
    write_table(prediction.estimate_missing_prices(rows, model), args.result, args.mode)


@commands(
    _MINUTES_ARG,
    _MODEL_ARG,
    arg("--max-passes", "passes in all", type=int, default=Training.max_passes),
    *_NETWORK_ARGS,
)
def train_neural(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the neural price model, resuming from its latest checkpoint."""
    training_config = Training(
        n_shards=args.shards, batch_rows=args.batch_rows, max_passes=args.max_passes
    )
    return prediction.run_neural_training(
        spark, args.minutes, args.model, training_config
    )
