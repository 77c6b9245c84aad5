"""CLI subcommands for streaming jobs."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.commands import OUTPUT_ARG, CommandRegistry, arg
from tickloom.models.store import load_model
from tickloom.sources.feed import stream_json_feed
from tickloom.sources.tables import read_landed_table, stream_landed_table
from tickloom.sources.ticks import stream_tick_lines
from tickloom.streaming import closed, market, messages, totals
from tickloom.streaming.base import StreamJob

commands = CommandRegistry()

FEED_JOBS = {
    "landing": messages.FeedLanding,
    "dedup": messages.TradeDedup,
    "gaps": messages.SequenceGaps,
    "totals": totals.MinuteTotals,
    "closed-minutes": closed.ClosedMinutes,
    "swings": closed.PriceSwings,
    "vwap": totals.SlidingVwap,
    "ticker": totals.LatestPrices,
}


def _parse_field_mapping(text: str) -> tuple[str, str]:
    column, _, field_path = text.partition("=")
    if not field_path:
        raise ArgumentTypeError("expected COLUMN=MEMBER")
    return column, field_path


_FIELD_ARG = arg(
    "--field",
    "the JSON member that holds a column, such as amount=order.size",
    type=_parse_field_mapping,
    action="append",
    default=[],
    metavar="COLUMN=MEMBER",
)
_FEED_ARGS = (
    arg("feed", "folder in which files of feed messages arrive"),
    arg(
        "--json",
        "the feed's files are JSON Lines instead of Parquet",
        action="store_true",
    ),
    _FIELD_ARG,
)
_RATES_ARG = arg("rates", "Parquet files of minute rates")
_SERIES_ARGS = (
    arg("dominance", "Parquet table of the dominance"),
    arg("market_cap", "Parquet table of the market cap"),
)
_RUN_ARGS = (
    arg("folder", "folder for the job's checkpoint and tables"),
    arg(
        "--every",
        "keep running, with a batch this often ('30 seconds'); else catch up and stop",
    ),
    arg("--files-per-batch", "most files to take in one batch", type=int),
    OUTPUT_ARG,
)


def _run(job: StreamJob, stream: DataFrame, args: Namespace) -> DataFrame:
    return job.follow(stream, args.every) if args.every else job.catch_up(stream)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.json:
        return stream_json_feed(
            spark, args.feed, args.files_per_batch, dict(args.field)
        )
    return stream_landed_table(spark, args.feed, "feed_messages", args.files_per_batch)


def _read_series(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return (
        read_landed_table(spark, args.dominance, "dominance"),
        read_landed_table(spark, args.market_cap, "market_cap"),
    )


@commands(
    arg("job", "what to keep of the feed", choices=FEED_JOBS), *_FEED_ARGS, *_RUN_ARGS
)
def stream_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job whose only input is the feed."""
    return _run(
        FEED_JOBS[args.job](spark, args.folder), _read_feed_stream(spark, args), args
    )


@commands(
    arg("feed", "folder in which JSON Lines files arrive"), _FIELD_ARG, *_RUN_ARGS
)
def stream_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive every raw line of a JSON feed along with its mapped columns."""
    lines = stream_json_feed(spark, args.feed, args.files_per_batch, dict(args.field))
    return _run(messages.RawArchive(spark, args.folder), lines, args)


@commands(*_FEED_ARGS, _RATES_ARG, *_SERIES_ARGS, *_RUN_ARGS)
def stream_market(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the minute market table from the feed."""
    quotes = read_landed_table(spark, args.rates, "fx_minutes")
    job = market.LiveMarketTable(spark, args.folder, quotes, *_read_series(spark, args))
    return _run(job, _read_feed_stream(spark, args), args)


@commands(*_FEED_ARGS, _RATES_ARG, *_RUN_ARGS)
def stream_conversion(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert the feed's EUR and JPY trades using a second stream of exchange rates."""
    quotes = stream_landed_table(spark, args.rates, "fx_minutes", args.files_per_batch)
    job = market.TradeConversion(spark, args.folder)
    return _run(job, job.both(_read_feed_stream(spark, args), quotes), args)


@commands(
    *_FEED_ARGS, arg("model", "folder of the saved model"), *_SERIES_ARGS, *_RUN_ARGS
)
def stream_scoring(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the feed's USD price with a saved model's prediction."""
    model = load_model(spark, args.model)
    job = market.PriceScoring(spark, args.folder, model, *_read_series(spark, args))
    return _run(job, _read_feed_stream(spark, args), args)


@commands(arg("inbox", "folder to which trade files are delivered"), *_RUN_ARGS)
def stream_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate incoming trade files into the minute totals."""
    lines = stream_tick_lines(spark, args.inbox, args.files_per_batch)
    return _run(totals.TickFileIngest(spark, args.folder), lines, args)
