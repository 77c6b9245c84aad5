"""Subcommands that wrap a stored table or stream match the corresponding named query."""

import pytest

from tests.compare import assert_matches_sql, assert_rows, assert_same_table
from tests.rows import epoch_to_datetime, make_df
from tickloom.cli import build_parser, main
from tickloom.plans.catalog import QUERIES, sql_for
from tickloom.sources.tables import SCHEMAS, table_path

# Maps each query name to the subcommand and input tables that must produce the same result.
COMMANDS = {
    "trade_archive_dedup": "merge-trades trades",
    "venue_tables_to_price_history": "merge-venues trades fx_minutes",
    "series_refetch_merge": "merge-series series_payloads",
    "rate_history_merge": "merge-rates fx_documents",
    "stream_minute_count_sum": "stream-feed totals feed_messages",
    "stream_market_table": "stream-market feed_messages fx_minutes dominance market_cap",
    "stream_trade_rate_join": "stream-conversion feed_messages fx_minutes",
}


@pytest.fixture
def output_of(spark, odd_dir, tmp_path):
    """Return a subcommand runner that resolves table names to paths and reads ``--output``."""

    def run(*args):
        argv = [
            table_path(odd_dir, arg) if arg in SCHEMAS else str(arg) for arg in args
        ]
        main([*argv, "--output", str(tmp_path / "output")], spark)
        return spark.read.parquet(str(tmp_path / "output"))

    return run


@pytest.mark.parametrize(("name", "command"), COMMANDS.items())
def test_subcommand_matches_reference_sql(output_of, odd_dir, tmp_path, name, command):
    assert_matches_sql(
        output_of(*command.split(), tmp_path / "job"), sql_for(name), odd_dir
    )


def test_initial_price_merge_inserts_every_minute(output_of, odd_dir, tmp_path):
    merged_df = output_of("merge-prices", "trades", "fx_minutes", tmp_path / "job")
    select_as_inserted = "SELECT * REPLACE ('inserted' AS merge_action)"
    assert_matches_sql(
        merged_df,
        f"{select_as_inserted} FROM ({sql_for('minute_price_upsert')})",
        odd_dir,
    )


@pytest.fixture
def venue_tables(spark):
    """Register temp views for one minute of trades per venue and currency, and for EUR rates."""
    for trade_id, name in enumerate(["alder_usd", "alder_eur", "birch_usd"], start=1):
        schema = "trade_id bigint, timestamp timestamp, price double"
        make_df(
            spark, schema, [(trade_id, epoch_to_datetime(5), 10.0 * trade_id)]
        ).createOrReplaceTempView(name)
    make_df(spark, "epoch_s bigint, ratio double", [(0, 2.5)]).createOrReplaceTempView(
        "eur_rates"
    )
    return "alder:USD=alder_usd", "alder:EUR=alder_eur", "birch:USD=birch_usd"


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        ("merge-prices", ["n_trades", "price"], [(3, 30.0)]),
        ("merge-venues", ["n_trades", "n_venues", "price"], [(3, 2, 30.0)]),
        ("backfill", ["n_trades", "mean_price"], [(3, 30.0)]),
        (
            "merge-trades",
            ["trade_id", "venue"],
            [(1, "alder"), (2, "alder"), (3, "birch")],
        ),
    ],
)
def test_job_accepts_per_venue_tables(
    output_of, venue_tables, tmp_path, command, columns, expected
):
    rate_args = [] if command == "merge-trades" else ["EUR=eur_rates"]
    result = output_of(command, *venue_tables, *rate_args, tmp_path / "job")
    assert_rows(result.select(columns), expected)


def test_stream_scoring_uses_previously_fitted_model(
    spark, output_of, odd_dir, tmp_path
):
    model_path = tmp_path / "model"
    job_dir = tmp_path / "job"
    main(["fit", "linear", table_path(odd_dir, "model_rows"), str(model_path)], spark)
    scored_df = output_of(
        "stream-scoring",
        "feed_messages",
        model_path,
        "dominance",
        "market_cap",
        job_dir,
    )
    assert_same_table(
        scored_df.toArrow(), QUERIES["stream_price_scoring"](spark, odd_dir).toArrow()
    )


def test_runs_query_by_name(output_of, odd_dir):
    name = "venue_outages"
    assert_matches_sql(output_of("query", name, odd_dir), sql_for(name), odd_dir)


@pytest.mark.parametrize(
    "words", ["", "query unknown tables", "inventory raw --dataset gbp=x"]
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        build_parser().parse_args(words.split())
