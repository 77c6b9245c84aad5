"""Property tests for the minute job, using random trades in any order split across venue files."""

from collections import defaultdict
from statistics import fmean

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.rows import epoch_to_datetime, write_lines
from tickloom.currencies import CURRENCIES, FOREIGN_CURRENCIES
from tickloom.jobs.market import run_minute_market
from tickloom.sources.datasets import Datasets
from tickloom.sources.model_input import read_minute_market


def timestamped_values_strategy(currencies, min_size):
    rows = st.tuples(
        st.sampled_from(currencies), st.integers(0, 299), st.floats(0.01, 1e6)
    )
    return st.lists(rows, min_size=min_size, max_size=3 * min_size)


def compute_expected_prices(trades, quotes):
    rates = defaultdict(list)
    prices = defaultdict(list)
    for currency, second, ratio in quotes:
        rates[currency, second // 60].append(ratio)
    for currency, second, price in trades:
        rate = 1 if currency == "USD" else fmean(rates[currency, second // 60] or [0])
        prices[f"{epoch_to_datetime(second):%Y-%m-%d %H:%M}"].append(price * rate)
    return [(minute, fmean(values)) for minute, values in prices.items()]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    timestamped_values_strategy(CURRENCIES, 20),
    timestamped_values_strategy(FOREIGN_CURRENCIES, 5),
    st.integers(1, 5),
)
def test_minute_price_is_mean_of_usd_prices(
    spark, tmp_path_factory, trades, quotes, n_venues
):
    folder = tmp_path_factory.mktemp("market")
    for currency in CURRENCIES:
        lines = [
            f"{second},{price},1" for code, second, price in trades if code == currency
        ]
        for venue in range(n_venues):
            write_lines(
                folder / f"venue{venue}{currency}.csv.gz", lines[venue::n_venues]
            )
    for currency in FOREIGN_CURRENCIES:
        lines = [
            f"{second},{ratio}" for code, second, ratio in quotes if code == currency
        ]
        write_lines(folder / f"{currency}USD.csv", lines)
    for series in ("dom.csv", "cap.csv"):
        write_lines(folder / series, [])

    output = str(folder / "result")
    run_minute_market(
        spark, Datasets.in_folder(str(folder)), output, strict=True, spine="price"
    )
    prices = read_minute_market(spark, output).select("minute_label", "price")
    assert_rows(prices, compute_expected_prices(trades, quotes))
