"""Generate small landed tables with a high proportion of edge cases.

All data is synthetic, and the corrupt lines and documents are intentional. Values are sampled
from short lists so that ties, duplicates and boundary cases occur frequently.
"""

import json
import random
from datetime import date, timedelta
from itertools import product
from math import inf, nan

from tests.rows import epoch_to_datetime

# 2018-02-28 22:00 UTC: two hours before a day and month boundary.
START = 1519855200
# Daylight saving time starts at this instant in the test time zone, skipping an hour.
DST_TRANSITION = 1520746200
FIRST_WINDOW_MS = 1367174820000
DAY_MS = 86_400_000

VENUES = ["alder", "Alder", "birch", "émile", "zinnia", "木"]
CURRENCIES = ["USD"] * 4 + ["EUR"] * 3 + ["JPY"] * 3 + ["GBP", "usd", "EUR "]

BAD_FIELDS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1.5f",
    "0x10",
    "1e39",
    "1..2",
    "١٢",
    "\t5",
    '"5"',
    "e5",
]
EDGE_CASE_NUMBERS = [
    " 7.25 ",
    "+3",
    "-2.5",
    "0",
    ".5",
    "5.",
    "5.58e-02",
    "1E3",
    "1e-60",
    "16777217",
]
EDGE_CASE_TIMES = [
    "-1",
    "1e10",
    "9999999999.5",
    "1519855200000",
    " 1.5198552e9 ",
    "0",
    "-0",
]
BAD_LINES = [
    "",
    "   ",
    ",,",
    "timestamp,price,amount",
    "1,2",
    "1,2,3,4",
    "1,2,3,",
    "1,2,3\n",
]
CORRUPT_LINES = [
    "1519855200,$640,1",
    "1519855200250,¤640,1,sell",
    "1519855200,640,1,sold",
    "1519855200,640.0000000000,0.100000000000" * 3,
    "1519855200,640,1" * 2 + "1519855200,640",
    "1519855200,640,1519855200,640,1",
    "1519855200,640,1" + "1519855200,NaN,1",
    "1519855200,640,0.5" + "1519855201000,641,0.2" + "1519855202.5,642,3",
    "1519855200,640,0.5" + "15198" + "1519855201,641,0.2",
    "151" + "1519855201,641,0.2",
    "1519855259.999999999,640,1",
    " 9999999999.9999999999 ,640,1",
]

EDGE_CASE_ISO_TIMES = [
    None,
    "timestamp",
    "2018-02-30 10:00:00",
    "2018-03-01 24:00:00",
    "2018-03-01 10:60:00",
    "2018-03-01 10:00:60",
    "2018-03-01t10:00:00z",
    "2018-03-01  10:00:00",
    "2018-03-01 10:00",
    "2018-3-1 10:00:00",
    "2018-03-01 10:00:00.",
    "2018-03-01 10:00:00+0900",
    "2018-03-01 10:00:00\n",
    "1969-12-31 23:59:59.999",
    "1970-01-01 00:30:00+01:00",
    "1969-12-31T23:30:00-01:00",
    "1970-01-01T00:00:00Z",
    "2016-02-29 00:00:00.0009",
    " 2018-03-11 02:30:00.123456789012 ",
    "2018-02-28T22:00:00.100-00:30",
]
EDGE_CASE_MINUTES = [
    None,
    "Time",
    "2015-02-29 10:00",
    "2015-03-01 24:00",
    "2015-3-1 10:00",
    " 2015-03-01 10:00",
    "2015-03-01 10:00\n",
    "2015-03-01T10:00",
    "2015-03-01 10:00:00",
    "2016-03-13 02:30",
    "1969-12-31 23:37",
]
BAD_BODIES = [None, "", "<html>No answer</html>", "[]", "null", "17", "{}", "{},{}"]
BAD_JSON_VALUES = [None, "12", True, [3], {"a": 1}]


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def second(self) -> int:
        """Sample an epoch second; a third share one minute, a few are days apart or pre-epoch."""
        minute = self.choice([7, self.randrange(30), self.randrange(300)])
        start = self.rarely(
            [DST_TRANSITION - 600, START + 86_400, START - 3 * 86_400, -3_600], START
        )
        return start + 60 * minute + self.choice([0, 0, 1, 30, 59])

    def instant(self):
        return self.rarely(
            [None],
            epoch_to_datetime(self.second() + self.choice([0, 0, 0.5, 0.999999])),
            0.03,
        )

    def measure(self, baseline: float):
        value = baseline * (1 + self.randrange(8) / 64)
        edge_cases = [
            None,
            nan,
            inf,
            -inf,
            0.0,
            -baseline,
            baseline * 10,
            baseline * 2,
            baseline / 2,
        ]
        return self.rarely(edge_cases, value)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def body(self, key: str, points: list) -> str | None:
        payload = json.dumps(
            {"other": [[1, 2]], key: points}, indent=self.choice([None, 2])
        )
        corrupt_payloads = [
            payload[:-9],
            payload + " and more",
            payload.replace(key, key.upper()),
        ]
        payloads_without_points = [
            json.dumps({key: value}) for value in ([], None, "[[1, 2]]", {"0": [1, 2]})
        ]
        return self.rarely(
            BAD_BODIES + corrupt_payloads + payloads_without_points + [f"[{payload}]"],
            payload,
            0.4,
        )


def _generate_trades(rng: _RandomDataGenerator) -> list:
    rows = [
        (
            rng.rarely([-5, 2**62, 2**62 + 1], rng.randrange(900), 0.02),
            rng.choice(VENUES),
            rng.choice(CURRENCIES),
            rng.instant(),
            rng.measure(640),
            rng.measure(0.5),
            date(2018, 3, 1) + timedelta(rng.choice([0, 2, 3, 4, 10])),
        )
        for _ in range(1_500)
    ]
    return rng.with_repeats(rows)


def _generate_quotes(rng: _RandomDataGenerator, count: int) -> list:
    rows = [
        (
            rng.rarely(["GBPUSD", "eurusd"], rng.choice(["EURUSD", "JPYUSD"])),
            rng.rarely([None, START * 1000, 10**10, 0], rng.second(), 0.05),
            rng.measure(1.25),
        )
        for _ in range(count)
    ]
    return rng.with_repeats(rows)


def _generate_series(rng: _RandomDataGenerator, baseline: float) -> list:
    # Exclude timestamps near the epoch, which would make the dense table span 25 million minutes.
    seconds = [
        second for second in (rng.second() for _ in range(300)) if second > START / 2
    ]
    rows = [
        (rng.rarely([None], epoch_to_datetime(second), 0.03), rng.measure(baseline))
        for second in seconds
    ]
    return rng.with_repeats(rows)


def _tick_lines(rng: _RandomDataGenerator) -> list:
    names = [
        "alderUSD",
        "birch & co+USD",
        "alderEUR",
        "木JPY",
        "JPY",
        "alderGBP",
        "old_alderusd",
    ]
    files = [f"{name}.csv.gz" for name in names] + ["alderUSD.csv.gz.tmp"]
    ids = {
        rng.choice([1, 2**16, 2**39, 2**53]) * rng.randrange(-500, 500)
        for _ in range(1_200)
    }

    def generate_line() -> str:
        time = rng.rarely(
            BAD_FIELDS + EDGE_CASE_TIMES, f"{rng.second()}{rng.choice(['', '.25'])}"
        )
        measures = [
            rng.rarely(BAD_FIELDS + EDGE_CASE_NUMBERS, text)
            for text in ("640.10", "0.25")
        ]
        return rng.rarely(BAD_LINES, ",".join([time, *measures]), 0.05)

    rows = [(line_id, rng.choice(files), generate_line()) for line_id in sorted(ids)]
    rows.append((2**63 - 1, "cleanUSD.csv.gz", f"{START},640,1"))
    rng.shuffle(rows)
    corrupt_rows = product(["alderUSD.csv.gz", "alderEUR.csv.gz"], CORRUPT_LINES)
    rows += [(line_id, *row) for line_id, row in enumerate(corrupt_rows, start=1_000)]
    return rows


def _generate_vendor_trades(rng: _RandomDataGenerator) -> list:
    def generate_iso_timestamp() -> str:
        timestamp = epoch_to_datetime(rng.second()).strftime(
            f"%Y-%m-%d{rng.choice('T ')}%H:%M:%S"
        )
        return (
            timestamp
            + rng.choice(["", ".5", ".250", ".007"])
            + rng.choice(["", "Z", "+01:00"])
        )

    times = EDGE_CASE_ISO_TIMES + [generate_iso_timestamp() for _ in range(200)]
    numbers = [None, *BAD_FIELDS, *EDGE_CASE_NUMBERS]
    return [
        (
            index,
            index % 17 + 1,
            time,
            rng.rarely(numbers, "640.50"),
            rng.rarely(numbers, "-1"),
        )
        for index, time in enumerate(times * 2)
    ]


def _generate_feed_messages(rng: _RandomDataGenerator) -> list:
    def generate_message() -> tuple:
        ts = rng.instant()
        delay = rng.rarely([-0.000001, 0, 600, 600.000001, 14_000], 0.25, 0.4)
        return (
            (ts or epoch_to_datetime(START)) + timedelta(seconds=delay),
            rng.choice([1, 1, 2, 3]),
            rng.rarely(
                [None, -3, 2**40], rng.choice([0, 2**18]) + rng.randrange(-60, 60), 0.05
            ),
            rng.rarely([None, "quote", "heartbeat", "error", "Trade"], "trade"),
            rng.rarely([None], rng.choice(CURRENCIES), 0.03),
            ts,
            rng.measure(640),
            rng.measure(0.5),
            rng.rarely(["", ' "Lost",\r\n  接続 '], None),
        )

    messages = rng.with_repeats([generate_message() for _ in range(700)])
    return [(msg_id, *message) for msg_id, message in enumerate(messages)]


def _generate_fx_documents(rng: _RandomDataGenerator) -> list:
    def generate_point():
        midnight_ms = (START + 7_200) * 1000 + DAY_MS * rng.randrange(-4, 3)
        edge_case_times = [
            *BAD_JSON_VALUES,
            1.5,
            -1_500,
            10**13,
            midnight_ms + 4_830_500,
        ]
        fields = {
            "PointInTime": rng.rarely(edge_case_times, midnight_ms, 0.3),
            "InterbankRate": rng.rarely(
                BAD_JSON_VALUES, rng.choice([1, 1.25, 1.5, 9.3e-05])
            ),
        }
        return rng.rarely([*BAD_JSON_VALUES, {"PointInTime": midnight_ms}], fields)

    return [
        (
            document_id,
            rng.choice(["EURUSD", "JPYUSD", "GBPUSD"]),
            epoch_to_datetime(START + rng.randrange(3)),
            rng.body("HistoricalPoints", [generate_point() for _ in range(6)]),
        )
        for document_id in range(120)
    ]


def _generate_series_payloads(rng: _RandomDataGenerator) -> list:
    def generate_point():
        time = rng.rarely([*BAD_JSON_VALUES, 1.5], rng.second() * 1000)
        value = rng.rarely(BAD_JSON_VALUES, rng.choice([41, 42.5, 11_798_302_497]))
        return rng.rarely(
            [*BAD_JSON_VALUES, [], [time], [time, value, 0]], [time, value]
        )

    def generate_fetch_row(fetch_id: int) -> tuple:
        key = rng.rarely(
            ["Coin", "a.b"], rng.choice(["coin", "market_cap_by_available_supply"])
        )
        window = FIRST_WINDOW_MS + rng.rarely(
            [1, -DAY_MS], DAY_MS * rng.randrange(1_770, 1_805)
        )
        status = rng.rarely([None, 199, 299, 300, 503], 200)
        body = rng.body(key, [generate_point() for _ in range(8)])
        return (
            fetch_id,
            key,
            window,
            epoch_to_datetime(START + rng.randrange(3)),
            status,
            body,
        )

    return [generate_fetch_row(fetch_id) for fetch_id in range(200)]


def _generate_model_rows(rng: _RandomDataGenerator) -> list:
    def generate_row() -> tuple:
        minute = 23_600_000 + 1_440 * rng.randrange(0, 600, 3) + rng.randrange(25)
        minute_label = rng.rarely(
            EDGE_CASE_MINUTES,
            epoch_to_datetime(60 * minute).strftime("%Y-%m-%d %H:%M"),
            0.08,
        )
        return minute_label, rng.measure(60), rng.measure(1e10), rng.measure(640)

    rows = rng.with_repeats([generate_row() for _ in range(600)])
    return [(row_id, *values) for row_id, values in enumerate(rows)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every landed table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "trades": _generate_trades(rng),
        "tick_lines": _tick_lines(rng),
        "vendor_trades": _generate_vendor_trades(rng),
        "feed_messages": _generate_feed_messages(rng),
        "fx_minutes": _generate_quotes(rng, 500),
        "fx_hourly": _generate_quotes(rng, 30),
        "fx_documents": _generate_fx_documents(rng),
        "dominance": _generate_series(rng, 60),
        "market_cap": _generate_series(rng, 1e10),
        "series_payloads": _generate_series_payloads(rng),
        "model_rows": _generate_model_rows(rng),
    }
