"""A small market dataset that covers the edge cases allowed in the input tables.

All symbols, prices and corrupted strings are synthetic. Trading sessions span midnight UTC and DST transitions,
and many timestamps fall exactly on, or one microsecond away from, a boundary used by one of the queries.
"""

import math
import random
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq

from tests.rows import make_arrow_table, at
from tickloom.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tickloom.schemas import BAR_VALUE_FIELDS
from tickloom.sources.tables import TABLE_SCHEMAS

TICKERS = [
    "^ALLMKT",
    "000001",
    "000001.SS",
    "^TWIN",
    "TWIN",
    "twin",
    "A B=C",
    "a/b%20*:?",
    "^",
    "ＷＩＤＥ",
    "𝒜STRAL",
    "LONG-" * 60,
    "FLAT",
    "THIN",
]
EXCHANGES = [
    ("NY", "America/New_York", 90, 1170),
    ("IN", "Asia/Kolkata", 300, 780),
    ("AU", "Australia/Lord_Howe", 600, 700),
    ("NL", "America/St_Johns", 0, 1440),
]
# The first session ends a four-week return period, and the second spans the start of DST in New York.
SESSION_STARTS = [
    at("23:20", "2024-02-14"),
    at("06:30", "2024-03-10"),
    at("23:20", "2024-03-11"),
]
SESSION_MINUTES = 80
LAST_POLL_TIME = SESSION_STARTS[-1] + SESSION_MINUTES * MINUTE + 500 * MICROSECOND
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
EDGE_CASE_BAR_TEXTS = [
    None,
    "",
    "NaT",
    "2024-02-30 10:00:00+00:00",
    "2024-03-10 24:00:00+00:00",
    "2024-03-10 06:59:60+00:00",
    "2024-03-10 06:59:00+25:00",
    "2024-03-10T06:59:00+00:00",
    "2024-03-10 06:59:00+00:00\n",
    " 2024-03-10 06:59:00+00:00",
    "2024-03-10 06:59:00Z",
    "no bar, try later " * 100,
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    quotes = _generate_quotes(rng, bars)
    symbols = list(dict.fromkeys(ticker.replace("^", "") for ticker in TICKERS))
    exchange_codes = ["NY", "IN", "AU", "NL", "NY", None, "NOWHERE"]
    watchlist_tickers = [*TICKERS, None, "twin ", "ALLMKT", "GONE", "EDGE", "FRESH"]
    return {
        "bars": _with_duplicates(rng, bars),
        "bar_revisions": _with_duplicates(rng, _generate_revisions(rng, bars)),
        "quotes": _with_duplicates(rng, quotes),
        "standby_quotes": _with_duplicates(rng, _generate_standby_quotes(rng, quotes)),
        "watchlists": [(0, ticker) for ticker in watchlist_tickers]
        + [(rng.randrange(1, 7), rng.choice(watchlist_tickers)) for _ in range(30)],
        "instruments": [
            (
                symbol,
                exchange_codes[i % 7],
                "share" if i == 1 else "index",
                f"Title {i}",
            )
            for i, symbol in enumerate([*symbols[:-1], "X"])
        ],
        "exchanges": EXCHANGES,
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        # Disable Parquet statistics: they exclude NaN, and DuckDB would rely on them.
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def _generate_bars(rng: random.Random) -> list[dict]:
    times = [
        start + minute * MINUTE
        for start in SESSION_STARTS
        for minute in range(SESSION_MINUTES)
    ]
    factors = [[rng.gauss(0, 0.002) for _ in times] for _ in range(3)]
    bars = []
    for index, ticker in enumerate(TICKERS):
        price = rng.choice([3.0, 150.0, 20_000.0])
        for time, factor_return in zip(times, factors[index % 3]):
            price *= (
                1
                if ticker == "FLAT"
                else math.exp(factor_return + rng.gauss(0, 0.0017))
            )
            if rng.random() < (0.7 if ticker == "THIN" else 0.04):
                continue
            bars.append(
                {"ticker": ticker, "bar_time": time, **_generate_bar_values(rng, price)}
            )
            if ticker == "000001":
                bars.append(
                    {
                        "ticker": ticker,
                        "bar_time": time + 30 * SECOND,
                        **_generate_bar_values(rng, price * 1.01),
                    }
                )
    lookback_cutoff = times[-1] + 30 * SECOND + MINUTE - 7 * DAY
    stale_bar_times = {
        "GONE": lookback_cutoff - DAY,
        "EDGE": lookback_cutoff,
        "FRESH": lookback_cutoff + MICROSECOND,
    }
    return bars + [
        {"ticker": ticker, "bar_time": time, **_generate_bar_values(rng, 10.0)}
        for ticker, time in stale_bar_times.items()
    ]


def _generate_bar_values(rng: random.Random, price: float) -> dict:
    values = {
        "open_price": price * rng.choice([1, 1.0005, 0.9995, 1.002]),
        "high_price": price * 1.001,
        "low_price": price * 0.999,
        "close_price": price * (100 if rng.random() < 0.005 else 1),
        "dividends": (
            rng.choice([price / 100, price * 2]) if rng.random() < 0.03 else 0.0
        ),
        "stock_splits": rng.choice([2.0, 0.1]) if rng.random() < 0.02 else 0.0,
    }
    noisy_values = {
        name: _maybe_corrupt(rng, float(np.float32(value)), EDGE_CASE_NUMBERS)
        for name, value in values.items()
    }
    return {
        **noisy_values,
        "volume": _maybe_corrupt(rng, rng.randrange(1000), [None, -1, 0, 2**40]),
    }


def _generate_revisions(rng: random.Random, bars: list[dict]) -> list[dict]:
    revisions = {}
    for bar in rng.sample(bars, 150):
        for hours in rng.sample(range(24), rng.randint(1, 3)):
            changes = rng.choice(
                [
                    {},
                    {},
                    {"close_price": None},
                    {"close_price": math.nan},
                    _generate_bar_values(rng, 50.0),
                ]
            )
            time = bar["bar_time"] + rng.choice([0, 0, 0, 1]) * DAY
            row = {
                **bar,
                **changes,
                "bar_time": time,
                "fetched_at": LAST_POLL_TIME + hours * HOUR,
            }
            revisions[bar["ticker"], time, hours] = row
    return list(revisions.values())


def _generate_quotes(rng: random.Random, bars: list[dict]) -> list[dict]:
    quotes = []
    for bar in bars:
        in_outage = (
            bar["bar_time"].minute // 7 == len(bar["ticker"]) % 8
            or bar["bar_time"].minute == 33
        )
        if bar["bar_time"] < SESSION_STARTS[1] or in_outage:
            continue
        for _ in range(6 if bar["ticker"] == "^ALLMKT" else 1):
            age = rng.choice(
                [
                    30 * SECOND,
                    MINUTE,
                    MINUTE,
                    MINUTE + rng.randrange(60_000_000) * MICROSECOND,
                ]
            )
            polled_at = bar["bar_time"] + _maybe_corrupt(
                rng, age, [5 * MINUTE, 5 * MINUTE + MICROSECOND]
            )
            if polled_at < LAST_POLL_TIME:
                quotes.append(_generate_quote(rng, bar, polled_at))

    def make_minimal_quote(
        symbol: str | None, polled_at: datetime, close: float
    ) -> dict:
        return {
            "symbol": symbol,
            "polled_at": polled_at,
            "close_price": close,
            "landed_at": LAST_POLL_TIME,
        }

    quotes += [
        make_minimal_quote("ALLMKT", LAST_POLL_TIME, 1.0),
        make_minimal_quote(None, LAST_POLL_TIME + HOUR, 1.0),
    ]
    for offset in (-1, 0, 1):
        last_poll = LAST_POLL_TIME - 20 * MINUTE + offset * MICROSECOND
        previous_poll = last_poll - 5 * MINUTE - offset * MICROSECOND
        quotes += [
            make_minimal_quote(f"QUIET{offset}", time, 1.0)
            for time in (previous_poll - 5 * MINUTE, previous_poll, last_poll)
        ]
        quotes.append(
            make_minimal_quote(
                "000001.SS",
                LAST_POLL_TIME - 15 * MINUTE + offset * MICROSECOND,
                3e6 + offset,
            )
        )
    return quotes


def _generate_quote(rng: random.Random, bar: dict, polled_at: datetime) -> dict:
    bar_text = (
        bar["bar_time"].astimezone(ZoneInfo(rng.choice(EXCHANGES)[1])).isoformat(" ")
    )
    delays = [
        -SECOND,
        15 * MINUTE,
        15 * MINUTE + MICROSECOND,
        18 * MINUTE,
        22 * MINUTE,
        65 * MINUTE,
        2 * DAY,
    ]
    return {
        "symbol": _maybe_corrupt(rng, bar["ticker"].replace("^", ""), [None]),
        "polled_at": _maybe_corrupt(rng, polled_at, [None]),
        "bar_text": _maybe_corrupt(rng, bar_text, EDGE_CASE_BAR_TEXTS),
        **{name: bar[name] for name in BAR_VALUE_FIELDS},
        "close_price": _maybe_corrupt(
            rng, bar["close_price"], [*EDGE_CASE_NUMBERS, 7.0]
        ),
        "landed_at": polled_at
        + _maybe_corrupt(rng, rng.randrange(5) * SECOND, delays, chance=0.2),
    }


def _generate_standby_quotes(rng: random.Random, quotes: list[dict]) -> list[dict]:
    rows = []
    for quote in rng.sample([quote for quote in quotes if quote["polled_at"]], 300):
        zone = rng.choice([zone for _, zone, _, _ in EXCHANGES])
        time = quote["polled_at"] + rng.choice(
            [0 * MINUTE, -MICROSECOND, 2 * MINUTE, 2 * MINUTE + MICROSECOND]
        )
        rows.append(
            {
                "symbol": quote["symbol"],
                "polled_local": _maybe_corrupt(
                    rng, time.astimezone(ZoneInfo(zone)).replace(tzinfo=None), [None]
                ),
                "host_zone": _maybe_corrupt(
                    rng, zone, [None, "", "local time", "Mars/Olympus", "+02:00"]
                ),
                "close_price": _maybe_corrupt(
                    rng, 100.0 + rng.randrange(9), EDGE_CASE_NUMBERS
                ),
                "volume": 5,
                "capital_gains": _maybe_corrupt(rng, 0.5, EDGE_CASE_NUMBERS),
            }
        )
    nonexistent_time = datetime(2024, 3, 10, 2, 30)
    ambiguous_time = datetime(2023, 11, 5, 1, 30)
    new_york_quote = {
        "symbol": "ALLMKT",
        "host_zone": "America/New_York",
        "close_price": 9.0,
    }
    return rows + [
        {**new_york_quote, "polled_local": local_time}
        for local_time in (nonexistent_time, ambiguous_time)
    ]


def _maybe_corrupt(rng: random.Random, value, replacements: list, chance: float = 0.03):
    return rng.choice(replacements) if rng.random() < chance else value


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))
