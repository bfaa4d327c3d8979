"""Synthetic market data that covers known edge cases.

Prices are multiples of 1/16, so sums are exact and comparisons are unaffected by rounding.
"""

import datetime as dt
import math
import random
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BENCHMARK_SYMBOL = "QX_INDEX|Broad"
HIGH_VOLUME_SYMBOL = "QX_FO|1000|PERP"

_TIMESTAMP_TYPE = pa.timestamp("us")
_BAR_FIELDS = {
    "ts": _TIMESTAMP_TYPE,
    "symbol": pa.string(),
    "instrument_type": pa.string(),
    **dict.fromkeys(["open", "high", "low", "close"], pa.float64()),
    **dict.fromkeys(["volume", "open_interest"], pa.int64()),
}
_SCHEMAS = {
    "bars": _BAR_FIELDS,
    "bar_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "bar_updates": {
        "update_id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "change_kind": pa.string(),
        **_BAR_FIELDS,
    },
    "ticks": {
        "tick_id": pa.int64(),
        "instrument_id": pa.int64(),
        "ts": _TIMESTAMP_TYPE,
        "published_at": _TIMESTAMP_TYPE,
        "price": pa.float64(),
        "quantity": pa.int64(),
        "open_interest": pa.int64(),
    },
    "instruments": {
        "instrument_id": pa.int64(),
        "symbol": pa.string(),
        "instrument_type": pa.string(),
        "underlying_id": pa.int64(),
        "strike": pa.float64(),
        "expiry": pa.date32(),
        "lot_size": pa.int32(),
        "sector": pa.string(),
    },
    "index_members": {
        "index_id": pa.int64(),
        "member_id": pa.int64(),
        "valid_from": pa.date32(),
        "valid_to": pa.date32(),
        "weight": pa.float64(),
    },
    "trading_days": {
        "trade_date": pa.date32(),
        "opens_at": _TIMESTAMP_TYPE,
        "closes_at": _TIMESTAMP_TYPE,
    },
}

# Five weeks of weekdays, spanning New York's DST transition (02:00 to 03:00 on Sunday 9 March).
_TRADING_DAYS = [dt.date(2025, 2, 10) + dt.timedelta(n) for n in range(35) if n % 7 < 5]
_DST_GAP_START = dt.datetime(2025, 3, 9, 2)

# The last two symbols sort differently by code point than by UTF-16 code unit.
_EQUITY_SYMBOLS = ["A", "a", "A ", 'say "B", twice', "C\\", "Ａ", "\U0001f4c8"]
_EXPIRY = dt.date(2025, 3, 6)
_INSTRUMENTS = [
    (1, BENCHMARK_SYMBOL, "Index", None, None, None, None, None),
    (2, "Memberless", "Index", None, None, None, None, None),
    (3, HIGH_VOLUME_SYMBOL, "FUT", 1, None, None, 25, None),
    *(
        (
            10 + i,
            symbol,
            "N50_CONS",
            None,
            None,
            None,
            1,
            ["Energy", "Banks", None][i % 3],
        )
        for i, symbol in enumerate([*_EQUITY_SYMBOLS, "Twin", "Flat"])
    ),
    (30, "O1", "CE", 10, 990.0, _EXPIRY, 10, None),
    (31, "O1", "PE", 10, 990.0, _EXPIRY, 10, None),
    (32, "O2", "CE", 10, 1040.0, _EXPIRY, 10, None),
    (33, "O3", "PE", 10, 1100.0, _EXPIRY, 10, None),
    (34, "O4", "PE", 1, 1000.0, dt.date(2025, 3, 27), 10, None),
    (35, "O5", "CE", 10, math.nan, _EXPIRY, 10, None),
    (36, "O6", "CE", 10, 1000.0, None, 10, None),
]


def write_tables(output_dir: Path, seed: int = 7, empty: bool = False) -> None:
    """Write all seven tables as ``<name>.parquet``."""
    for name, rows in _tables(random.Random(seed)).items():
        records = (
            []
            if empty
            else [dict(zip(_SCHEMAS[name], row, strict=True)) for row in rows]
        )
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _tables(rng: random.Random) -> dict[str, list]:
    bars = list(_generate_bars(rng))
    # The incoming CSV files overlap the last stored day and include a few late-arriving bars.
    stored_bars = [
        bar for bar in bars if not bar[0] or bar[0] < dt.datetime(2025, 3, 12)
    ]
    incoming_bars = [
        _maybe_corrupt_bar(rng, bar)
        for bar in bars
        if not bar[0] or bar[0] >= dt.datetime(2025, 3, 11) or bar[0] == _DST_GAP_START
    ]
    rng.shuffle(stored_bars)
    return {
        "bars": stored_bars,
        "bar_lines": list(_generate_csv_lines(rng, incoming_bars)),
        "bar_updates": list(_generate_updates(rng, stored_bars)),
        "ticks": list(_generate_ticks(rng)),
        "instruments": _INSTRUMENTS,
        "index_members": _build_index_members(),
        "trading_days": [
            (day, _make_timestamp(day, 9, 15), _make_timestamp(day, 15, 30))
            for day in _TRADING_DAYS
        ],
    }


def _make_timestamp(day: dt.date, hour: int, minute: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


def _generate_bars(rng: random.Random) -> Iterator[list]:
    bar_times = [
        _make_timestamp(day, 9, 15) + dt.timedelta(minutes=15 * n)
        for day in _TRADING_DAYS
        for n in range(25)
    ]
    market_moves = [rng.gauss(0, 3) for _ in bar_times]
    hourly_times = [
        bar_times[30] + dt.timedelta(hours=n, minutes=7) for n in range(600)
    ]
    per_second_times = [
        _DST_GAP_START + dt.timedelta(seconds=n - 600) for n in range(2600)
    ]
    sparse_times = [
        dt.datetime(1969, 9, 1, 23, 59, 59) + dt.timedelta(9 * n) for n in range(40)
    ]
    options = [
        (symbol, option_type)
        for _, symbol, option_type, *_ in _INSTRUMENTS
        if option_type in ("CE", "PE")
    ]

    series = [
        _generate_random_walk_bars(
            rng, BENCHMARK_SYMBOL, "Index", bar_times, market_moves
        ),
        _generate_random_walk_bars(
            rng, "Memberless", "Index", [*bar_times[::3], *hourly_times[::50]]
        ),
        *(
            _generate_random_walk_bars(rng, symbol, "N50_CONS", bar_times, market_moves)
            for symbol in _EQUITY_SYMBOLS[:5]
        ),
        *(
            _generate_random_walk_bars(rng, symbol, "N50_CONS", bar_times[200:])
            for symbol in _EQUITY_SYMBOLS[5:]
        ),
        *(
            _generate_random_walk_bars(rng, symbol, option_type, bar_times, level=60)
            for symbol, option_type in options
        ),
        _generate_random_walk_bars(rng, "Unlisted", "PE", bar_times[-90:], level=3),
        _generate_random_walk_bars(
            rng, HIGH_VOLUME_SYMBOL, "FUT", sorted([*per_second_times, *bar_times[::2]])
        ),
        _generate_random_walk_bars(rng, "Rare", "EQ", [*sparse_times, bar_times[-1]]),
        _generate_random_walk_bars(rng, "Oil, light", "EXT", hourly_times),
    ]
    for bar in (bar for bars in series for bar in bars):
        for _ in range(rng.choices([0, 1, 2], [1, 40, 2])[0]):
            yield _maybe_corrupt_bar(rng, bar)

    shared_series = _generate_random_walk_bars(
        rng, "Twin", "N50_CONS", bar_times, market_moves
    )
    yield from shared_series
    yield from ([ts, "Twin 2", *rest] for ts, _, *rest in shared_series)
    yield from (
        [ts, "Flat", "N50_CONS", 50.0, 50.0, 50.0, 50.0, 0, 0] for ts in bar_times
    )
    yield from ([ts, "Priceless", "EQ", *[None] * 6] for ts in bar_times[::9])
    yield from (
        bar if i < 30 or i > 560 else [*bar[:3], None, *bar[4:]]
        for i, bar in enumerate(
            _generate_random_walk_bars(rng, "Suspended", "EQ", bar_times)
        )
    )
    yield from (
        [bar_times[9], "Flood", "EQ", 1.0, 2.0, 1.0, n % 7, n % 40, None]
        for n in range(900)
    )
    yield [bar_times[0], "Once", "EXT", 1.0, 1.0, 1.0, None, 1, None]
    yield [bar_times[0], " two\nlines ", "EQ", 1.0, 1.0, 1.0, 1.0, 1, None]
    yield [bar_times[0], None, "", 1.0, 1.0, 1.0, 1.0, 1, None]


def _generate_random_walk_bars(
    rng: random.Random,
    symbol: str,
    instrument_type: str,
    timestamps: list[dt.datetime],
    market_moves: Iterable[float] = (),
    level: float = 1000,
) -> list[list]:
    bars = []
    open_interest = 5000
    moves_iter = iter(market_moves)
    for ts in timestamps:
        close = level + round(16 * (next(moves_iter, 0) + rng.gauss(0, 2))) / 16
        high = max(level, close) + rng.randrange(8) / 4
        low = min(level, close) - rng.randrange(8) / 4
        open_interest += rng.randrange(-2, 3) * 10
        bars.append(
            [
                ts,
                symbol,
                instrument_type,
                level,
                high,
                low,
                close,
                rng.randrange(300),
                open_interest,
            ]
        )
        level = close
    return bars


def _maybe_corrupt_bar(rng: random.Random, bar: list) -> list:
    """Return a copy of the bar, with an 8% chance of corrupting one field."""
    bar = list(bar)
    if rng.random() < 0.08:
        field_index = rng.randrange(len(bar))
        subsecond_ts = bar[0] and bar[0].replace(microsecond=rng.randrange(1_000_000))
        corrupt_values = [
            [None, subsecond_ts, subsecond_ts],
            [None, ""],
            [None, "pe", "INDEX", "Ext", " CE"],
            *[[None, math.nan, math.inf, -math.inf, 0.0, -4.0, 25000.0]] * 4,
            *[[None, -1, 0, 2**40]] * 2,
        ]
        bar[field_index] = rng.choice(corrupt_values[field_index])
    return bar


def _generate_csv_lines(rng: random.Random, bars: list[list]) -> Iterator[tuple]:
    header = "Timestamp,symbol,instrument_type,Open,High,Low,Close,Volume,OpenInterest"

    def format_field(value: object) -> str:
        if isinstance(value, str) and (set(value) & set(',"') or rng.random() < 0.1):
            return '"' + value.replace('"', '""') + '"'
        if isinstance(value, dt.datetime):
            return value.isoformat(rng.choice(" T"))
        return "" if value is None else str(value).replace("nan", "NaN")

    # Synthetic malformed lines.
    malformed_lines = [
        "",
        "   ",
        ",,,,,,,,",
        header.upper(),
        '"timestamp",only',
        "service unavailable; " * 500,
        "2025-02-30 09:15:00,A,EQ,1,1,1,1,1,1",
        "12/03/2025 09:15:00,A,EQ,1,1,1,1,1,1",
        "2025-03-12 09:15,A,EQ,1,1,1,1,1,1",
        "2025-03-12 09:15:00Z,A,EQ,1,1,1,1,1,1",
        "2025-03-12 09:15:00,A,EQ,1,1,1,1,1",
        "2025-03-12 09:15:00,A,EQ,1,1,1,1,1,1,",
        "2025-03-12 09:15:00,A,EQ, 1,1,1,1,1,1",
        "2025-03-12 09:15:00,A,EQ,1d,1,1,1,1,1",
        '2025-03-12 09:15:00,A,EQ,1,1,1,1,"2,050",1',
        "2025-03-12 09:15:00,A,EQ,1,1,1,1,1,1.0",
        "2025-03-12 09:15:00,A,EQ,1,1,1,1,9223372036854775808,1",
        '"2025-03-12 09:15:00","#A","EQ","1.","+2",".5","1e0","+7",""',
    ]
    files = {
        "a.csv": [],
        "b+c 100%.csv": [],
        "dürer.csv": [],
        "007": malformed_lines,
        "header.csv": [],
    }
    for bar in bars:
        files[rng.choice(list(files)[:4])].append(",".join(map(format_field, bar)))
    for file_name, lines in files.items():
        yield from (
            (file_name, line_no, line)
            for line_no, line in enumerate([header, *lines], 1)
        )


def _generate_updates(rng: random.Random, bars: list[list]) -> Iterator[list]:
    recent_bars = [
        bar for bar in bars if not bar[0] or bar[0] >= dt.datetime(2025, 2, 26)
    ]
    bars_to_delete = [
        bar
        for bar in recent_bars
        if bar[0] and f"{bar[0]:%m-%d %H:%M}" == "03-04 10:00"
    ]
    changes = [
        *(
            (rng.choice(["upsert", "upsert", "delete", "Upsert "]), bar)
            for bar in recent_bars[:400]
        ),
        *((rng.choice(["upsert", "delete"]), bars_to_delete[0]) for _ in range(60)),
        (
            "upsert",
            [dt.datetime(2025, 3, 22, 10), "New", "EQ", 1.0, 1.0, 1.0, 1.0, 1, 0],
        ),
    ]
    changes = [
        (change_kind, _maybe_corrupt_bar(rng, [*bar[:7], 1, 1]))
        for change_kind, bar in changes
    ]
    changes += [
        ("delete", [*bar[:3], *[None] * 6])
        for bar in bars_to_delete
        if bar[2] != "Index"
    ]
    for i, (change_kind, bar) in enumerate(changes):
        sent_at = dt.datetime(2025, 3, 12) + dt.timedelta(minutes=rng.randrange(300))
        yield from [[(i - 20) * 100_003, sent_at, change_kind, *bar]] * rng.choice(
            [1, 1, 1, 2]
        )


def _generate_ticks(rng: random.Random) -> Iterator[tuple]:
    start_times = [
        dt.datetime(2025, 3, 7, 15, 5),
        _DST_GAP_START - dt.timedelta(minutes=20),
    ]
    for tick_id in range(1200):
        ts = rng.choice(start_times) + dt.timedelta(seconds=7.5 * rng.randrange(400))
        delay = dt.timedelta(
            seconds=rng.choice([0, 1, 1, 599, 600, 600.000001, 4000, -3600])
        )
        price = rng.choice(
            [*[990 + rng.randrange(80) / 4] * 20, None, 0.0, math.nan, math.inf]
        )
        quantity = rng.choice([*range(1, 20), None, 0, -5])
        open_interest = rng.choice([None, rng.randrange(100)])
        tick = (
            tick_id,
            rng.choice([3, 3, 10, 30, 999]),
            ts,
            ts + delay,
            price,
            quantity,
            open_interest,
        )
        yield from [tick] * rng.choice([1, 1, 1, 3])


def _build_index_members() -> list[tuple]:
    start_date = dt.date(2020, 1, 1)
    rebalance_date = dt.date(2025, 2, 26)
    return [
        *[(1, 10, start_date, None, 0.25)] * 2,
        (1, 10, rebalance_date, rebalance_date + dt.timedelta(5), 0.125),
        (1, 11, start_date, rebalance_date, 0.25),
        (1, 12, rebalance_date, None, 0.25),
        (1, 12, rebalance_date, None, 0.5),
        (1, 13, start_date, None, None),
        (1, 14, start_date, dt.date(9999, 12, 31), 0.0625),
        (1, 14, rebalance_date, None, math.nan),
        (1, 15, rebalance_date, start_date, 0.5),
        (1, 16, rebalance_date, rebalance_date, 0.5),
        (1, 777, start_date, None, 0.125),
        (55, 10, start_date, None, 1.0),
    ]
