"""A small synthetic recording that covers ties, boundary values and malformed records."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.helpers import arrow_table, spot, utc
from tickloom.defaults import LOCAL_ZONE
from tickloom.sources.recording import SCHEMAS

TABLE_SCHEMAS = {**SCHEMAS, "events": "event_id bigint, ts timestamp_ntz, value double"}

# The last two codes sort differently by code point than by UTF-16 code unit.
CURRENCY_CODES = [
    "ORU",
    "XVK",
    "XVK",
    "XVK",
    "xvk",
    "XVK ",
    "",
    "ELEVENCHARS",
    "Ａ",
    "\U0001f4b0",
]
RATES = ["1", "1", "1.0", "1.0625", " 1.125 ", "1.25", "125e-2", "1.5"] * 3
EDGE_CASE_RATES = [
    None,
    "",
    "n/a",
    "0",
    "-1",
    "NaN",
    "Infinity",
    "4e41",
    "1e-50",
    '{"a":\t"\\"}',
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"\xff",
    b"{}",
    b"[1]",
    b"null",
    b'{"A": "1"',
    b'{"A": "1"} x',
]

# (start, hours) ranges around the autumn DST transition, the year boundary, and the spring DST
# transition up to the hour that is still open.
PERIODS = [
    (utc(2023, 10, 28, 20), 6),
    (utc(2023, 12, 31, 5), 40),
    (utc(2024, 3, 28, 22), 4),
]
PERIODS += [(utc(2024, 3, 30, 13), 5)]


def write_recording(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def hour_partition_path(ts: datetime) -> str:
    return "/".join(map(str, ts.astimezone(ZoneInfo(LOCAL_ZONE)).timetuple()[:4]))


class EdgeCaseDataGenerator:
    """Generate seeded edge-case rows for the recording tables.

    Timestamps fall on ten-minute boundaries, or 1 ms either side, to hit thresholds exactly.
    """

    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        log_times = [
            None,
            *(datetime(2023, 12, 31, hour, 7) for hour in (9, 9, 10, 14)),
        ]
        return {
            "api_responses": [self.response(row_id) for row_id in range(80)],
            "snapshot_messages": self.deliveries(self.rate_map, 150),
            "spot_messages": self.deliveries(self.spot_quote, 500),
            "tick_lines": [self.text_line(row_id) for row_id in range(300)],
            "landed_json": [self.json_line(row_id) for row_id in range(200)],
            "landed_ticks": self.landed_files(),
            "raw_rates": [self.stored_quote(row_id) for row_id in range(0, 3000, 2)],
            "process_log": list(zip(log_times)),
            "events": self.with_repeats([self.event(row_id) for row_id in range(60)]),
            "archived_json": [self.json_line(row_id) for row_id in range(100)],
            "stored_summary": self.with_repeats(
                [self.summary_row() for _ in range(200)]
            ),
        }

    def rarely(self, default: object, *edge_cases: object) -> object:
        return (
            self.chance.choice(edge_cases) if self.chance.random() < 0.12 else default
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.chance.choices(rows, k=len(rows) // 8)

    def time(self) -> datetime:
        [(start, hours)] = self.chance.choices(PERIODS, [hours for _, hours in PERIODS])
        minutes = 10 * self.chance.randrange(6 * hours)
        return start + timedelta(minutes=minutes, milliseconds=self.rarely(0, -1, 1))

    def code(self) -> str:
        return self.chance.choice(CURRENCY_CODES)

    def rate(self) -> str | None:
        return self.rarely(self.chance.choice(RATES), *EDGE_CASE_RATES)

    def rate_map(self) -> str:
        entries = (
            {self.code(): self.rarely(self.rate(), 2, 1.5, True, [1])} for _ in range(6)
        )
        return "{" + ", ".join(json.dumps(entry)[1:-1] for entry in entries) + "}"

    def envelope(self) -> str:
        return (
            '{"data":\n{"rates":'
            + self.rarely(self.rate_map(), "{}", "null", "[]")
            + "}}"
        )

    def spot_quote(self) -> str:
        counter_currency = self.chance.choice(["ORU", self.code()])
        return json.dumps(
            spot(self.rarely(self.code(), None), self.rate(), counter_currency)
        )

    def response(self, row_id: int) -> tuple:
        body = self.rarely(self.envelope(), None, "<html>", self.envelope()[:-1])
        return row_id, self.time(), self.rarely(200, None, 503), body

    def deliveries(self, make_payload, count: int) -> list[tuple]:
        edge_cases = [*EDGE_CASE_PAYLOADS, b'{"data":{"rates":{"A":1,"A":"2"}}}']
        rows = [
            (
                offset // 2,
                offset % 2,
                self.time(),
                self.rarely(make_payload().encode(), *edge_cases),
            )
            for offset in self.chance.sample(range(count + 30), count)
        ]
        return self.with_repeats(rows)

    def text_line(self, row_id: int) -> tuple:
        ts = self.time()
        edge_case_times = ("1970-01-01 00:00:00", "2024-02-30 01:00:00")
        ts_text = self.rarely(f"{ts:%Y-%m-%d %H:%M:%S}", *edge_case_times)
        line = self.rarely(
            f"{self.code()},{self.rate() or ''},{ts_text}", "", "currency,rate,ts"
        )
        return (
            row_id,
            1,
            ts + timedelta(minutes=10 * self.chance.randrange(-2, 8)),
            line,
        )

    def json_line(self, row_id: int) -> tuple:
        ts = self.rarely(self.time().isoformat(), None, "unknown")
        currency = self.rarely(self.code(), None)
        valid_json = json.dumps({"currency": currency, "rate": self.rate(), "ts": ts})
        line = self.rarely(
            valid_json, "", valid_json[:-3], valid_json[3:], valid_json * 2
        )
        return row_id, 1, hour_partition_path(self.time()), line

    def landed_files(self) -> list[tuple]:
        """Generate ticks for 50 files plus two replays of the first: one full, one a tick short."""
        ticks = self.with_repeats([self.landed_tick() for _ in range(4000)])
        first_file_ticks = [tick[:4] for tick in ticks if tick[4] == 0]
        ticks += [(*tick, 50, utc(2024, 3, 30)) for tick in first_file_ticks]
        return ticks + [(*tick, 51, utc(2024, 3, 30)) for tick in first_file_ticks[1:]]

    def landed_tick(self) -> tuple:
        ts = self.time()
        written_at = self.rarely(ts, self.time())
        landed_at = written_at + timedelta(hours=self.rarely(0, 1, 30))
        tick = (
            self.code(),
            self.rate(),
            self.rarely(ts, ts, ts, utc(1969, 12, 31, 23, 59)),
        )
        return (
            *tick,
            hour_partition_path(written_at),
            self.chance.randrange(50),
            landed_at,
        )

    def stored_quote(self, row_id: int) -> tuple:
        rate = self.rarely(self.rarely(1.0, 1.25), 0.0, -1.0, 0.5, 3e38)
        return row_id, self.code()[:10], rate, self.rarely(self.time(), None)

    def event(self, row_id: int) -> tuple:
        ts = self.rarely(self.time().replace(tzinfo=None), None, datetime(1960, 1, 1))
        return row_id, ts, self.rarely(2.5, None)

    def summary_row(self) -> tuple:
        hour = datetime.strptime(hour_partition_path(self.time()), "%Y/%m/%d/%H")
        return (
            hour,
            self.code(),
            *(self.rarely(1.0, None, math.nan, math.inf) for _ in range(3)),
        )
