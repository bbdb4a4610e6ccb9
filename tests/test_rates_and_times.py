from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, frame, collect_rows, utc
from tickloom.functions import times
from tickloom.functions.rates import validate_quote, parse_float
from tickloom.operators.statistics import tick_sort_key
from tickloom.plans.summaries import summarize_hours
from tickloom.sources.landing import TICK_COLUMNS

pytestmark = pytest.mark.usefixtures("spark")


def test_rates_are_parsed_as_32_bit_floats():
    valid = {
        " 1.5 ": 1.5,
        "16777217": 16777216,
        "1e40": math.inf,
        "-Infinity": -math.inf,
    }
    valid |= {".5": 0.5, "+2.": 2, "1E-60": 0}
    invalid = [None, "", " ", "abc", "1,204.55", "3.1.4", "1 2", "e"]
    invalid += ["1f", "1d", "0x1p3", "\t1", "1\n"]
    texts_df = frame(zip([*valid, *invalid]), "text string")
    assert dict(
        collect_rows(texts_df.select("text", parse_float("text")))
    ) == valid | dict.fromkeys(invalid)


def test_nan_propagates_to_mean_and_max_but_not_min():
    ticks_df = frame(
        [("A", rate, at()) for rate in ("1", "NaN", None, "n/a")], TICK_COLUMNS
    )
    [(_, _, count, mean, min_rate, max_rate)] = collect_rows(summarize_hours(ticks_df))
    assert (count, min_rate) == (4, 1) and math.isnan(mean) and math.isnan(max_rate)


def test_validate_quote_reports_first_violated_constraint():
    cases = [
        (None, None, "missing_code"),
        ("ELEVENCHARS", None, "long_code"),
        ("\U0001f4b0" * 10, None, "missing_rate"),
        ("A", "", "unreadable_rate"),
        ("A", "4e41", "non_finite_rate"),
        ("A", " NaN", "non_finite_rate"),
        ("", "-0", "valid"),
    ]
    quotes_df = frame(cases, "code string, text string")
    assert (
        collect_rows(
            quotes_df.select("*", validate_quote("code", "text", parse_float("text")))
        )
        == cases
    )


@pytest.mark.parametrize("zone", ["Asia/Jerusalem", "Asia/Kolkata", "UTC"])
def test_local_hours_match_zoneinfo_across_dst_transitions(zone):
    start_dates = [(1969, 12, 31), (2023, 10, 28), (2024, 3, 9), (2024, 3, 28)]
    step = timedelta(minutes=29, microseconds=1)
    instants = [
        utc(*start_date, 12) + n * step for start_date in start_dates for n in range(50)
    ]
    hour = times.local_hour("ts", zone)
    partition_path = times.hour_partition_path(hour)
    result_df = frame(zip(instants), "ts timestamp").select(
        hour,
        partition_path,
        times.parse_partition_hour(partition_path),
        times.offset_minutes("ts", zone),
    )
    for instant, row in zip(instants, collect_rows(result_df)):
        local = instant.astimezone(ZoneInfo(zone))
        expected_hour = datetime(*local.timetuple()[:4])
        expected_path = f"{local.year}/{local.month}/{local.day}/{local.hour}"
        assert row == (
            expected_hour,
            expected_path,
            expected_hour,
            local.utcoffset() // timedelta(minutes=1),
        )


def test_utc_conversions_support_pre_epoch_timestamps():
    instant = utc(1969, 12, 31, 23, 59, 59, 999999)
    utc_ntz = times.to_utc_ntz("ts")
    columns = (
        times.utc_hour("ts"),
        times.utc_date("ts"),
        utc_ntz,
        times.from_utc_ntz(utc_ntz),
    )
    assert collect_rows(frame([(instant,)], "ts timestamp").select(*columns)) == [
        (
            utc(1969, 12, 31, 23),
            date(1969, 12, 31),
            instant.replace(tzinfo=None),
            instant,
        )
    ]


def test_only_spring_forward_hour_is_in_dst_gap():
    local_times = [datetime(2024, 3, 29, hour) for hour in (1, 2, 3)] + [
        datetime(2023, 10, 29, 1)
    ]
    is_in_gap = times.is_in_dst_gap("wall", "Asia/Jerusalem")
    result_df = frame(zip(local_times), "wall timestamp_ntz").select(is_in_gap)
    assert collect_rows(result_df) == [(False,), (True,), (False,), (False,)]


def test_tick_sort_key_distinguishes_adjacent_floats_and_microseconds():
    exponent_boundaries = [
        (exponent << 23) + step for exponent in range(1, 255) for step in (-2, -1, 0, 1)
    ]
    bits = np.array(
        [1, 2, *exponent_boundaries, 0x7F7FFFFE, 0x7F7FFFFF], dtype=np.uint32
    )
    rates = bits.view(np.float32).tolist()
    rows = [
        (elapsed, rate)
        for elapsed in (0, 1, times.HOUR - 1, times.HOUR)
        for rate in rates
    ]
    keys_df = frame(rows, "elapsed long, rate float").select(
        tick_sort_key(F.col("elapsed"), times.HOUR)
    )
    assert collect_rows(keys_df) == sorted(set(collect_rows(keys_df)))
