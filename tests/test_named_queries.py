"""Test named queries against reference SQL on recorded and edge-case data, and on empty input."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.helpers import recorded_plans
from tests.odd_recording import EdgeCaseDataGenerator, write_recording
from tickloom.catalog import get_named_queries
from tickloom.graph import queries as graph
from tickloom.market import queries as market
from tickloom.models import queries as models
from tickloom.plans import queries as plans
from tickloom.quality import queries as quality
from tickloom.streaming import queries as streaming

SQL_BY_QUERY = {
    plans.snapshot_publish: plans.SNAPSHOT_PUBLISH_SQL,
    plans.snapshot_replay_publish: plans.SNAPSHOT_REPLAY_PUBLISH_SQL,
    plans.hourly_catch_up: plans.HOURLY_CATCH_UP_SQL,
    plans.wide_table_load: plans.WIDE_TABLE_LOAD_SQL,
    plans.rates_end_to_end: plans.RATES_END_TO_END_SQL,
    plans.hourly_rate_summary: plans.HOURLY_RATE_SUMMARY_SQL,
    plans.zoned_hourly_summary: plans.ZONED_HOURLY_SUMMARY_SQL,
    plans.summary_period_rollup: plans.SUMMARY_PERIOD_ROLLUP_SQL,
    plans.landing_compaction: plans.LANDING_COMPACTION_SQL,
    plans.landing_replay_dedup: plans.LANDING_REPLAY_DEDUP_SQL,
    plans.landing_refile_by_tick_time: plans.LANDING_REFILE_BY_TICK_TIME_SQL,
    plans.landing_retention: plans.LANDING_RETENTION_SQL,
    plans.summary_late_file_upsert: plans.SUMMARY_LATE_FILE_UPSERT_SQL,
    plans.summary_range_recompute: plans.SUMMARY_RANGE_RECOMPUTE_SQL,
    plans.rate_history_merge: plans.RATE_HISTORY_MERGE_SQL,
    plans.summary_drift_check: plans.SUMMARY_DRIFT_SQL,
    plans.summary_drift_repair: plans.REPAIRED_SUMMARY_SQL,
    streaming.backfill_live_handover: streaming.HANDOVER_COUNTS_SQL,
    streaming.snapshot_ingest_stream: streaming.SNAPSHOT_INGEST_SQL,
    streaming.text_ingest_stream: streaming.TEXT_INGEST_SQL,
    streaming.spot_ingest_stream: streaming.SPOT_INGEST_SQL,
    streaming.snapshot_ingest_from_offsets: streaming.TOPIC_POSITIONS_SQL,
    streaming.stream_hourly_summary: streaming.CLOSED_HOURS_SQL,
    streaming.stream_late_line_summary: streaming.LATE_LINE_SUMMARY_SQL,
    streaming.stream_sliding_stats: streaming.SLIDING_STATS_SQL,
    streaming.stream_message_dedup: streaming.DISTINCT_PAYLOADS_SQL,
    streaming.stream_latest_rates: streaming.LATEST_RATES_SQL,
    streaming.stream_jump_alerts: streaming.JUMP_ALERTS_SQL,
    streaming.stream_quote_sessions: streaming.QUOTE_SESSIONS_SQL,
    streaming.stream_spot_snapshot_match: streaming.SPOT_SNAPSHOT_MATCH_SQL,
    streaming.stream_range_breakouts: streaming.RANGE_BREAKOUTS_SQL,
    quality.landed_file_preview: quality.LANDED_FILE_PREVIEW_SQL,
    quality.mixed_payload_ticks: quality.MIXED_PAYLOAD_TICKS_SQL,
    quality.snapshot_dead_letters: quality.SNAPSHOT_DEAD_LETTERS_SQL,
    quality.tick_validation: quality.TICK_VALIDATION_SQL,
    quality.hour_status_calendar: quality.HOUR_STATUS_CALENDAR_SQL,
    quality.rate_precision_audit: quality.RATE_PRECISION_AUDIT_SQL,
    quality.landing_profile: quality.LANDING_PROFILE_SQL,
    quality.poll_health: quality.POLL_HEALTH_SQL,
    quality.topic_offset_audit: quality.TOPIC_OFFSET_AUDIT_SQL,
    quality.feed_reconciliation: quality.FEED_RECONCILIATION_SQL,
    quality.listing_changes: quality.LISTING_CHANGES_SQL,
    quality.currency_quote_gaps: quality.CURRENCY_QUOTE_GAPS_SQL,
    quality.frozen_rate_runs: quality.FROZEN_RATE_RUNS_SQL,
    quality.spike_filtered_summary: quality.SPIKE_FILTERED_SUMMARY_SQL,
    quality.code_spelling_variants: quality.CODE_SPELLING_VARIANTS_SQL,
    quality.spot_tick_deviation: quality.SPOT_TICK_DEVIATION_SQL,
    quality.text_line_rejects: quality.TEXT_LINE_REJECTS_SQL,
    quality.catch_up_wait_costs: quality.CATCH_UP_WAIT_COSTS_SQL,
    quality.replayed_files: quality.REPLAYED_FILES_SQL,
    quality.repeated_quotes: quality.REPEATED_QUOTES_SQL,
    market.hourly_candles: market.HOURLY_CANDLES_SQL,
    market.time_weighted_average: market.TIME_WEIGHTED_AVERAGE_SQL,
    market.regular_grid_fill: market.REGULAR_GRID_FILL_SQL,
    market.amount_conversion_asof: market.AMOUNT_CONVERSION_ASOF_SQL,
    market.daily_cross_rates: market.DAILY_CROSS_RATES_SQL,
    market.trailing_hour_stats: market.TRAILING_HOUR_STATS_SQL,
    market.moving_average_bands: market.MOVING_AVERAGE_BANDS_SQL,
    market.daily_top_movers: market.DAILY_TOP_MOVERS_SQL,
    market.daily_realized_volatility: market.DAILY_REALIZED_VOLATILITY_SQL,
    market.max_drawdown: market.MAX_DRAWDOWN_SQL,
    market.return_correlation: market.RETURN_CORRELATION_SQL,
    market.market_index: market.MARKET_INDEX_SQL,
    market.approx_busiest_currencies: market.BUSIEST_CURRENCIES_SQL,
    graph.conversion_routes: graph.CONVERSION_ROUTES_SQL,
    graph.best_conversion_rates: graph.BEST_CONVERSION_RATES_SQL,
    graph.convertible_groups: graph.CONVERTIBLE_GROUPS_SQL,
    graph.comovement_groups: graph.COMOVEMENT_GROUPS_SQL,
    graph.triangular_arbitrage: graph.TRIANGULAR_ARBITRAGE_SQL,
    models.return_autoregression: models.RETURN_AUTOREGRESSION_SQL,
}

# The reference SQL omits these columns because their values are nondeterministic.
NONDETERMINISTIC_COLUMNS = {
    plans.wide_table_load: ["insert_date"],
    streaming.spot_ingest_stream: ["id"],
    streaming.backfill_live_handover: ["first_live_ts"],
    streaming.stream_message_dedup: ["msg_partition", "msg_offset"],
}


@pytest.fixture(scope="module")
def data_dirs(spark, data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "recorded": str(data_root / "sf0.001"),
        "odd": write_recording(
            tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(seed=1).tables()
        ),
        "empty": write_recording(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently in one Spark session and yield their futures.

    On teardown, check every executed plan for operators that do not scale, including the plans of
    writes and micro-batches.
    """

    def run_query(query, kind):
        return (
            query(spark, data_dirs[kind])
            .drop(*NONDETERMINISTIC_COLUMNS.get(query, []))
            .toArrow()
        )

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["kind"])
        for item in module_items
    ]
    with recorded_plans(spark) as executed_plans, ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
    unscalable_ops = ("Cartesian", "NestedLoop", "BatchEvalPython")
    assert not [
        plan for plan in executed_plans if any(op in plan for op in unscalable_ops)
    ]


@pytest.mark.parametrize("kind", ["recorded", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, data_dirs, query, kind):
    actual = results[query, kind].result()
    assert (
        actual.num_rows or kind == "recorded"
    ), "the odd rows must give every query work"
    assert_same_rows(actual, run_sql(SQL_BY_QUERY[query], data_dirs[kind]))


@pytest.mark.parametrize("kind", ["empty"])
@pytest.mark.parametrize("query", get_named_queries().values())
def test_empty_input_returns_no_rows(results, query, kind):
    assert results[query, kind].result().num_rows == 0
