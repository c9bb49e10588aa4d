"""Mapping from each built-in query to its reference SQL, for the queries that have one."""

from tickloom.plans import (
    alerts,
    bars,
    charts,
    feed,
    ingest,
    metrics,
    streams,
    summary,
    upkeep,
)

SQL_DEFINITIONS = {
    ingest.poll_and_land_quotes: ingest.LANDED_POLL_SQL,
    ingest.watched_bar_history: ingest.WATCHED_BAR_HISTORY_SQL,
    ingest.missing_symbols: ingest.MISSING_SYMBOLS_SQL,
    ingest.watchlist_corrections: ingest.WATCHLIST_CORRECTIONS_SQL,
    ingest.symbol_collisions: ingest.SYMBOL_COLLISIONS_SQL,
    ingest.union_quote_feeds: ingest.STACKED_FEEDS_SQL,
    ingest.union_quotes: ingest.ALL_QUOTES_SQL,
    ingest.land_quotes: ingest.QUOTE_FIELDS_SQL,
    ingest.select_symbols: ingest.WATCHED_BARS_SQL,
    ingest.lookback_filter: ingest.RECENT_BARS_SQL,
    ingest.latest_bar: ingest.LATEST_BAR_SQL,
    ingest.stamp_quotes: ingest.STAMPED_BARS_SQL,
    ingest.bar_time_text: ingest.BAR_TIME_TEXT_SQL,
    ingest.clean_symbol: ingest.TICKER_SYMBOLS_SQL,
    ingest.ingest_time_utc: ingest.STANDBY_POLL_TIMES_SQL,
    metrics.window_metrics: metrics.WINDOW_METRICS_SQL,
    metrics.window_metrics_by_horizon: metrics.METRICS_BY_HORIZON_SQL,
    metrics.bar_time_metrics: metrics.BAR_TIME_METRICS_SQL,
    metrics.metrics_scan: metrics.CLOSED_METRICS_SQL,
    metrics.metrics_scan_or_empty: metrics.CLOSED_METRICS_SQL,
    metrics.sliding_windows: metrics.SLIDING_WINDOWS_SQL,
    metrics.window_avg_price: metrics.WINDOW_AVG_PRICE_SQL,
    metrics.window_volatility: metrics.WINDOW_VOLATILITY_SQL,
    metrics.shift_window_start: metrics.NEXT_WINDOW_STARTS_SQL,
    metrics.previous_window_join: metrics.PREVIOUS_PRICES_SQL,
    metrics.pct_change: metrics.PRICE_CHANGES_SQL,
    summary.market_dashboard_report: summary.MARKET_SUMMARY_SQL,
    summary.market_summary: summary.MARKET_SUMMARY_SQL,
    summary.dashboard_for_range: summary.RANGE_MATRICES_SQL,
    summary.dashboard_refresh_history: summary.REFRESH_HISTORY_SQL,
    summary.watchlist_summaries: summary.WATCHLIST_SUMMARIES_SQL,
    summary.latest_metrics_per_symbol: summary.LATEST_METRICS_SQL,
    summary.top_movers_per_window: summary.TOP_MOVERS_SQL,
    summary.market_breadth: summary.MARKET_BREADTH_SQL,
    summary.exchange_metrics_rollup: summary.EXCHANGE_ROLLUP_SQL,
    summary.latest_window_start: summary.LATEST_WINDOW_START_SQL,
    summary.latest_window: summary.LATEST_WINDOW_SQL,
    summary.rank_movers: summary.RANKED_MOVERS_SQL,
    summary.volatility_threshold: summary.VOLATILITY_THRESHOLDS_SQL,
    summary.volatility_alert: summary.LATEST_ALERT_FLAGS_SQL,
    summary.price_direction: summary.PRICE_DIRECTIONS_SQL,
    summary.fill_volatility: summary.FILLED_VOLATILITY_SQL,
    alerts.volatility_alert_history: alerts.ALERT_HISTORY_SQL,
    alerts.bad_quote_alerts: alerts.BAD_QUOTE_ALERTS_SQL,
    alerts.alert_episodes: alerts.ALERT_EPISODES_SQL,
    alerts.volatility_spikes: alerts.VOLATILITY_SPIKES_SQL,
    alerts.alert_follow_through: alerts.ALERT_FOLLOW_THROUGH_SQL,
    charts.price_chart_tables: charts.PRICE_CELLS_SQL,
    charts.change_heatmap: charts.CHANGE_HEATMAP_SQL,
    charts.pct_change_matrix: charts.WATCHLIST_MATRICES_SQL,
    charts.display_series: charts.DISPLAY_SERIES_SQL,
    charts.rebased_price_series: charts.REBASED_PRICES_SQL,
    charts.chart_downsample: charts.DOWNSAMPLED_SERIES_SQL,
    charts.direction_streaks: charts.DIRECTION_STREAKS_SQL,
    charts.sort_series: metrics.CLOSED_METRICS_SQL,
    charts.price_series: charts.PRICE_SERIES_SQL,
    charts.volatility_series: charts.VOLATILITY_SERIES_SQL,
    charts.pivot_avg_price: charts.PRICE_MATRIX_SQL,
    charts.pivot_pct_change: charts.CHANGE_MATRIX_SQL,
    charts.heatmap_matrix: charts.HEATMAP_MATRIX_SQL,
    charts.world_index_tables: charts.WORLD_INDEX_CELLS_SQL,
    charts.clamp_change: charts.CLAMPED_CHANGES_SQL,
    charts.to_display_zone: charts.DISPLAY_TIMES_SQL,
    charts.time_labels: charts.TIME_LABELS_SQL,
    feed.distinct_symbols: feed.DISTINCT_SYMBOLS_SQL,
    feed.symbol_catalog: feed.SYMBOL_CATALOG_SQL,
    feed.reconcile_quotes_with_bars: feed.RECONCILIATION_SQL,
    feed.stale_quote_report: feed.STALE_QUOTES_SQL,
    feed.late_quote_audit: feed.LATENESS_LOSSES_SQL,
    feed.standby_feed_divergence: feed.FEED_DIVERGENCE_SQL,
    upkeep.validate_quotes: upkeep.QUARANTINE_SQL,
    upkeep.compact_quote_store: upkeep.DAILY_QUOTE_COUNTS_SQL,
    upkeep.merge_bar_revisions: upkeep.MERGED_BARS_SQL,
    upkeep.restate_late_metrics: upkeep.RESTATED_METRICS_SQL,
    upkeep.nightly_restate_and_compact: upkeep.RESTATED_POINTS_SQL,
    upkeep.backfill_missed_polls: upkeep.BACKFILLED_POLLS_SQL,
    bars.bars_from_quotes: bars.BARS_FROM_QUOTES_SQL,
    bars.bar_history_gaps: bars.HISTORY_GAPS_SQL,
    bars.daily_candles: bars.DAILY_CANDLES_SQL,
    bars.adjusted_close_series: bars.ADJUSTED_CLOSES_SQL,
    bars.realized_volatility: bars.REALIZED_VOLATILITY_SQL,
    bars.ewma_volatility: bars.EWMA_VOLATILITY_SQL,
    bars.intraday_volatility_profile: bars.INTRADAY_PROFILE_SQL,
    bars.benchmark_beta: bars.BENCHMARK_BETA_SQL,
    bars.watchlist_correlations: bars.WATCHLIST_CORRELATIONS_SQL,
    bars.watchlist_value_at_risk: bars.VALUE_AT_RISK_SQL,
    bars.comovement_groups: bars.COMOVEMENT_GROUPS_SQL,
    streams.stream_raw_quotes: ingest.QUOTE_FIELDS_SQL,
    streams.stream_window_metrics: metrics.CLOSED_METRICS_SQL,
    streams.stream_metrics_to_store: metrics.CLOSED_METRICS_SQL,
    streams.stream_metrics_late_quotes: streams.METRICS_AS_LANDED_SQL,
    streams.live_dashboard_refresh: streams.LEADERBOARD_SQL,
    streams.poll_to_live_dashboard: streams.LEADERBOARD_AFTER_POLL_SQL,
    streams.stream_provisional_windows: streams.ALL_WINDOWS_SQL,
    streams.stream_volatility_alerts: streams.CLOSED_ALERTS_SQL,
    streams.stream_dedup_quotes: streams.DISTINCT_QUOTES_SQL,
    streams.stream_latest_quotes: streams.LATEST_QUOTES_SQL,
    streams.stream_feed_silences: streams.FEED_SILENCES_SQL,
    streams.stream_feed_failover: streams.FAILOVER_PRICES_SQL,
    streams.stream_exchange_activity: streams.EXCHANGE_ACTIVITY_SQL,
    streams.stream_day_highs_lows: streams.DAY_HIGHS_LOWS_SQL,
    streams.quote_stream_scan: ingest.QUOTE_FIELDS_SQL,
    streams.watermark_late_data: streams.CLOSED_WINDOWS_SQL,
    streams.checkpointed_trigger: ingest.QUOTE_FIELDS_SQL,
    streams.live_summary: summary.MARKET_SUMMARY_SQL,
}
