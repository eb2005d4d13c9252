"""The jobs by name, for the command line (``python -m tidemark``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    enrichment,
    grouping,
    ingest,
    joins,
    misc,
    patterns,
    publishing,
    ratings,
    rules_jobs,
    surveillance,
    windows,
)
from tidemark.streaming import changelog, ingest as stream_ingest, rules as stream_rules, running, selftrade
from tidemark.streaming import enrich as stream_enrich
from tidemark.streaming import windows as stream_windows

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # surveillance
    "self_trade_alert": surveillance.self_trade_alert,
    "self_trade_windowed": surveillance.self_trade_windowed,
    "daily_self_trade_report": surveillance.daily_self_trade_report,
    "self_trade_account_ranking": surveillance.self_trade_account_ranking,
    "signed_turnover": surveillance.signed_turnover,
    "partition_pruned_scan": ingest.partition_pruned_scan,
    "drop_blank_rows": surveillance.drop_blank_rows,
    "quick_round_trips": surveillance.quick_round_trips,
    # windows
    "tumble_sum": windows.tumble_sum,
    "cancel_share_window": windows.cancel_share_window,
    "distinct_accounts_window": windows.approx_distinct_accounts_window,
    "price_quantiles_daily": windows.approx_price_quantiles_daily,
    "volume_window_carry": windows.volume_window_carry,
    "window_emit_all": windows.window_emit_all,
    "late_order_audit": windows.late_order_audit,
    "window_price_sum": windows.window_price_sum_job,
    "proc_window_min_max": windows.proc_window_min_max,
    "idname_window_tag": windows.idname_window_tag,
    "match_report_active_keys": windows.match_report_active_keys,
    "match_report_window_volume": windows.match_report_window_volume,
    "match_report_self_trades": windows.match_report_self_trades,
    # ingest
    "json_ingest": ingest.json_ingest,
    "normalize_epochs": ingest.normalize_epochs,
    "json_timestamps": ingest.json_timestamps,
    "csv_ingest": ingest.csv_ingest,
    "rating_ingest": ingest.rating_ingest,
    "rating_brief_ingest": ingest.rating_brief_ingest,
    "goods_ingest": ingest.goods_ingest,
    "goods_rating_summary": ingest.goods_rating_summary,
    "flatten_map_fields": ingest.flatten_map_fields,
    "ingest_quarantine_report": ingest.ingest_quarantine_report,
    # joins and reconciliation
    "order_confirm_join": joins.order_confirm_join,
    "order_confirm_changelog": joins.order_confirm_changelog,
    "changelog_inserts": joins.changelog_inserts,
    "confirmed_self_trade_window": joins.confirmed_self_trade_window,
    "confirmed_price_window_sum": joins.confirmed_price_window_sum,
    "order_confirm_window_pairs": joins.order_confirm_window_pairs,
    "order_confirm_cogroup": joins.order_confirm_cogroup,
    "order_confirm_connect": joins.order_confirm_connect,
    "sec_route_multi_sink": joins.sec_route_multi_sink,
    "sec_side_output": joins.sec_side_output,
    "self_trade_running": joins.self_trade_running,
    "order_dedup": joins.order_dedup,
    "unconfirmed_orders": joins.unconfirmed_orders,
    "orphan_confirms": joins.orphan_confirms,
    "fill_ratio_by_account": joins.fill_ratio_by_account,
    "union_distinct": joins.union_distinct,
    "nested_outer_joins": misc.nested_outer_joins,
    # grouping, rules, iteration
    "group_collect": grouping.group_collect,
    "nested_totals": grouping.nested_totals,
    "merge_count_maps": grouping.merge_count_maps,
    "price_rise_rule": rules_jobs.price_rise_rule,
    "cancel_heavy_accounts": rules_jobs.cancel_heavy_accounts,
    "one_sided_accounts": stream_rules.one_sided_accounts,
    # trading patterns and common raters
    "alert_restatement": surveillance.alert_restatement,
    "circular_trading_rings": patterns.circular_trading_rings,
    "layering_cancel_bursts": patterns.layering_cancel_bursts,
    "front_running_candidates": patterns.front_running_candidates,
    "related_goods": ratings.related_goods,
    "countdown_iteration": misc.countdown_iteration,
    # enrichment and sinks
    "channel_partition_enrich": enrichment.channel_partition_enrich,
    "channel_growing_enrich": enrichment.channel_growing_enrich,
    "channel_lookup_enrich": enrichment.channel_lookup_enrich,
    "channel_daily_views": enrichment.channel_daily_views,
    "keyed_upsert": enrichment.keyed_upsert,
    "user_score_upsert": enrichment.user_score_upsert,
    "user_scores": enrichment.jdbc_scan,
    "json_sink": publishing.json_sink,
    "partition_commit": publishing.partition_commit,
    "static_partition_insert": publishing.static_partition_insert,
    "nested_parquet_roundtrip": publishing.nested_parquet_roundtrip,
    # streaming
    "resumable_self_trade": selftrade.resumable_self_trade,
    "channel_growing_enrich_stream": stream_enrich.channel_growing_enrich_stream,
    "changelog_stream": changelog.idle_state_expiry,
    "early_window_results": stream_windows.early_window_results,
    "parquet_folder_stream": stream_ingest.parquet_folder_stream,
    "order_topic_to_table": stream_ingest.order_topic_to_table,
    "price_rise_rule_stream": stream_rules.price_rise_rule_stream,
    "self_trade_running_stream": running.self_trade_running_stream,
}
