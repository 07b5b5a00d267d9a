"""Every named job of the package, for command-line runs and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.queries import analytics, audiences, graphs, ingest, store, streams, trends

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "daily_top3_trends": trends.daily_top3_trends,
    "explode_hashtags": trends.explode_hashtags,
    "hashtag_counts": trends.hashtag_counts,
    "windowed_counts_tumbling": trends.windowed_counts_tumbling,
    "windowed_counts_sliding": trends.windowed_counts_sliding,
    "top_trends_per_window": trends.top_trends_per_window,
    "top_trends_overall": trends.top_trends_overall,
    "weekly_trends": trends.weekly_trends,
    "rising_hashtags": analytics.rising_hashtags,
    "hashtag_cooccurrence": analytics.hashtag_cooccurrence,
    "related_hashtags": analytics.related_hashtags,
    "distinct_hashtags_per_day": analytics.distinct_hashtags_per_day,
    "approx_distinct_hashtags_per_day": analytics.approx_distinct_hashtags_per_day,
    "approx_heavy_hitters": analytics.approx_heavy_hitters,
    "approx_mention_quantiles": analytics.approx_mention_quantiles,
    "tag_spelling_variants": analytics.tag_spelling_variants,
    "tags_per_record_histogram": analytics.tags_per_record_histogram,
    "mention_share_daily": analytics.mention_share_daily,
    "new_hashtags_daily": analytics.new_hashtags_daily,
    "hashtag_bursts": analytics.hashtag_bursts,
    "hashtag_sessions": analytics.hashtag_sessions,
    "hashtag_daily_timeseries": analytics.hashtag_daily_timeseries,
    "rank_changes": analytics.rank_changes,
    "mentions_rollup": analytics.mentions_rollup,
    "records_with_hashtag": analytics.records_with_hashtag,
    "hashtag_association_rules": analytics.hashtag_association_rules,
    "case_folded_trends": analytics.case_folded_trends,
    "read_archive_since": ingest.read_archive_since,
    "parse_feed_lines": ingest.parse_feed_lines,
    "quarantine_feed_lines": ingest.quarantine_feed_lines,
    "sample_posts": ingest.sample_posts,
    "ingest_feed_to_topic": ingest.ingest_feed_to_topic,
    "feed_to_archive_records": ingest.feed_to_archive_records,
    "dedupe_feed_posts": ingest.dedupe_feed_posts,
    "feed_daily_profile": ingest.feed_daily_profile,
    "sampled_trend_estimate": ingest.sampled_trend_estimate,
    "read_topic_messages": ingest.read_topic_messages,
    "quarantine_topic_messages": ingest.quarantine_topic_messages,
    "resume_ingest_after_stop": ingest.resume_ingest_after_stop,
    "fan_out_sinks": ingest.fan_out_sinks,
    "late_arrivals": ingest.late_arrivals,
    "ingest_lag_percentiles": ingest.ingest_lag_percentiles,
    "duplicate_payloads": ingest.duplicate_payloads,
    "offset_gaps": ingest.offset_gaps,
    "consumer_lag": ingest.consumer_lag,
    "topic_throughput": ingest.topic_throughput,
    "encode_archive_columns": ingest.encode_archive_columns,
    "migrate_legacy_archive": ingest.migrate_legacy_archive,
    "compact_archive": ingest.compact_archive,
    "ingest_topic_to_archive": ingest.ingest_topic_to_archive,
    "write_trends_replace_windows": store.write_trends_replace_windows,
    "recompute_trends": store.recompute_trends,
    "trend_documents_per_window": store.trend_documents_per_window,
    "validate_trend_store": store.validate_trend_store,
    "trend_drift": store.trend_drift,
    "stream_feed_to_topic": streams.stream_feed_to_topic,
    "delivery_metrics": streams.delivery_metrics,
    "stream_trends": streams.stream_trends,
    "stream_hashtag_counts": streams.stream_hashtag_counts,
    "topic_to_trend_store_stream": streams.topic_to_trend_store_stream,
    "hashtag_components": graphs.hashtag_components,
    "hashtag_pagerank": graphs.hashtag_pagerank,
    "hashtag_clusters": graphs.hashtag_clusters,
    "forecast_mentions": graphs.forecast_mentions,
    "archive_quality_report": analytics.archive_quality_report,
    "trend_lifetimes": analytics.trend_lifetimes,
    "hourly_activity_profile": analytics.hourly_activity_profile,
    "post_text_log": ingest.post_text_log,
    "feed_to_trend_store": store.feed_to_trend_store,
    "refresh_trends_with_late_data": store.refresh_trends_with_late_data,
    "repair_archive_timestamps": ingest.repair_archive_timestamps,
    "stream_topic_to_encoded_archive": ingest.stream_topic_to_encoded_archive,
    "honour_withdrawals": streams.honour_withdrawals,
    "service_as_deployed": streams.service_as_deployed,
    "trending_now": trends.trending_now,
    "trend_settling_time": trends.trend_settling_time,
    "trend_reach_any_range": audiences.trend_reach_any_range,
    "shared_audiences": audiences.shared_audiences,
    "frequent_hashtag_sets": graphs.frequent_hashtag_sets,
    "stream_late_rows_dropped": ingest.stream_late_rows_dropped,
    "indexed_tag_lookup": ingest.indexed_tag_lookup,
    "publish_posts_once": streams.publish_posts_once,
    "stream_hashtag_sessions": streams.stream_hashtag_sessions,
}
