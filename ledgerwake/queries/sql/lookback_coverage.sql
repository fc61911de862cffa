SELECT lookback_hours, count(mark_ms) AS late_events,
    count(*) FILTER (mark_ms - source_ts_ms <= lookback_hours * 3600000) AS recovered_events,
    late_events - recovered_events AS lost_events
FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 336]) AS lookback_hours)
LEFT JOIN marked_events ON source_ts_ms <= mark_ms
GROUP BY lookback_hours
