WITH arrivals AS (
    SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS hour_start, end_time,
           count(*) OVER (PARTITION BY floor(epoch(ingested_at))) AS in_second,
           CAST(floor(epoch(ingested_at)) - floor(epoch(end_time)) AS BIGINT) AS delay
    FROM interaction_feed
)
SELECT hour_start, count(*) AS deliveries, max(in_second) AS peak_per_second,
       sum(delay) / count(delay) AS avg_lag_seconds,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100] AS p95_lag_seconds,
       max(delay) AS max_lag_seconds,
       max(max(end_time)) OVER (ORDER BY hour_start) AS newest_end_time
FROM arrivals
GROUP BY hour_start
