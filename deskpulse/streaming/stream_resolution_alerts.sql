SELECT issue_type, to_timestamp((floor(epoch(end_time) / 3600) - hours_back) * 3600) AS window_start,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM (SELECT *, unnest(range(6)) AS hours_back FROM usable_deliveries)
WHERE is_first AND issue_type IS NOT NULL AND end_time IS NOT NULL
GROUP BY issue_type, window_start
HAVING num_interactions >= 5 AND resolution_rate < 0.5
