SELECT team, to_timestamp(floor(epoch(end_time) / 3600) * 3600) AS hour_start,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration
FROM usable_deliveries LEFT JOIN kept_agents USING (agent_id)
WHERE is_first AND epoch_us(ingested_at) - epoch_us(end_time) <= 7200000000
GROUP BY team, hour_start
