WITH merged AS (
    SELECT agent_id, start_time, secs, resolved FROM usable_deliveries WHERE is_last
    UNION ALL
    SELECT agent_id, start_time, secs, resolved FROM facts ANTI JOIN usable_deliveries USING (interaction_id)
)
SELECT agent_id,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM merged
GROUP BY agent_id
