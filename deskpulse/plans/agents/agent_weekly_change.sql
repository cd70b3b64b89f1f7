WITH weekly AS (
    SELECT agent_id, CAST(date_trunc('week', start_utc) AS DATE) AS week_start,
           count(*) AS num_interactions,
           count(*) FILTER (resolved) / count(*) AS resolution_rate,
           sum(secs) / count(secs) / 60 AS avg_interaction_duration
    FROM facts WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       coalesce(p.num_interactions, 0) AS previous_interactions,
       w.resolution_rate - p.resolution_rate AS rate_change
FROM weekly w LEFT JOIN weekly p ON p.agent_id = w.agent_id AND p.week_start = w.week_start - 7
