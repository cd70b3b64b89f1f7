SELECT CAST(CASE WHEN start_time >= hire_date
                 THEN (epoch_us(start_time) - epoch_us(hire_date)) // (90 * 86400000000) END AS INT) AS tenure_band,
       count(DISTINCT agent_id) AS num_agents,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration
FROM facts LEFT JOIN kept_agents USING (agent_id)
GROUP BY ALL
