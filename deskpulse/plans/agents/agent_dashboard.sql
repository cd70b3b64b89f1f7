SELECT agent_id,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM facts
GROUP BY agent_id
