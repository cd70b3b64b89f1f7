WITH counted AS (
    SELECT agent_id, secs, resolved FROM facts
    UNION ALL
    SELECT agent_id, secs, resolved FROM usable_deliveries ANTI JOIN facts USING (interaction_id) WHERE is_first
)
SELECT agent_id, team, count(*) AS num_interactions, sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions, count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM counted LEFT JOIN kept_agents USING (agent_id)
GROUP BY agent_id, team
