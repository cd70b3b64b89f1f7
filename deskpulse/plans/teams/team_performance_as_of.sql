WITH credited AS (
    SELECT CASE WHEN u.update_id IS NULL THEN f.team ELSE u.team END AS team, secs, resolved
    FROM team_facts f LEFT JOIN agent_updates u ON u.agent_id = f.agent_id AND u.valid_from <= f.start_time
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY u.valid_from DESC, u.update_id DESC) = 1
)
SELECT team,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM credited
GROUP BY team
