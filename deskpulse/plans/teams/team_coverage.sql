WITH teams AS (
    SELECT team,
           count(*) AS num_interactions,
           sum(secs) / count(secs) / 60 AS avg_interaction_duration,
           count(*) FILTER (resolved) AS resolved_interactions,
           count(*) AS total_interactions,
           count(*) FILTER (resolved) / count(*) AS resolution_rate
    FROM team_facts GROUP BY team
)
SELECT coalesce(t.team, s.team) AS team,
       CASE WHEN t.num_interactions IS NULL THEN 'no_interactions'
            WHEN s.name IS NULL THEN 'no_supervisor' ELSE 'both' END AS coverage,
       s.supervisor_id, s.name AS supervisor_name, t.* EXCLUDE (team)
FROM teams t FULL JOIN kept_supervisors s ON s.team = t.team
