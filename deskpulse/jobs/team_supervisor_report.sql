SELECT team, s.name AS supervisor_name,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM team_facts JOIN kept_supervisors s USING (team)
WHERE supervisor_id IS NOT NULL
GROUP BY team, s.name
ORDER BY resolution_rate DESC, team, supervisor_name
