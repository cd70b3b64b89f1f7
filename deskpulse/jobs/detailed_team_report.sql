SELECT team,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       supervisor_id, name, hire_date
FROM team_facts LEFT JOIN kept_supervisors USING (team)
GROUP BY team, supervisor_id, name, hire_date
