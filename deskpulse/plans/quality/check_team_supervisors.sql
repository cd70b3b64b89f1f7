SELECT team, supervisor_count, supervisor_count = 1 AS one_supervisor,
       count(interaction_id) AS num_interactions,
       count(interaction_id) * (supervisor_count - 1) AS extra_rows
FROM (SELECT team, count(*) AS supervisor_count FROM kept_supervisors WHERE team IS NOT NULL GROUP BY team)
LEFT JOIN team_facts USING (team)
GROUP BY team, supervisor_count
